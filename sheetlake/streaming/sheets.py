"""Curating decoded sheet rows that arrive as a stream.

Rows of one sheet may arrive in any order and across micro-batches.
``rows_in_sheet`` is the number of rows its decoder emitted for the sheet, so
completeness is known without waiting for the end of input. It stands on the
rows, or only in a closing record of the sheet: one without row number and
cells, which a decoder can send when it has seen the last row.

Every micro-batch is written to a staging folder once. A small table beside it
holds, for each open sheet, how many rows have arrived and in which batches, and
the facts that curation takes from a whole sheet (last row, portfolio code, date).
When a sheet's count is full, its rows are read back from those batches alone and
joined with these facts, which is the only time that they are shuffled. So footer
trimming and metadata see every row of the sheet, and no sheet is ever held in one
task's memory.

All folders are keyed by batch id and overwritten as a whole, so a batch that
runs again after a failure leaves the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sheetlake.functions.sheets import is_report_sheet
from sheetlake.layout import DEFAULT_LAYOUT, SHEET_ROWS_SCHEMA
from sheetlake.operators.curate import CURATED_COLUMNS, curate_attribution, sheet_facts

SHEET_STREAM_SCHEMA = StructType(SHEET_ROWS_SCHEMA.fields + [StructField("rows_in_sheet", LongType())])
STAGED_SCHEMA = StructType(SHEET_STREAM_SCHEMA.fields + [StructField("batch_id", LongType())])

SHEET_KEY = ("source_path", "sheet_index")

SHEET_COUNTS_SCHEMA = StructType(
    [
        StructField("source_path", StringType()),
        StructField("sheet_index", IntegerType()),
        StructField("expected", LongType()),
        StructField("arrived", LongType()),
        StructField("batches", ArrayType(LongType())),
        StructField("_last_row", IntegerType()),
        StructField("_code_text", StringType()),
        StructField("_date_text", StringType()),
    ]
)


def count_arrivals(rows: DataFrame, batch_id: int, still_open: DataFrame | None = None) -> DataFrame:
    """Rows expected and arrived per sheet, the batches that hold them, and the sheet's facts so far.

    ``still_open`` is the result for the batch before; its complete sheets are left
    out, so the table never holds more than the open sheets and those of one batch.
    """
    # Facts come from rows under a report's name alone, as in batch curation; every row counts as arrived.
    named = F.when(is_report_sheet("sheet_name", DEFAULT_LAYOUT.dimensions), F.col("row_num"))
    counts = sheet_facts(
        rows.withColumns({"any_row": F.col("row_num"), "row_num": named}),
        DEFAULT_LAYOUT,
        F.max("rows_in_sheet").alias("expected"),
        F.count("any_row").alias("arrived"),
    ).withColumn("batches", F.array(F.lit(batch_id).cast("long")))
    if still_open is None:
        return counts
    complete = F.coalesce(F.col("arrived") >= F.col("expected"), F.lit(False))
    return (
        counts.unionByName(still_open.where(~complete))
        .groupBy(*SHEET_KEY)
        .agg(
            F.max("expected").alias("expected"),
            F.sum("arrived").alias("arrived"),
            F.flatten(F.collect_list("batches")).alias("batches"),
            *[F.max(c).alias(c) for c in ("_last_row", "_code_text", "_date_text")],
        )
    )


def complete_sheets(counts: DataFrame) -> DataFrame:
    """Facts of the sheets whose rows have all arrived, once for each batch that holds some of them."""
    return counts.where("arrived >= expected").select(
        F.explode("batches").alias("batch_id"), *SHEET_KEY, "_last_row", "_code_text", "_date_text"
    )


def curate_batch(batch: DataFrame, batch_id: int, staging_uri: str, out_uri: str) -> None:
    """Stage one batch of rows and curate the sheets that it completes."""
    spark = batch.sparkSession
    rows_uri, counts_uri = f"{staging_uri}/rows", f"{staging_uri}/sheets"
    batch.write.mode("overwrite").parquet(f"{rows_uri}/batch_id={batch_id}")

    counts = spark.read.schema(SHEET_COUNTS_SCHEMA)
    before = counts.parquet(f"{counts_uri}/batch_id={batch_id - 1}") if batch_id else None
    arrived = spark.read.schema(SHEET_STREAM_SCHEMA).parquet(f"{rows_uri}/batch_id={batch_id}")
    count_arrivals(arrived, batch_id, before).write.mode("overwrite").parquet(f"{counts_uri}/batch_id={batch_id}")

    # Once cached, the finished sheets have a known size: Spark broadcasts a few of them, and shuffles staged rows only for many.
    complete = complete_sheets(counts.parquet(f"{counts_uri}/batch_id={batch_id}")).persist()
    try:
        needed = [r.batch_id for r in complete.select("batch_id").distinct().collect()]
        staged = spark.read.schema(STAGED_SCHEMA).parquet(rows_uri).where(F.col("batch_id").isin(needed))
        curated = curate_attribution(staged, facts=complete, sheet_key=("batch_id", *SHEET_KEY))
        curated.select(*CURATED_COLUMNS).write.mode("overwrite").parquet(f"{out_uri}/batch_id={batch_id}")
    finally:
        complete.unpersist()


def start_sheet_stream(
    spark: SparkSession,
    source: str,
    staging_uri: str,
    out_uri: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream decoded sheet rows (Parquet files under ``source``) into the curated table.

    ``staging_uri`` belongs to ``checkpoint``: both are kept, or started anew, together.
    """
    reader = spark.readStream.schema(SHEET_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: curate_batch(df, bid, staging_uri, out_uri))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_curated_stream_output(spark: SparkSession, out_uri: str) -> DataFrame:
    """The curated rows the sheet stream has written."""
    empty = spark.createDataFrame([], SHEET_ROWS_SCHEMA)
    schema = curate_attribution(empty).select(*CURATED_COLUMNS).schema
    return spark.read.schema(StructType(schema.fields + [StructField("batch_id", LongType())])).parquet(out_uri)
