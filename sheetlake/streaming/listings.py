"""Streaming views over object-store listings and the processed ledger.

Both are keyed aggregations whose state holds one entry per key (a channel
and delivery name, or a delivery path). Each batch writes only the keys it
changed, with their new values, to a folder of its own that a replay overwrites;
``current_entries`` reads the newest value of every key. Rows arriving late or in
any order simply update their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetlake.layout import LANDED_FILES_SCHEMA, LEDGER_SCHEMA
from sheetlake.operators.landing import DELIVERY_NAME_PATTERN, INPUT_ZONES, channel_of


def landing_watch(listing: DataFrame) -> DataFrame:
    """Per channel and delivery name: first landing, latest path and distinct landings seen."""
    rows = listing.filter(F.col("zone").isin(*INPUT_ZONES) & F.col("name").rlike(DELIVERY_NAME_PATTERN))
    return rows.groupBy(channel_of("path").alias("channel"), "name").agg(
        F.min("modified").alias("first_modified"),
        F.max(F.struct("modified", "path")).getField("path").alias("latest_path"),
        F.size(F.collect_set(F.struct("path", "modified"))).cast("long").alias("seen"),
    )


def ledger_dedup(ledger: DataFrame) -> DataFrame:
    """One entry per delivery path: its earliest record (ties: least batch id)."""
    first = F.min(F.struct("recorded_at", "batch_id", "name"))
    return ledger.groupBy("path").agg(first.alias("_first")).select(
        "path",
        F.col("_first.name").alias("name"),
        F.col("_first.batch_id").alias("batch_id"),
        F.col("_first.recorded_at").alias("recorded_at"),
    )


def current_entries(spark: SparkSession, out_uri: str, *key: str) -> DataFrame:
    """The newest value of every key that a stream has written to ``out_uri``."""
    changes = spark.read.parquet(out_uri)
    values = [c for c in changes.columns if c not in (*key, "stream_batch")]
    newest = F.max_by(F.struct(*values), "stream_batch").alias("newest")
    return changes.groupBy(*key).agg(newest).select(*key, "newest.*")


def _start(result: DataFrame, out_uri: str, checkpoint: str) -> StreamingQuery:
    return (
        result.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{out_uri}/stream_batch={bid}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_landing_watch(
    spark: SparkSession, source: str, out_uri: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the landing watch over listing files under ``source``."""
    reader = spark.readStream.schema(LANDED_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(landing_watch(reader.parquet(source)), out_uri, checkpoint)


def start_ledger_dedup(
    spark: SparkSession, source: str, out_uri: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start ledger de-duplication over ledger files under ``source``."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(ledger_dedup(reader.parquet(source)), out_uri, checkpoint)
