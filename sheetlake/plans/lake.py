"""Jobs that write curated rows to the lake and read them back.

Output folders are created under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh folder per run, so concurrent runs
never share files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.io import read_sheet_rows, work_dir
from sheetlake.operators.curate import CURATED_COLUMNS, curate_attribution
from sheetlake.sinks import parquet as K

ROW_KEY = ["source_path", "sheet_index", "row_num"]


def _curated(spark: SparkSession, tables: str) -> DataFrame:
    return curate_attribution(read_sheet_rows(spark, tables)).select(*CURATED_COLUMNS)


def publish_attribution_snapshot(spark: SparkSession, tables: str, uri: str | None = None) -> DataFrame:
    """Publish all curated rows, then republish one portfolio-date; read back the table.

    The second write replaces only the partitions it holds (dynamic
    overwrite), so the result equals the first write.
    """
    uri = uri or work_dir(spark, "snapshot")
    cur = _curated(spark, tables).persist()
    K.publish_snapshot(cur, uri)
    first = (
        cur.select(*K.SNAPSHOT_PARTITIONS)
        .filter(F.col("Portfolio_Code").isNotNull())
        .orderBy(*K.SNAPSHOT_PARTITIONS)
        .limit(1)
        .collect()
    )
    if first:
        pick = first[0]
        cond = [F.col(c) == pick[c] for c in K.SNAPSHOT_PARTITIONS]
        again = cur.filter(cond[0] & cond[1] & cond[2] & cond[3])
        K.publish_snapshot(again, uri)
    cur.unpersist()
    back = K.read_partitioned(spark, uri, cur.schema, K.SNAPSHOT_PARTITIONS)
    return back.select(*ROW_KEY, "Unique_id", "Active_weight", "Year", "Month", "Day", "Portfolio_Code")


def append_partitioned(spark: SparkSession, tables: str, uri: str | None = None) -> DataFrame:
    """Append curated rows twice (day-first layout) and count the copies read back."""
    uri = uri or work_dir(spark, "append")
    cur = _curated(spark, tables).persist()
    K.append_partitioned(cur, uri)
    K.append_partitioned(cur, uri)
    cur.unpersist()
    schema = cur.withColumnRenamed("Portfolio_Code", "Portfolio_code").schema
    back = K.read_partitioned(spark, uri, schema, K.APPEND_PARTITIONS)
    return back.groupBy(*ROW_KEY).agg(
        F.first("Unique_id").alias("Unique_id"),
        F.first("Day").alias("Day"),
        F.first("Month").alias("Month"),
        F.first("Year").alias("Year"),
        F.first("Portfolio_code").alias("Portfolio_Code"),
        F.count(F.lit(1)).alias("copies"),
    )


def write_compacted(spark: SparkSession, tables: str, uri: str | None = None) -> DataFrame:
    """Write one file per partition and report files and rows per partition folder."""
    uri = uri or work_dir(spark, "compacted")
    cur = _curated(spark, tables)
    K.write_compacted(cur, uri)
    back = K.read_partitioned(spark, uri, cur.schema, K.SNAPSHOT_PARTITIONS)
    rows = back.groupBy(*K.SNAPSHOT_PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))
    files = K.partition_files(spark, uri)
    return files.join(rows, list(K.SNAPSHOT_PARTITIONS)).select(
        *K.SNAPSHOT_PARTITIONS, "file_count", "row_count"
    )


def register_attribution_table(
    spark: SparkSession, tables: str, uri: str | None = None, name: str = "curated_attribution"
) -> DataFrame:
    """Write the curated table, register it for SQL with its partitions, count rows per partition."""
    uri = uri or work_dir(spark, "registered")
    cur = _curated(spark, tables)
    K.publish_snapshot(cur, uri)
    K.register_table(spark, name, uri, cur.schema)
    return spark.sql(
        f"SELECT Year, Month, Day, Portfolio_Code, count(*) AS row_count FROM {name} "
        "GROUP BY Year, Month, Day, Portfolio_Code"
    )
