"""Landing CSV datasets as Parquet with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv_files(spark: SparkSession, src: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV files with an explicit schema (never inferred).

    Lines that do not fit the schema keep their raw text in ``_corrupt``
    (PERMISSIVE mode), so they can be routed to a rejects table.
    """
    with_corrupt = StructType(schema.fields + [StructField("_corrupt", StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(src)
        .withColumn("source_file", F.input_file_name())
    )


def csv_to_parquet(spark: SparkSession, src: str, dest: str, schema: StructType, rejects: str | None = None) -> None:
    """Land a CSV dataset as Parquet at ``dest``; malformed lines go to ``rejects``."""
    df = read_csv_files(spark, src, schema).cache()
    good = df.filter(F.col("_corrupt").isNull()).drop("_corrupt")
    good.write.mode("overwrite").parquet(dest)
    if rejects:
        df.filter(F.col("_corrupt").isNotNull()).select("source_file", "_corrupt").write.mode("overwrite").parquet(rejects)
    df.unpersist()
