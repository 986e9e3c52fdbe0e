"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.io import table_path, work_dir

TEXT_BYTES_AT_ONCE = 1 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files: nothing upstream runs again, also when
    an executor is lost.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_test_fold(doc_id: Column) -> Column:
    """True for the fifth of ids that no model learns from (null ids: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of texts as bytes (null: empty), with their first index.

    A run ends once it holds ``TEXT_BYTES_AT_ONCE``, so only a single longer
    text takes more memory than that.
    """
    run, first, size = [], 0, 0
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        text = text or b""
        if run and size + len(text) > TEXT_BYTES_AT_ONCE:
            yield first, run
            run, first, size = [], i, 0
        run.append(text)
        size += len(text)
    if run:
        yield first, run
