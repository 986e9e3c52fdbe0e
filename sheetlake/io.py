"""Reading the lake's input tables and locating shared working folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetlake.layout import (
    DELIVERIES_SCHEMA,
    LANDED_FILES_SCHEMA,
    LEDGER_SCHEMA,
    PERIOD_REQUESTS_SCHEMA,
    SHEET_ROWS_SCHEMA,
    TRIP_CSV_LINES_SCHEMA,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "ledger": LEDGER_SCHEMA,
    "period_requests": PERIOD_REQUESTS_SCHEMA,
    "trip_csv_lines": TRIP_CSV_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """The Parquet path of a named table in a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema (never inferred)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sheet rows, read as they lie."""
    return read_table(spark, folder, "sheet_rows")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors share.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session, whose
    tasks all run on this machine, gets a fresh temporary folder if none is set;
    elsewhere a missing setting is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        root = f"file://{tempfile.mkdtemp(prefix='sheetlake-')}"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder, with its lineage cut there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
