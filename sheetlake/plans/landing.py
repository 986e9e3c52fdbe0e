"""Jobs over delivery listings, the processed ledger, period requests and trip files.

Each is a function of (spark, tables folder) reading the whole input tables
with their explicit schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sheetlake.io import read_table, work_dir
from sheetlake.operators import landing as L
from sheetlake.operators import trips as T

# The delivery treated as current when none is given (the legacy monthly default).
DEFAULT_CURRENT_DELIVERY = "30_09_2020.zip"
# Reference time for landing ages when none is given.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1)


def delivery_name(spark: SparkSession, tables: str) -> DataFrame:
    """Expected delivery file name per requested period."""
    return L.delivery_name(read_table(spark, tables, "period_requests"))


def delivery_period_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's expected file found in its channel's Input zone, or missing."""
    return L.delivery_period_lookup(
        read_table(spark, tables, "period_requests"), read_table(spark, tables, "landed_files")
    )


def pending_backfill(spark: SparkSession, tables: str, current_name: str = DEFAULT_CURRENT_DELIVERY) -> DataFrame:
    """Landed ZIPs not yet archived as done, except the current delivery."""
    return L.pending_backfill(read_table(spark, tables, "landed_files"), current_name)


def delivery_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """First landing per channel and report month, and days after month-end."""
    return L.delivery_lateness(read_table(spark, tables, "landed_files"))


def duplicate_landings(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery names landed more than once in a channel, with the winner."""
    return L.duplicate_landings(read_table(spark, tables, "landed_files"))


def ledger_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """One ledger entry per processed delivery path."""
    return L.ledger_compaction(read_table(spark, tables, "ledger"))


def unprocessed_landings(spark: SparkSession, tables: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Landed ZIPs the ledger has not recorded, with their age."""
    return L.unprocessed_landings(read_table(spark, tables, "landed_files"), read_table(spark, tables, "ledger"), as_of)


def path_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Folder, base name, stem and extension of each landed path."""
    return L.path_parts(read_table(spark, tables, "landed_files"))


def trip_csv_to_parquet(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Type trip lines and write them as Parquet in one pass; returns the good rows read back.

    Rejected lines lie beside the good rows, in the partition ``malformed=true``.
    """
    dest = dest or work_dir(spark, "trips")
    T.write_trips(T.parse_trip_lines(read_table(spark, tables, "trip_csv_lines")), dest)
    return T.good_trips(T.read_trips(spark, dest))
