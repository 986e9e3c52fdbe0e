"""Typing raw trip CSV lines against a fixed schema, with malformed lines set aside.

Lines are split and typed with built-in expressions (``split``, ``try_cast``,
``try_to_timestamp``), so parsing stays inside generated code. A line is
malformed when it has another field count than the schema, or a non-empty
field that fails its type; empty fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Trip file columns, in file order, with their types.
TRIP_FIELDS = (
    ("vendor_id", "int"),
    ("pickup_at", "timestamp"),
    ("dropoff_at", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("pu_zone", "int"),
    ("do_zone", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
)

_DOUBLE_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INT_PATTERN = r"^[+-]?[0-9]+$"


def _typed(field, data_type: str):
    if data_type == "timestamp":
        return F.try_to_timestamp(field, F.lit(TIMESTAMP_FORMAT))
    if data_type == "int":
        return F.when(field.rlike(_INT_PATTERN), field.try_cast("int"))
    return F.when(field.rlike(_DOUBLE_PATTERN), field.try_cast("double"))


def parse_trip_lines(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Split and type every non-header line; adds ``malformed`` (boolean).

    Line 1 of each file is its header and yields nothing.
    """
    body = lines.filter(F.col("line_no") > 1)
    parts = F.split(F.col("line"), delimiter, -1)
    n = len(TRIP_FIELDS)
    cols, bad = [], []
    for i, (name, data_type) in enumerate(TRIP_FIELDS):
        raw = F.get(parts, i)
        value = F.when(raw != "", _typed(raw, data_type))
        cols.append(value.alias(name))
        bad.append((raw != "") & value.isNull())
    wrong_count = F.size(parts) != n
    malformed = wrong_count
    for b in bad:
        malformed = malformed | F.coalesce(b, F.lit(False))
    return body.select("path", "line_no", "line", *cols, malformed.alias("malformed"))


def good_trips(parsed: DataFrame) -> DataFrame:
    """Typed rows of well-formed lines."""
    return parsed.filter(~F.col("malformed")).select("path", "line_no", *[n for n, _ in TRIP_FIELDS])


def rejected_trips(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their path and line number."""
    return parsed.filter(F.col("malformed")).select("path", "line_no", "line")


def write_trips(parsed: DataFrame, dest: str) -> None:
    """Write good and malformed lines in one pass, each in a partition; only malformed ones keep their text."""
    line = F.when(F.col("malformed"), F.col("line"))
    parsed.withColumn("line", line).write.mode("overwrite").partitionBy("malformed").parquet(dest)


def read_trips(spark: SparkSession, dest: str) -> DataFrame:
    """Lines that ``write_trips`` has written, for ``good_trips`` and ``rejected_trips``."""
    fields = ", ".join(f"{name} {kind}" for name, kind in TRIP_FIELDS)
    return spark.read.schema(f"path string, line_no long, line string, {fields}, malformed boolean").parquet(dest)
