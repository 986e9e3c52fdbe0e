"""Property tests: parsing agrees with a plain-Python reading, rules are idempotent,
and partitioning does not change curated results."""

import re
from collections import Counter
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetlake.functions import values as V
from sheetlake.io import read_sheet_rows
from sheetlake.layout import SHEET_ROWS_SCHEMA
from sheetlake.operators import rows as R
from sheetlake.operators.curate import curate_attribution

NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")

numbers = st.one_of(
    st.decimals(min_value=-2_000_000, max_value=2_000_000, places=4, allow_nan=False).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-5, 5).map(str),
)
dirty = st.sampled_from(["-", "#N/A", "NaN", "1e+30", " 1,099.45 ", "", "  -0.5", "inf", "1.5d", "--1", "1e", ".", "+.5"])
cells = st.lists(st.one_of(numbers, dirty, st.none()), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def reference_measure(text):
    """Plain-Python reading of a measure cell with the range rule."""
    if text is None:
        return None
    t = text.strip(" ").replace(",", "")
    if not NUMBER.fullmatch(t):
        return None
    d = float(t)
    if d < -1 or d > 1_000_000:
        return Decimal(0)
    try:
        v = Decimal(t).quantize(Decimal("1e-10"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 18 else None


@SETTINGS
@given(values=cells)
def test_range_rule_matches_plain_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(V.bounded_measure("x")).collect()]
    assert got == [reference_measure(v) for v in values]


@SETTINGS
@given(values=cells)
def test_zero_negatives_is_idempotent(spark, values):
    row = [None] * 9 + values[:8]
    df = spark.createDataFrame([("p", 0, "s", 1, row)], SHEET_ROWS_SCHEMA)
    once = R.zero_negatives(df)
    assert once.collect() == R.zero_negatives(once).collect()


@SETTINGS
@given(values=cells)
def test_range_rule_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(V.bounded_measure("x").cast("string").alias("x"))
    twice = once.select(V.bounded_measure("x").cast("string").alias("x"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(1, 13))
def test_partitioning_does_not_change_curation(spark, data_root, parts):
    rows = read_sheet_rows(spark, str(data_root / "odd"))
    cols = ["source_path", "sheet_index", "row_num", "Unique_id", "Active_weight", "Level"]
    base = Counter(tuple(r) for r in curate_attribution(rows).select(*cols).collect())
    spread = Counter(tuple(r) for r in curate_attribution(rows.repartition(parts, F.rand(parts))).select(*cols).collect())
    assert base == spread
