from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetlake.functions import sheets as S
from sheetlake.functions import values as V


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_measures_read_dirty_text(spark):
    got = _one(spark, V.measure_decimal, ["1E-3", "1,234.5", "1e30", "#N/A", "NaN", "-", " 12 ", None, "inf", "1.5d"])
    assert got == [Decimal("0.001"), Decimal("1234.5"), None, None, None, None, Decimal("12"), None, None, None]


def test_range_rule_keeps_bounds_and_zeroes_beyond(spark):
    got = _one(spark, V.bounded_measure, ["-1", "-1.0001", "1000000", "1000000.01", "1e+30", "NaN", None, "0.5"])
    assert got == [Decimal("-1"), Decimal("0"), Decimal("1000000"), Decimal("0"), Decimal("0"), None, None, Decimal("0.5")]


def test_ceiling_only_rule(spark):
    got = _one(spark, lambda c: V.bounded_measure(c, None, 1_000_000.0), ["-5", "1000000.5"])
    assert got == [Decimal("-5"), Decimal("0")]


def test_levels(spark):
    got = _one(spark, V.level_value, ["1", "2", "3", "3.0", "4", "13", "30", "Level", None, "2.5", " 4 ", "1,3"])
    assert got == [1, 2, 3, 3, 4, 13, 30, None, None, None, 4, None]


def test_report_dates(spark):
    got = _one(spark, lambda c: V.date_text(V.report_date(c)), ["30-SEP-2020", "30-Sep-2021", "31-FEB-2021", "44469", " 1-jan-2021 ", None])
    assert got == ["30-SEP-2020", "30-SEP-2021", None, None, "01-JAN-2021", None]


@pytest.mark.parametrize(
    "name, lens, dimension",
    [
        ("ESG Active-CO2 Emissions ", "MTD", "CO2 Emissions"),
        ("ESG Active-Classical GICS (1) ", "QTD", "Classical GICS"),
        ("ESG Active-Water Intensity(2) ", "YTD", "Water Intensity"),
        ("ESG Active-ESG Risk Moment(3) ", None, "ESG Risk Moment"),
        ("Disclaimer", "MTD", "Disclaimer"),
    ],
)
def test_lens_and_dimension(spark, name, lens, dimension):
    df = spark.createDataFrame([(name,)], "n string")
    r = df.select(S.time_lens_by_suffix("n"), S.sheet_dimension("n")).collect()[0]
    assert (r[0], r[1]) == (lens, dimension)


def test_substring_lens(spark):
    got = _one(spark, S.time_lens_by_substring, ["ESG Active-CO2 Emissions ", "ESG Active-ESG Risk Moment(3) ", "ESG Active-Classical GICS (1) "])
    assert got == ["YTD", "MTD", "QTD"]


def test_record_keys(spark):
    rows = [
        ("IF0984", "30-SEP-2020", "MTD", "ESG GICS", "Cash & FX"),
        ("PF1", "30-SEP-2020", "MTD", "A", None),
        ("PF1", "30-SEP-2020", "MTD", "A", ""),
        ("PF1", "30-SEP-2020", "MTD", None, "Low"),
        ("PF1", "30-SEP-2020", "MTD", None, None),
        ("PF1", "30-SEP-2020", "MTD", "Layout", "x"),
        ("PF1", "30-SEP-2020", None, "A", "B"),
    ]
    df = spark.createDataFrame(rows, "code string, d string, lens string, f1 string, f2 string")
    key = S.record_key("code", "d", "lens", "f1", "f2", S.key_eligible("f1", "f2"))
    got = [r[0] for r in df.select(key).collect()]
    assert got == [
        "IF0984_30-SEP-2020_MTD_ESG GICS_Cash & FX",
        "PF1_30-SEP-2020_MTD_A",
        "PF1_30-SEP-2020_MTD_A_",
        "PF1_30-SEP-2020_MTD__Low",
        None,
        None,
        None,
    ]
