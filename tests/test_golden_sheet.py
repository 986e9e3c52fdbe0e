from decimal import Decimal

from pyspark.sql import functions as F

from sheetlake.operators import curate as C
from sheetlake.operators import metadata as M
from sheetlake.operators import rows as R
from tests.sheets import frame, golden_rows


def test_curation_of_golden_sheet(spark):
    out = C.curate_attribution(frame(spark, golden_rows())).orderBy("row_num").collect()
    assert [r.row_num for r in out] == [10, 11, 12, 13]
    assert [r.Unique_id for r in out] == [
        "PF0001_30-JUN-2021_MTD_Carbon_Low",
        "PF0001_30-JUN-2021_MTD_Carbon_Active",
        "PF0001_30-JUN-2021_MTD_Carbon_Active",
        "PF0001_30-JUN-2021_MTD_Carbon",
    ]
    assert [r.Active_weight for r in out] == [Decimal("-1"), Decimal("0"), Decimal("2.5"), None]
    assert [r.Active_return for r in out] == [Decimal("-0.5"), Decimal("0"), Decimal("1000000"), None]
    for r in out:
        assert (r.time_lens, r.Portfolio_Code, r.Year, r.Month, r.Day) == ("MTD", "PF0001", "2021", "JUN", "30")
        assert r.dimension == "CO2 Emissions"
        assert str(r.Reporting_Date) == "2021-06-30"


def test_code_rules_on_golden_sheet(spark):
    df = frame(spark, golden_rows())
    kept = [r.row_num for r in R.filter_level_text(df).orderBy("row_num").collect()]
    assert kept == [4, 7, 10, 11, 13, 16]
    zeroed = {r.row_num: r.cells for r in R.zero_negatives(df).collect()}
    assert zeroed[10][11] == "0.00" and zeroed[13][11] == "0.00"
    assert zeroed[11][11] == "1000000.01"
    lens = M.derive_time_lens_substring(df).collect()[0].time_lens
    assert lens == "YTD"
    rewritten = {r.row_num: r.cells for r in R.rewrite_values(df).collect()}
    assert rewritten[11][2] == "Active_weight" and rewritten[12][2] == "Active_weight"
    assert rewritten[10][2] == "Low"


def test_footer_counts_blank_rows(spark):
    rows = golden_rows()
    out = R.drop_trailing_rows(frame(spark, rows)).agg(F.max("row_num")).collect()[0][0]
    assert out == 13


def test_short_sheet_yields_nothing(spark):
    rows = {n: c for n, c in golden_rows().items() if n <= 8}
    assert C.curate_attribution(frame(spark, rows)).count() == 0


def test_repeated_rows_stay_repeated(spark):
    df = frame(spark, golden_rows())
    assert C.curate_attribution(df.unionAll(df)).count() == 8


def test_sheet_without_code_is_rejected(spark):
    rows = golden_rows()
    rows[4] = [None, "Sample layout", "Sample Fund", "  ", "30-JUN-2021"]
    df = frame(spark, rows)
    assert C.curate_attribution(df).count() == 0
    rejects = C.reject_unusable_sheets(df).collect()
    assert [(r.reason) for r in rejects] == ["no_code"]


def test_rejects_name_header_and_date(spark):
    bad_name = frame(spark, golden_rows(), sheet_name="Disclaimer", sheet_index=1)
    rows = golden_rows()
    rows[4] = [None, "x", "y", "PF0001", "31-FEB-2021"]
    bad_date = frame(spark, rows, sheet_index=2)
    rows = {n: c for n, c in golden_rows().items() if n != 7}
    rows[4] = [None, "x", "y", None, "30-JUN-2021"]
    no_header = frame(spark, rows, sheet_index=3)
    got = {r.sheet_index: r.reason for r in C.reject_unusable_sheets(bad_name.union(bad_date).union(no_header)).collect()}
    assert got == {1: "unknown_sheet", 2: "bad_date", 3: "no_header"}
