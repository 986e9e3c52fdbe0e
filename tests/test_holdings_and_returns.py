"""Holding periods, ESG profiles, returns over time and the warehouse, against values worked out by hand. All data invented."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import pytest

from sheetlake.operators import analytics as A
from sheetlake.operators import holdings as H
from sheetlake.operators import performance as P
from sheetlake.sinks import warehouse as W
from tests.sheets import frame, golden_rows, row

CURATED = (
    "source_path string, sheet_index int, row_num int, Portfolio_Code string, Reporting_Date date, time_lens string, "
    "dimension string, Level int, CUSIP string, Filter_Level_2 string, Portfolio_weight decimal(28,10)"
)
ENTRIES = "Portfolio_Code string, workbook string, Reporting_Date date, time_lens string, Portfolio_return double, Benchmark_return double"


def day(month, year=2021):
    return dt.date(year, month, 28)


def _held(spark, rows):
    """Curated GICS holdings from (portfolio, month, CUSIP, weight, row number)."""
    data = [
        (f"{code}-{month}.xlsx", 0, n, code, day(month), "MTD", "Classical GICS", 4, cusip, "Energy", weight and Decimal(weight))
        for code, month, cusip, weight, n in rows
    ]
    return spark.createDataFrame(data, CURATED)


def test_holding_periods_with_a_gap_a_reentry_and_a_skipped_month(spark):
    curated = _held(
        spark,
        [
            # The portfolio reports in months 1, 2, 4, 5 and 6; nothing at all in month 3.
            *[("P", m, "ALWAYS", "1", 8) for m in (1, 2, 4, 5, 6)],
            ("P", 1, "BACK", "2.5", 9), ("P", 2, "BACK", "3", 9), ("P", 5, "BACK", "4", 9), ("P", 5, "BACK", "0.5", 10), ("P", 5, "BACK", "0.5", 10),
            ("P", 4, "ONCE", None, 11),
            ("P", 4, None, "9", 12),
            ("Q", 3, "BACK", "7", 8),
        ],
    )
    found = {tuple(r[c] for c in ("Portfolio_Code", "CUSIP", "first_date", "last_date", "dates", "first_weight", "last_weight", "still_held")) for r in H.holding_periods(curated).collect()}
    assert found == {
        ("P", "ALWAYS", day(1), day(6), 5, 1, 1, True),
        ("P", "BACK", day(1), day(2), 2, Decimal("2.5"), 3, False),
        ("P", "BACK", day(5), day(5), 1, Decimal("4.5"), Decimal("4.5"), False),
        ("P", "ONCE", day(4), day(4), 1, None, None, False),
        ("Q", "BACK", day(3), day(3), 1, 7, 7, True),
    }


def test_bucket_migration_of_bought_sold_and_rerated_holdings(spark):
    def held(month, cusip, bucket, weight, n=8, path="b.zip!/W.xlsx"):
        return (path, 0, n, "P", day(month), "MTD", "Controversy Sco", 4, cusip, bucket, weight and Decimal(weight))

    rows = [
        held(1, "STAYS", "Low", "1"), held(1, "MOVES", " Low ", "2", 9), held(1, "SOLD", "High", None, 10),
        held(1, "GONE", "High", "9", path="a.zip!/W.xlsx"),  # an older delivery of the same report
        # Nothing in month 2. One row is repeated, one security listed twice.
        held(3, "STAYS", "Low", "3"), held(3, "STAYS", "Low", "3"), held(3, "MOVES", "High", "4", 9), held(3, "MOVES", "Low", "0.5", 12),
        held(3, "BOUGHT", "High", "5", 10), held(3, "BLANK", " ", "7", 11), held(3, None, "High", "7", 13),
    ]
    found = H.bucket_migration(spark.createDataFrame(rows, CURATED)).collect()
    assert {(r.Reporting_Date, r.prev_date, r.workbook) for r in found} == {(day(3), day(1), "W.xlsx")}
    assert {(r.from_bucket, r.to_bucket): (r.securities, r.from_weight, r.to_weight) for r in found} == {
        ("Low", "Low"): (1, 1, 3),
        ("Low", "High"): (1, 2, Decimal("4.5")),
        ("High", None): (1, None, None),
        (None, "High"): (1, None, 5),
    }


def test_profile_of_a_holding_listed_twice(spark):
    def listed(dimension, sheet, n, bucket, weight="1", lens="MTD", cusip="X"):
        return ("w.xlsx", sheet, n, "P", day(1), lens, dimension, 4, cusip, bucket, Decimal(weight))

    rows = [
        listed("Classical GICS", 0, 30, "Later", "5"),
        listed("Classical GICS", 0, 12, " Energy ", "2"),
        listed("Classical GICS", 0, 12, " Energy ", "2"),  # a copied row
        listed("CO2 Emissions", 4, 9, None),
        listed("NNIP Risk Indic", 7, 9, "High"),
        listed("CO2 Emissions", 13, 9, "Low", lens="QTD"),
        listed("Classical GICS", 0, 40, "Tech", lens=None),
        listed("Classical GICS", 0, 41, "Tech", cusip=None),
    ]
    found = {r.time_lens: r for r in H.esg_profile(spark.createDataFrame(rows, CURATED)).collect()}
    assert set(found) == {"MTD", "QTD"}
    mtd, qtd = found["MTD"], found["QTD"]
    assert (mtd.gics_sector, mtd.portfolio_weight, mtd.co2_emissions, mtd.risk_indicator, mtd.controversy, mtd.breakdowns) == ("Energy", 2, None, "High", None, 3)
    assert (qtd.gics_sector, qtd.portfolio_weight, qtd.co2_emissions, qtd.breakdowns) == (None, None, "Low", 1)


def test_trailing_performance_with_a_missing_month(spark):
    rows = [("P", "w", day(m, y), "MTD", p, b) for y, m, p, b in (
        (2020, 1, 900.0, 0.0),     # thirteen months before the last date: out of its window
        (2020, 2, 100.0, 50.0),
        (2020, 12, -200.0, 100.0),  # months 3 to 11 are missing
        (2021, 1, None, 100.0),     # not known in full
    )]
    rows += [("P", "w", dt.date(2020, 2, 3), "MTD", 300.0, 0.0), ("P", "other", day(1, 2021), "MTD", 7.0, 7.0), ("P", "w", day(1, 2021), "QTD", 5.0, 5.0)]
    found = {(r.workbook, r.Reporting_Date): r for r in P.trailing_performance(spark.createDataFrame(rows, ENTRIES)).collect()}
    assert len(found) == 6
    first = found["w", day(1, 2020)]
    assert (first.months, first.tracking_error) == (1, None) and first.portfolio_return == pytest.approx(900)
    assert found["w", dt.date(2020, 2, 3)].months == 2  # the later date of its month isn't in yet
    last = found["w", day(1, 2021)]
    growth = (1.01 * 1.03 * 0.98 - 1) * 1e4
    assert last.months == 3
    assert last.portfolio_return == pytest.approx(growth) and last.benchmark_return == pytest.approx((1.005 * 1.01 - 1) * 1e4)
    assert last.active_return == pytest.approx(last.portfolio_return - last.benchmark_return)
    active = [300.0, 50.0, -300.0]
    mean = sum(active) / 3
    assert last.tracking_error == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in active) / 2 * 12))
    empty = spark.createDataFrame([("P", "w", day(1), "MTD", None, 1.0)], ENTRIES)
    assert tuple(P.trailing_performance(empty).first())[3:] == (0, None, None, None, None)


def test_reconciliation_needs_every_month_once(spark):
    months = [("P", "w", day(m), "MTD", 100.0, 10.0) for m in (1, 2, 3, 4, 6, 7, 8)]
    months += [("P", "w", dt.date(2021, 8, 2), "MTD", 100.0, None)]  # month 8 twice for the portfolio, once for the benchmark
    reported = [("P", "w", day(m), lens, 310.0, None) for m, lens in ((3, "QTD"), (3, "YTD"), (5, "YTD"), (6, "QTD"), (7, "QTD"), (8, "QTD"))]
    reported += [("P", "w", day(9), "QTD", None, None), ("P", "w", day(4), "QTD", None, 12.0), ("R", "w", day(1), "QTD", 1.0, None)]
    reported += [("P", "w", day(8), "YTD", None, 5.0), ("P", "x", day(4), "YTD", 5.0, None)]
    found = {
        (r.Portfolio_Code, r.workbook, r.Reporting_Date.month, r.time_lens, r.measure[0]): (r.reported, r.linked, r.diff)
        for r in P.reconcile_lenses(spark.createDataFrame(months + reported, ENTRIES)).collect()
    }
    three = (1.01**3 - 1) * 1e4
    whole = {k: v for k, v in found.items() if v[1] is not None}
    assert whole == {
        ("P", "w", 3, "QTD", "P"): (310, pytest.approx(three), pytest.approx(310 - three)),
        ("P", "w", 3, "YTD", "P"): (310, pytest.approx(three), pytest.approx(310 - three)),
        ("P", "w", 4, "QTD", "B"): (12, pytest.approx(10), pytest.approx(2)),
        ("P", "w", 7, "QTD", "P"): (310, pytest.approx(100), pytest.approx(210)),
    }
    assert {k for k, v in found.items() if v[1:] == (None, None)} == {
        ("P", "w", 5, "YTD", "P"), ("P", "w", 6, "QTD", "P"), ("P", "w", 8, "QTD", "P"), ("R", "w", 1, "QTD", "P"),
        ("P", "w", 8, "YTD", "B"), ("P", "x", 4, "YTD", "P"),
    }


def _gics_sheet(spark, path, p, b, sheet_index=0, **total):
    rows = golden_rows()
    rows[8] = row(a="Total", e="1", J=p, K=b, **total)
    return frame(spark, rows, path=path, sheet_index=sheet_index, sheet_name="ESG Active-Classical GICS ")


def test_returns_come_as_delivered_from_the_latest_workbook(spark):
    rows = _gics_sheet(spark, "a.zip!/W.xlsx", "1", "2").unionByName(_gics_sheet(spark, "b.zip!/W.xlsx", "-1,250.5", "1e7"))
    rows = rows.unionByName(_gics_sheet(spark, "b.zip!/W.xlsx", "3", "4", sheet_index=5)).unionByName(_gics_sheet(spark, "b.zip!/V.xlsx", "#N/A", "-10000"))
    found = {r.workbook: (r.time_lens, r.Portfolio_return, r.Benchmark_return) for r in P.return_entries(rows).collect()}
    assert found == {"W.xlsx": ("MTD", -1250.5, None), "V.xlsx": ("MTD", None, -10000.0)}


def test_similarity_join_finds_every_pair_at_the_threshold(spark):
    rng = random.Random(8)
    common = [f"C{i:02d}" for i in range(12)]
    sets = {f"P{k:02d}": set(rng.sample(common, rng.randint(1, 12))) | {f"R{rng.randint(0, 30)}" for _ in range(rng.randint(0, 9))} for k in range(60)}
    sets |= {"A0": {"x", "y", "z", *common[:7]}, "A1": {"x", "y", "z"}}  # exactly 3 of 10
    rows = [(code, 1, cusip, "1", 8 + i) for code, held in sets.items() for i, cusip in enumerate(sorted(held))]
    found = {(r.portfolio_a, r.portfolio_b): r.jaccard_estimate for r in A.similar_holding_sets(_held(spark, rows)).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        jaccard = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jaccard >= 0.3:
            want[a, b] = jaccard
    assert ("A0", "A1") in want and found == want


def _report(spark, path, fund, date, security, cusip="X1"):
    rows = golden_rows()
    rows[4] = row(b="layout", c=fund, d="PF0001", e=date)
    rows[12] = row(a="h", b="Carbon", c="Active", d=security, e="4", f=cusip, i="2.5")
    return frame(spark, rows, path=path)


def test_warehouse_keeps_the_latest_names_and_survives_a_second_load(spark, tmp_path):
    uri = f"file://{tmp_path}/warehouse"
    old = _report(spark, "a.xlsx", "Old Fund", "30-JUN-2021", "Old Name")
    new = _report(spark, "b.xlsx", "New Fund", "30-JUL-2021", "New Name")
    nameless = _report(spark, "c.xlsx", "  ", "30-AUG-2021", None).unionByName(_report(spark, "d.xlsx", None, "30-AUG-2021", "no id", cusip=None))

    def tables():
        read = {t: sorted(map(str, spark.read.parquet(f"{uri}/{t}").collect())) for t in ("holdings", "names", "portfolios", "securities")}
        return read, {(r.source_path, r.portfolio_name, r.security_name) for r in W.named_holdings(spark, uri).collect()}

    W.load_warehouse(old.unionByName(old), uri)
    assert tables()[1] == {("a.xlsx", "Old Fund", "Old Name")}
    W.load_warehouse(new.unionByName(nameless), uri)
    after = tables()
    assert after[1] == {(p, "New Fund", "New Name") for p in ("a.xlsx", "b.xlsx", "c.xlsx")} | {("d.xlsx", "New Fund", None)}
    assert [len(after[0][t]) for t in ("holdings", "portfolios", "securities")] == [4, 1, 1]
    W.load_warehouse(new.unionByName(nameless), uri)
    assert tables() == after
    # A correction takes the latest names back.
    W.load_warehouse(_report(spark, "b.xlsx", None, "30-JUL-2021", " "), uri)
    assert {names[1:] for names in tables()[1] if names[0] != "d.xlsx"} == {("Old Fund", "Old Name")}


def test_warehouse_takes_security_names_from_the_stored_holdings(spark, tmp_path):
    uri = f"file://{tmp_path}/warehouse"
    W.load_warehouse(_report(spark, "a.xlsx", "Fund", "30-JUN-2021", "Name"), uri)
    assert [(r["of"], r["name"]) for r in spark.read.parquet(f"{uri}/names").collect()] == [("portfolio", "Fund")]
    assert [r.security_name for r in spark.read.parquet(f"{uri}/securities").collect()] == ["Name"]
