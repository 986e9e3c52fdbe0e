"""Checks of the estimated and model-based reports against brute-force answers."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from sheetlake.operators import analytics as A

D1 = dt.date(2021, 6, 30)
COLS = (
    "source_path string, sheet_index int, row_num int, Portfolio_Code string, Reporting_Date date, "
    "time_lens string, dimension string, Level int, CUSIP string, Filter_Level_2 string, "
    "Portfolio_weight decimal(28,10), Active_return decimal(28,10), Active_weight decimal(28,10), "
    "Active_returncontribution decimal(28,10), Sector_Allocation decimal(28,10)"
)


def _holdings_frame(spark, sets: dict[str, set[str]], date=D1):
    rows = []
    for code, cusips in sets.items():
        for i, c in enumerate(sorted(cusips)):
            rows.append((f"{code}.xlsx", 0, 8 + i, code, date, "MTD", "Classical GICS", 4, c, "Bucket",
                         Decimal("1"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0")))
    return spark.createDataFrame(rows, COLS)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_approx_overlap_finds_similar_pairs(spark):
    rng = random.Random(5)
    universe = [f"C{i:04d}" for i in range(400)]
    base = set(rng.sample(universe, 60))
    sets = {}
    for k in range(12):
        keep = set(rng.sample(sorted(base), 60 - 5 * k))
        sets[f"P{k:02d}"] = keep | set(rng.sample(universe, 5 * k))
    got = {(r.portfolio_a, r.portfolio_b): r.jaccard_estimate for r in A.similar_holding_sets(_holdings_frame(spark, sets)).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = _jaccard(sets[a], sets[b])
        if j >= 0.4:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.2
            assert abs(got[(a, b)] - j) <= 0.05


def test_exact_overlap_against_brute_force(spark):
    sets = {"A": {"x", "y", "z"}, "B": {"y", "z"}, "C": {"q"}, "D": {"z", "q"}}
    got = {(r.portfolio_a, r.portfolio_b): (r.shared, r.jaccard) for r in A.portfolio_holding_overlap(_holdings_frame(spark, sets)).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b])
        if s:
            want[(a, b)] = (s, _jaccard(sets[a], sets[b]))
    assert got == want


def test_quantiles_and_distinct_estimates(spark):
    rng = random.Random(9)
    rows = []
    values = [Decimal(str(round(rng.uniform(-500, 500), 4))) for _ in range(2000)]
    for i, v in enumerate(values):
        rows.append(("w.xlsx", 0, i, "P1", D1, "MTD", "Total Exposure", 4, f"C{i % 700}", "B",
                     Decimal("1"), v, Decimal("0"), Decimal("0"), Decimal("0")))
    df = spark.createDataFrame(rows, COLS)
    q = A.approx_active_return_quantiles(df).collect()[0]
    ordered = sorted(float(v) for v in values)
    assert q.n == 2000
    for p, got in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75), (0.99, q.p99)):
        rank = sum(1 for v in ordered if v <= got)
        assert abs(rank - p * 2000) <= 0.01 * 2000
    est = A.approx_distinct_holdings(df).collect()[0].holdings_estimate
    assert abs(est - 700) <= 0.05 * 700


def test_style_clusters_cover_every_portfolio_date(spark):
    rng = random.Random(2)
    rows = []
    for p in range(20):
        for b in range(8):
            rows.append((f"P{p}.xlsx", 0, 10 + b, f"P{p:02d}", D1, "MTD", "Classical GICS", 3, None, f"Sector {b}",
                         Decimal("1"), Decimal("0"), Decimal("0"), Decimal("0"),
                         Decimal(str(round((10 if (p % 2 == 0) == (b < 4) else -10) + rng.uniform(-1, 1), 4)))))
    out = A.portfolio_style_clusters(spark.createDataFrame(rows, COLS), k=2).collect()
    assert len(out) == 20
    by_parity = {}
    for r in out:
        by_parity.setdefault(int(r.Portfolio_Code[1:]) % 2, set()).add(r.cluster)
    assert by_parity[0].isdisjoint(by_parity[1])


def test_anomaly_scores_against_brute_force(spark):
    rows = []
    history = [Decimal(v) for v in ("1", "2", "3", "2", "1")]
    for d, v in enumerate(history):
        rows.append(("w.xlsx", 0, 8 + d, "P1", D1 + dt.timedelta(days=31 * d), "MTD", "Total Exposure", 4, "C1", "B",
                     Decimal("1"), v, v, v, Decimal("0")))
    out = {r.row_num: r.score for r in A.measure_anomaly_scores(spark.createDataFrame(rows, COLS)).collect()}
    prior = [float(v) for v in history[:4]]
    mean = sum(prior) / 4
    sd = (sum((x - mean) ** 2 for x in prior) / 3) ** 0.5
    assert out[12] == pytest.approx(abs(1 - mean) / sd)
    assert out[8] is None and out[9] is None
