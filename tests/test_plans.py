"""Plan shape: curation joins per-sheet facts, runs no Python, and does not grow with the data."""

import re

import pytest

from sheetlake.io import read_sheet_rows, read_table
from sheetlake.operators.curate import curate_attribution
from sheetlake.operators import analytics as A
from sheetlake.operators import quality as Q
from tests.sheets import frame, golden_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_joins_sheet_facts_without_python(spark, data_root):
    plan = _plan(curate_attribution(read_table(spark, str(data_root / "sf0.001"), "sheet_rows")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 2
    assert len(re.findall(r"FileScan", plan)) == 2
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" not in plan and "SortAggregate" not in plan
    assert "ObjectHashAggregate" in plan and "Join" in plan


def test_curation_plan_does_not_depend_on_sheet_count(spark, data_root):
    def shape(folder):
        df = curate_attribution(read_sheet_rows(spark, str(data_root / folder)))
        text = df._jdf.queryExecution().optimizedPlan().toString()
        return [line.strip().split(" ")[0] for line in text.splitlines() if line.strip()]

    assert shape("sf0.001") == shape("sf0.01")


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = read_table(spark, str(data_root / "sf0.001"), "sheet_rows").filter("row_num > 6").select("source_path", "row_num")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(row_num), GreaterThan(row_num,6)]" in plan
    assert "ReadSchema: struct<source_path:string,row_num:int>" in plan


def test_top_k_limit_runs_before_the_exchange(spark, data_root):
    from sheetlake.plans.attribution import curated
    plan = _plan(A.top_active_holdings(curated(spark, str(data_root / "sf0.001"))))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("report", [curate_attribution, Q.active_identity_check, Q.effect_identity_check])
def test_generated_methods_are_small_enough_for_the_jvm_to_compile(spark, capsys, report):
    rows = frame(spark, golden_rows())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report(rows).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
