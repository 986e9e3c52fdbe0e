"""Returns of whole portfolios over time, from the Total row of their month's sheets.

Reported returns are in basis points. Several months compound: the linked
return is the product of ``1 + r / 10000`` over the months, less 1.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.layout import DEFAULT_LAYOUT, ReportLayout
from sheetlake.operators.curate import curate_attribution

GICS = "Classical GICS"
RETURNS = ("Portfolio_return", "Benchmark_return")
REPORT = ["Portfolio_Code", "workbook", "Reporting_Date"]
# A month can't lose more than everything; what gains more than a hundredfold is no return.
LOW, HIGH = -10_000, 1_000_000


def return_entries(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each report's portfolio and benchmark return for every lens, in basis points.

    One row per portfolio, workbook file name, date and lens, from the level-1 row of
    the GICS sheet. Returns are taken as delivered, without the range rule; those
    outside ``LOW`` to ``HIGH`` are null. Of several such rows the one with the
    greatest source path counts, then the first in the workbook.
    """
    totals = curate_attribution(sheet_rows, replace(layout, low=None, high=None), levels=(1,))
    values = [F.col(c).cast("double").alias(c) for c in RETURNS]
    latest = F.struct("source_path", -F.col("sheet_index"), -F.col("row_num"))
    picked = (
        totals.where((F.col("dimension") == GICS) & F.col("time_lens").isNotNull())
        .groupBy("Portfolio_Code", F.substring_index("source_path", "/", -1).alias("workbook"), "Reporting_Date", "time_lens")
        .agg(F.max_by(F.struct(*values), latest).alias("r"))
    )
    bounded = [F.when(F.col(f"r.{c}").between(LOW, HIGH), F.col(f"r.{c}")).alias(c) for c in RETURNS]
    return picked.select(*REPORT, "time_lens", *bounded)


def month_number(date: str) -> Column:
    """Months since year 0, so that a difference of 1 is the next calendar month."""
    return F.year(date) * 12 + F.month(date)


def linked(returns: Column, value) -> Column:
    """The compounded return of an array of monthly entries, in basis points."""
    growth = F.aggregate(returns, F.lit(1.0), lambda total, r: total * (1 + value(r) / 10_000))
    return (growth - 1) * 10_000


def trailing_performance(entries: DataFrame, months: int = 12) -> DataFrame:
    """Compounded return and tracking error over the last ``months`` calendar months, at every report date.

    The window holds a report's entries from the date's own month, up to that date,
    and the months before it, as far as both returns are known; a missing month is
    just not in it. ``months`` counts them. ``tracking_error`` is the sample standard
    deviation of the monthly active returns, for a year.
    """
    mtd = entries.where("time_lens = 'MTD'").withColumn("month", month_number("Reporting_Date"))
    known = F.col(RETURNS[0]).isNotNull() & F.col(RETURNS[1]).isNotNull()
    entry = F.struct("Reporting_Date", F.col(RETURNS[0]).alias("p"), F.col(RETURNS[1]).alias("b"))
    span = Window.partitionBy("Portfolio_Code", "workbook").orderBy("month").rangeBetween(1 - months, 0)
    windowed = mtd.withColumn("seen", F.array_sort(F.collect_list(F.when(known, entry)).over(span)))
    windowed = windowed.withColumn("seen", F.filter("seen", lambda e: e["Reporting_Date"] <= F.col("Reporting_Date")))
    n = F.size("seen")
    active = F.transform("seen", lambda e: e["p"] - e["b"])
    with_mean = windowed.withColumns({"n": n, "active": active}).withColumn(
        "mean", F.when(n > 0, F.aggregate(active, F.lit(0.0), lambda s, x: s + x) / n)
    )
    squares = F.aggregate("active", F.lit(0.0), lambda s, x: s + (x - F.col("mean")) * (x - F.col("mean")))
    portfolio = F.when(F.col("n") > 0, linked(F.col("seen"), lambda e: e["p"]))
    benchmark = F.when(F.col("n") > 0, linked(F.col("seen"), lambda e: e["b"]))
    return with_mean.select(
        *REPORT,
        F.col("n").cast("long").alias("months"),
        portfolio.alias("portfolio_return"),
        benchmark.alias("benchmark_return"),
        (portfolio - benchmark).alias("active_return"),
        F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1)) * F.sqrt(F.lit(12.0))).alias("tracking_error"),
    )


def reconcile_lenses(entries: DataFrame) -> DataFrame:
    """Reported quarter- and year-to-date returns beside the compounded monthly ones.

    One row per reported value. ``linked`` compounds the months from the start of
    the quarter or year to the report's own month, and is null unless each of them
    has exactly one known monthly return. Months travel as one map per portfolio,
    workbook and measure, so the comparison is a single equi-join.
    """
    report = ["Portfolio_Code", "workbook", "measure"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in RETURNS])).alias("v")
    long = entries.select(*REPORT, "time_lens", values).select(*REPORT, "time_lens", "v.*").where("value IS NOT NULL")
    months = (
        long.where("time_lens = 'MTD'")
        .groupBy(*report, month_number("Reporting_Date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("value"))
        .where("n = 1")
        .groupBy(*report)
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "value"))).alias("months"))
    )
    own = month_number("Reporting_Date")
    first = F.when(F.col("time_lens") == "QTD", own - (F.month("Reporting_Date") - 1) % 3).otherwise(own - F.month("Reporting_Date") + 1)
    reported = long.where("time_lens IN ('QTD', 'YTD')").withColumn("span", F.sequence(first, own))
    joined = reported.join(months, report, "left").withColumn("linked", linked(F.col("span"), lambda m: F.col("months")[m]))
    return joined.select(
        *REPORT, "time_lens", "measure", F.col("value").alias("reported"), "linked", (F.col("value") - F.col("linked")).alias("diff")
    )
