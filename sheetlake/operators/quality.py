"""Ingestion monitoring and data-quality reports over sheet rows and curated rows.

Each report is an aggregation with partial (map-side) combining, a join of
such an aggregate back to the rows that need it, or, where rows of a sheet
must be seen in order, a window over de-duplicated rows of one sheet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sheetlake.functions import values as V
from sheetlake.functions.sheets import trimmed_name
from sheetlake.layout import CELL_COLUMNS, DEFAULT_LAYOUT, HEADER_MARKER, MEASURES, SUM_TYPE, ReportLayout
from sheetlake.operators.curate import kept_body_rows, usable_sheet_rows
from sheetlake.operators.rows import SHEET_KEY, cell, sheet_window
from sheetlake.layout import REPORT_SHEETS

ROW_KEY = ("source_path", "sheet_index", "row_num")


def sheet_row_census(sheet_rows: DataFrame, first_body_row: int = 8, trailing_rows: int = 4) -> DataFrame:
    """Per sheet: physical rows, last row, body rows, header and code presence.

    One aggregation over the sheet key. Copies of a row count once: the
    distinct row numbers are gathered as a set (bounded by the spreadsheet
    row limit, and merged map-side, so copies never pile up), and body rows
    are counted on that set once the sheet's last row is known.
    """
    agg = sheet_rows.groupBy(*SHEET_KEY, "sheet_name").agg(
        F.collect_set("row_num").alias("_rows"),
        F.max("row_num").alias("last_row"),
        F.max((F.col("row_num") == 7) & F.coalesce(cell(3) == HEADER_MARKER, F.lit(False))).alias("has_header"),
        F.max((F.col("row_num") == 4) & F.coalesce(F.trim(cell(3)) != "", F.lit(False))).alias("has_code"),
    )
    body = F.filter("_rows", lambda r: (r >= first_body_row) & (r <= F.col("last_row") - trailing_rows))
    return agg.select(
        *SHEET_KEY,
        "sheet_name",
        F.size("_rows").cast("long").alias("rows"),
        "last_row",
        F.size(body).cast("long").alias("body_rows"),
        "has_header",
        "has_code",
    )


def workbook_completeness(sheet_rows: DataFrame, expected: tuple[str, ...] = REPORT_SHEETS) -> DataFrame:
    """Per workbook: how many of the expected sheets are present, what is missing or extra.

    The set gathered per workbook holds its distinct sheet names, which a
    workbook bounds (a spreadsheet has a limited number of sheets).
    """
    want = F.array(*[F.lit(n.strip()) for n in sorted({n.strip() for n in expected})])
    found = sheet_rows.groupBy("source_path").agg(F.collect_set(trimmed_name("sheet_name")).alias("_found"))
    present = F.size(F.array_intersect(want, "_found"))
    extra = F.array_sort(F.array_except("_found", want))
    return found.select(
        "source_path",
        present.cast("int").alias("present"),
        F.array_sort(F.array_except(want, "_found")).alias("missing"),
        extra.alias("extra"),
        ((present == F.lit(len(set(n.strip() for n in expected)))) & (F.size(extra) == 0)).alias("complete"),
    )


def record_key_collisions(curated: DataFrame) -> DataFrame:
    """Record keys held by two or more curated rows, with how widely they are shared."""
    # Copies of a row collapse first, then rows of a workbook; no row is multiplied for the distinct counts.
    rows = curated.filter(F.col("Unique_id").isNotNull()).groupBy("Unique_id", *ROW_KEY).agg(F.count(F.lit(1)).alias("n"))
    workbooks = rows.groupBy("Unique_id", "source_path").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"))
    return (
        workbooks.groupBy("Unique_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum("rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("workbook_count"),
        )
        .filter(F.col("row_count") >= 2)
    )


def lens_coverage(curated: DataFrame) -> DataFrame:
    """Per portfolio, date, dimension and lens: curated rows and workbooks."""
    return (
        curated.filter(F.col("time_lens").isNotNull())
        .groupBy("Portfolio_Code", "Reporting_Date", "dimension", "time_lens")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_path").alias("workbooks"))
    )


def measure_parse_failures(
    sheet_rows: DataFrame, first_body_row: int = 8, trailing_rows: int = 4, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Distinct unreadable measure texts in report bodies, with counts.

    Failing cells are picked out before any exchange, and only rows with a
    failing cell travel to meet their sheet's last row number.
    """
    first = CELL_COLUMNS.index(measures[0])
    fails = F.filter(
        F.slice("cells", first + 1, len(measures)),
        lambda x: x.isNotNull() & ~V.is_number(x),
    )
    last = sheet_rows.groupBy(*SHEET_KEY).agg(F.max("row_num").alias("_last"))
    failing = sheet_rows.select(*SHEET_KEY, "row_num", fails.alias("_fails")).filter(
        (F.col("row_num") >= first_body_row) & (F.size("_fails") > 0)
    )
    body = failing.join(last, list(SHEET_KEY)).filter(F.col("row_num") <= F.col("_last") - trailing_rows)
    return (
        body.select("source_path", F.explode("_fails").alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("source_path").alias("workbooks"))
    )


def range_rule_impact(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per portfolio, date and measure: kept values zeroed, unreadable or missing."""
    kept = kept_body_rows(sheet_rows, layout)
    first = CELL_COLUMNS.index(layout.measures[0])
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), cell(first + i).alias("text"))
            for i, name in enumerate(layout.measures)
        ]
    )
    long = kept.select("Portfolio_Code", "Reporting_Date", F.inline(pairs))
    d = V.measure_double("text")
    zeroed = (d < F.lit(layout.low if layout.low is not None else float("-inf"))) | (
        d > F.lit(layout.high if layout.high is not None else float("inf"))
    )
    return long.groupBy("Portfolio_Code", "Reporting_Date", "measure").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(zeroed, F.lit(False))).alias("zeroed"),
        F.count_if(F.col("text").isNotNull() & d.isNull()).alias("unreadable"),
        F.count_if(F.col("text").isNull()).alias("nulls"),
    )


def active_identity_check(sheet_rows: DataFrame, tolerance: float = 0.0001, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Kept rows where Active differs from Portfolio minus Benchmark (raw values)."""
    kept = kept_body_rows(sheet_rows, layout)
    trios = {
        "weight": ("Portfolio_weight", "Benchmark_weight", "Active_weight"),
        "return": ("Portfolio_return", "Benchmark_return", "Active_return"),
    }
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("name"), *[cell(CELL_COLUMNS.index(c)).alias(x) for x, c in zip("pba", trio)])
            for name, trio in trios.items()
        ]
    )

    def broken(check):
        p, b, a = (V.measure_decimal(check[x]) for x in "pba")
        return F.coalesce(F.abs(a - (p - b)) > F.lit(tolerance), F.lit(False))

    # One lambda function reads both trios, so the numbers are parsed once however the filter is placed.
    rows = kept.select(*ROW_KEY, F.filter(checks, broken)["name"].alias("names")).filter(F.size("names") > 0)
    which = F.when(F.size("names") == len(trios), F.lit("both")).otherwise(F.get("names", F.lit(0)))
    return rows.dropDuplicates(list(ROW_KEY)).select(*ROW_KEY, which.alias("which"))


def effect_identity_check(sheet_rows: DataFrame, tolerance: float = 0.0001, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Kept rows whose allocation and selection effects do not add up to the active contribution.

    Values are read before any zeroing; a row is reported when all three are
    readable and |Sector_Allocation + Security_Selection - Active_returncontribution|
    exceeds ``tolerance``. Copies of a row give one row.
    """
    kept = kept_body_rows(sheet_rows, layout)
    effects = F.struct(*[cell(CELL_COLUMNS.index(c)).alias(c) for c in ("Sector_Allocation", "Security_Selection", "Active_returncontribution")])

    def gap(x):
        sa, ss, ac = (V.measure_decimal(x[c]) for c in ("Sector_Allocation", "Security_Selection", "Active_returncontribution"))
        return (sa + ss - ac).cast(SUM_TYPE)

    gaps = F.filter(F.transform(F.array(effects), gap), lambda g: F.abs(g) > F.lit(tolerance))
    return (
        kept.select(*ROW_KEY, "Portfolio_Code", "Reporting_Date", gaps.alias("gaps"))
        .filter(F.size("gaps") > 0)
        .select(*ROW_KEY, "Portfolio_Code", "Reporting_Date", F.get("gaps", F.lit(0)).alias("gap"))
        .dropDuplicates(list(ROW_KEY))
    )


def hierarchy_reconciliation(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each level-3 bucket's Portfolio_weight against the sum of its level-4 holdings.

    A holding belongs to the nearest level-3 row above it in the same sheet.
    Copies of a row are collapsed first (map-side), so the ordered window over
    a sheet holds at most one sheet's rows; the aggregation that follows
    groups on a superset of the sheet key and reuses the window's exchange.
    """
    rows = (
        usable_sheet_rows(sheet_rows, layout)
        .select(
            *ROW_KEY,
            V.level_value(cell(layout.level_cell)).alias("lvl"),
            V.measure_decimal(cell(CELL_COLUMNS.index("Portfolio_weight"))).alias("pw"),
        )
        .filter(F.col("lvl").isin(3, 4))
        .dropDuplicates(list(ROW_KEY))
    )
    before = sheet_window().orderBy("row_num").rowsBetween(Window.unboundedPreceding, -1)
    bucket = F.last(F.when(F.col("lvl") == 3, F.struct("row_num", "pw")), ignorenulls=True).over(before)
    holdings = rows.withColumn("_bucket", bucket).filter((F.col("lvl") == 4) & F.col("_bucket").isNotNull())
    agg = holdings.groupBy(*SHEET_KEY, F.col("_bucket.row_num").alias("row_num")).agg(
        F.count(F.lit(1)).alias("holdings"),
        F.first("_bucket.pw").cast(SUM_TYPE).alias("bucket_weight"),
        F.sum("pw").cast(SUM_TYPE).alias("holdings_weight"),
    )
    return agg.withColumn("diff", (F.col("bucket_weight") - F.col("holdings_weight")).cast(SUM_TYPE))


PARENT_LINK_SCHEMA = StructType(
    [
        StructField("source_path", StringType()),
        StructField("sheet_index", IntegerType()),
        StructField("row_num", IntegerType()),
        StructField("level", IntegerType()),
        StructField("parent_row_num", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("root_row_num", IntegerType()),
    ]
)


def _link_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Previous-smaller-level scan over rows sorted by sheet and row number.

    The stack holds the current row's ancestor chain (strictly increasing
    levels): a row's parent is the top after popping rows at its level or
    deeper, its depth is the stack height and its root the stack bottom. The
    stack empties at every sheet boundary and persists across Arrow batches,
    so a sheet may span batches.
    """
    stack: list[tuple[int, int]] = []
    current = None
    for batch in batches:
        paths = batch.column("source_path").to_pylist()
        sheets = batch.column("sheet_index").to_pylist()
        rows = batch.column("row_num").to_pylist()
        levels = batch.column("level").to_pylist()
        parents, depths, roots = [], [], []
        for path, sheet, rn, lvl in zip(paths, sheets, rows, levels):
            if (path, sheet) != current:
                current, stack = (path, sheet), []
            while stack and stack[-1][1] >= lvl:
                stack.pop()
            parents.append(stack[-1][0] if stack else None)
            depths.append(len(stack))
            roots.append(stack[0][0] if stack else rn)
            stack.append((rn, lvl))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("source_path"),
                batch.column("sheet_index"),
                batch.column("row_num"),
                batch.column("level"),
                pa.array(parents, pa.int32()),
                pa.array(depths, pa.int32()),
                pa.array(roots, pa.int32()),
            ],
            names=[f.name for f in PARENT_LINK_SCHEMA.fields],
        )


def parent_row_links(sheet_rows: DataFrame, first_body_row: int = 8, trailing_rows: int = 4, level_cell: int = 4) -> DataFrame:
    """Link every body row to its parent in the report hierarchy.

    The parent is the nearest earlier row of the same sheet with a smaller
    level, a sequential scan no window function expresses. Copies of a row
    are collapsed first (map-side), then rows are hash-partitioned by sheet
    (the window that finds each sheet's last row needs that anyway), sorted
    within each partition and scanned in one Arrow-batched pass per
    partition: no per-sheet task or call overhead, and no partition holds
    more than whole sheets.
    """
    distinct_rows = sheet_rows.select(
        *SHEET_KEY, "row_num", V.level_value(cell(level_cell)).alias("level")
    ).dropDuplicates(list(ROW_KEY))
    body = (
        distinct_rows.withColumn("_last", F.max("row_num").over(sheet_window()))
        .filter(
            (F.col("row_num") >= first_body_row)
            & (F.col("row_num") <= F.col("_last") - trailing_rows)
            & F.col("level").isNotNull()
        )
        .select(*SHEET_KEY, "row_num", "level")
        .sortWithinPartitions(*SHEET_KEY, "row_num")
    )
    return body.mapInArrow(_link_parents, PARENT_LINK_SCHEMA)
