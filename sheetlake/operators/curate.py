"""Curation of decoded report sheets into the typed, keyed attribution table.

Each sheet's facts (last physical row, portfolio code in D4, date in E4)
come from one aggregation over the sheet key. Partial aggregation runs
before its exchange, so that exchange carries about one row per sheet and
task, and copies of a workbook collapse map-side. The facts are joined back
to the rows that can be kept (after the preamble, with a kept level): rows
that can never be kept do not travel at all. The join is an ordinary
equi-join on the sheet key, which adaptive execution can broadcast (when
the measured facts are small) or split (when one sheet key is hot, such as a
workbook delivered many times under one path); a window over the sheet key
could do neither. Everything else is row-local projection and filtering, so
the plan's size does not depend on the number of sheets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.functions import sheets as S
from sheetlake.functions import values as V
from sheetlake.layout import (
    BP_MEASURES,
    CELL_COLUMNS,
    DEFAULT_LAYOUT,
    HEADER_MARKER,
    MEASURES,
    ReportLayout,
)
from sheetlake.operators.rows import SHEET_KEY, cell, value_rewrite_rules

CURATED_COLUMNS = (
    "source_path",
    "sheet_index",
    "sheet_name",
    "row_num",
    *CELL_COLUMNS,
    "time_lens",
    "Unique_id",
    "Portfolio_Code",
    "Year",
    "Month",
    "Day",
    "Reporting_Date",
    "dimension",
)


def _level_kept(layout: ReportLayout, levels: tuple[int, ...] | None = None):
    """Rows whose level is integral and not excluded (or, with ``levels``, one of them)."""
    lvl = V.level_value(cell(layout.level_cell))
    if levels is not None:
        return lvl.isNotNull() & lvl.isin(*levels)
    return lvl.isNotNull() & ~lvl.isin(*layout.excluded_levels)


def sheet_facts(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT, *also: Column) -> DataFrame:
    """One row per sheet: its last physical row, and the D4/E4 texts.

    Blank rows are absent from ``sheet_rows`` but the last row is a physical
    row number, so a footer that starts with a blank row is still counted.
    One hash-based aggregation reads the table once: the metadata row's
    (D, E) pair is gathered as a set, so copies of the row collapse inside
    it (the set holds one pair per distinct metadata row, normally one).
    ``also`` are further aggregates of the sheet, taken in the same pass.
    """
    meta_row = F.col("row_num") == layout.metadata_row
    pair = F.struct(cell(layout.code_cell).alias("code"), cell(layout.date_cell).alias("date"))
    # The pair is made before the aggregation, which then never holds the other cells.
    agg = sheet_rows.withColumn("_pair", F.when(meta_row, pair)).groupBy(*SHEET_KEY).agg(
        F.max("row_num").alias("_last_row"),
        F.collect_set("_pair").alias("_meta"),
        *also,
    )
    return agg.withColumns(
        {
            "_code_text": F.array_max(F.transform("_meta", lambda m: m["code"])),
            "_date_text": F.array_max(F.transform("_meta", lambda m: m["date"])),
        }
    ).drop("_meta")


def usable_facts(facts: DataFrame) -> DataFrame:
    """Of the sheets in ``facts`` (see ``sheet_facts``), those with a valid code and date."""
    return (
        facts.withColumns({"Portfolio_Code": V.portfolio_code("_code_text"), "Reporting_Date": V.report_date("_date_text")})
        .drop("_code_text", "_date_text")
        .filter(F.col("Portfolio_Code").isNotNull() & F.col("Reporting_Date").isNotNull())
    )


def usable_sheets(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Sheets curation accepts: report name, code and date valid; with their facts."""
    known = sheet_rows.filter(S.is_report_sheet("sheet_name", layout.dimensions))
    return usable_facts(sheet_facts(known.select(*SHEET_KEY, "row_num", "cells"), layout))


def kept_body_rows(
    sheet_rows: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    levels: tuple[int, ...] | None = None,
    facts: DataFrame | None = None,
    sheet_key: tuple[str, ...] = SHEET_KEY,
) -> DataFrame:
    """Rows that curation keeps, still as text cells, with their sheet's code and date.

    A sheet is usable when its trimmed name is a report sheet, D4 holds a
    code and E4 a valid DD-MON-YYYY date. Kept rows lie after the preamble,
    before the footer, and carry an integral level not in the excluded
    levels (or, when ``levels`` is given, one of those levels). Repeated
    input rows stay repeated.

    A caller that has the ``sheet_facts`` already can give them as ``facts``;
    only sheets found there, by the columns ``sheet_key``, are then kept.
    """
    width = len(layout.columns)
    candidate = (F.col("row_num") > layout.leading_rows) & _level_kept(layout, levels)
    body = (
        sheet_rows.filter(S.is_report_sheet("sheet_name", layout.dimensions) & candidate)
        .select(*sheet_key, "sheet_name", "row_num", F.slice("cells", 1, width).alias("cells"))
    )
    sheets = usable_sheets(sheet_rows, layout) if facts is None else usable_facts(facts)
    kept = body.join(sheets, list(sheet_key)).filter(
        F.col("row_num") <= F.col("_last_row") - layout.trailing_rows
    )
    return kept.select(*SHEET_KEY, "sheet_name", "row_num", "cells", "Portfolio_Code", "Reporting_Date")


def usable_sheet_rows(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every row of the sheets curation accepts (report name, code and date valid)."""
    rows = sheet_rows.select(
        *SHEET_KEY, "sheet_name", "row_num", F.slice("cells", 1, len(layout.columns)).alias("cells")
    )
    return rows.join(usable_sheets(sheet_rows, layout).select(*SHEET_KEY), list(SHEET_KEY), "left_semi")


def curate_attribution(
    sheet_rows: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    levels: tuple[int, ...] | None = None,
    facts: DataFrame | None = None,
    sheet_key: tuple[str, ...] = SHEET_KEY,
) -> DataFrame:
    """Curated attribution rows: one per kept body row of every usable sheet.

    Text cells are kept exactly; Level becomes an int and the measures
    decimals, with the range rule applied. Each row is stamped with its
    sheet's lens, dimension, portfolio code, reporting date and record key.
    ``levels`` keeps only those hierarchy levels instead of dropping the
    layout's excluded ones (``(1,)`` gives each sheet's Total rows). For
    ``facts`` and ``sheet_key`` see ``kept_body_rows``.
    """
    kept = kept_body_rows(sheet_rows, layout, levels, facts, sheet_key)
    lens = S.time_lens_by_suffix("sheet_name")
    key = S.record_key(
        "Portfolio_Code",
        V.date_text("Reporting_Date"),
        lens,
        cell(1),
        cell(2),
        S.key_eligible(cell(1), cell(2), ()),
    )
    # All measure cells are cleaned by one lambda function. Spark then compiles the row in
    # small methods, which the JVM optimises, and not in a single one that is too large for it.
    first = layout.columns.index(layout.measures[0])
    texts = F.transform(F.slice("cells", first + 1, len(layout.columns) - first), V.number_text)
    cols = []
    for i, name in enumerate(layout.columns):
        c = cell(i)
        if name == "Level":
            c = V.level_value(c)
        elif name in layout.measures:
            text = F.get(texts, F.lit(i - first))
            c = V.apply_range_rule(text, V.text_double(text), layout.low, layout.high)
        cols.append(c.alias(name))
    return kept.select(
        *SHEET_KEY,
        "sheet_name",
        "row_num",
        *cols,
        lens.alias("time_lens"),
        key.alias("Unique_id"),
        "Portfolio_Code",
        V.date_year("Reporting_Date").alias("Year"),
        V.date_month("Reporting_Date").alias("Month"),
        V.date_day("Reporting_Date").alias("Day"),
        "Reporting_Date",
        S.sheet_dimension("sheet_name").alias("dimension"),
    )


def curate_attribution_code_rules(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Curation with the legacy alternative rules.

    Text test on Level instead of the numeric one and no footer trim; bp
    measures starting with '-' become 0.00 and no range rule applies; the lens
    comes from any digit in the sheet name; cell values are rewritten with the
    column map (see ``rewrite_values``). Keys use the filter levels as
    delivered, before the rewrite. Each output column applies its own rewrite
    rules, so columns a caller does not select cost nothing.
    """
    e = cell(layout.level_cell)
    text_level = F.coalesce(e.contains("Level") | (e.contains("3") & ~e.endswith("0")), F.lit(False))
    known = sheet_rows.filter(S.is_report_sheet("sheet_name", layout.dimensions))
    rows = known.filter((F.col("row_num") > layout.metadata_row) & text_level).select(
        *SHEET_KEY, "sheet_name", "row_num", F.slice("cells", 1, len(layout.columns)).alias("cells")
    )
    meta_row = F.col("row_num") == layout.metadata_row
    code_label = F.replace(cell(layout.code_cell), F.lit("Portfolio Short Name"), F.lit("Portfolio Code"))
    facts = (
        known.filter(meta_row)
        .groupBy(*SHEET_KEY)
        .agg(F.max(code_label).alias("_code_text"), F.max(cell(layout.date_cell)).alias("_date_text"))
        .select(
            *SHEET_KEY,
            V.portfolio_code("_code_text").alias("Portfolio_Code"),
            V.report_date("_date_text").alias("Reporting_Date"),
        )
        .filter(F.col("Portfolio_Code").isNotNull() & F.col("Reporting_Date").isNotNull())
    )
    stamped = rows.join(facts, list(SHEET_KEY))
    lens = S.time_lens_by_substring("sheet_name")
    key = S.record_key(
        "Portfolio_Code",
        V.date_text("Reporting_Date"),
        lens,
        cell(1),
        cell(2),
        S.key_eligible(cell(1), cell(2), ()),
    )
    rules = value_rewrite_rules()
    bp = {layout.columns.index(c) for c in BP_MEASURES}

    def rewritten(i: int):
        x = cell(i)
        if i == layout.code_cell:
            x = F.replace(x, F.lit("Portfolio Short Name"), F.lit("Portfolio Code"))
        if i == layout.date_cell:
            x = F.replace(x, F.lit("Date"), F.lit("Reporting Date"))
        if i in bp:
            x = F.when(x.startswith("-"), F.lit("0.00")).otherwise(x)
        for old, new in rules.get(i, []):
            x = F.regexp_replace(x, old, new)
        return x

    cols = []
    for i, name in enumerate(layout.columns):
        c = rewritten(i)
        if name == "Level":
            c = F.trim(c)
        elif name in layout.measures:
            c = V.measure_decimal(c)
        cols.append(c.alias(name))
    return stamped.select(
        *SHEET_KEY,
        "sheet_name",
        "row_num",
        *cols,
        lens.alias("time_lens"),
        key.alias("Unique_id"),
        "Portfolio_Code",
        V.date_year("Reporting_Date").alias("Year"),
        V.date_month("Reporting_Date").alias("Month"),
        V.date_day("Reporting_Date").alias("Day"),
        "Reporting_Date",
        S.sheet_dimension("sheet_name").alias("dimension"),
    )


def report_totals(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The level-1 Total row of every usable sheet, typed and stamped like curated rows."""
    return curate_attribution(sheet_rows, layout, levels=(1,)).select(
        "Portfolio_Code",
        "Reporting_Date",
        "time_lens",
        "dimension",
        *SHEET_KEY,
        "row_num",
        "Portfolio_weight",
        "Benchmark_weight",
        "Active_weight",
        "Portfolio_return",
        "Benchmark_return",
        "Active_return",
    )


def reject_unusable_sheets(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per sheet that curation skips, with the first failing reason.

    Reasons, in order: unknown_sheet, no_header, no_code, bad_date. One
    hash-based aggregation per sheet (the name is constant within a sheet,
    so it is a grouping key); the metadata row's texts are gathered as a set.
    """
    meta_row = F.col("row_num") == layout.metadata_row
    pair = F.struct(cell(layout.code_cell).alias("code"), cell(layout.date_cell).alias("date"))
    sheets = sheet_rows.groupBy(*SHEET_KEY, "sheet_name").agg(
        F.max(F.coalesce(cell(3) == HEADER_MARKER, F.lit(False))).alias("has_header"),
        F.collect_set(F.when(meta_row, pair)).alias("_meta"),
    ).select(
        *SHEET_KEY,
        "sheet_name",
        "has_header",
        F.array_max(F.transform("_meta", lambda m: m["code"])).alias("code_text"),
        F.array_max(F.transform("_meta", lambda m: m["date"])).alias("date_text"),
    )
    known = S.is_report_sheet("sheet_name", layout.dimensions)
    code = V.portfolio_code("code_text")
    date = V.report_date("date_text")
    skipped = ~known | code.isNull() | date.isNull()
    reason = (
        F.when(~known, F.lit("unknown_sheet"))
        .when(~F.col("has_header"), F.lit("no_header"))
        .when(code.isNull(), F.lit("no_code"))
        .otherwise(F.lit("bad_date"))
    )
    return sheets.filter(skipped).select(*SHEET_KEY, "sheet_name", reason.alias("reason"))


def merge_reports(frames: list[DataFrame]) -> DataFrame:
    """Bag union of same-schema frames, matched by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


__all__ = [
    "BP_MEASURES",
    "kept_body_rows",
    "sheet_facts",
    "usable_facts",
    "usable_sheet_rows",
    "usable_sheets",
    "CURATED_COLUMNS",
    "MEASURES",
    "curate_attribution",
    "curate_attribution_code_rules",
    "merge_reports",
    "reject_unusable_sheets",
    "report_totals",
]
