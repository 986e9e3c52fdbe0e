"""Per-sheet metadata (portfolio code, report date, lens) and record keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions import sheets as S
from sheetlake.functions import values as V
from sheetlake.layout import EXCLUDED_KEY_LABELS
from sheetlake.operators.rows import SHEET_KEY, cell


def sheet_metadata(df: DataFrame, metadata_row: int = 4, code_cell: int = 3, date_cell: int = 4) -> DataFrame:
    """One row per sheet with the code (D4) and reporting date (E4).

    One hash-based aggregation per sheet (the name is constant within a
    sheet, so it is a grouping key); the metadata row's D4/E4 pair is
    gathered as a set, in which copies of the row collapse.
    """
    pair = F.struct(cell(code_cell).alias("code"), cell(date_cell).alias("date"))
    meta = df.groupBy(*SHEET_KEY, "sheet_name").agg(
        F.collect_set(F.when(F.col("row_num") == metadata_row, pair)).alias("_meta")
    ).select(
        *SHEET_KEY,
        "sheet_name",
        F.array_max(F.transform("_meta", lambda m: m["code"])).alias("code_text"),
        F.array_max(F.transform("_meta", lambda m: m["date"])).alias("date_text"),
    )
    return meta.select(
        *SHEET_KEY,
        "sheet_name",
        V.portfolio_code("code_text").alias("portfolio_code"),
        "date_text",
        V.report_date("date_text").alias("reporting_date"),
    )


def stamp_metadata(
    df: DataFrame, metadata_row: int = 4, code_cell: int = 3, date_cell: int = 4
) -> DataFrame:
    """Put the sheet's code, reporting date and date parts on each of its rows.

    The sheet's D4 and E4 come from an aggregation over row 4 only, joined
    back on the sheet key; it must run before the preamble (row 4) is dropped.
    """
    facts = (
        df.filter(F.col("row_num") == metadata_row)
        .groupBy(*SHEET_KEY)
        .agg(F.max(cell(code_cell)).alias("_code_text"), F.max(cell(date_cell)).alias("_date_text"))
    )
    return (
        df.join(facts, list(SHEET_KEY), "left")
        .withColumn("Portfolio_Code", V.portfolio_code("_code_text"))
        .withColumn("Reporting_Date", V.report_date("_date_text"))
        .withColumns(
            {
                "Year": V.date_year("Reporting_Date"),
                "Month": V.date_month("Reporting_Date"),
                "Day": V.date_day("Reporting_Date"),
            }
        )
        .drop("_code_text", "_date_text")
    )


def derive_time_lens(df: DataFrame) -> DataFrame:
    """One row per distinct sheet with its time lens (by suffix) and dimension."""
    return df.select(*SHEET_KEY, "sheet_name").distinct().select(
        *SHEET_KEY,
        "sheet_name",
        S.time_lens_by_suffix("sheet_name").alias("time_lens"),
        S.sheet_dimension("sheet_name").alias("dimension"),
    )


def derive_time_lens_substring(df: DataFrame) -> DataFrame:
    """One row per distinct sheet with the digit-anywhere lens rule."""
    return df.select(*SHEET_KEY, "sheet_name").distinct().select(
        *SHEET_KEY, "sheet_name", S.time_lens_by_substring("sheet_name").alias("time_lens")
    )


def derive_date_parts(df: DataFrame, metadata_row: int = 4, date_cell: int = 4) -> DataFrame:
    """One row per sheet: E4's text, the reporting date and its Day/Month/Year parts."""
    dates = (
        df.groupBy(*SHEET_KEY)
        .agg(F.collect_set(F.when(F.col("row_num") == metadata_row, cell(date_cell))).alias("_dates"))
        .select(*SHEET_KEY, F.array_max("_dates").alias("date_text"))
        .withColumn("Reporting_Date", V.report_date("date_text"))
    )
    return dates.select(
        *SHEET_KEY,
        "date_text",
        "Reporting_Date",
        V.date_year("Reporting_Date").alias("Year"),
        V.date_month("Reporting_Date").alias("Month"),
        V.date_day("Reporting_Date").alias("Day"),
    )


def key_eligible(df: DataFrame, excluded: tuple[str, ...] = EXCLUDED_KEY_LABELS) -> DataFrame:
    """Flag rows whose first (or second) filter level can start a record key."""
    return df.select(
        "source_path", "sheet_index", "row_num", S.key_eligible(cell(1), cell(2), excluded).alias("eligible")
    )


def build_record_key(df: DataFrame, excluded: tuple[str, ...] = EXCLUDED_KEY_LABELS) -> DataFrame:
    """Record key per row: code_DATE_lens_F1[_F2]. Never unique; never deduplicate on it."""
    stamped = stamp_metadata(df)
    key = S.record_key(
        "Portfolio_Code",
        V.date_text("Reporting_Date"),
        S.time_lens_by_suffix("sheet_name"),
        cell(1),
        cell(2),
        S.key_eligible(cell(1), cell(2), excluded),
    )
    return stamped.select("source_path", "sheet_index", "row_num", key.alias("Unique_id"))
