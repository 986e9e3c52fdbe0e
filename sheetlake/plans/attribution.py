"""Jobs over decoded report sheets, each a function of (spark, tables folder).

``tables`` is a folder holding ``sheet_rows.parquet`` (decoded workbook
rows). Every job reads the whole table with its explicit schema and returns
a lazy DataFrame with a fixed column list; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.io import read_sheet_rows, work_dir
from sheetlake.layout import CELL_COLUMNS, REPORT_SHEETS
from sheetlake.operators import analytics as A
from sheetlake.operators import curate as C
from sheetlake.operators import holdings as H
from sheetlake.operators import metadata as M
from sheetlake.operators import performance as PF
from sheetlake.operators import quality as Q
from sheetlake.operators import rows as R
from sheetlake.operators import schema as P
from sheetlake.sinks import warehouse as W

ROW_KEY = ["source_path", "sheet_index", "row_num"]
RAW_ROW = ["source_path", "sheet_index", "row_num", "cells"]


def curated(spark: SparkSession, tables: str) -> DataFrame:
    """Curated rows of the tables folder (all columns, lazily)."""
    return C.curate_attribution(read_sheet_rows(spark, tables))


def curate_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """The curated, typed, keyed attribution table."""
    return curated(spark, tables).select(*C.CURATED_COLUMNS)


def curate_attribution_code_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Curated rows under the legacy rules (text level test, dash-to-zero, digit lens, value rewrites)."""
    return C.curate_attribution_code_rules(read_sheet_rows(spark, tables)).select(
        *ROW_KEY, "Filter_Level_1", "Filter_Level_2", "Filter_Level_3", "Level",
        "Active_weight", "Active_return", "time_lens", "Unique_id",
    )


def report_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each usable sheet's level-1 Total row: portfolio, benchmark and active weight and return."""
    return C.report_totals(read_sheet_rows(spark, tables))


def reject_unusable_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Sheets curation skips, one row each with the first failing reason."""
    return C.reject_unusable_sheets(read_sheet_rows(spark, tables))


def drop_leading_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows after each sheet's six-row preamble."""
    return R.drop_leading_rows(read_sheet_rows(spark, tables)).select(*RAW_ROW)


def drop_trailing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows before each sheet's four-row footer (physical row numbers)."""
    return R.drop_trailing_rows(read_sheet_rows(spark, tables)).select(*RAW_ROW)


def exclude_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Body rows with an integral level other than 1 and 2, with that level."""
    rows = R.drop_leading_rows(read_sheet_rows(spark, tables))
    return R.exclude_levels(rows).select(*ROW_KEY, "Level")


def filter_level_text(spark: SparkSession, tables: str) -> DataFrame:
    """Rows passing the legacy text test on column E."""
    return R.filter_level_text(read_sheet_rows(spark, tables)).select(*RAW_ROW)


def key_eligible(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each row can start a record key."""
    return M.key_eligible(read_sheet_rows(spark, tables))


def apply_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with the 17 cells named by position and Level and measures typed."""
    return P.apply_schema(read_sheet_rows(spark, tables)).select(
        *ROW_KEY, *CELL_COLUMNS[:6], "Portfolio_weight", "Active_weight", "Active_return", "Security_Selection"
    )


def resolve_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Each sheet's header row by position, repeated names told apart with '.k'."""
    return P.resolve_headers(read_sheet_rows(spark, tables))


def rename_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved header names with their curated column names."""
    return P.rename_columns(P.resolve_headers(read_sheet_rows(spark, tables)))


def sheet_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sheet with its portfolio code (D4) and reporting date (E4)."""
    return M.sheet_metadata(read_sheet_rows(spark, tables))


def stamp_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Every row with its sheet's code, reporting date and date parts."""
    return M.stamp_metadata(read_sheet_rows(spark, tables)).select(
        *ROW_KEY, "Portfolio_Code", "Reporting_Date", "Year", "Month", "Day"
    )


def derive_time_lens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sheet with its lens (by suffix) and dimension."""
    return M.derive_time_lens(read_sheet_rows(spark, tables))


def derive_time_lens_substring(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sheet with its lens by the legacy digit rule."""
    return M.derive_time_lens_substring(read_sheet_rows(spark, tables))


def build_record_key(spark: SparkSession, tables: str) -> DataFrame:
    """The record key of every row (NULL where no key applies)."""
    return M.build_record_key(read_sheet_rows(spark, tables))


def derive_date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sheet: E4's text, the date it names and its parts."""
    return M.derive_date_parts(read_sheet_rows(spark, tables))


def zero_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with J-Q text starting with '-' set to '0.00' (legacy cleaning)."""
    return R.zero_negatives(read_sheet_rows(spark, tables)).select(*RAW_ROW)


def zero_out_of_range(spark: SparkSession, tables: str) -> DataFrame:
    """Measures typed with the range rule (below -1 or above 1,000,000 become 0)."""
    return P.zero_out_of_range(read_sheet_rows(spark, tables)).select(
        *ROW_KEY, "Portfolio_weight", "Benchmark_weight", "Active_weight", "Portfolio_return",
        "Active_return", "Active_returncontribution", "Sector_Allocation", "Security_Selection",
    )


def zero_above_ceiling(spark: SparkSession, tables: str) -> DataFrame:
    """Measures typed with only the upper bound of the range rule."""
    return P.zero_above_ceiling(read_sheet_rows(spark, tables)).select(
        *ROW_KEY, "Active_weight", "Active_return", "Active_returncontribution"
    )


def rewrite_values(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with the legacy regex value rewrites applied to their cells."""
    return R.rewrite_values(read_sheet_rows(spark, tables)).select(*RAW_ROW)


def normalize_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with the metadata labels in D and E renamed."""
    return R.normalize_labels(read_sheet_rows(spark, tables)).select(*RAW_ROW)


def select_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the 27 report sheets (names compared trimmed)."""
    return R.select_sheets(read_sheet_rows(spark, tables), REPORT_SHEETS).select(
        "source_path", "sheet_index", "sheet_name", "row_num", "cells"
    )


def select_range(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and cells of the range A1:Q258."""
    return R.select_range(read_sheet_rows(spark, tables), "A1:Q258").select(
        "source_path", "sheet_index", "sheet_name", "row_num", "cells"
    )


def merge_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Curated rows split by lens into separate frames and merged back (QTD twice)."""
    cur = curated(spark, tables).select(*ROW_KEY, "time_lens", "Unique_id")
    frames = [cur.filter(F.col("time_lens") == lens) for lens in ("MTD", "QTD", "YTD", "QTD")]
    # Column order differs between frames on purpose: the union matches by name.
    frames[1] = frames[1].select("Unique_id", "time_lens", *reversed(ROW_KEY))
    return C.merge_reports(frames).select(*ROW_KEY, "time_lens", "Unique_id")


def sheet_row_census(spark: SparkSession, tables: str) -> DataFrame:
    """Per sheet: physical rows, last row, body rows, header and code presence."""
    return Q.sheet_row_census(read_sheet_rows(spark, tables)).select(
        "source_path", "sheet_index", "sheet_name", "rows", "last_row", "body_rows", "has_header", "has_code"
    )


def workbook_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per workbook: report sheets present, missing and extra."""
    return Q.workbook_completeness(read_sheet_rows(spark, tables))


def record_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Record keys shared by two or more curated rows."""
    return Q.record_key_collisions(curated(spark, tables))


def lens_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Curated rows and workbooks per portfolio, date, dimension and lens."""
    return Q.lens_coverage(curated(spark, tables))


def measure_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct unreadable measure texts in report bodies, with counts."""
    return Q.measure_parse_failures(read_sheet_rows(spark, tables))


def range_rule_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per portfolio, date and measure: values zeroed, unreadable or missing."""
    return Q.range_rule_impact(read_sheet_rows(spark, tables))


def active_identity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Kept rows where Active differs from Portfolio minus Benchmark."""
    return Q.active_identity_check(read_sheet_rows(spark, tables))


def effect_identity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Kept rows whose allocation and selection effects miss the active contribution."""
    return Q.effect_identity_check(read_sheet_rows(spark, tables))


def hierarchy_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Each level-3 bucket's weight against the sum of its holdings."""
    return Q.hierarchy_reconciliation(read_sheet_rows(spark, tables)).select(
        *ROW_KEY, "holdings", "bucket_weight", "holdings_weight", "diff"
    )


def parent_row_links(spark: SparkSession, tables: str) -> DataFrame:
    """Parent, depth and root of every body row in the report hierarchy."""
    return Q.parent_row_links(read_sheet_rows(spark, tables))


def bucket_attribution_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Level-3 bucket sums per portfolio, date, lens and dimension."""
    return A.bucket_attribution_summary(curated(spark, tables))


def umbrella_sleeve_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """The umbrella portfolio's buckets summed over its sleeves."""
    return A.umbrella_sleeve_rollup(curated(spark, tables))


def holding_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Per security and date: portfolios holding it and their total weight."""
    return A.holding_breadth(curated(spark, tables))


def portfolio_holding_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Exact Jaccard overlap for every pair of portfolios sharing a security."""
    return A.portfolio_holding_overlap(curated(spark, tables))


def approx_holding_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Portfolio pairs with Jaccard overlap of at least 0.3."""
    return A.similar_holding_sets(curated(spark, tables))


def holding_periods(spark: SparkSession, tables: str) -> DataFrame:
    """When each portfolio entered and left each security, with the weights at both ends."""
    return H.holding_periods(curated(spark, tables)).select(
        "Portfolio_Code", "CUSIP", "first_date", "last_date", "dates", "first_weight", "last_weight", "still_held"
    )


def holding_esg_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Each holding's sector and ESG buckets side by side, per workbook and lens."""
    return H.esg_profile(curated(spark, tables))


def bucket_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Holdings re-rated, bought, sold and unchanged between report dates, per breakdown."""
    return H.bucket_migration(curated(spark, tables))


def portfolio_trailing_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Twelve-month return and tracking error of every portfolio, at each report date."""
    return PF.trailing_performance(PF.return_entries(read_sheet_rows(spark, tables)))


def lens_return_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reported quarter- and year-to-date returns against the compounded monthly ones."""
    return PF.reconcile_lenses(PF.return_entries(read_sheet_rows(spark, tables)))


def warehouse_attribution_load(spark: SparkSession, tables: str, uri: str | None = None) -> DataFrame:
    """Load all holdings into the warehouse at ``uri`` (default: a fresh shared folder) and read them with their names."""
    uri = uri or work_dir(spark, "warehouse")
    W.load_warehouse(read_sheet_rows(spark, tables), uri)
    return W.named_holdings(spark, uri).select(
        *ROW_KEY, "Portfolio_Code", "portfolio_name", "CUSIP", "security_name", "Reporting_Date", "time_lens", "dimension",
        "Filter_Level_2", "Portfolio_weight", "Active_weight", "Active_returncontribution",
    )


def approx_distinct_holdings(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct securities per portfolio and date."""
    return A.approx_distinct_holdings(curated(spark, tables))


def approx_active_return_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of holdings' active return."""
    return A.approx_active_return_quantiles(curated(spark, tables))


def top_active_holdings(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten GICS holdings by active return contribution per portfolio, date and lens."""
    return A.top_active_holdings(curated(spark, tables))


def active_weight_month_change(spark: SparkSession, tables: str) -> DataFrame:
    """Change of each bucket's active weight since its previous report date."""
    return A.active_weight_month_change(A.bucket_attribution_summary(curated(spark, tables)))


def latest_snapshot_per_portfolio(spark: SparkSession, tables: str) -> DataFrame:
    """Curated rows of the newest delivery per portfolio, date and workbook."""
    return A.latest_snapshot_per_portfolio(curated(spark, tables))


def portfolio_style_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """K-means clusters of portfolio sector-allocation profiles."""
    return A.portfolio_style_clusters(curated(spark, tables))


def measure_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Holding rows scored against their portfolio's earlier report dates."""
    return A.measure_anomaly_scores(curated(spark, tables))
