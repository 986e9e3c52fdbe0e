"""The dashboard's warehouse: holdings as facts, portfolios and securities as dimensions.

Four Parquet tables under one folder. ``holdings`` and ``names`` are partitioned like
the curated lake, and a load replaces exactly the snapshots (portfolio and date) that
it brings, so it must bring them whole. ``names`` keeps every name that a snapshot
gives its portfolio; those of securities stand in the holdings. ``portfolios`` and
``securities`` are drawn from all stored names anew in each load: a name that a
correction took back goes, and loading twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions.values import date_day, date_month, date_year
from sheetlake.layout import DEFAULT_LAYOUT, SHEET_ROWS_SCHEMA, ReportLayout
from sheetlake.operators.curate import CURATED_COLUMNS, curate_attribution, usable_sheets
from sheetlake.operators.rows import SHEET_KEY, cell
from sheetlake.sinks.parquet import SNAPSHOT_PARTITIONS, publish_snapshot, read_partitioned

NAME_CELL = 2  # column C of the metadata row


def holding_facts(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Curated level-4 rows, each once."""
    holdings = curate_attribution(sheet_rows, layout, levels=(4,)).select(*CURATED_COLUMNS)
    key = [*SHEET_KEY, "row_num"]
    # The other columns travel through the grouping as one value.
    rest = F.first(F.struct(*[c for c in CURATED_COLUMNS if c not in key])).alias("rest")
    return holdings.groupBy(*key).agg(rest).select(*key, "rest.*").select(*CURATED_COLUMNS)


def given_names(sheet_rows: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every name that a report gives its portfolio, once per portfolio and date."""
    titles = sheet_rows.where(F.col("row_num") == layout.metadata_row).select(*SHEET_KEY, cell(NAME_CELL).alias("name"))
    dated = titles.join(usable_sheets(sheet_rows, layout), list(SHEET_KEY)).select(
        F.lit("portfolio").alias("of"), F.col("Portfolio_Code").alias("id"), "name", "Portfolio_Code", "Reporting_Date"
    ).distinct()
    parts = {"Year": date_year("Reporting_Date"), "Month": date_month("Reporting_Date"), "Day": date_day("Reporting_Date")}
    return dated.withColumns(parts)


def security_names(holdings: DataFrame) -> DataFrame:
    """The name that each holding gives its security."""
    return holdings.where("CUSIP IS NOT NULL").select(
        F.lit("security").alias("of"), F.col("CUSIP").alias("id"), F.col("Filter_Level_3").alias("name"), "Reporting_Date"
    )


def latest_names(names: DataFrame, of: str, id_column: str, name_column: str) -> DataFrame:
    """One row per portfolio or security with the name of the latest date that gives any (ties: the least name).

    Null and blank names don't count; without any other the name is null.
    """
    given = F.when(F.trim("name") != "", F.struct(-F.unix_date("Reporting_Date"), F.col("name").alias("name")))
    return names.where(F.col("of") == of).groupBy(F.col("id").alias(id_column)).agg(F.min(given)["name"].alias(name_column))


def load_warehouse(sheet_rows: DataFrame, uri: str, layout: ReportLayout = DEFAULT_LAYOUT) -> None:
    """Load decoded reports into the warehouse at ``uri``; their snapshots replace earlier ones."""
    spark = sheet_rows.sparkSession
    facts = holding_facts(sheet_rows, layout)
    publish_snapshot(facts, f"{uri}/holdings")
    names = given_names(sheet_rows, layout)
    publish_snapshot(names, f"{uri}/names")
    stored = read_partitioned(spark, f"{uri}/names", names.schema, SNAPSHOT_PARTITIONS)
    latest_names(stored, "portfolio", "Portfolio_Code", "portfolio_name").write.mode("overwrite").parquet(f"{uri}/portfolios")
    holdings = read_partitioned(spark, f"{uri}/holdings", facts.schema, SNAPSHOT_PARTITIONS)
    latest_names(security_names(holdings), "security", "CUSIP", "security_name").write.mode("overwrite").parquet(f"{uri}/securities")


def named_holdings(spark: SparkSession, uri: str, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """All holdings of the warehouse with the latest name of their portfolio and security."""
    schema = holding_facts(spark.createDataFrame([], SHEET_ROWS_SCHEMA), layout).schema
    facts = read_partitioned(spark, f"{uri}/holdings", schema, SNAPSHOT_PARTITIONS)
    portfolios = spark.read.schema("Portfolio_Code string, portfolio_name string").parquet(f"{uri}/portfolios")
    securities = spark.read.schema("CUSIP string, security_name string").parquet(f"{uri}/securities")
    return facts.join(portfolios, "Portfolio_Code", "left").join(securities, "CUSIP", "left")
