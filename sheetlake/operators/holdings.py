"""Reports that follow single holdings: over time, and across the nine breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.io import checkpointed
from sheetlake.layout import SUM_TYPE
from sheetlake.operators.analytics import gics_holdings

# Column of the profile for each breakdown, by its name in the sheets.
PROFILE_COLUMNS = {
    "gics_sector": "Classical GICS",
    "total_exposure": "Total Exposure",
    "esg_risk_score": "ESG Risk Score",
    "controversy": "Controversy Sco",
    "co2_emissions": "CO2 Emissions",
    "waste_intensity": "Waste Intensity",
    "esg_risk_moment": "ESG Risk Moment",
    "risk_indicator": "NNIP Risk Indic",
    "water_intensity": "Water Intensity",
}


def holding_periods(curated: DataFrame) -> DataFrame:
    """Unbroken runs of report dates on which a portfolio holds a security.

    Only dates on which the portfolio reports any holding count, so a month it
    skipped doesn't end a run. Rows are summed per date first, so a hot
    portfolio reaches the ordered steps as one row per security and date. Weights
    are those of the run's first and last date; ``still_held`` says that the run
    reaches the portfolio's latest date.
    """
    held = gics_holdings(curated).groupBy("Portfolio_Code", "CUSIP", "Reporting_Date").agg(
        F.sum("Portfolio_weight").cast(SUM_TYPE).alias("weight")
    )
    by_date = Window.partitionBy("Portfolio_Code").orderBy("Reporting_Date")
    dates = held.select("Portfolio_Code", "Reporting_Date").distinct().select(
        "Portfolio_Code",
        "Reporting_Date",
        F.row_number().over(by_date).alias("nth"),
        F.lead("Reporting_Date").over(by_date).isNull().alias("latest"),
    )
    # Along a run, a date's place among the portfolio's dates and among the security's grow alike.
    of_security = Window.partitionBy("Portfolio_Code", "CUSIP").orderBy("Reporting_Date")
    runs = held.join(dates, ["Portfolio_Code", "Reporting_Date"]).withColumn("run", F.col("nth") - F.row_number().over(of_security))
    return (
        runs.groupBy("Portfolio_Code", "CUSIP", "run")
        .agg(
            F.min("Reporting_Date").alias("first_date"),
            F.max("Reporting_Date").alias("last_date"),
            F.count(F.lit(1)).alias("dates"),
            F.min_by("weight", "Reporting_Date").alias("first_weight"),
            F.max_by("weight", "Reporting_Date").alias("last_weight"),
            F.max("latest").alias("still_held"),
        )
        .drop("run")
    )


def esg_profile(curated: DataFrame) -> DataFrame:
    """Each holding's bucket in all nine breakdowns, side by side in one row.

    One row per workbook, lens and security, from a single grouping. A breakdown
    that doesn't list the holding is null; one that lists it more than once gives the
    first row in the workbook. ``breakdowns`` counts those that list it.
    """
    place = F.struct("sheet_index", "row_num", F.trim("Filter_Level_2").alias("bucket"), F.col("Portfolio_weight").alias("weight"))
    firsts = [F.min(F.when(F.col("dimension") == name, place)).alias(column) for column, name in PROFILE_COLUMNS.items()]
    key = ["source_path", "Portfolio_Code", "Reporting_Date", "time_lens", "CUSIP"]
    listed = sum((F.col(c).isNotNull().cast("int") for c in PROFILE_COLUMNS), F.lit(0))
    return (
        curated.where("Level = 4 AND CUSIP IS NOT NULL AND time_lens IS NOT NULL")
        .groupBy(*key)
        .agg(*firsts)
        .select(
            *key,
            *[F.col(f"{c}.bucket").alias(c) for c in PROFILE_COLUMNS],
            listed.alias("breakdowns"),
            F.col("gics_sector.weight").alias("portfolio_weight"),
        )
    )


def bucket_migration(curated: DataFrame) -> DataFrame:
    """How holdings moved between the buckets of each breakdown from one report date to the next.

    A portfolio's workbook is compared, breakdown by breakdown, with its own date
    before; the first date gives no rows. One row per pair of buckets: a null
    ``from_bucket`` means bought, a null ``to_bucket`` sold, equal ones unchanged.
    If several deliveries hold a report, the greatest source path counts. A security
    listed twice has the bucket of its first row and the weight of all its rows.

    Every holding stands for itself on its own date and on the next one, so both
    sides of a comparison meet in a grouping and the holdings are never joined with
    themselves.
    """
    report = ["Portfolio_Code", "workbook", "Reporting_Date"]
    breakdown = ["Portfolio_Code", "workbook", "dimension"]
    bucket = F.trim("Filter_Level_2")
    body = (
        curated.where((F.col("Level") == 4) & (F.col("time_lens") == "MTD") & F.col("CUSIP").isNotNull() & (bucket != ""))
        .select(
            "source_path", "sheet_index", "row_num", "Portfolio_Code", F.substring_index("source_path", "/", -1).alias("workbook"),
            "dimension", "Reporting_Date", "CUSIP", bucket.alias("bucket"), "Portfolio_weight",
        )
        .distinct()
    )
    by_source = body.groupBy(*breakdown, "Reporting_Date", "CUSIP", "source_path").agg(
        F.min_by("bucket", F.struct("sheet_index", "row_num")).alias("bucket"), F.sum("Portfolio_weight").cast(SUM_TYPE).alias("weight")
    )
    latest = by_source.groupBy(*report).agg(F.max("source_path").alias("source_path"))
    held = checkpointed(by_source.join(latest, [*report, "source_path"], "left_semi"))

    in_order = Window.partitionBy(*breakdown).orderBy("Reporting_Date")
    dates = held.select(*breakdown, "Reporting_Date").distinct().withColumns(
        {"before": F.lag("Reporting_Date").over(in_order), "after": F.lead("Reporting_Date").over(in_order)}
    )
    own = F.struct("bucket", "weight")
    none = F.lit(None).cast("struct<bucket:string,weight:decimal(38,10)>")
    sides = F.array(
        F.struct(F.col("Reporting_Date").alias("date"), F.col("before").alias("prev_date"), none.alias("old"), own.alias("new")),
        F.struct(F.col("after").alias("date"), F.col("Reporting_Date").alias("prev_date"), own.alias("old"), none.alias("new")),
    )
    moves = (
        held.join(dates, [*breakdown, "Reporting_Date"])
        .select(*breakdown, "CUSIP", F.explode(sides).alias("side"))
        .select(*breakdown, "CUSIP", "side.*")
        .where("date IS NOT NULL AND prev_date IS NOT NULL")
        .groupBy(*breakdown, "date", "prev_date", "CUSIP")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    return moves.groupBy(
        *breakdown, F.col("date").alias("Reporting_Date"), F.col("old.bucket").alias("from_bucket"),
        F.col("new.bucket").alias("to_bucket"), "prev_date",
    ).agg(
        F.count(F.lit(1)).alias("securities"),
        F.sum("old.weight").cast(SUM_TYPE).alias("from_weight"),
        F.sum("new.weight").cast(SUM_TYPE).alias("to_weight"),
    )
