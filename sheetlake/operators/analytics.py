"""Reports over the curated attribution table.

Inputs are curated rows (``curate_attribution`` output). Aggregations use
partial (map-side) combining so a hot portfolio such as the umbrella fund
collapses to a few rows per task before any exchange; top-k uses a ranking
window whose limit Spark pushes below the exchange.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.io import checkpointed
from sheetlake.layout import SUM_TYPE, UMBRELLA_CODE

ROW_KEY = ["source_path", "sheet_index", "row_num"]
GICS = "Classical GICS"


def _sum(c: str):
    return F.sum(c).cast(SUM_TYPE)


def bucket_attribution_summary(curated: DataFrame) -> DataFrame:
    """Level-3 bucket weights and effects per portfolio, date, lens and dimension."""
    keys = ["Portfolio_Code", "Reporting_Date", "time_lens", "dimension", "Filter_Level_1", "Filter_Level_2"]
    return (
        curated.filter((F.col("Level") == 3) & F.col("Filter_Level_2").isNotNull())
        .groupBy(*keys)
        .agg(
            _sum("Active_weight").alias("active_weight"),
            _sum("Sector_Allocation").alias("sector_allocation"),
            _sum("Security_Selection").alias("security_selection"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def umbrella_sleeve_rollup(curated: DataFrame, code: str = UMBRELLA_CODE) -> DataFrame:
    """The umbrella portfolio's sleeves summed per bucket, date and lens."""
    keys = ["Reporting_Date", "time_lens", "dimension", "Filter_Level_1", "Filter_Level_2"]
    rows = (
        curated.filter((F.col("Portfolio_Code") == code) & (F.col("Level") == 3))
        .select(*ROW_KEY, *keys, "Portfolio_weight", "Benchmark_weight", "Active_returncontribution")
        .dropDuplicates(ROW_KEY)
    )
    return rows.groupBy(*keys).agg(
        F.count_distinct("source_path").alias("sleeves"),
        _sum("Portfolio_weight").alias("portfolio_weight"),
        _sum("Benchmark_weight").alias("benchmark_weight"),
        _sum("Active_returncontribution").alias("active_contribution"),
    )


def gics_holdings(curated: DataFrame) -> DataFrame:
    """Distinct level-4 GICS month-to-date holding rows with a CUSIP."""
    return (
        curated.filter(
            (F.col("Level") == 4)
            & F.col("CUSIP").isNotNull()
            & (F.col("dimension") == GICS)
            & (F.col("time_lens") == "MTD")
        )
        .select(*ROW_KEY, "CUSIP", "Reporting_Date", "Portfolio_Code", "Portfolio_weight")
        .dropDuplicates(ROW_KEY)
    )


def holding_breadth(curated: DataFrame) -> DataFrame:
    """Per security and date: portfolios holding it and their total weight."""
    return gics_holdings(curated).groupBy("CUSIP", "Reporting_Date").agg(
        F.count_distinct("Portfolio_Code").alias("portfolios"),
        _sum("Portfolio_weight").alias("total_weight"),
    )


def holding_sets(curated: DataFrame) -> DataFrame:
    """Distinct (date, portfolio, CUSIP) holdings, with each set's size ``n``.

    De-duplication comes first, with map-side combining, so a hot portfolio
    (the umbrella fund's many sleeves) reaches the window as its distinct
    securities only; the set size is then a window count, not a join.
    """
    h = (
        curated.filter(
            (F.col("Level") == 4)
            & F.col("CUSIP").isNotNull()
            & (F.col("dimension") == GICS)
            & (F.col("time_lens") == "MTD")
        )
        .select("Reporting_Date", "Portfolio_Code", "CUSIP")
        .distinct()
    )
    return h.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("Reporting_Date", "Portfolio_Code")))


def portfolio_holding_overlap(curated: DataFrame) -> DataFrame:
    """Exact Jaccard overlap of holdings for every pair of portfolios sharing a CUSIP.

    Intersections are counted by joining holdings on (date, CUSIP) and
    aggregating per pair; the output is exactly the set of sharing pairs.
    """
    # Both sides of the self-join read the holding sets; materialising them in
    # the shared checkpoint folder computes the curation they come from once.
    h = checkpointed(holding_sets(curated))
    a = h.select("Reporting_Date", "CUSIP", F.col("Portfolio_Code").alias("portfolio_a"), F.col("n").alias("na"))
    b = h.select("Reporting_Date", "CUSIP", F.col("Portfolio_Code").alias("portfolio_b"), F.col("n").alias("nb"))
    pairs = a.join(b, ["Reporting_Date", "CUSIP"]).filter(F.col("portfolio_a") < F.col("portfolio_b"))
    agg = pairs.groupBy("Reporting_Date", "portfolio_a", "portfolio_b").agg(
        F.count(F.lit(1)).alias("shared"), F.first("na").alias("na"), F.first("nb").alias("nb")
    )
    return agg.select(
        "Reporting_Date",
        "portfolio_a",
        "portfolio_b",
        "shared",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def similar_holding_sets(curated: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Portfolio pairs on the same date whose holdings' Jaccard similarity is at least ``threshold``.

    An exact similarity join with a prefix filter. Each set lists its securities from
    the date's rarest to its most common. Two sets that are similar enough share a
    security among the first ``n - ceil(threshold * n) + 1`` of each, so only those
    prefixes are joined: widely held securities come last and mostly stay out. Where
    two prefixes meet, the places of the shared security bound what the sets can
    have in common, which drops most dissimilar pairs before any set is compared.
    The remaining ones are compared in full.
    """
    # The prefixes and both sides of the comparison read the sets.
    held = checkpointed(holding_sets(curated).select("Reporting_Date", "Portfolio_Code", "CUSIP", "n"))
    spread = held.groupBy("Reporting_Date", "CUSIP").agg(F.count(F.lit(1)).alias("holders"))
    rare_first = Window.partitionBy("Reporting_Date", "Portfolio_Code").orderBy("holders", "CUSIP")
    placed = held.join(spread, ["Reporting_Date", "CUSIP"]).withColumn("place", F.row_number().over(rare_first))
    # A hair below, so that a rounding error can't shorten a prefix.
    prefixes = placed.where(F.col("place") <= F.col("n") - F.ceil(threshold * F.col("n") - 1e-9) + 1)

    def side(name: str) -> DataFrame:
        own = {"Portfolio_Code": f"portfolio_{name}", "n": f"n_{name}", "place": f"place_{name}"}
        return prefixes.select("Reporting_Date", "CUSIP", *[F.col(c).alias(alias) for c, alias in own.items()])

    possible = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    needed = threshold / (1 + threshold) * (F.col("n_a") + F.col("n_b"))
    candidates = (
        side("a").join(side("b"), ["Reporting_Date", "CUSIP"])
        .where((F.col("portfolio_a") < F.col("portfolio_b")) & (possible >= needed - 1e-9))
        .select("Reporting_Date", "portfolio_a", "portfolio_b")
        .distinct()
    )
    sets = held.groupBy("Reporting_Date", "Portfolio_Code").agg(F.collect_list("CUSIP").alias("set"))
    a, b = (sets.select("Reporting_Date", F.col("Portfolio_Code").alias(f"portfolio_{x}"), F.col("set").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    jaccard = (shared / (F.size("set_a") + F.size("set_b") - shared)).cast("double")
    compared = candidates.join(a, ["Reporting_Date", "portfolio_a"]).join(b, ["Reporting_Date", "portfolio_b"])
    return compared.select("Reporting_Date", "portfolio_a", "portfolio_b", jaccard.alias("jaccard_estimate")).where(
        F.col("jaccard_estimate") >= threshold
    )


def approx_distinct_holdings(curated: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct CUSIPs per portfolio and date."""
    return (
        curated.filter((F.col("Level") == 4) & F.col("CUSIP").isNotNull())
        .groupBy("Portfolio_Code", "Reporting_Date")
        .agg(F.approx_count_distinct("CUSIP", rsd).alias("holdings_estimate"))
    )


def approx_active_return_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of holdings' active return."""
    q = F.percentile_approx(F.col("Active_return").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        curated.filter((F.col("Level") == 4) & F.col("Active_return").isNotNull())
        .groupBy("dimension", "time_lens")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "dimension",
            "time_lens",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p99"),
        )
    )


def top_active_holdings(curated: DataFrame, k: int = 10) -> DataFrame:
    """Top-k GICS holdings by active return contribution per portfolio, date and lens.

    Copies of a row are collapsed first (map-side), so a hot group of copies
    never reaches the ranking whole; the rank filter is then pushed below
    the exchange as a per-task group limit, and at most k rows per group and
    task cross it.
    """
    keys = ["Portfolio_Code", "Reporting_Date", "time_lens"]
    rows = curated.filter(
        (F.col("Level") == 4) & (F.col("dimension") == GICS) & F.col("Active_returncontribution").isNotNull()
    ).select(*ROW_KEY, *keys, "CUSIP", "Filter_Level_3", "Active_returncontribution").dropDuplicates(ROW_KEY)
    order = Window.partitionBy(*keys).orderBy(
        F.col("Active_returncontribution").desc(),
        F.col("CUSIP").asc_nulls_last(),
        F.col("source_path").asc(),
        F.col("row_num").asc(),
    )
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        *keys, F.col("rank").cast("int").alias("rank"), "CUSIP", "Filter_Level_3", "Active_returncontribution"
    )


def active_weight_month_change(summary: DataFrame) -> DataFrame:
    """Change of each bucket's active weight since its previous report date."""
    keys = ["Portfolio_Code", "time_lens", "dimension", "Filter_Level_1", "Filter_Level_2"]
    w = Window.partitionBy(*keys).orderBy("Reporting_Date")
    return summary.select(
        "Portfolio_Code",
        "Reporting_Date",
        "time_lens",
        "dimension",
        "Filter_Level_1",
        "Filter_Level_2",
        F.lag("Reporting_Date").over(w).alias("prev_date"),
        F.lag("active_weight").over(w).alias("prev_active_weight"),
        "active_weight",
    ).select(
        "Portfolio_Code",
        "Reporting_Date",
        "time_lens",
        "dimension",
        "Filter_Level_1",
        "Filter_Level_2",
        "prev_date",
        "prev_active_weight",
        (F.col("active_weight") - F.col("prev_active_weight")).cast(SUM_TYPE).alias("change"),
    )


def latest_snapshot_per_portfolio(curated: DataFrame) -> DataFrame:
    """Keep rows of the newest delivery per portfolio, date and workbook file name.

    A delivery is the archive path before the first '!/'; later paths win.
    Sleeves of one portfolio are different file names and are all kept. The
    newest delivery per group is an aggregate (map-side combined) joined back,
    so many copies of one workbook can be split across tasks.
    """
    delivery = F.substring_index("source_path", "!/", 1)
    workbook = F.substring_index("source_path", "/", -1)
    keys = ["Portfolio_Code", "Reporting_Date", "_workbook"]
    rows = curated.select(*ROW_KEY, "Portfolio_Code", "Reporting_Date", delivery.alias("_delivery"), workbook.alias("_workbook"))
    latest = rows.groupBy(*keys).agg(F.max("_delivery").alias("_latest"))
    return (
        rows.join(latest, keys)
        .filter(F.col("_delivery") == F.col("_latest"))
        .select(*ROW_KEY, "Portfolio_Code", "Reporting_Date")
    )


def sector_profiles(curated: DataFrame) -> DataFrame:
    """Active sector allocation per portfolio and date, one column for each sector.

    Takes level-3 GICS month-to-date buckets; ``buckets`` counts them. Sector
    names are few and fixed, so the table stays narrow.
    """
    rows = curated.filter((F.col("Level") == 3) & (F.col("dimension") == GICS) & (F.col("time_lens") == "MTD")).select(
        "Portfolio_Code",
        "Reporting_Date",
        F.concat(F.lit("sector "), F.coalesce(F.trim("Filter_Level_2"), F.lit(""))).alias("sector"),
        F.coalesce(F.col("Sector_Allocation").cast("double"), F.lit(0.0)).alias("v"),
    )
    keys = ["Portfolio_Code", "Reporting_Date"]
    wide = rows.groupBy(*keys).pivot("sector").agg(F.sum("v")).na.fill(0.0)
    return wide.join(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("buckets")), keys)


def portfolio_style_clusters(curated: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster portfolio-date sector allocation profiles with distributed k-means.

    Profiles are standardised and clustered by Spark ML's KMeans (k-means||
    initialisation, iterations run as Spark jobs), so no profile passes
    through the driver; only the cluster centres do. All dates are
    clustered together, so a cluster names the same style on every date and
    a portfolio's moves between clusters show style drift. There can't be more
    clusters than different profiles; a single profile is its own centre. Output:
    one row per portfolio and date with its cluster and distance to the centre.
    """
    prof = checkpointed(sector_profiles(curated))
    cols = [c for c in prof.columns if c.startswith("sector ")]
    different = prof.select(*[F.col(f"`{c}`") for c in cols]).distinct().count() if cols else 0
    if different < 2:
        return prof.select(
            "Reporting_Date", "Portfolio_Code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), "buckets"
        )
    named = prof.toDF(*[f"s{cols.index(c)}" if c in cols else c for c in prof.columns])
    vec = VectorAssembler(inputCols=[f"s{i}" for i in range(len(cols))], outputCol="raw").transform(named)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=min(k, different), seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(scaled)
    out = model.transform(scaled)
    centers = model.clusterCenters()
    from pyspark.ml.functions import vector_to_array

    center_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feats, F.element_at(center_arr, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select(
        "Reporting_Date",
        "Portfolio_Code",
        F.col("cluster").cast("int").alias("cluster"),
        dist.alias("distance"),
        "buckets",
    )


def measure_anomaly_scores(
    curated: DataFrame, measures: tuple[str, ...] = ("Active_weight", "Active_return", "Active_returncontribution")
) -> DataFrame:
    """Score holding rows by how far their measures sit from the portfolio's history.

    History is every earlier report date of the same portfolio and lens.
    Per-date moments (count, mean, squares around that mean) are aggregated first, with
    map-side combining, then accumulated over dates in a small window; rows
    are joined to those moments. The score is the largest absolute z-score
    over the measures, NULL when there is not enough history or it never varies.
    """
    keys = ["Portfolio_Code", "time_lens"]
    hold = curated.filter(F.col("Level") == 4).select(*ROW_KEY, *keys, "Reporting_Date", "CUSIP", *measures)
    by_date = []
    for m in measures:
        x = F.col(m).cast("double")
        by_date += [
            F.count(x).alias(f"n_{m}"),
            F.sum(x).alias(f"s_{m}"),
            (F.count(x) * F.var_pop(x)).alias(f"q_{m}"),
            (F.count(x) * F.avg(x) * F.avg(x)).alias(f"a_{m}"),
            F.min(x).alias(f"low_{m}"),
            F.max(x).alias(f"high_{m}"),
        ]
    moments = hold.groupBy(*keys, "Reporting_Date").agg(*by_date)
    past = Window.partitionBy(*keys).orderBy("Reporting_Date").rowsBetween(Window.unboundedPreceding, -1)
    hist = moments.select(
        *keys,
        "Reporting_Date",
        *[F.sum(f"{p}_{m}").over(past).alias(f"h{p}_{m}") for m in measures for p in ("n", "s", "q", "a")],
        *[(F.min(f"low_{m}").over(past) < F.max(f"high_{m}").over(past)).alias(f"varies_{m}") for m in measures],
    )
    joined = hold.select(*ROW_KEY, *keys, "Reporting_Date", "CUSIP", *measures).join(
        hist, [*keys, "Reporting_Date"], "left"
    )
    zs = []
    for m in measures:
        n, mean = F.col(f"hn_{m}"), F.col(f"hs_{m}") / F.col(f"hn_{m}")
        # Squares around each date's mean, and of those means around the whole history's.
        var = (F.col(f"hq_{m}") + F.greatest(F.col(f"ha_{m}") - n * mean * mean, F.lit(0.0))) / (n - 1)
        sd = F.sqrt(F.greatest(var, F.lit(0.0)))
        zs.append(F.when((n >= 2) & F.col(f"varies_{m}") & (sd > 0), F.abs(F.col(m).cast("double") - mean) / sd))
    return joined.select(
        *ROW_KEY,
        *keys,
        "Reporting_Date",
        "CUSIP",
        F.greatest(*zs).alias("score"),
        F.col(f"hn_{measures[0]}").alias("history_rows"),
    )
