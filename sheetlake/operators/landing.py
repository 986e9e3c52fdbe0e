"""Bookkeeping over delivery landings: expected names, lookups, backfill, lateness.

Inputs are object-store listings (``landed_files``), the processed ledger
and period requests. Joins are equi-joins on (channel, name) or path, so no
key fans out across channels; winners are picked with ``max_by`` over a
(time, path) struct, which is deterministic under ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUT_ZONES = ("Input", "Input/corrections")
DONE_ZONE = "Archive/output"
DELIVERY_NAME_PATTERN = r"^[0-9]{2}_[0-9]{2}_[0-9]{4}\.zip$"
CHANNEL_PATTERN = r"^(.*?/b[0-9]{2})(/|$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_of(path: Column | str) -> Column:
    """The delivery channel of a landed path: the path up to and including its 'bNN' folder."""
    ch = F.regexp_extract(_col(path), CHANNEL_PATTERN, 1)
    return F.when(ch != "", ch)


def delivery_file_name(year: Column | str, month: Column | str) -> Column:
    """DD_MM_YYYY.zip for a period: day 28 in February, else 30; NULL for a bad month."""
    y, m = _col(year), _col(month)
    day = F.when(m == 2, F.lit(28)).otherwise(F.lit(30))
    return F.when(m.between(1, 12) & y.isNotNull(), F.format_string("%02d_%02d_%04d.zip", day, m, y))


def resolve_period(requests: DataFrame) -> DataFrame:
    """Fill a request's missing year or month from its as-of time."""
    return requests.withColumns(
        {
            "year": F.coalesce(F.col("year"), F.year("as_of")),
            "month": F.coalesce(F.col("month"), F.month("as_of")),
        }
    )


def delivery_name(requests: DataFrame) -> DataFrame:
    """Expected delivery file name for each requested period."""
    r = resolve_period(requests)
    return r.select("request_id", "year", "month", delivery_file_name("year", "month").alias("name"))


def latest_path(time_col: str = "modified") -> Column:
    """The path of the latest landing, ties broken by the greater path."""
    return F.max_by("path", F.struct(time_col, "path"))


def delivery_period_lookup(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Find each request's expected delivery in its channel's Input zone.

    Matching is an equi-join on (channel, name); the path prefix test then
    confirms the match, so a popular file name never fans out across channels.
    """
    r = resolve_period(requests).select(
        "request_id", "channel", delivery_file_name("year", "month").alias("expected_name")
    )
    cand = landed.filter(F.col("zone") == "Input").select(
        channel_of("path").alias("_channel"), F.col("name").alias("_name"), "path", "modified"
    )
    cand = cand.groupBy("_channel", "_name").agg(latest_path().alias("path"))
    joined = r.join(
        cand,
        (r["channel"] == cand["_channel"])
        & (r["expected_name"] == cand["_name"])
        & cand["path"].startswith(F.concat(r["channel"], F.lit("/"))),
        "left",
    )
    return joined.select("request_id", "expected_name", "path", F.col("path").isNotNull().alias("found"))


def pending_backfill(landed: DataFrame, current_name: str) -> DataFrame:
    """ZIP names landed in a channel's Input zone, not archived there as done, other than the current one."""
    base = landed.select(channel_of("path").alias("channel"), "zone", "name")
    landed_zips = base.filter(
        (F.col("zone") == "Input") & F.col("name").endswith(".zip") & (F.col("name") != current_name)
    ).select("channel", "name").distinct()
    done = base.filter(F.col("zone") == DONE_ZONE).select("channel", "name").distinct()
    return landed_zips.join(done, ["channel", "name"], "left_anti")


def _input_deliveries(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col("zone").isin(*INPUT_ZONES) & F.col("name").rlike(DELIVERY_NAME_PATTERN))


def delivery_lateness(landed: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per channel and report month: first landing and days after month-end."""
    rows = _input_deliveries(landed).select(
        channel_of("path").alias("channel"),
        F.substring("name", 7, 4).cast("int").alias("year"),
        F.substring("name", 4, 2).cast("int").alias("month"),
        "path",
        "modified",
    )
    agg = rows.groupBy("channel", "year", "month").agg(
        F.min("modified").alias("first_landed"), F.count_distinct("path").alias("landings")
    )
    month_start = F.try_to_date(F.format_string("%04d-%02d-01", "year", "month"), "yyyy-MM-dd")
    days = F.datediff(F.to_date("first_landed"), F.last_day(month_start))
    return agg.select(
        "channel",
        "year",
        "month",
        "first_landed",
        days.cast("int").alias("days_late"),
        (days > late_after_days).alias("late"),
        "landings",
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Delivery names landed more than once in a channel's input zones, with the winner."""
    rows = landed.filter(F.col("zone").isin(*INPUT_ZONES)).select(
        channel_of("path").alias("channel"), "name", "path", "modified"
    ).distinct()
    return (
        rows.groupBy("channel", "name")
        .agg(F.count(F.lit(1)).alias("copies"), latest_path().alias("winner_path"))
        .filter(F.col("copies") >= 2)
    )


def ledger_compaction(ledger: DataFrame) -> DataFrame:
    """One ledger entry per processed delivery path; replays collapse.

    The entry's name is the recorded name that equals the path's base name
    when there is one, else the earliest record's name.
    """
    base = F.substring_index("path", "/", -1)
    name = F.coalesce(
        F.max(F.when(F.col("name") == base, F.col("name"))),
        F.min_by("name", F.struct("recorded_at", "batch_id", "name")),
    )
    return ledger.groupBy("path").agg(
        name.alias("name"),
        F.min("batch_id").alias("first_batch"),
        F.min("recorded_at").alias("first_recorded"),
        F.count(F.lit(1)).alias("entries"),
    )


def unprocessed_landings(landed: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Landed ZIPs in input zones that the ledger has not recorded, with their age in days."""
    rows = landed.filter(F.col("zone").isin(*INPUT_ZONES) & F.col("name").endswith(".zip"))
    latest = rows.groupBy("path").agg(
        F.max_by("name", "modified").alias("name"), F.max("modified").alias("modified")
    )
    done = ledger.select("path").distinct()
    pending = latest.join(done, "path", "left_anti")
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("modified").cast("timestamp"))) / 86_400_000_000
    return pending.select("path", "name", "modified", age.cast("int").alias("age_days"))


def path_parts(df: DataFrame, path: str = "path") -> DataFrame:
    """Parent folder, base name, stem and extension of each path.

    The extension is the text after the base name's last '.', lower-cased;
    a base with no '.' or only a leading one has none. '30_09_2021.zip.part'
    has stem '30_09_2021.zip' and extension 'part'.
    """
    p = F.col(path)
    base = F.substring_index(p, "/", -1)
    folder = F.when(F.instr(p, "/") > 0, F.expr(f"substring({path}, 1, length({path}) - length(substring_index({path}, '/', -1)) - 1)")).otherwise(F.lit(""))
    rdot = F.instr(F.reverse(base), ".")
    dot = F.length(base) - rdot + 1  # 1-based position of the last '.'
    has_ext = (rdot > 0) & (dot > 1)
    ext_raw = F.when(has_ext, F.substring_index(base, ".", -1)).otherwise(F.lit(""))
    stem = F.when(has_ext, F.expr(f"substring(substring_index({path}, '/', -1), 1, length(substring_index({path}, '/', -1)) - instr(reverse(substring_index({path}, '/', -1)), '.'))")).otherwise(base)
    return df.select(
        p.alias("path"),
        folder.alias("folder"),
        base.alias("base"),
        stem.alias("stem"),
        F.lower(ext_raw).alias("extension"),
    )
