"""Secrets in texts: key patterns, and weak candidates confirmed by what stands around them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.shared import read

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Parts that say little alone: who signs in, with what, and where.
IDENTIFIER = r"""(?i:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
WEAK = r"""(?i:password|passwd|secret|token|pwd|pass|pin|auth|cred(?:ential)?s?|api_?key|key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=!@$%^&*-]{6,}"""
# Weak candidates that are a strong span already, or whose value is an access-key identifier.
STRONG = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}$|[:=]\x20*["']?AKIA[A-Z0-9]{14,}$"""
ENDPOINT = r"""(?i:https?|ftp|ssh|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]{4,}|(?i:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}"""
REACH = 200
FOLDED = 128

_SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def _found(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0, but: str | None = None) -> Column:
    """Leftmost non-overlapping matches as spans in code points, end exclusive.

    Those whose ``group`` is shorter than ``least``, or in which ``but`` is found,
    are dropped afterwards, so they still use up their text. Positions are the summed lengths of the
    matches and of the pieces between them. A fold copies what it has gathered at every step, so the
    matches are folded ``FOLDED`` at a time and each slice is then moved to where it begins.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        wanted = F.length(F.regexp_extract(piece["match"], pattern, group)) >= least
        if but:
            wanted &= ~piece["match"].rlike(but)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(wanted, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def folded(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(FOLDED))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, F.lit(FOLDED)), start, step))

    def moved(slices: Column) -> Column:
        begins = F.aggregate(
            slices,
            F.array(F.lit(0).cast("bigint")),
            lambda seen, part: F.concat(seen, F.array(F.element_at(seen, -1) + part["at"])),
        )
        return _with(begins, lambda begins: F.flatten(F.transform(slices, lambda part, n: _shifted(part["spans"], begins[n]))))

    return F.when(text.rlike(pattern), _with(_with(pieces, folded), moved)).otherwise(F.array().cast(_SPANS))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shifted(spans: Column, by: Column) -> Column:
    return F.transform(
        spans, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["kind"].alias("kind"))
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _ordered(*spans: Column) -> Column:
    """Spans by start; at one start the kinds keep the order in which they are given."""
    ranked = [F.transform(s, lambda x, k=k: F.struct(x["start"], F.lit(k).alias("turn"), x["end"], x["kind"])) for k, s in enumerate(spans)]
    return F.array_sort(F.concat(*ranked))


def _linked(parts: DataFrame) -> DataFrame:
    """Weak candidates with an access-key identifier, or an identifier and an endpoint, at most ``REACH`` characters away.

    An interval join within scopes: a text is cut into scopes of ``REACH``
    characters. All starts in a candidate's own scope are in reach; of the scope
    before only the last start counts, of the one after only the first. So a
    scope's parts shrink to two numbers before they meet the candidates, and a
    text full of them gives no pairs.
    """
    spread = parts.select("id", "digest", F.explode("parts").alias("part")).select("id", "digest", "part.*").withColumn(
        "scope", F.floor(F.col("start") / REACH)
    )
    ends = spread.where("kind <> 'weak'").groupBy(
        F.col("id").alias("in_id"), F.col("digest").alias("in_digest"), F.col("scope").alias("in_scope")
    ).agg(
        *[
            of(F.when(F.col("kind") == kind, F.col("start"))).alias(f"{name}_{kind}")
            for kind in ("access", "identifier", "endpoint")
            for name, of in (("first", F.min), ("last", F.max))
        ]
    )
    near = spread.where("kind = 'weak'").distinct().withColumn(
        "look", F.explode(F.array(F.col("scope") - 1, F.col("scope"), F.col("scope") + 1))
    )
    pairs = near.join(
        ends,
        near["id"].eqNullSafe(ends["in_id"]) & (near["digest"] == ends["in_digest"]) & (near["look"] == ends["in_scope"]),
    )
    reached = [
        F.max(
            F.least(F.abs(F.col(f"first_{kind}") - F.col("start")), F.abs(F.col(f"last_{kind}") - F.col("start"))) <= REACH
        ).alias(kind)
        for kind in ("access", "identifier", "endpoint")
    ]
    return (
        pairs.groupBy("id", "digest", "start", "end").agg(*reached).where("access or identifier and endpoint")
        .groupBy(F.col("id").alias("link_id"), F.col("digest").alias("link_digest"))
        .agg(F.collect_set(F.struct("start", "end", F.lit("linked").alias("kind"))).alias("linked"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: ``doc_id`` and the span lists ``assign`` (a value of 12 or more
    characters given to a password, secret, token or key name), ``access``
    (access-key identifiers), ``hex`` (runs of 16 or more hexadecimal digits)
    and ``linked``. The last holds weaker candidates, such as a short ``password=``
    value, and only where an account identifier and an endpoint, or an access-key
    identifier, stand close by.
    A null or empty text has no spans. Repeated rows each keep their result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").alias("id"), text.alias("text")).withColumn("digest", F.xxhash64("text"))
    strong = texts.select(
        "id",
        "digest",
        _found(F.col("text"), ASSIGN, "assign", 2, 12).alias("assign"),
        _found(F.col("text"), ACCESS, "access").alias("access"),
        _found(F.col("text"), HEX, "hex").alias("hex"),
    )
    whole = F.col("text")
    parts = texts.where(whole.rlike(WEAK) & (whole.rlike(ACCESS) | whole.rlike(ENDPOINT) & whole.rlike(IDENTIFIER))).select(
        "id",
        "digest",
        F.concat(
            _found(whole, WEAK, "weak", but=STRONG),
            _found(whole, IDENTIFIER, "identifier"),
            _found(whole, ACCESS, "access"),
            _found(whole, ENDPOINT, "endpoint"),
        ).alias("parts"),
    )
    linked = _linked(parts)
    return strong.join(
        linked, F.col("id").eqNullSafe(F.col("link_id")) & (F.col("digest") == F.col("link_digest")), "left"
    ).select(
        F.col("id").alias("doc_id"), "assign", "access", "hex", F.coalesce("linked", F.array().cast(_SPANS)).alias("linked")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and positions of the secrets in each row of ``documents``."""
    found = find_secrets(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.size("assign").cast("long").alias("n_assign"),
        F.size("access").cast("long").alias("n_access"),
        F.size("hex").cast("long").alias("n_hex"),
        F.sha2(_joined(_ordered(F.col("assign"), F.col("access"), F.col("hex"))), 256).alias("base_sha256"),
        _joined(_ordered(F.col("assign"), F.col("access"), F.col("hex"), F.col("linked"))).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )
