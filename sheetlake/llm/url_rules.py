"""URL filters: a curated rule list, and rules mined from the URLs of labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.io import checkpointed
from sheetlake.llm.shared import read, stored

# (host and path start, verdict); a rule also covers the host's subdomains.
CURATED = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
BLOCKED = "verdict:block"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url.cast("string"), F.lit(""))
    return _lower(F.regexp_extract(whole, parts, 1)), F.regexp_extract(whole, parts, 2)


def curated_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule of ``rules`` that covers a host and path, as a struct of ``rule`` and ``verdict``."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments (numbers alike) and query keys."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0")))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda x: F.concat(F.lit("query:"), x))
    return F.filter(F.array_distinct(F.concat(labels, segments, keys)), lambda x: ~x.isin("host:", "path:"))


def mine_rules(labelled: DataFrame, confidence: float = 0.8, fewest: int = 20) -> DataFrame:
    """Token combinations that mark blocked URLs.

    ``labelled`` has ``tokens`` (distinct) and ``blocked``. Returns ``tokens``,
    ``confidence`` and ``support`` of each rule "all of these tokens, so blocked"
    that reaches ``confidence`` and covers ``fewest`` blocked URLs, however many
    URLs there are, without rules that only add tokens to another one.

    Tokens that are a rule alone are found by counting. Only tokens that can
    still be part of a longer rule are combined: neither those nor rare ones.
    """
    labelled = checkpointed(labelled.select(F.monotonically_increasing_id().alias("row"), "tokens", "blocked"))
    total = max(labelled.count(), 1)
    spread = labelled.select("row", "blocked", F.explode("tokens").alias("token"))
    share = F.avg(F.col("blocked").cast("double"))
    counts = spread.groupBy("token").agg(F.count_if("blocked").alias("n"), share.alias("confidence")).where(F.col("n") >= fewest)
    counts = checkpointed(counts)
    alone = counts.where(F.col("confidence") >= confidence).select(
        F.array("token").alias("tokens"), "confidence", (F.col("n") / total).alias("support")
    )
    mixed = spread.join(counts.where(F.col("confidence") < confidence).select("token"), "token")
    left = checkpointed(mixed.groupBy("row").agg(F.collect_list("token").alias("tokens"), F.first("blocked").alias("blocked")))
    n_left = left.count()
    if not n_left:
        return stored(alone, "url-rules")
    items = F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens"))
    # Half a URL less, so rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(fewest - 0.5) / n_left, minConfidence=confidence).fit(left.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", (F.col("support") * n_left / total).alias("support")
    )
    rules = stored(rules.union(alone), "url-rules")
    wider = matches(rules.select(F.col("tokens").alias("key"), "tokens"), rules).where(F.size("key") > F.size("rule_tokens"))
    return rules.join(wider.select(F.col("key").alias("tokens")).distinct(), "tokens", "left_anti")


def matches(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every pair of a row (``key``, ``tokens``) and a rule all of whose tokens it has.

    The rules form an inverted index under their rarest token (the one in the
    fewest rules), so a row meets only rules that share that token.
    """
    use = rules.select(F.explode("tokens").alias("token")).groupBy("token").count()
    entries = (
        rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(use, "token")
        .groupBy(F.col("tokens").alias("rule_tokens"), "confidence")
        .agg(F.min_by("token", F.struct("count", "token")).alias("entry"))
    )
    spread = rows.select("key", "tokens", F.explode("tokens").alias("entry"))
    return spread.join(entries, "entry").where(F.size(F.array_except("rule_tokens", "tokens")) == 0).select(
        "key", "rule_tokens", "confidence"
    )


def labelled_urls(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs of pages that carry the text of a labelled document, with ``bad`` if it is poor or toxic.

    A page belongs to the documents with which it shares a whole line, blanks at its
    ends aside. Lines of documents with different labels tell nothing.
    """
    marked = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", F.trim("line").alias("line"))
    told = (
        # Hashes travel to the labels, not texts.
        lines.where("line <> ''").select("doc_id", F.xxhash64("line").alias("line")).join(marked, "doc_id")
        .groupBy("line").agg(F.max("bad").alias("bad"), F.min("bad").alias("least")).where("bad <=> least").drop("least")
    )
    runs = F.transform(F.regexp_extract_all("html", F.lit(">([^<>]+)<"), F.lit(1)), F.trim)
    return (
        pages.select("url", F.explode(F.array_distinct(runs)).alias("run")).select("url", F.xxhash64("run").alias("line"))
        .join(told, "line").groupBy("url").agg(F.max("bad").alias("bad"))
    )


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = CURATED) -> DataFrame:
    """Judge every URL by the curated rules, else by rules mined from labelled URLs.

    Takes ``page_id`` and ``url``, and ``labelled`` with ``url`` and ``bad``; other
    columns are ignored. Returns a row per input row: ``page_id``, ``host``,
    ``path``, ``rule`` (the longest curated rule that fits, else null), ``verdict``
    (``allow`` or ``block``) and ``confidence`` (of the strongest mined rule that
    fits, else null). A URL that no rule fits is allowed, as is a null one.
    Repeated URLs get one verdict. Without labels nothing is mined.
    """

    def taken_apart(urls: DataFrame) -> DataFrame:
        host, path = split_url(F.col("key"))
        return urls.withColumns({"host": host, "path": path})

    tokens = url_tokens(F.col("key"), F.col("host"), F.col("path")).alias("tokens")
    key = F.coalesce(F.col("url").cast("string"), F.lit("")).alias("key")
    mined = mine_rules(taken_apart(labelled.select(key, "bad")).select(tokens, F.coalesce("bad", F.lit(False)).alias("blocked")))
    judged = taken_apart(pages.select("page_id", key)).withColumn("fits", curated_rule(F.col("host"), F.col("path"), rules))
    undecided = judged.where("fits is null").select("key", tokens).dropDuplicates(["key"])
    found = matches(undecided, mined).groupBy("key").agg(F.max("confidence").alias("confidence"))
    return judged.join(found, "key", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of ``pages``, with rules mined from the labels of ``documents``."""
    pages = read(spark, folder, "pages")
    labelled = labelled_urls(pages, read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    return filter_urls(pages, labelled)
