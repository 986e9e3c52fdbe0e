"""How document filters interact: what each removes in every order in which they can run."""

from __future__ import annotations

from itertools import permutations
from math import factorial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.shared import read
from sheetlake.llm.term_rows import rehoused_words, term_rows

# Too few words, repetitive, many capitals, special signs, copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SQL = Path(__file__).with_suffix(".sql")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which of the first four filters each document fails, and a digest of its text.

    Takes ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``part`` (the
    source; null: empty string), ``digest`` and ``fails``, a sum of 1 (under 200
    words), 2 (under half of the words are different), 4 (over 2 % capitals) and
    8 (any of ``#$%&*|``). Words and different words are the row sums and the
    numbers of nonzero cells of the corpus's document-term matrix.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rehoused = rehoused_words(docs.select(text.alias("text")))
    rest = F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), 4).otherwise(0) + F.when(
        text.rlike("[#$%&*|]"), 8
    ).otherwise(0)
    matrix = term_rows(
        docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            rest.alias("rest"),
            text.alias("text"),
        ),
        rehoused=rehoused,
    )
    few = F.when(F.col("n_terms") < 200, 1).otherwise(0)
    repetitive = F.when(100 * F.size("terms") < 50 * F.col("n_terms"), 2).otherwise(0)
    return matrix.select("doc_id", "part", "digest", (few + repetitive + F.col("rest")).alias("fails"))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and set of failed filters (``fails``): ``docs``, ``good`` and ``toxic``.

    Copies fail the same filters but for the last one. So equal texts are counted
    together first, and only one row per digest, part and label meets the others:
    no group of copies is ever brought together row by row.
    """
    flag = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    labelled = failed_filters(docs).join(flag, F.col("doc_id") == F.col("labelled"), "left")
    group = ["digest", "part", "fails", "good", "toxic"]
    ids = labelled.groupBy("doc_id", *group).agg(F.count(F.lit(1)).alias("rows"))
    texts = ids.groupBy(*group).agg(
        F.sum("rows").alias("docs"),
        F.min("doc_id").alias("first"),
        F.min_by("rows", "doc_id").alias("first_rows"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("without_id"),
    )
    leads = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    originals = F.col("without_id") + F.when(leads, F.col("first_rows")).otherwise(0)
    split = texts.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct(F.col("fails"), F.col("originals").alias("docs")),
                F.struct((F.col("fails") + COPY).alias("fails"), (F.col("docs") - F.col("originals")).alias("docs")),
            )
        ).alias("of"),
    )
    docs_of = F.col("of.docs")
    return split.groupBy("part", "of.fails").agg(
        F.sum(docs_of).alias("docs"),
        F.sum(F.when(F.col("good"), docs_of).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), docs_of).otherwise(0)).alias("toxic"),
    )


def _passing(count: str) -> Column:
    """For every set of filters, as an array by its bits: the documents that pass all of them."""
    sets = range(1 << len(FILTERS))
    return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(s) == 0, F.col(count)).otherwise(0)) for s in sets]).alias(count)


def _over_all_orders(bit: int) -> Column:
    """What the filter of ``bit`` removes, summed over all orders.

    A set of filters comes first, in any order, in ``before! * after!`` orders.
    """
    total = F.lit(0).cast("long")
    for first in range(1 << len(FILTERS)):
        if not first & bit:
            n = first.bit_count()
            orders = factorial(n) * factorial(len(FILTERS) - 1 - n)
            total = total + orders * (F.col("docs")[first] - F.col("docs")[first | bit])
    return total


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes, at each step of all 120 orders, per source.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. Filters A to D are those
    of ``failed_filters``; E fails a text that equals the text of any smaller
    ``doc_id``. Returns ``part``, ``filter_order``, ``step`` (1 to 5) and counts of
    documents: ``kept`` after the step, ``removed`` in it, ``redundant`` (fail its
    filter but went earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here, labelled 1), ``shapley``
    (removed by the step's filter, summed over all orders).

    A null text is empty, a null source the empty string. Repeated rows count each
    time and aren't copies of each other. Rows without an id never fail E. Of
    several labels of a document, any 1 counts. Without documents there are no rows.
    """
    parts = count_failures(docs, labels).groupBy("part").agg(*map(_passing, ("docs", "good", "toxic")))
    parts = parts.withColumn("shares", F.array(*[_over_all_orders(1 << i) for i in range(len(FILTERS))]))
    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order")
    steps = parts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    places = [F.instr("filter_order", letter) for letter in FILTERS]
    before = sum((F.when(at < F.col("step"), 1 << i).otherwise(0) for i, at in enumerate(places)), F.lit(0))
    which = sum((F.when(at == F.col("step"), i).otherwise(0) for i, at in enumerate(places)), F.lit(0))
    bit = F.expr("shiftleft(1, which)")
    at_step = steps.withColumns({"before": before, "which": which}).withColumn("after", F.col("before") + bit)
    every = (1 << len(FILTERS)) - 1

    def lost(count: str) -> Column:
        return F.get(count, F.col("before")) - F.get(count, F.col("after"))

    return at_step.select(
        "part",
        "filter_order",
        "step",
        F.get("docs", F.col("after")).alias("kept"),
        lost("docs").alias("removed"),
        (F.get("docs", F.lit(0)) - F.get("docs", bit) - lost("docs")).alias("redundant"),
        (F.get("docs", F.lit(every) - bit) - F.get("docs", F.lit(every))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shares", F.col("which")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all ``documents`` with their ``labels``."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
