"""Mixing sources to target weights: temperature-scaled shares, drawn as block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.io import checkpointed
from sheetlake.llm.shared import read

BLOCKS = 1024
TRIES, ROUNDS = 16, 6


def token_count(text: Column) -> Column:
    """Number of words between white space (null: 0)."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, budget_share: float | None, entropy_share: float, most_epochs: float) -> float:
    """The exponent for source shares that meets the entropy target within the repetition limit.

    Weights are shares to the power of the exponent, normalised. A smaller
    exponent flattens them: entropy rises, and small sources repeat more often.
    The answer is the largest exponent in 0..1 whose entropy reaches
    ``entropy_share`` of the highest possible one, or a larger one where a
    source would else be drawn over ``most_epochs`` times. ``sources`` has one
    row per source with ``share``; each round tries ``TRIES`` exponents in one
    aggregate and goes on between the two that enclose the answer.
    """
    low, high = 0.0, 1.0
    log_share = F.log("share")
    for _ in range(ROUNDS):
        tries = [low + (high - low) * k / TRIES for k in range(TRIES + 1)]
        sums = []
        for k, e in enumerate(tries):
            power = F.exp(log_share * e)
            sums += [F.sum(power).alias(f"z{k}"), F.sum(power * log_share).alias(f"l{k}"), F.max(power / F.col("share")).alias(f"m{k}")]
            sums.append(F.min(power / F.col("share")).alias(f"s{k}"))
        row = sources.agg(F.log(F.count(F.lit(1))).alias("most"), *sums).first()
        flat = 0
        for k, e in enumerate(tries):
            z = row[f"z{k}"]
            if z is None:
                return 1.0
            entropy = math.log(z) - e * row[f"l{k}"] / z
            epochs = row[f"m{k}"] / row[f"s{k}"] if budget_share is None else budget_share * row[f"m{k}"] / z
            if entropy > entropy_share * row["most"] + 1e-12 or epochs > most_epochs:
                flat = k
        if flat == TRIES:
            return tries[-1]
        low, high = tries[flat], tries[flat + 1]
    return high


def mix_sources(
    docs: DataFrame,
    budget_share: float | None = None,
    entropy_share: float = 0.9,
    most_epochs: float = 4.0,
    seed: int = 7,
) -> DataFrame:
    """Draw documents so that sources have temperature-scaled shares of all words.

    Takes ``doc_id``, ``text`` and ``source`` and any other columns. The budget
    is ``budget_share`` times the words of ``docs``; by default it is the least
    one that draws every document at least once. Returns a row per draw:
    ``doc`` (the input row as a struct, so no column name can clash),
    ``n_words``, ``epoch`` (1 for a row's first draw) and ``turn``; in the order
    of ``turn`` the sources stay at their weights from the first to the last row.

    Each source is cut into ``BLOCKS`` hashed blocks. Every epoch is another
    permutation of the blocks. Full epochs take all of them; the last one takes
    blocks until the source's budget is used up, and a part of one block, cut at
    the document that reaches the budget. Only that block's rows are ever put in
    order, so a source may hold any share of the corpus.

    A null source is a source of its own. Documents without words have no weight
    and come once. Without any words, every row comes once.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        token_count(F.col("text")).alias("n_words"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("order"),
    ).withColumn("block", F.pmod("order", F.lit(BLOCKS)))
    blocks = checkpointed(rows.groupBy("source", "block").agg(F.sum("n_words").alias("words")).where("words > 0"))
    totals = blocks.groupBy("source").agg(F.sum("words").alias("words"))
    total = totals.agg(F.sum("words")).first()[0] or 0
    sources = checkpointed(totals.withColumn("share", F.col("words") / F.lit(float(max(total, 1)))))
    exponent = find_exponent(sources, budget_share, entropy_share, most_epochs)
    power = F.pow("share", F.lit(exponent))
    scale, least = sources.agg(F.sum(power), F.min(power / F.col("share"))).first()
    if budget_share is None:
        budget_share = (scale or 1.0) / (least or 1.0)
    draws = sources.select(
        F.col("source").alias("of"), (F.lit(budget_share / (scale or 1.0)) * power / F.col("share")).alias("epochs"), F.col("words").alias("all_words")
    )

    last = F.floor("epochs") + 1
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), F.col("block"), last), "block")
    before = F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1))
    plan = (
        blocks.join(draws, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("room", F.round((F.col("epochs") - F.floor("epochs")) * F.col("all_words")) - F.coalesce(before, F.lit(0)))
        .select(
            F.col("source").alias("plan_source"),
            F.col("block").alias("plan_block"),
            "epochs",
            "room",
            F.floor("epochs").alias("full"),
            (F.col("room") >= F.col("words")).alias("whole"),
            ((F.col("room") > 0) & (F.col("room") < F.col("words"))).alias("cut"),
        )
    )
    planned = rows.join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block")), "left"
    )
    within = Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        planned.where("cut").select("source", "order", "n_words", "room", F.col("doc.doc_id").alias("doc_id"))
        .withColumn("used", F.coalesce(F.sum("n_words").over(within), F.lit(0)))
        .where("used < room").groupBy(F.col("source").alias("cut_source")).agg(F.max("order").alias("cut_order"))
    )
    taken = planned.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").withColumn(
        "epochs_taken",
        F.when(F.col("n_words") == 0, 1)
        .when(F.col("full").isNull(), 1)
        .otherwise(
            F.col("full") + (F.col("whole") | (F.col("cut") & (F.col("order") <= F.coalesce("cut_order", F.col("order") - 1)))).cast("int")
        ),
    )
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("block"), F.col("epoch").cast("long")), F.lit(1 << 20)) / (1 << 20)
    return (
        taken.where("epochs_taken > 0")
        .select("doc", "n_words", "block", "epochs", F.explode(F.sequence(F.lit(1), F.col("epochs_taken").cast("int"))).alias("epoch"))
        .select(
            "doc", "n_words", "epoch", F.least(F.lit(1.0), (F.col("epoch") - 1 + place) / F.greatest(F.coalesce("epochs", F.lit(1.0)), F.lit(1.0))).alias("turn")
        )
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of ``documents`` at 90 % of the highest source entropy, no source over four times."""
    draws = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return draws.select(F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source"), "n_words", "epoch", "turn")
