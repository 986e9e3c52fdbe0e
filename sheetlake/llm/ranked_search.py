"""Ranked lexical search with exact integer scores: MaxScore with bounds for pairs of terms."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.hashing import PLAIN
from sheetlake.llm.shared import read, stored
from sheetlake.llm.term_rows import term_rows

POSTINGS_A_SHARD = 1 << 20
ITEM_TERMS_A_PART = 1 << 17
FILTER_BITS = 1 << 20
SQL = Path(__file__).with_suffix(".sql")


class PairIndex:
    """Inverted lists of one shard of documents, with bounds for terms and pairs of terms.

    ``impacts`` are what a term adds to a document's score. ``most`` has each
    term's highest. For pairs of terms that searches take up together,
    ``pairs`` keeps the list of documents that hold both and the highest sum
    there, which is mostly well below the sum of the two single maxima.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(n_terms, np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(self.impacts, self.starts[held])
        self.pairs: dict[tuple[int, int], tuple[np.ndarray, int]] = {}
        self._room = np.zeros(n_docs, np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[term], self.starts[term + 1])
        return self.docs[at], self.impacts[at]

    def paired(self, terms: np.ndarray) -> list[tuple[int, ...]]:
        """A search's terms, highest impact first, two by two."""
        terms = terms[np.argsort(-self.most[terms], kind="stable")].tolist()
        return [tuple(sorted(terms[i : i + 2])) for i in range(0, len(terms), 2)]

    def add_pair(self, pair: tuple[int, int]) -> None:
        (docs, impacts), (others, more) = map(self.postings, pair)
        self._room[docs] = impacts
        both = self._room[others] > 0
        joint = int((self._room[others[both]] + more[both]).max(initial=0))
        self._room[docs] = 0
        self.pairs[pair] = (others[both], joint)

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that the terms of ``pair`` add to any document."""
        alone = int(self.most[list(pair)].max())
        return max(alone, self.pairs[pair][1]) if len(pair) == 2 else alone

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score above 0, and their scores; ties go to the first.

        Pairs of terms are read from the highest impact down. The ``k``-th highest
        sum so far is a floor for the result. Once the bounds of the unread pairs
        together stay below it, only documents already met and close enough can
        still get in, and the unread lists are looked up for those alone.
        """
        pairs = self.paired(terms[self.most[terms] > 0])
        unread = np.cumsum([0, *[self.bound(pair) for pair in reversed(pairs)]])[::-1]
        totals, floor, at = np.zeros(self.n_docs, np.int64), 1, 0
        while at < len(pairs) and unread[at] >= floor:
            for term in pairs[at]:
                docs, impacts = self.postings(term)
                totals[docs] += impacts
            at += 1
            if self.n_docs > k and unread[at] < totals.max():
                floor = max(floor, int(np.partition(totals, -k)[-k]))
        possible = np.flatnonzero(totals + unread[at] >= floor)
        scores = totals[possible]
        for i in range(at, len(pairs)):
            for term in pairs[i]:
                docs, impacts = self.postings(term)
                place = np.minimum(np.searchsorted(docs, possible), len(docs) - 1)
                scores += np.where(docs[place] == possible, impacts[place], 0)
            if len(possible) > k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            near = scores + unread[i + 1] >= floor
            possible, scores = possible[near], scores[near]
        best = np.lexsort((possible, -scores))[:k]
        return possible[best], scores[best]


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the row of each."""
    column = table.column(name).combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def _search(k: int):
    def work(items: pa.Table, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by([("doc_id", "ascending")])  # nulls come last
        wanted, item = _lists(items, "terms")
        weights, _ = _lists(items, "weights")
        words, first, place = np.unique(wanted, return_index=True, return_inverse=True)
        terms, doc = _lists(docs, "terms")
        counts, _ = _lists(docs, "counts")
        at = np.minimum(np.searchsorted(words, terms), max(len(words) - 1, 0))
        known = words[at] == terms if len(words) else np.zeros(len(terms), bool)
        at, doc, times = at[known], doc[known], counts[known].astype(np.int64)
        norms = docs.column("norm").to_numpy()
        impacts = weights[first][at] * (1_000_000_000 * times // (1000 * times + 20 * norms[doc]))
        index = PairIndex(at, doc, impacts, len(words), docs.num_rows)
        asked = np.split(place, np.flatnonzero(np.diff(item)) + 1) if len(item) else []
        for pair in {p for a in asked for p in index.paired(a[index.most[a] > 0]) if len(p) == 2}:
            index.add_pair(pair)
        found = [index.search(a, k) for a in asked]
        rows = np.unique(item)
        out = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1)]
        who = np.repeat(rows, [len(f[0]) for f in found])
        return pa.table(
            {
                "item_id": items.column("item_id").take(pa.array(who)),
                "doc_id": docs.column("doc_id").take(pa.array(out[0])),
                "score": pa.array(out[1], pa.int64()),
            }
        )

    return work


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of ASCII letters and digits and of any
    other non-ASCII characters, with A-Z lower-cased. A term's weight falls with the
    share of documents that hold it; what it adds to a document rises with its
    occurrences and falls with the document's length, all in whole numbers, so scores
    are the same in every run. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; only scores above 0, ties to the smaller id.

    Documents become rows of a sparse matrix once, are dealt into shards of about
    ``POSTINGS_A_SHARD`` entries, and each shard is indexed and searched in a task
    of its own for a bounded part of the items. Null texts have no terms. Repeated
    rows rank one after the other; rows without an id rank with a null one, after
    equal ones. Several texts of one ``item_id`` count as one item.
    """
    spark = docs.sparkSession
    asked = (
        term_rows(items.select(F.col("item_id").cast("long"), F.col("text")), PLAIN)
        .select("item_id", F.explode("terms").alias("term"))
        .distinct()
    )
    asked = stored(asked, "item_terms")
    # Most terms of a corpus are in no item; a fixed-size table of hashed bits drops nearly all of them early.
    wanted = np.zeros(FILTER_BITS, bool)
    places = asked.select(F.pmod("term", F.lit(FILTER_BITS)).alias("place")).distinct()
    wanted[[row.place for row in places.collect()]] = True

    rows = stored(term_rows(docs.select(F.col("doc_id").cast("long"), F.col("text")), PLAIN, wanted=wanted), "document_terms")
    with_terms = F.count(F.when(F.col("n_terms") > 0, 1))
    n_docs, n_terms, postings = rows.agg(with_terms, F.sum("n_terms"), F.sum(F.size("terms"))).first()
    if not n_terms:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    held = rows.select(F.explode("terms").alias("held")).groupBy("held").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighed = asked.join(held, F.col("term") == F.col("held")).select("item_id", F.struct("term", weight.alias("weight")).alias("of"))
    searches = weighed.groupBy("item_id").agg(F.sort_array(F.collect_list("of")).alias("of"))
    searches = stored(searches.select("item_id", F.col("of.term").alias("terms"), F.col("of.weight").alias("weights")), "searches")

    asked_terms = searches.agg(F.sum(F.size("terms"))).first()[0] or 0
    shards, parts = (-(-int(n) // size) or 1 for n, size in ((postings, POSTINGS_A_SHARD), (asked_terms, ITEM_TERMS_A_PART)))
    norm = F.expr(f"50 + (50 * n_terms * {n_docs}L) div {n_terms}L")
    dealt = rows.where("size(terms) > 0").select(
        F.pmod(F.xxhash64("doc_id", "n_terms"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "doc_id",
        norm.alias("norm"),
        "terms",
        "counts",
    )
    sent = searches.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part"),
        "item_id",
        "terms",
        "weights",
    )
    best = sent.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part")).applyInArrow(
        _search(k), "item_id long, doc_id long, score long"
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best ``documents`` for every item of ``benchmark``."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
