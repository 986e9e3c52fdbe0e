"""Exact top-k search over integer vectors: an impact-ordered index, read score at a time."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.shared import read, stored

VECTORS_A_BLOCK, QUERIES_A_BLOCK = 8192, 4096
LEVELS, STEPS = 64, 16
LARGEST = np.iinfo(np.int64).max
SQL = Path(__file__).with_suffix(".sql")


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond the range of a long stand at its end."""
    most = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (vectors, query)]
    if most[0] * most[1] * max(len(query), 1) < 2.0**62:
        return vectors @ query
    return np.array([min(max(int(p), -LARGEST), LARGEST) for p in vectors.astype(object) @ query.astype(object)], np.int64)


class ImpactIndex:
    """A block of vectors as postings, in segments of one dimension and similar value.

    Each dimension's range is cut into ``LEVELS`` levels. A segment holds the vectors
    on one level of one dimension, and the least and the highest value among them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        n, width = vectors.shape
        places = np.argsort(self.vectors, axis=0, kind="stable").T
        values = np.take_along_axis(self.vectors, places.T, axis=0).T.astype(np.float64)
        low, high = values[:, :1], values[:, -1:]
        level = np.minimum((values - low) * (LEVELS / np.maximum(high - low, 1)), LEVELS - 1).astype(np.int64)
        level = (level + LEVELS * np.arange(width)[:, None]).reshape(-1)
        self.postings, values = places.reshape(-1), values.reshape(-1)
        self.starts = np.flatnonzero(np.diff(level, prepend=-1))
        self.sizes = np.diff(self.starts, append=len(level))
        self.dimension = level[self.starts] // LEVELS
        self.least, self.highest = values[self.starts], values[self.starts + self.sizes - 1]

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best vectors other than ``own_id``; ties go to the smaller id.

        A segment's impact is the most that its dimension adds to the score of a
        vector in it. Segments are read by falling impact, and what they add is
        summed per vector. A dimension in which a vector was not met yet adds no
        more than the next segment's impact. So every vector has an upper bound,
        and the ``k``-th best exact score among the most likely ones is a lower
        bound for the result. Vectors whose upper bound reaches it are possible
        members. Reading stops once computing their exact scores costs less than
        the next step, which proves the result whatever is left unread.
        """
        n, width = self.vectors.shape
        others = self.ids != own_id
        k = min(k, int(others.sum()))
        if k == 0:
            return self.ids[:0], self.ids[:0]
        weights = query.astype(np.float64)[self.dimension]
        impacts = np.maximum(weights * self.least, weights * self.highest)
        falling = np.argsort(-impacts, kind="stable")
        read_after = np.cumsum(self.sizes[falling])
        rounding = 1e-9 * np.abs(impacts).max(initial=0) * width
        totals, met, floor, at = np.zeros(n), np.zeros(n), -np.inf, 0
        possible = np.flatnonzero(others)
        while at < len(falling) and len(possible) > k and len(possible) * width > n * width // STEPS:
            upto = int(np.searchsorted(read_after, (read_after[at - 1] if at else 0) + n * width // STEPS)) + 1
            segments, at = falling[at:upto], min(upto, len(falling))
            sizes = self.sizes[segments]
            begins = np.repeat(self.starts[segments] - np.cumsum(sizes) + sizes, sizes)
            vectors = self.postings[begins + np.arange(len(begins))]
            totals += np.bincount(vectors, np.repeat(impacts[segments], sizes), n)
            met += np.bincount(vectors, minlength=n)
            unread = impacts[falling[at]] if at < len(falling) else 0.0
            bounds = np.where(others, totals + (width - met) * unread + rounding, -np.inf)
            likely = np.argpartition(-bounds, k - 1)[:k]
            floor = max(floor, float(products(self.vectors[likely], query).min()) - rounding)
            possible = np.flatnonzero(bounds >= floor)
        scores = products(self.vectors[possible], query)
        best = np.lexsort((possible, -scores))[:k]
        return self.ids[possible[best]], scores[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; missing components of shorter ones are 0."""
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(k: int, width: int):
    def work(queries: pa.Table, block: pa.Table) -> pa.Table:
        asked, found, scores = [], [], []
        if queries.num_rows and block.num_rows:
            index = ImpactIndex(block.column("vec_id").to_numpy(), _matrix(block.column("vector"), width))
            for query_id, query in zip(queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"), width)):
                best = index.search(query_id, query, k)
                asked.append(np.full(len(best[0]), query_id))
                found.append(best[0])
                scores.append(best[1])
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (asked, found, scores)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return work


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` vectors of the highest score, other than itself: an exact search.

    Both tables have ``vec_id`` (long) and ``embedding`` (numbers); ``queries`` are rows
    of ``vectors``. Components count as whole numbers, ``floor(scale * x)``, and the
    score is their inner product. Returns ``query_id``, ``rank`` (from 1; ties go to the
    smaller id), ``vec_id`` and ``score`` (long).

    Vectors are dealt into blocks of about ``VECTORS_A_BLOCK``, queries into blocks of
    about ``QUERIES_A_BLOCK``. Each block of vectors is indexed in a task and searched
    for a block of queries; the best of all blocks are then ranked. Rows without an
    id, and vectors that are null or hold a null or a non-finite number, take no part.
    Repeated rows count once; of several vectors under one id the least counts.
    Shorter vectors count as filled up with 0.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("long"))
    entries = vectors.where("vec_id is not null and embedding is not null").where(fine)
    entries = stored(entries.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("vector")), "vectors")
    asked = queries.select(F.col("vec_id").cast("long")).distinct()
    asked = stored(entries.join(asked, "vec_id", "left_semi"), "queries")
    n, width = entries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks, parts = max(-(-n // VECTORS_A_BLOCK), 1), max(-(-asked.count() // QUERIES_A_BLOCK), 1)

    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
            "vec_id",
            "vector",
        )

    meeting = ["block", "part"]
    found = (
        dealt(asked, "part", parts, "block", blocks)
        .groupBy(*meeting)
        .cogroup(dealt(entries, "block", blocks, "part", parts).groupBy(*meeting))
        .applyInArrow(_search(k, width or 0), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best of all ``embeddings`` for each one whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return best_matches(vectors, vectors.where("vec_id % 100 = 0"))
