"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.shared import read, stored

TABLES, PROBES = 6, 20
VECTORS_A_TASK = 4096
# Lengths within a band differ by this factor at most.
BAND = 1.1


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """A table's pseudo-rotation of vectors whose width is a power of two.

    Three times over, random signs and a fast Hadamard transform: as good as a
    random rotation here, in n log n steps and without a stored matrix.
    """
    n = vectors.shape[1]
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, n))
    out = vectors
    for sign in signs:
        out = out * sign
        half = 1
        while half < n:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(out), n)
            half *= 2
        out = out / np.sqrt(n)
    return out


def _axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each turned vector, nearest first."""
    at = turned(vectors, table)
    return np.argsort(-np.concatenate((at, -at), axis=1), axis=1, kind="stable")[:, :probes]


def _deal(bands: list[int], width: int, tables: int, probes: int, asking: bool):
    """Rows for each bucket (band, table and signed axis) that a vector lies in or looks into.

    Vectors outside ``bands`` lie in the bucket -1, into which every query looks.
    """
    place = {band: i for i, band in enumerate(bands)}

    def rows(batch, at, buckets):
        at = pa.array(at)
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.int64()), batch.column("number").take(at), batch.column("vector").take(at)],
            ["bucket", "number", "vector"],
        )

    def work(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = np.stack([np.asarray(v) for v in batch.column("vector").to_numpy(zero_copy_only=False)])
            padded = np.zeros((len(raw), width))
            padded[:, : raw.shape[1]] = raw
            every = np.arange(len(raw))
            if asking:
                yield rows(batch, every, np.full(len(raw), -1))
            else:
                places = np.array([place.get(band, -1) for band in batch.column("band").to_pylist()])
                yield rows(batch, every[places < 0], places[places < 0])
            for table in range(tables if bands else 0):
                axes = table * 2 * width + _axes(padded, table, probes)
                if asking:
                    for i in range(len(bands)):
                        yield rows(batch, np.repeat(every, axes.shape[1]), (i * tables * 2 * width + axes).reshape(-1))
                else:
                    hashed = places >= 0
                    yield rows(batch, every[hashed], places[hashed] * tables * 2 * width + axes[hashed, 0])

    return work


def _best(k: int):
    """The ``k`` best vectors of a bucket's share for each query that looks into it."""

    def work(queries: pa.Table, share: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if queries.num_rows and share.num_rows:
            q, v = (np.stack(t.column(c).to_numpy()) for t, c in ((queries, "asked"), (share, "vector")))
            who, what = queries.column("query").to_numpy(), share.column("number").to_numpy()
            for at in range(0, len(q), 512):
                near = q[at : at + 512] @ v.T
                top = np.argpartition(-near, min(k, len(v)) - 1, axis=1)[:, :k]
                left, right = np.repeat(np.arange(at, at + len(near)), top.shape[1]), top.reshape(-1)
                # Summed one pair at a time, so equal vectors get equal scores.
                scores = (q[left] * v[right]).sum(1)
                out = [np.concatenate(x) for x in zip(out, (who[left], what[right], scores))]
        return pa.table(dict(zip(("query", "number", "score"), map(pa.array, out))))

    return work


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Each query's ``k`` vectors of the largest inner product, other than itself.

    Both tables have ``vec_id`` (long) and ``embedding`` (numbers, all of one
    length); ``queries`` are rows of ``vectors``. Returns ``query_id``, ``rank``
    (from 1; ties go to the smaller id), ``vec_id`` and ``score`` (double).
    Vectors that are null, zero, or hold a null or a non-finite number take no
    part. Repeated rows count once.

    Vectors are parted into bands of similar length, within which the largest
    inner product is nearly the smallest angle, and every band is searched. In
    each of ``tables`` tables a vector lies in the bucket of its nearest signed
    axis, and a query looks into the buckets of its ``probes`` nearest ones; what
    it meets there is ranked exactly. A band of fewer vectors than a table has
    buckets is searched whole. Equal vectors are one entry, so copies crowd no
    bucket, and full buckets are dealt out in shares. A query that meets fewer
    than ``k`` looks into all buckets of one table, which is every vector.
    """
    numbers = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    entries = vectors.select(F.col("vec_id").cast("long"), numbers.alias("vector")).where("vec_id is not null and vector is not null").where(fine)
    # The smallest ids of equal vectors are all that can be among the k nearest.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = entries.distinct().withColumn("turn", turn).where(F.col("turn") <= k + 1)
    members = stored(
        members.withColumn("number", F.min("vec_id").over(Window.partitionBy("vector"))), "vectors"
    )
    # Squares of components over the largest one can't overflow.
    most = F.aggregate("vector", F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x)))
    shape = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / most) * (x / most))
    band = F.round((F.log(most) + F.log(shape) / 2) / np.log(BAND)).cast("int").alias("band")
    distinct = members.where("turn = 1").select("number", "vector", band)
    size = distinct.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = 1 << (size - 1).bit_length()
    full = distinct.where("band is not null").groupBy("band").count().where(F.col("count") >= 2 * width)
    bands = sorted(row.band for row in full.collect())

    asked = entries.join(queries.select(F.col("vec_id").cast("long").alias("asked_id")).distinct(), F.col("vec_id") == F.col("asked_id"), "left_semi")
    asked = stored(asked.distinct().select(F.col("vec_id").alias("number"), "vector"), "queries")
    bucketed = "bucket long, number long, vector array<double>"

    def found(asking: DataFrame, tables: int, probes: int) -> DataFrame:
        lying = distinct.mapInArrow(_deal(bands, width, tables, 1, False), bucketed)
        looking = asking.mapInArrow(_deal(bands, width, tables, probes, True), bucketed)
        shares = lying.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / VECTORS_A_TASK).cast("int").alias("shares"))
        dealt = lying.join(shares, "bucket").select("bucket", F.pmod(F.hash("number"), "shares").alias("share"), "number", "vector")
        sent = looking.join(shares, "bucket").select(
            F.col("bucket").alias("in_bucket"),
            F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("in_share"),
            F.col("number").alias("query"),
            F.col("vector").alias("asked"),
        )
        met = sent.groupBy("in_bucket", "in_share").cogroup(dealt.groupBy("bucket", "share")).applyInArrow(
            _best(k + 1), "query long, number long, score double"
        )
        once = met.groupBy("query", "number").agg(F.max("score").alias("score"))
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "number")
        once = once.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
        ids = members.select(F.col("number").alias("of"), "vec_id")
        ranked = once.join(ids, F.col("number") == F.col("of")).where("vec_id <> query").withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        )
        return ranked.where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")

    first = stored(found(asked, tables, probes), "neighbours")
    enough = first.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    short = asked.join(enough, F.col("number") == F.col("query_id"), "left_anti")
    if short.isEmpty():
        return first
    return first.join(enough, "query_id", "left_semi").union(found(short, 1, 2 * width))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each one whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
