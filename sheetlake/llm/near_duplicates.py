"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.io import checkpointed
from sheetlake.llm.components import connected_components
from sheetlake.llm.hashing import shingle_sets
from sheetlake.llm.shared import read, stored, text_slices

ROWS = 6
# The chance that a pair at the threshold shares no band key.
MISSED = 2e-6
LEADERS = 64
SHINGLES_A_TASK = 1 << 21


def bands_for(percent: int) -> int:
    """The fewest bands with which a pair at the threshold is missed with a chance of at most ``MISSED``."""
    return int(np.ceil(np.log(MISSED) / np.log1p(-((min(percent, 99) / 100) ** ROWS))))


def _spread32(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers (murmur3 finaliser)."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty shingle sets, one row each.

    A first permutation scatters the shingles over a ring of 2**32 places; a
    second one ranks the places. Coordinate k is the smallest rank after the
    ring is turned by k places, so two permutations serve all coordinates.
    """
    out = np.empty((len(sets), length), np.uint32)
    if not sets:
        return out
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    places = _spread32((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32))
    for k in range(length):
        out[:, k] = np.minimum.reduceat(_spread32(places + np.uint32(k)), starts)
    return out


def _sign(width: int, bands: int, rows: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, width)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = [None] * len(sets)
                signed = signatures([sets[i] for i in full], bands * rows).reshape(len(full), bands, rows)
                mixed = np.zeros((len(full), bands), np.uint64)
                for r in range(rows):
                    mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, r] + np.uint64(1)
                    mixed ^= mixed >> np.uint64(29)
                for i, row in zip(full, mixed.view(np.int64)):
                    keys[i] = row
                # Equal sets have equal pairs of these sums; 128 bits keep different sets apart.
                ids = [
                    s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s * (s >> np.uint64(7) | np.uint64(1))).tobytes()
                    if len(s) else None
                    for s in sets
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        batch.column(2).slice(first, len(texts)),
                    ],
                    ["doc_id", "n_shingles", "set_id", "keys", "text_hash"],
                )

    return work


def _sets(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                sets = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").slice(first, len(texts)),
                        batch.column("family").slice(first, len(texts)),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    ["node", "family", "shingles"],
                )

    return work


def _confirm(percent: int):
    """Links between two blocks of sets: every asking set against every set of the share.

    Every set comes with the ``part`` of its family that it is known to belong to. Of
    all links found, only those are returned that join parts, each pair once. A set
    that is linked with any also gives a row with itself, where ``n`` counts them.
    """

    def work(asking: pa.Table, share: pa.Table) -> pa.Table:
        a, b, n = [], [], []
        if asking.num_rows and share.num_rows:
            nodes = share.column("node").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in share.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            owners = np.repeat(np.arange(len(sets)), sizes)
            hashes = np.concatenate(sets)
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], owners[order]
            askers = asking.column("asker").to_numpy()
            known = np.concatenate((asking.column("asker_part").to_numpy(), share.column("part").to_numpy()))
            parts, part = np.unique(known, return_inverse=True)
            group, own_part, part = np.arange(len(parts)), part[: len(askers)], part[len(askers) :]
            linked = np.zeros(len(sets), np.int64)
            for i, raw in enumerate(asking.column("asked").to_pylist()):
                own = np.frombuffer(raw, np.uint64)
                left, right = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
                runs = right - left
                at = np.arange(runs.sum()) + np.repeat(left - np.concatenate(([0], np.cumsum(runs)[:-1])), runs)
                both = np.bincount(owners[at], minlength=len(sets))
                found = np.flatnonzero((100 * both >= percent * (len(own) + sizes - both)) & (nodes != askers[i]))
                linked[found] += 1
                groups, one_of = np.unique(group[part[found]], return_index=True)
                other = groups != group[own_part[i]]
                if other.any():
                    a.extend([askers[i]] * int(other.sum()))
                    b.extend(nodes[found[one_of[other]]])
                    group[np.isin(group, groups)] = group[own_part[i]]
            held = np.flatnonzero(linked)
            a, b, n = np.append(a, nodes[held]), np.append(b, nodes[held]), np.append(np.zeros(len(a)), linked[held])
        return pa.table({name: pa.array(np.asarray(x, np.int64)) for name, x in (("a", a), ("b", b), ("n", n))})

    return work


def _links(asking: DataFrame, members: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Confirmed links between ``asking`` sets and all ``members`` with the same values in ``by``.

    Both sides are dealt out in blocks of about ``SHINGLES_A_TASK`` shingles and meet
    block by block, so no task holds a whole group of either side.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        size = F.sum(F.length("shingles") / 8)
        return rows.groupBy(*by).agg(F.ceil(size / SHINGLES_A_TASK).cast("int").alias(name)).where(F.col(name) > 1)

    shares, turns = F.coalesce("shares", F.lit(1)), F.coalesce("turns", F.lit(1))
    many_members, many_asking = blocks(members, "shares"), blocks(asking, "turns")
    dealt = members.join(many_members, by, "left").join(many_asking, by, "left").select(
        *by,
        F.pmod(F.hash("node"), shares).alias("share"),
        F.explode(F.sequence(F.lit(0), turns - 1)).alias("turn"),
        "node",
        "part",
        "shingles",
    )
    sent = asking.join(many_members, by, "left").join(many_asking, by, "left").select(
        *[F.col(c).alias(f"to_{c}") for c in by],
        F.explode(F.sequence(F.lit(0), shares - 1)).alias("to_share"),
        F.pmod(F.hash("node"), turns).alias("to_turn"),
        F.col("node").alias("asker"),
        F.col("part").alias("asker_part"),
        F.col("shingles").alias("asked"),
    )
    return sent.groupBy(*[f"to_{c}" for c in by], "to_share", "to_turn").cogroup(dealt.groupBy(*by, "share", "turn")).applyInArrow(
        _confirm(percent), "a long, b long, n long"
    )


def _joined_further(joined: DataFrame, links: DataFrame) -> DataFrame:
    """Components of what was ``joined`` before and new ``links`` together."""
    return connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard index of ``percent``/100 or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links), ``kept`` (the row whose id that is) and ``text_hash``
    (``xxhash64`` of the text, to find the row again). A null or
    blank text has no shingles and links with nothing. Rows with one id count
    as one document. A row without an id never gives a group its name: it is
    kept only if nothing with an id has the same shingles.

    1. Whole texts become shingle sets and signatures; equal sets collapse into
       one node, so thousands of copies cost one row.
    2. Nodes that share a band key form families (links here are only likely).
    3. Within a family, full sets are compared: first a few leaders against all
       members. Families of up to ``LEADERS`` members are thus compared
       completely at once. In larger ones the members with the most links lead
       next, such as the original of many copies, as long as that at least
       halves the number of members apart from the family's largest group.
    4. Members still apart are compared with all that share a band key with them.

    A pair at the threshold shares no band with a chance of at most ``MISSED``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        docs.select("*", F.xxhash64("text")).mapInArrow(
            _sign(width, bands_for(percent), ROWS), "doc_id long, n_shingles long, set_id binary, keys array<long>, text_hash long"
        ),
        "signatures",
    )
    nodes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    signatures_of = signed.join(nodes, "set_id").where("doc_id = node").select("node", "keys")
    one_each = signatures_of.select("node", F.posexplode("keys").alias("band", "key"))
    firsts = one_each.groupBy("band", "key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    likely = one_each.join(firsts, ["band", "key"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    families = checkpointed(connected_components(likely).withColumnRenamed("component", "family"))

    members = stored(
        docs.join(families, F.col("doc_id") == F.col("node")).select("node", "family", "text")
        .mapInArrow(_sets(width), "node long, family long, shingles binary").dropDuplicates(["node", "shingles"]),
        "shingle-sets",
    )
    turn = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node"), "node"))
    leaders = families.withColumn("turn", turn).where(F.col("turn") <= LEADERS).select("node")
    alone = members.withColumn("part", F.col("node"))
    links = checkpointed(_links(alone.join(leaders, "node", "left_semi"), alone, ["family"], percent))
    joined = connected_components(links)
    large = families.groupBy("family").count().where(F.col("count") > LEADERS)
    if not large.isEmpty():
        crowd = checkpointed(families.join(large, "family", "left_semi"))
        before = None
        while True:
            parts = checkpointed(crowd.join(joined, "node", "left").select("node", "family", F.coalesce("component", "node").alias("part")))
            largest = parts.groupBy("family", "part").count().groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
            apart = checkpointed(parts.join(largest, "family").where("part <> main").select("node", "family"))
            n_apart = apart.count()
            if not n_apart or before is not None and 2 * n_apart > before:
                break
            before = n_apart
            unsettled = apart.select("family").distinct()
            linked = links.groupBy(F.col("b").alias("node")).agg(F.sum("n").alias("count")).where("count > 0")
            most = F.row_number().over(Window.partitionBy("family").orderBy(F.desc("count"), "node"))
            fresh = crowd.join(unsettled, "family", "left_semi").join(leaders, "node", "left_anti").join(linked, "node")
            fresh = checkpointed(fresh.withColumn("turn", most).where(F.col("turn") <= LEADERS).select("node"))
            there = members.join(unsettled, "family", "left_semi").join(parts.select("node", "part"), "node")
            further = checkpointed(_links(there.join(fresh, "node", "left_semi"), there, ["family"], percent))
            joined = _joined_further(joined, further)
            links = links.union(further)
            leaders = leaders.union(fresh)
        if n_apart:
            # Sets that share a band key meet at the smallest node with that key. Near copies
            # share many keys but few such nodes, so a set travels a few times, not once a band.
            there = parts.join(apart.select("family").distinct(), "family", "left_semi")
            keyed = signatures_of.join(there, "node").select("node", "part", F.posexplode("keys").alias("band", "key"))
            mixed = keyed.groupBy("band", "key").agg(F.min("node").alias("meeting"), F.min("part").alias("low"), F.max("part").alias("high"))
            places = keyed.join(mixed.where("low < high"), ["band", "key"]).select("node", "part", "meeting").distinct()
            close = places.join(members.select("node", "shingles"), "node")
            joined = _joined_further(joined, _links(close.join(apart, "node", "left_semi"), close, ["meeting"], percent))
    ids = nodes.join(joined, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return signed.join(ids, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.col("component").isNull()).alias("kept"),
        "text_hash",
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of ``documents`` over three-word shingles at a Jaccard index of 0.85."""
    return near_duplicates(read(spark, folder, "documents"), width=3, percent=85)
