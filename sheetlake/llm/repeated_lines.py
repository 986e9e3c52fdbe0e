"""Runs of lines that repeat across texts, found with a distributed suffix array; later copies are deleted."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.hashing import word_hashes
from sheetlake.llm.shared import read, stored, text_slices

MIN_WORDS = 50
NO_ID = -(1 << 63)


def _line_rows(min_words: int):
    """Per line: its digest, and the shortest runs of ``min_words`` that start and end with it (in lines, 0: none)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(2)):
                lines = [text.split(b"\n") for text in texts]
                flat = [line for text in lines for line in text]
                counts = np.array([len(x) for x in lines])
                starts = np.cumsum(counts) - counts
                _, words = word_hashes(flat)
                pos = np.arange(len(flat)) - np.repeat(starts, counts)
                ahead, back = np.zeros(len(flat), np.int64), np.zeros(len(flat), np.int64)
                for s, n in zip(starts, counts):
                    sums = np.concatenate(([0], np.cumsum(words[s : s + n])))
                    if sums[-1] >= min_words:
                        at = np.arange(n)
                        to = np.searchsorted(sums, sums[:-1] + min_words, "left")
                        ahead[s : s + n] = np.where(to <= n, to - at, 0)
                        since = np.searchsorted(sums, sums[1:] - min_words, "right") - 1
                        back[s : s + n] = np.where(since >= 0, at + 1 - since, 0)
                owner = pa.array(first + np.repeat(np.arange(len(texts)), counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(owner),
                        batch.column(1).take(owner),
                        pa.array(pos, pa.int64()),
                        pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in flat], pa.binary()),
                        pa.array(ahead),
                        pa.array(back),
                    ],
                    ["id", "digest", "pos", "line", "ahead", "back"],
                )

    return work


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the rows of a sorted partition, the sum of ``n`` over the rows before."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = batch.column("n").to_numpy()
        sums = before + np.cumsum(n)
        before = int(sums[-1]) if len(n) else before
        columns = [*batch.columns, pa.array(np.full(len(n), part), pa.int32()), pa.array(sums - n, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "before"])


def _places(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Where each key starts (from 1) if positions are sorted by key.

    ``counts`` has a row per key with its number of positions ``n``. All tasks
    sort a range of keys each; only a total per range meets in one place.
    """
    kinds = dict(counts.dtypes)
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), "n long, part int, before long"])
    runs = stored(counts.select(*keys, "n").repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_running, schema), "places")
    offsets, start = [(-1, 0)], 1
    for part, n in sorted(runs.groupBy("part").agg(F.sum("n")).collect()):
        offsets.append((part, start))
        start += n
    starts = runs.sparkSession.createDataFrame(offsets, "of_part int, start long")
    return runs.join(F.broadcast(starts), F.col("part") == F.col("of_part")).select(
        *keys, "n", (F.col("start") + F.col("before")).alias("place")
    )


def suffix_ranks(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Suffix array of line sequences by prefix doubling.

    ``lines`` has ``id``, ``digest``, ``pos`` and ``line``. Level k ranks positions
    by the 2**k lines that start there: a position's rank is its place in the
    suffix array sorted that far, shared by all with the same lines. A level
    holds only ranks shared by several positions, so its ranks are the
    longest-common-prefix intervals of that length. A next level sorts pairs of
    ranks 2**k lines apart, within their old rank. Doubling ends where 2**k
    exceeds ``longest`` or nothing is shared any more.
    """
    names = _places(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), ["line"])
    now = stored(lines.join(names, "line").select("id", "digest", "pos", F.col("place").alias("rank")), "suffixes")
    levels, step = [now], 1
    while 2 * step <= longest and not now.isEmpty():
        ahead = now.select("id", "digest", (F.col("pos") - step).alias("pos"), F.col("rank").alias("next"))
        pairs = stored(now.join(ahead, ["id", "digest", "pos"]), "suffix-pairs")
        counts = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        names = _places(counts, ["rank", "next"])
        begins = names.groupBy(F.col("rank").alias("of_rank")).agg(F.min("place").alias("begin"))
        names = names.join(begins, F.col("rank") == F.col("of_rank")).select(
            "rank", "next", (F.col("rank") + F.col("place") - F.col("begin")).alias("new")
        )
        now = stored(pairs.join(names, ["rank", "next"]).select("id", "digest", "pos", F.col("new").alias("rank")), "suffixes")
        levels.append(now)
        step *= 2
    return levels


def _later_copies(lines: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The runs of ``lines`` (``pos``, ``length``) whose lines also stand somewhere earlier.

    A run of n lines is named by the ranks of the 2**k lines at its start and of
    the 2**k lines at its end, which overlap. Of all runs with one name the first
    by document and position stays.
    """
    ranks = reduce(DataFrame.union, (level.select(F.lit(k).alias("level"), "*") for k, level in enumerate(levels)))
    level = F.floor(F.log2("length") + 1e-9).cast("int")
    runs = lines.withColumn("level", level).withColumn("tail_pos", F.col("pos") + F.col("length") - F.pow(F.lit(2), "level").cast("long"))
    tails = ranks.select("level", "id", "digest", F.col("pos").alias("tail_pos"), F.col("rank").alias("tail"))
    named = (
        runs.join(ranks.withColumnRenamed("rank", "head"), ["level", "id", "digest", "pos"])
        .join(tails, ["level", "id", "digest", "tail_pos"]).select("id", "digest", "pos", "length", "head", "tail")
    )
    named = stored(named, "named-runs")
    place = F.struct("id", "digest", "pos")
    firsts = named.groupBy("head", "tail", "length").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return named.join(firsts, ["head", "tail", "length"]).where(place > F.col("first")).select("id", "digest", "pos", "length")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            if runs:
                lines = texts[i].split("\n")
                keep = np.ones(len(lines), bool)
                for run in runs:
                    keep[run["pos"] : run["pos"] + run["length"]] = False
                texts[i] = "\n".join(line for line, stays in zip(lines, keep) if stays)
                removed[i] = (~keep).sum()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed)], ["doc_id", "text", "removed_lines"]
        )


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every run of whole lines with ``min_words`` or more words that stood before.

    "Before" means in a document of a smaller id, or further up in the same one;
    the first copy always stays. Takes ``doc_id`` (long) and ``text``; other columns
    are ignored. Returns a row per input row: ``doc_id``, the remaining ``text``
    and ``removed_lines``. A null text stays null; a copy of a whole document
    becomes empty. Rows alike in id and text count as one document and get the
    same result; rows without an id come before all others.

    A deleted run of any length is made up of shortest runs with ``min_words``
    words, so only those (at most two a line) are looked up.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumns(
        {"id": F.coalesce("doc_id", F.lit(NO_ID)), "digest": F.xxhash64("text")}
    )
    schema = "id long, digest long, pos long, line binary, ahead long, back long"
    rows = stored(docs.where("text is not null").select("id", "digest", "text").mapInArrow(_line_rows(min_words), schema), "lines")
    shared = rows.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    lines = stored(rows.join(shared, "line").distinct(), "shared-lines")
    longest = lines.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    levels = suffix_ranks(lines, longest)
    runs = lines.select("id", "digest", "pos", F.col("ahead").alias("length")).union(
        lines.select("id", "digest", (F.col("pos") + 1 - F.col("back")).alias("pos"), F.col("back").alias("length"))
    )
    later = _later_copies(runs.where("length > 0").distinct(), levels)
    cuts = later.groupBy(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest")).agg(F.collect_list(F.struct("pos", "length")).alias("runs"))
    return (
        docs.join(cuts, (F.col("id") == F.col("cut_id")) & (F.col("digest") == F.col("cut_digest")), "left")
        .select("doc_id", "text", "runs").mapInArrow(_cut, "doc_id long, text string, removed_lines long")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without later copies of line runs of 50 words or more."""
    return drop_repeated_lines(read(spark, folder, "documents"))
