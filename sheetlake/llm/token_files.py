"""Tokenised corpora as packed token files, in document order, and back.

A token file is Parquet, so any store that Spark writes to will do and a lost
task is written again as a whole. A row is a segment: some consecutive
documents, their token counts, and all their ids in patched frame-of-reference
blocks (see ``packing``) with the index of block starts, by which a reader can
open any block alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sheetlake.io import work_dir
from sheetlake.llm.packing import pack, unpack
from sheetlake.llm.shared import read

SEGMENT_BYTES = 3 << 20
WORDS_REMEMBERED = 600_000
END = 1
CLOSE = "\n"  # stands for a text's end among words, which never hold white space
SEGMENTS = (
    "file int, first_token long, doc_ids array<long>, doc_tokens array<long>, block_starts array<long>, blocks binary"
)


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space and the case of A-Z.

    Such a tokenizer never joins characters across a space, so a text's ids are
    those of its words in turn. Each different word is encoded once and then
    remembered; when memory is full, only words of several batches are kept.
    Texts that spell out a special token are encoded in one go.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # A lower-case ASCII word has nothing to normalise, and one of letters alone nothing to split either.
        self.splits, self.merges = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.splits.normalizer = self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([])
        self.known: dict[str, int] = {CLOSE: 0}
        self.starts, self.lengths, self.seen = np.zeros(1, np.int32), np.ones(1, np.int32), np.full(1, 2)
        self.ids = np.full(1, END, np.uint32)

    def _encode(self, texts: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The numbers of different words; new ones are encoded first."""
        if len(self.known) > WORDS_REMEMBERED:
            self._forget()
        new = [word for word in words if word not in self.known]
        ascii_words = [word for word in new if word.isascii()]
        for tokenizer, fits in (
            (self.merges, [word for word in ascii_words if word.isalpha()]),
            (self.splits, [word for word in ascii_words if not word.isalpha()]),
            (self.tokenizer, [word for word in new if not word.isascii()]),
        ):
            self._remember(fits, *self._encode(fits, tokenizer))
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.seen[numbers] += 1
        return numbers

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths)).astype(np.int32)
        self.lengths = np.concatenate((self.lengths, lengths)).astype(np.int32)
        self.ids = np.concatenate((self.ids, ids))
        self.seen = np.concatenate((self.seen, np.zeros(len(words), np.int64)))

    def _forget(self) -> None:
        keep = self.seen > 1
        if keep.sum() > WORDS_REMEMBERED // 2:
            keep[1:] = False
        self.ids = self.ids[_ranges(self.starts[keep], self.lengths[keep])]
        self.known = {word: k for k, word in enumerate(word for word, stays in zip(self.known, keep) if stays)}
        self.lengths, self.seen = self.lengths[keep], self.seen[keep]
        self.starts = (np.cumsum(self.lengths) - self.lengths).astype(np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, each text closed by ``END``, and the count of each text."""
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            ids, lengths = self._encode(texts.to_pylist(), self.tokenizer)
            return np.insert(ids, np.cumsum(lengths), END), lengths + 1
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        counts = words.value_lengths().to_numpy()
        words = words.flatten().dictionary_encode()
        index = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        index = np.insert(index, np.cumsum(counts), self.known[CLOSE])
        lengths = self.lengths[index]
        ends = np.cumsum(lengths)[np.cumsum(counts + 1) - 1]
        return self.ids[_ranges(self.starts[index], lengths)], np.diff(ends, prepend=0)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, in turn."""
    ends = np.cumsum(lengths, dtype=np.int32)
    return np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(starts - (ends - lengths), lengths)


def _write(shared: Broadcast):
    def segment(file: int, first: int, docs: list[pa.RecordBatch], encoder: WordEncoder) -> pa.RecordBatch:
        table = pa.Table.from_batches(docs).combine_chunks()
        tokens, counts = encoder.encode(table.column("text").chunk(0))
        blocks, starts = pack(tokens)
        return pa.RecordBatch.from_pydict(
            {
                "file": pa.array([file], pa.int32()),
                "first_token": pa.array([first], pa.int64()),
                "doc_ids": pa.array([table.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "doc_tokens": pa.array([counts], pa.list_(pa.int64())),
                "block_starts": pa.array([starts], pa.list_(pa.int64())),
                "blocks": pa.array([blocks.tobytes()], pa.binary()),
            }
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its copy of a broadcast value from task to task, and so what was learned.
        memory = shared.value
        encoder = memory.get("encoder") or memory.setdefault("encoder", WordEncoder(memory["definition"]))
        file, first, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            at = 0
            lengths = pc.binary_length(batch.column("text")).to_numpy()
            while at < batch.num_rows:
                room = np.searchsorted(np.cumsum(lengths[at:]), SEGMENT_BYTES - size) + 1
                part = batch.slice(at, room)
                waiting.append(part)
                size += int(lengths[at : at + room].sum())
                at += room
                if size >= SEGMENT_BYTES:
                    out = segment(file, first, waiting, encoder)
                    first += sum(out.column("doc_tokens")[0].as_py())
                    yield out
                    waiting, size = [], 0
        if waiting:
            yield segment(file, first, waiting, encoder)

    return work


def write_tokens(docs: DataFrame, path: str, tokenizer: str, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode whole texts and write token files to ``path`` in ascending order of some columns.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer`` is the file of a `tokenizers` definition that drops white
    space. Every document ends with the id 1; a null or blank text is that id
    alone. Rows that are equal in ``order`` are ordered by their texts' hashes, and
    nulls come first.
    """
    keys = [f"key{i}" for i in range(len(order))] + ["tie"]
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *map(F.col, order))
        .toDF("doc_id", "text", *keys[:-1])
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )
    encoder = docs.sparkSession.sparkContext.broadcast({"definition": Path(tokenizer).read_text()})
    ordered.mapInArrow(_write(encoder), SEGMENTS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            file, first, ids, counts, starts, blocks = (batch.column(k)[row] for k in range(6))
            counts = counts.values.to_numpy()
            ends = np.cumsum(counts)
            tokens = unpack(np.frombuffer(blocks.as_buffer(), np.uint8), starts.values.to_numpy(), int(ends[-1]))
            raw = tokens.astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "file": pa.array(np.full(len(counts), file.as_py()), pa.int32()),
                    "within": pa.array(first.as_py() + ends - counts, pa.int64()),
                    "doc_id": ids.values,
                    "n_tokens": pa.array(counts, pa.int64()),
                    "tokens": pa.array([raw[4 * (e - c) : 4 * e] for e, c in zip(ends, counts)], pa.binary()),
                }
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files at ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``tokens`` (little-endian unsigned 32-bit integers).
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each file: few enough for one running sum.
    before = Window.orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        segments.groupBy(F.col("file").alias("in_file")).agg(F.sum(tokens).alias("in_all"))
        .select("in_file", F.coalesce(F.sum("in_all").over(before), F.lit(0)).alias("base"))
    )
    return (
        segments.mapInArrow(_read, "file int, within long, doc_id long, n_tokens long, tokens binary")
        .join(F.broadcast(files), F.col("file") == F.col("in_file"))
        .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "tokens")
    )


def corpus_tokens(
    spark: SparkSession, folder: str, docs: DataFrame | None = None, tokenizer: str | None = None, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Write the token files of ``documents`` to the shared work folder and read each document's digest back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token-files")
    write_tokens(read(spark, folder, "documents") if docs is None else docs, path, tokenizer, order)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
