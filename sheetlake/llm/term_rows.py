"""Texts as rows of a sparse document-term matrix, and the dictionary behind its columns.

Each batch that a task gives back is a shard in compressed sparse rows: the list
column ``terms`` holds the column numbers, ``counts`` the values, and the lists'
own offsets say where each document's row starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from sheetlake.llm.hashing import word_hashes
from sheetlake.llm.shared import text_slices

AS_WRITTEN = np.arange(256, dtype=np.uint8)
# Column numbers from -RESERVED to -1 are kept for words whose hash is taken.
RESERVED = 1 << 20
WORDS_AT_ONCE = 200_000


def _words_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of a task's texts with their hashes; a few may come more than once."""

    def numbered(words: set[bytes]) -> pa.RecordBatch:
        listed = list(words)
        numbers = word_hashes([b" ".join(listed)], AS_WRITTEN)[0].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(listed, pa.binary()), pa.array(numbers)], ["word", "number"])

    seen: set[bytes] = set()
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            seen.update(b" ".join(texts).split())
            if len(seen) >= WORDS_AT_ONCE:
                yield numbered(seen)
                seen = set()
    if seen:
        yield numbered(seen)


def rehoused_words(texts: DataFrame) -> dict[bytes, int]:
    """Column numbers of the words that can't have their own hash as one.

    A word's column is its 64-bit hash. All different words of the one-column
    table ``texts`` are gathered and compared: those whose hash another word has
    too, or that fall into the reserved range, get a number there. So no two words
    share a column. With n different words, about n squared over 2**65 are
    expected: none for most corpora, three for ten billion words.
    """
    words = texts.mapInArrow(_words_seen, "word binary, number long").distinct()
    taken = words.groupBy("number").count().where(f"count > 1 or (number < 0 and number >= -{RESERVED})")
    moved = sorted(bytes(row.word) for row in words.join(taken, "number", "left_semi").select("word").collect())
    if len(moved) > RESERVED:
        raise ValueError(f"{len(moved)} words share a hash")
    return {word: -1 - i for i, word in enumerate(moved)}


def _rows(letters: np.ndarray, rehoused: dict[bytes, int], wanted: np.ndarray | None):
    moved = word_hashes([b" ".join(rehoused)], letters)[0] if rehoused else None

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.select(batch.schema.names[:-1])
            for first, texts in text_slices(batch.column(batch.num_columns - 1)):
                numbers, n = word_hashes(texts, letters)
                owner = np.repeat(np.arange(len(texts)), n)
                if moved is not None:
                    words = b" ".join(texts).split()
                    for i in np.flatnonzero(np.isin(numbers, moved)):
                        numbers[i] = np.uint64(rehoused.get(words[i], int(numbers[i])) % 2**64)
                if wanted is not None:
                    keep = wanted[numbers % np.uint64(len(wanted))]
                    numbers, owner = numbers[keep], owner[keep]
                columns, place = np.unique(numbers, return_inverse=True)
                cells, times = np.unique(owner * max(len(columns), 1) + place, return_counts=True)
                starts = np.searchsorted(cells, np.arange(len(texts) + 1) * max(len(columns), 1)).astype(np.int32)
                terms = columns[cells % max(len(columns), 1)] if len(cells) else columns
                lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (terms.view(np.int64), times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [*others.slice(first, len(texts)).columns, pa.array(n.astype(np.int64)), *lists],
                    [*others.schema.names, "n_terms", "terms", "counts"],
                )

    return work


def term_rows(
    docs: DataFrame,
    letters: np.ndarray = AS_WRITTEN,
    rehoused: dict[bytes, int] | None = None,
    wanted: np.ndarray | None = None,
) -> DataFrame:
    """The document-term matrix of ``docs``, whose last column is the text (null: empty).

    The other columns stay; the text gives way to ``n_terms`` (words with repeats:
    the row's sum), ``terms`` (column numbers, one for each different word) and
    ``counts``. ``letters`` says what each byte is read as. ``wanted`` marks, by
    column number modulo its length, the columns to keep; ``n_terms`` counts all.
    """
    added = [
        StructField("n_terms", LongType()),
        StructField("terms", ArrayType(LongType())),
        StructField("counts", ArrayType(IntegerType())),
    ]
    schema = StructType([*docs.schema.fields[:-1], *added])
    text = F.col(docs.columns[-1]).cast("string")
    return docs.select(*docs.columns[:-1], text).mapInArrow(_rows(letters, rehoused or {}, wanted), schema)
