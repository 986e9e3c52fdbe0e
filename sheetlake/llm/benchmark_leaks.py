"""Benchmark items in training texts: a BM25 index of the items, searched with block-max WAND."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.hashing import PLAIN, word_hashes
from sheetlake.llm.shared import read, text_slices

ITEMS_AT_ONCE = 20_000
ITEMS_A_BLOCK = 4
# Passages times blocks whose bounds are summed at once.
BOUNDS_AT_ONCE = 1_000_000
K1, B = 1.2, 0.75
# The share of a question and of an answer that must be kept: two words of three find edited short answers too.
KEPT = 2 / 3


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text: its last sentence is the answer."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _plain_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' lower-case words without ASCII punctuation, and the count of each text."""
    return word_hashes([t if t.isascii() else t.decode(errors="replace").lower().encode() for t in texts], PLAIN)


def _kept(part: np.ndarray, words: np.ndarray) -> float:
    """The share of ``part`` that stands in one place of ``words``, in order.

    One minus the fewest words to change, drop or insert to find it, over its length.
    """
    if not len(part):
        return 1.0
    steps = np.arange(len(words) + 1)
    edits = np.zeros(len(words) + 1, np.int64)  # to turn the part so far into words that end here
    for n, word in enumerate(part, 1):
        longer = np.concatenate(([n], np.minimum(edits[:-1] + (words != word), edits[1:] + 1)))
        edits = np.minimum.accumulate(longer - steps) + steps
    return 1 - float(edits.min()) / len(part)


class ItemIndex:
    """Inverted index of benchmark items under BM25.

    An item's weights are divided by its score against itself, so a passage's
    score is the share of the item that it covers, and one threshold fits all.
    Items stand in blocks of ``ITEMS_A_BLOCK``; each term has its highest weight
    in every block. ``rest`` bounds what the most common terms add to any item;
    they are left out of the first look.
    """

    def __init__(self, items: list[tuple[int, str, str]], threshold: float):
        self.threshold = threshold
        self.ids = [i for i, _, _ in items]
        words, counts = _plain_words([f"{q} {a}".encode() for _, q, a in items])
        self.longest = max(int(counts.max(initial=0)), 16)
        self.parts = [[_plain_words([part.encode()])[0] for part in texts] for _, *texts in items]
        owner = np.repeat(np.arange(len(items)), counts)
        pairs, times = np.unique(np.stack([words, owner.astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term, held = np.unique(pairs[0], return_inverse=True, return_counts=True)
        item = pairs[1].astype(np.int64)
        length = counts[item] / max(counts.mean(), 1)
        weight = np.log1p((len(items) - held[term] + 0.5) / (held[term] + 0.5)) * times * (K1 + 1) / (times + K1 * (1 - B + B * length))
        weight /= np.bincount(item, weight, len(items))[item]
        self.postings = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.item, self.weight = item, weight
        common = np.argsort(-held, kind="stable")
        load, self.rest, left_out = np.zeros(len(items)), 0.0, np.zeros(len(self.terms), bool)
        for t in common:
            at = slice(self.postings[t], self.postings[t + 1])
            load[item[at]] += weight[at]
            if load[item[at]].max() > threshold / 4:
                break
            self.rest, left_out[t] = float(max(self.rest, load[item[at]].max())), True
        self.looked_at = ~left_out
        keep = self.looked_at[term]
        self.blocks = len(items) // ITEMS_A_BLOCK + 1
        keys, place = np.unique(term[keep] * self.blocks + item[keep] // ITEMS_A_BLOCK, return_inverse=True)
        self.highest = np.zeros(len(keys))
        np.maximum.at(self.highest, place, weight[keep])
        self.block = keys % self.blocks
        self.block_postings = np.searchsorted(keys // self.blocks, np.arange(len(self.terms) + 1))

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Term numbers of word hashes (-1: no item has it)."""
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == words, at, -1)

    def promising(self, terms: np.ndarray, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Cells with the blocks that may hold an item over the threshold.

        A passage is a cell and the next one. Its bound for a block is the sum of
        its distinct terms' highest weights there, plus ``rest``. Bounds are held for
        a few passages at a time, so memory does not grow with the texts.
        """
        useful = (terms >= 0) & self.looked_at[terms]
        keys = cells[useful] * len(self.terms) + terms[useful]
        keys = np.unique(np.concatenate((keys, keys[keys >= len(self.terms)] - len(self.terms))))
        all_passages, all_terms = keys // len(self.terms), keys % len(self.terms)
        several = max(BOUNDS_AT_ONCE // self.blocks, 1)
        # Passages come in order; a passage without a useful term has no bound to reach.
        firsts = np.arange(0, int(all_passages[-1]) + 1 if len(keys) else 0, several)
        for first, begin, end in zip(firsts, *np.searchsorted(all_passages, (firsts, firsts + several))):
            passages, terms = all_passages[begin:end] - first, all_terms[begin:end]
            runs = self.block_postings[terms + 1] - self.block_postings[terms]
            at = np.arange(runs.sum()) + np.repeat(self.block_postings[terms] - np.cumsum(runs) + runs, runs)
            bounds = np.bincount(
                np.repeat(passages, runs) * self.blocks + self.block[at], self.highest[at], several * self.blocks
            ).reshape(-1, self.blocks)
            high = bounds + self.rest >= self.threshold - 1e-9
            for passage in np.flatnonzero(high.any(axis=1)):
                yield int(first + passage), np.flatnonzero(high[passage])

    def search(self, terms: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """All items of ``blocks`` that a passage's distinct terms score over the threshold, by WAND.

        Every term has a cursor in its list. With the cursors in item order, the
        pivot is the first item at which the terms' highest weights in the block
        can reach the threshold; items before it are skipped unscored.
        """
        found = []
        for block in blocks:
            first, last = block * ITEMS_A_BLOCK, (block + 1) * ITEMS_A_BLOCK
            lists = []
            for t in terms:
                lo, hi = self.postings[t], self.postings[t + 1]
                a, b = lo + np.searchsorted(self.item[lo:hi], (first, last))
                if a < b:
                    lists.append([self.item[a:b].tolist(), self.weight[a:b].tolist(), float(self.weight[a:b].max()), 0])
            while lists:
                lists.sort(key=lambda x: x[0][x[3]])
                bound, pivot = 0.0, None
                for x in lists:
                    bound += x[2]
                    if bound >= self.threshold - 1e-9:
                        pivot = x[0][x[3]]
                        break
                if pivot is None:
                    break
                score = 0.0
                for x in lists:
                    while x[3] < len(x[0]) and x[0][x[3]] < pivot:
                        x[3] += 1
                    if x[3] < len(x[0]) and x[0][x[3]] == pivot:
                        score += x[1][x[3]]
                        x[3] += 1
                lists = [x for x in lists if x[3] < len(x[0])]
                if score >= self.threshold - 1e-9:
                    found.append((pivot, score))
        return found

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item id, score, share kept of the question, of the answer) of every confirmed item in every text."""
        words, counts = _plain_words(texts)
        cells_of = -(-counts // self.longest) + 1  # the last one stays empty, so no passage runs into the next text
        first_cell = np.cumsum(cells_of) - cells_of
        starts = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(texts)), counts)
        cells = first_cell[owner] + (np.arange(len(words)) - starts[owner]) // self.longest
        terms = self.look_up(words)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for cell, blocks in self.promising(terms, cells):
            text = int(np.searchsorted(first_cell, cell, "right")) - 1
            begin = starts[text] + (cell - first_cell[text]) * self.longest
            end = min(begin + 2 * self.longest, starts[text] + counts[text])
            own = np.unique(terms[begin:end])
            scored = self.search(own[own >= 0], blocks)
            for item, score in scored:
                shares = [_kept(part, words[begin:end]) for part in self.parts[item]]
                if min(shares) >= KEPT - 1e-9:
                    best[text, item] = max(best.get((text, item), (0.0,)), (score, *shares))
        for (text, item), found in sorted(best.items()):
            yield text, self.ids[item], *found


def _search(index: ItemIndex):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                rows = [(ids[first + text], *found) for text, *found in index.leaks(texts)]
                columns = zip(*rows) if rows else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "score", "question", "answer"]
                )

    return work


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Benchmark items that stand in training texts.

    Every text is cut into overlapping passages, each long enough for the longest
    item, and each passage is a query to an index of the items. An item that a
    passage covers by ``threshold`` of its BM25 weight is confirmed if two thirds of
    the words of its question, and of its answer, stand in one place of the passage
    and in order. So an item with a few changed words is found, and a question
    without its answer is not.

    ``docs`` has ``doc_id`` (long) and ``text``; ``items`` has ``item_id`` and either
    ``question`` and ``answer`` or one ``text``, whose last sentence is taken as the
    answer. Other columns are ignored. Returns a row per document and item:
    ``doc_id``, ``item_id``, ``score``, and the shares found of ``question`` and
    ``answer``. Blank or null texts and items match nothing. Repeated rows give
    repeated results.

    Items are indexed ``ITEMS_AT_ONCE`` at a time, so an index has a bounded size
    however long the benchmark is; each part reads the texts once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pair = {"question", "answer"} <= set(items.columns)
    columns = ["item_id", "question", "answer"] if pair else ["item_id", "text"]
    parts, part = [], []
    for row in items.select(*columns).toLocalIterator():
        question, answer = (row[1] or "", row[2] or "") if pair else split_item(row[1] or "")
        if re.search(r"\w", question + answer):
            part.append((row[0], question, answer))
        if len(part) == ITEMS_AT_ONCE:
            parts.append(part)
            part = []
    schema = "doc_id long, item_id long, score double, question double, answer double"
    found = [docs.mapInArrow(_search(ItemIndex(p, threshold)), schema) for p in [*parts, part] if p]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
