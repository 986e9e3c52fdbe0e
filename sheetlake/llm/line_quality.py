"""Document quality by a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.hashing import word_hashes
from sheetlake.llm.shared import in_test_fold, read, text_slices

TRAINING_DOCS = 6000
# Longer texts are learned whole, in chains of so many lines.
CHAIN = 100
THRESHOLD = 0.3

_SYMBOL, _UPPER, _LETTER, _DIGIT = (np.zeros(256, np.float32) for _ in range(4))
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"?!-()|"]] = 1
_UPPER[65:91] = 1
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_DIGIT[48:58] = 1


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of the texts, and how many lines each text has.

    A line has its own traits (length, shares of capitals, digits, symbols, bars
    and exclamation marks, word length, words that repeat the one before) and
    those of the lines before and after it in the same text.
    """
    lines = [text.split(b"\n") for text in texts]
    counts = np.array([len(x) for x in lines])
    flat = [line for text in lines for line in text]
    data = np.frombuffer(b"\n".join(flat) + b"\n", np.uint8)
    sizes = np.array([len(x) + 1 for x in flat])
    starts = np.cumsum(sizes) - sizes
    length = np.maximum(sizes - 1, 1).astype(np.float32)
    total = lambda weights: np.add.reduceat(weights, starts)
    letters = total(_LETTER[data])
    words, n_words = word_hashes(flat)
    same = np.zeros(len(words) + 1, np.float32)
    same[1:-1] = words[1:] == words[:-1]
    ends = np.cumsum(n_words)
    same[(ends - n_words)[n_words > 0]] = 0  # a line's first word has none before it
    sums = np.concatenate(([0], np.cumsum(same[:-1], dtype=np.float64)))
    per_word = np.maximum(n_words, 1).astype(np.float32)
    own = np.stack(
        [
            total(_UPPER[data]) / np.maximum(letters, 1),
            5 * total(_DIGIT[data]) / length,
            5 * total(_SYMBOL[data]) / length,
            total((data == 124).astype(np.float32)) / per_word,
            5 * total((data == 33).astype(np.float32)) / length,
            (sums[ends] - sums[ends - n_words]) / per_word,
            np.minimum(length / per_word / 10, 3),
            np.log1p(length) / 6,
        ],
        axis=1,
    ).astype(np.float32)
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.concatenate((np.ones((len(own), 1), np.float32), own, before, after), axis=1), counts


def marginals(emissions: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good given its whole text, and the expected steps.

    ``emissions`` are the lines' log-odds of good, ``moves[i, j]`` scores a step
    from state i to state j (0 bad, 1 good). The forward and backward passes go
    line by line over all texts at once. The second result sums the
    probabilities of the steps between neighbouring lines.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, lengths = first[order], counts[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
    local = np.stack([np.ones_like(emissions), np.exp(np.clip(emissions, -30, 30))], axis=1).astype(np.float64)
    step = np.exp(moves)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        now = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        now = (backward[at + 1] * local[at + 1]) @ step.T
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(local), bool)
    inner[np.cumsum(counts) - 1] = False
    at = np.flatnonzero(inner)
    pairs = forward[at][:, :, None] * step * (local * backward)[at + 1][:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit(features: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 600, rate: float = 0.1) -> dict:
    """Weights that make the labels likely; every line bears its text's label.

    Gradient ascent (Adam) on the conditional likelihood: the gradient is what
    the labels show minus what forward-backward expects, for the lines' features
    and for the steps between lines.
    """
    steps = counts - 1
    state = np.repeat(good.astype(np.float64), counts)
    seen = np.diag([(steps * (1 - good)).sum(), (steps * good).sum()]).astype(np.float64)
    values = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, rounds + 1):
        found, expected = marginals(features @ values[:-4], values[-4:].reshape(2, 2), counts)
        slope = np.concatenate((features.T @ (state - found), (seen - expected).reshape(-1))) / len(counts) - 1e-4 * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return {"weights": values[:-4], "moves": values[-4:].reshape(2, 2), "prior": float(good.mean())}


def score_texts(model: dict, texts: list[bytes]) -> np.ndarray:
    """Quality of whole texts: their lines' marginals, weighted by length. Blank texts get the learned prior."""
    features, counts = line_features(texts)
    good, _ = marginals(features @ model["weights"], model["moves"], counts)
    length = np.array([len(line.strip()) for text in texts for line in text.split(b"\n")], np.float64)
    starts = np.cumsum(counts) - counts
    whole = np.add.reduceat(length, starts)
    return np.where(whole > 0, np.add.reduceat(good * length, starts) / np.maximum(whole, 1), model["prior"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = batch.column(1)
        for first, texts in text_slices(batch.column(0)):
            features, counts = line_features(texts)
            starts = np.cumsum(counts) - counts
            rows = [features[s : s + n].tobytes() for s, n in zip(starts, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), good.slice(first, len(texts))], ["features", "good"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit the model on ``TRAINING_DOCS`` labelled documents outside the test fold.

    The documents with the smallest id hashes are taken, with all their lines.
    """
    chosen = (
        labels.where("quality is not null").where(~in_test_fold(F.col("doc_id")))
        .select(F.col("doc_id").alias("chosen"), (F.col("quality") == 1).cast("int").alias("good"))
        .orderBy(F.xxhash64("chosen"), "chosen").limit(TRAINING_DOCS)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"))
        .select(F.col("text").cast("string"), "good").mapInArrow(_describe, "features binary, good int").toArrow()
    )
    good = rows.column("good").to_numpy()
    if not len(good):
        width = line_features([b""])[0].shape[1]
        return {"weights": np.zeros(width), "moves": np.zeros((2, 2)), "prior": 0.5}
    width = line_features([b""])[0].shape[1]
    features = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows.column("features").to_pylist()]
    chains = [[CHAIN] * ((len(x) - 1) // CHAIN) + [(len(x) - 1) % CHAIN + 1] for x in features]
    return fit(np.concatenate(features), np.concatenate(chains), np.repeat(good, [len(c) for c in chains]))


def _score(model: dict):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                scores = pa.array(score_texts(model, texts), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), scores], ["doc_id", "score"])

    return work


def quality_scores(docs: DataFrame, model: dict) -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good).

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id`` and ``score`` for each input row, repeated rows included. Null and
    blank texts get the share of good documents among the labels.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _score(model), "doc_id long, score double"
    )


def drop_poor(docs: DataFrame, model: dict, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                yield batch.slice(first, len(texts)).filter(pa.array(score_texts(model, texts) >= threshold))

    return docs.mapInArrow(work, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each row of ``documents``, learned from ``labels``."""
    docs = read(spark, folder, "documents")
    scored = quality_scores(docs, learn_quality(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
