"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.shared import in_test_fold, read, text_slices

WINDOW = 64
HIDDEN = 16
AT_ONCE = 1024
DOCS_A_LANGUAGE = 400
PIECES_A_DOC = 4
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteTagger:
    """Two gated recurrent layers, one per direction, and a softmax at every byte.

    Texts are read in windows of ``WINDOW`` bytes, padded with zero bytes. The
    arrays' first axis is the direction, so one product serves both layers.
    """

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.inputs = draw(2, 256, 3 * HIDDEN)
        self.inputs[:, :, :HIDDEN] += 1  # start by remembering
        self.recurrent = draw(2, HIDDEN, 3 * HIDDEN)
        self.outputs = draw(2, HIDDEN, len(languages))
        self.bias = np.zeros(len(languages), np.float32)

    def _run(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states of both layers at each step: (step, direction, window, unit)."""
        state = np.zeros((2, len(windows), HIDDEN), np.float32)
        states = np.empty((WINDOW, *state.shape), np.float32)
        gates = np.empty((2, len(windows), 3 * HIDDEN), np.float32)
        for t in range(WINDOW):
            np.take(self.inputs[0], windows[:, t], axis=0, out=gates[0])
            np.take(self.inputs[1], windows[:, WINDOW - 1 - t], axis=0, out=gates[1])
            from_state = state @ self.recurrent
            keep_reset = _sigmoid(gates[:, :, : 2 * HIDDEN] + from_state[:, :, : 2 * HIDDEN])
            keep, reset = keep_reset[:, :, :HIDDEN], keep_reset[:, :, HIDDEN:]
            carried = from_state[:, :, 2 * HIDDEN :]
            new = np.tanh(gates[:, :, 2 * HIDDEN :] + reset * carried)
            if trace is not None:
                trace.append((state, keep, reset, new, carried))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at each place: (place, window, language)."""
        scores = states[:, 0] @ self.outputs[0] + states[::-1, 1] @ self.outputs[1] + self.bias
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(-1, keepdims=True)

    def train(self, windows: np.ndarray, targets: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01) -> None:
        """Backpropagation through time: every byte of a window should tell the window's language."""
        rng = np.random.default_rng(1)
        weights = [self.inputs, self.recurrent, self.outputs, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for k in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            slopes = self._slopes(windows[pick], targets[pick])
            now = rate * min(1.0, 2 * (1 - k / (steps + 1)))
            for w, s, m, q in zip(weights, slopes, mean, square):
                m += 0.1 * (s - m)
                q += 0.01 * (s * s - q)
                w -= now * (m / (1 - 0.9**k)) / (np.sqrt(q / (1 - 0.99**k)) + 1e-7)

    def _slopes(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        trace: list = []
        states = self._run(windows, trace)
        real = (windows != 0).T[:, :, None].astype(np.float32)
        error = self._probabilities(states)
        error[:, np.arange(len(windows)), targets] -= 1
        error *= real / max(real.sum(), 1)
        errors = np.stack([error, error[::-1]], axis=1)
        outputs = np.einsum("tdbh,tdbk->dhk", states, errors, optimize=True)
        to_state = errors @ self.outputs.transpose(0, 2, 1)
        recurrent, inputs = np.zeros_like(self.recurrent), np.zeros_like(self.inputs)
        onward = np.zeros_like(states[0])
        at_input = np.empty((WINDOW, *states.shape[1:3], 3 * HIDDEN), np.float32)
        for t in range(WINDOW - 1, -1, -1):
            before, keep, reset, new, carried = trace[t]
            change = to_state[t] + onward
            at_new = change * (1 - keep) * (1 - new * new)
            at_keep = change * (before - new) * keep * (1 - keep)
            at_reset = at_new * carried * reset * (1 - reset)
            at_input[t] = np.concatenate((at_keep, at_reset, at_new), axis=-1)
            at_state = np.concatenate((at_keep, at_reset, at_new * reset), axis=-1)
            recurrent += before.transpose(0, 2, 1) @ at_state
            onward = change * keep + at_state @ self.recurrent.transpose(0, 2, 1)
        for d, order in enumerate((windows.T, windows.T[::-1])):
            one_hot = (order.reshape(-1, 1) == np.arange(256)).astype(np.float32)
            inputs[d] = one_hot.T @ at_input[:, d].reshape(-1, 3 * HIDDEN)
        return [inputs, recurrent, outputs, error.sum((0, 1))]

    def classify(self, texts: list[bytes]) -> np.ndarray:
        """Language probabilities of whole texts: the mean over all their bytes."""
        sizes = np.array([len(t) for t in texts])
        per_text = -(-sizes // WINDOW)
        windows = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, per_text)), np.uint8).reshape(-1, WINDOW)
        sums = np.zeros((len(windows), len(self.languages)))
        for at in range(0, len(windows), AT_ONCE):
            part = windows[at : at + AT_ONCE]
            found = self._probabilities(self._run(part))
            found *= (part != 0).T[:, :, None]
            sums[at : at + AT_ONCE] = found.sum(0)
        ends = np.cumsum(per_text)
        running = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)))
        whole = running[ends] - running[ends - per_text]
        return whole / np.maximum(whole.sum(1, keepdims=True), 1e-9)


def cut_windows(texts: list[bytes]) -> np.ndarray:
    """The first ``WINDOW`` bytes of each text, padded."""
    return np.frombuffer(b"".join(t[:WINDOW].ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)


def learn_languages(docs: DataFrame) -> ByteTagger | None:
    """Train on ``PIECES_A_DOC`` short pieces of up to ``DOCS_A_LANGUAGE`` documents a language.

    Takes ``doc_id``, ``text`` and ``lang``; documents of the test fold and those
    without a language or id are left out. Returns None if nothing is left.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.select("doc_id", "lang").where("lang is not null and doc_id is not null").where(~in_test_fold(F.col("doc_id")))
        .withColumn("turn", F.row_number().over(by_hash)).where(F.col("turn") <= DOCS_A_LANGUAGE)
        .select(F.col("doc_id").alias("chosen")).distinct()
    )
    text, room = F.col("text").cast("string"), F.greatest(F.length("text") - WINDOW, F.lit(1))
    pieces = [F.substring(text, (1 + F.pmod(F.xxhash64("doc_id", F.lit(k)), room)).cast("int"), F.lit(WINDOW)) for k in range(PIECES_A_DOC)]
    rows = (
        docs.where("lang is not null").join(chosen, F.col("doc_id") == F.col("chosen"), "left_semi")
        .select("lang", F.explode(F.array(*pieces)).alias("piece")).where(F.col("piece").rlike(r"\p{L}")).orderBy("lang", "piece").toArrow()
    )
    if not rows.num_rows:
        return None
    names, targets = np.unique(np.array(rows.column("lang").to_pylist()), return_inverse=True)
    model = ByteTagger(names.tolist())
    model.train(cut_windows([p.encode() for p in rows.column("piece").to_pylist()]), targets)
    return model


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or (not text.isascii() and any(map(str.isalpha, text.decode(errors="replace"))))


def _predict(model: ByteTagger | None):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                known = [i for i, t in enumerate(texts) if model and _has_letter(t)]
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if known:
                    found = model.classify([texts[i] for i in known])
                    scores[known] = found.max(1)
                    for i, best in zip(known, found.argmax(1)):
                        names[i] = model.languages[best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return work


def identify_languages(docs: DataFrame, model: ByteTagger | None) -> DataFrame:
    """The language of every whole text.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``lang_pred`` and ``score`` (the mean probability of that language
    over the text's bytes) for each input row, repeated rows included. A text
    that is null or has no letter gets ``und`` with score 0, as does every text
    if there was nothing to learn from.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each row of ``documents``, learned from its labelled rows."""
    docs = read(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
