"""Language of documents by a bidirectional gated recurrent network over bytes.

The network is trained in NumPy by backpropagation through time. It labels every byte of a
text, window by window, and the document gets the language of the largest mean probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.llm.texts import as_bytes, slices

UNDETERMINED = "und"

# Documents per language that training takes at most.
TRAINING_DOCS = 200

# A long training text is reduced to this many parts of this many bytes.
SAMPLED_PARTS = 32
SAMPLED_BYTES = 256

UNITS = 8
TRAINING_STEPS = 250
TRAINING_WINDOW = 32
WINDOW_BYTES = 64
WINDOWS_AT_ONCE = 4096

LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (LETTER.search(text) is not None or (not text.isascii() and any(map(str.isalpha, text.decode()))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(0.5 * x)
    x *= 0.5
    x += 0.5
    return x


def gru(inputs: np.ndarray, recurrent: np.ndarray, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (steps x rows x units) of one direction over byte codes (steps x rows).

    ``inputs`` (3 x 256 x units) has each byte's share of the reset gate, update gate and
    candidate state, and ``recurrent`` (3 x units x units) that of the previous state.
    ``trace`` collects what the backward pass needs.
    """
    state = np.zeros((codes.shape[1], recurrent.shape[1]), np.float32)
    states = np.empty((*codes.shape, recurrent.shape[1]), np.float32)
    for step, row in enumerate(codes):
        x, s = np.take(inputs, row, axis=1), np.matmul(state, recurrent)
        reset, update = _sigmoid(x[:2] + s[:2])
        fresh = np.tanh(x[2] + reset * s[2])
        if trace is not None:
            trace.append((state, reset, update, fresh, s[2]))
        state = fresh + update * (state - fresh)
        states[step] = state
    return states


def gru_gradients(recurrent: np.ndarray, codes: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``recurrent``, from those of the states."""
    carried = np.zeros_like(slopes[0])
    by_recurrent = np.zeros_like(recurrent)
    by_input = np.empty((3, *slopes.shape), np.float32)
    for step in range(len(codes) - 1, -1, -1):
        before, reset, update, fresh, part = trace[step]
        slope = slopes[step] + carried
        by_fresh = slope * (1 - update) * (1 - fresh * fresh)
        by_update = slope * (before - fresh) * update * (1 - update)
        by_reset = by_fresh * part * reset * (1 - reset)
        by_input[:, step] = by_reset, by_update, by_fresh
        by_state = np.stack([by_reset, by_update, by_fresh * reset])
        by_recurrent += before.T @ by_state
        carried = slope * update + (by_state @ recurrent.transpose(0, 2, 1)).sum(axis=0)
    shown = np.zeros((codes.size, 256), np.float32)
    shown[np.arange(codes.size), codes.ravel()] = 1
    return shown.T @ by_input.reshape(3, codes.size, -1), by_recurrent


class ByteLabeller:
    """The network: a forward and a backward layer, and a softmax over languages per byte."""

    def __init__(self, languages: list[str], seed: int = 5) -> None:
        self.languages = languages
        rng = np.random.default_rng(seed)
        shapes = [(3, 256, UNITS), (3, UNITS, UNITS)] * 2 + [(len(languages), UNITS)] * 2 + [(len(languages), 1)]
        self.weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]

    def label(self, codes: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (languages x steps x rows) at each byte, and the states of both layers."""
        first, first_loop, last, last_loop, first_out, last_out, bias = self.weights
        ahead = gru(first, first_loop, codes, traces[0]).reshape(codes.size, -1)
        back = gru(last, last_loop, codes[::-1], traces[1])[::-1].reshape(codes.size, -1)
        scores = np.exp(np.clip(first_out @ ahead.T + last_out @ back.T + bias, -30, 30))
        return (scores / scores.sum(axis=0)).reshape(-1, *codes.shape), ahead, back

    def gradients(self, codes: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy over all bytes; ``targets`` has each row's language."""
        traces: tuple[list, list] = ([], [])
        chances, ahead, back = self.label(codes, traces)
        chances[targets, :, np.arange(len(targets))] -= 1
        slopes = chances.reshape(len(chances), -1) / codes.size
        by_ahead, by_back = ((slopes.T @ out).reshape(*codes.shape, -1) for out in self.weights[4:6])
        return [*gru_gradients(self.weights[1], codes, traces[0], by_ahead),
                *gru_gradients(self.weights[3], codes[::-1], traces[1], by_back[::-1]),
                slopes @ ahead, slopes @ back, slopes.sum(axis=1, keepdims=True)]

    def fit(self, texts: list[bytes], targets: np.ndarray, steps: int = TRAINING_STEPS, rows: int = 256,
            rate: float = 0.02, seed: int = 6) -> None:
        """Adam over random windows; each language is drawn equally often."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(targets == k) for k in range(len(self.languages))]
        padded = [np.frombuffer(t.ljust(TRAINING_WINDOW), np.uint8) for t in texts]
        means = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            labels = rng.integers(0, len(groups), rows)
            chosen = [padded[rng.choice(groups[k])] for k in labels]
            starts = [rng.integers(0, len(t) - TRAINING_WINDOW + 1) for t in chosen]
            codes = np.stack([t[a:a + TRAINING_WINDOW] for t, a in zip(chosen, starts)], 1)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, (mean, square), slope in zip(self.weights, means, self.gradients(codes, labels)):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text, none of them empty."""
        counts = np.array([-(-len(t) // WINDOW_BYTES) for t in texts])
        codes = np.frombuffer(b"".join(t.ljust(n * WINDOW_BYTES) for t, n in zip(texts, counts.tolist())),
                              np.uint8).reshape(-1, WINDOW_BYTES)
        sizes = np.full(len(codes), WINDOW_BYTES)
        lengths = np.array([len(t) for t in texts])
        sizes[np.cumsum(counts) - 1] = lengths - (counts - 1) * WINDOW_BYTES
        sums = np.empty((len(codes), len(self.languages)))
        for start in range(0, len(codes), WINDOWS_AT_ONCE):
            part = slice(start, start + WINDOWS_AT_ONCE)
            inside = np.arange(WINDOW_BYTES)[:, None] < sizes[part]
            chances = self.label(np.ascontiguousarray(codes[part].T))[0]
            sums[part] = (chances * inside).sum(axis=1).T
        return np.add.reduceat(sums, np.cumsum(counts) - counts) / lengths[:, None]


def train(docs: DataFrame, most_docs: int = TRAINING_DOCS) -> ByteLabeller:
    """Fits the network on at most ``most_docs`` documents of each language in
    ``docs(doc_id, text, lang)``: those of the smallest hash. Rows with a null part or without
    a letter teach nothing. Of a long text only ``SAMPLED_PARTS`` parts reach the driver. Without
    documents an untrained network is returned; documents that teach nothing are an error."""
    usable = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = usable.select("doc_id", "lang").withColumn("place", place).filter(F.col("place") <= most_docs)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Evenly spaced parts of each text with a letter, enough to draw windows from."""
        for batch in slices(batches):
            parts = []
            for text in as_bytes(batch):
                steps = range(0, len(text), max(SAMPLED_BYTES, -(-len(text) // SAMPLED_PARTS)))
                parts.append(b"".join(text[a:a + SAMPLED_BYTES] for a in steps) if has_letter(text) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("doc_id").cast(pa.int64()), pa.array(parts, pa.binary())],
                ["lang", "doc_id", "part"])

    rows = (usable.select("doc_id", "text", "lang")
            .join(F.broadcast(sample.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
            .mapInArrow(windows, "lang string, doc_id long, part binary").filter("part IS NOT NULL").collect())
    rows = sorted((r["lang"], r["doc_id"], bytes(r["part"])) for r in rows)
    if not rows and docs.isEmpty():
        return ByteLabeller([UNDETERMINED])
    if not rows:
        raise ValueError("no document has a language to learn from")
    languages = sorted({r[0] for r in rows})
    model = ByteLabeller(languages)
    model.fit([r[2] for r in rows], np.array([languages.index(r[0]) for r in rows]))
    return model


def predict_language(docs: DataFrame, model: ByteLabeller) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs(doc_id, text)``.

    ``score`` is the mean probability of the predicted language. A text that is null or has
    no letter gets ``und`` and 0. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = sent.value
        for batch in slices(batches):
            texts = as_bytes(batch)
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            clear = [i for i, t in enumerate(texts) if has_letter(t)]
            if clear:
                chances = network.pooled([texts[i] for i in clear])
                scores[clear] = np.clip(chances.max(axis=1), 0, 1)
                for i, best in zip(clear, chances.argmax(axis=1)):
                    names[i] = network.languages[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(names), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, lang_pred string, score double")
