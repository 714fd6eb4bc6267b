"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees which telling words
and word beginnings a text holds, and the probabilities of the categories before its own.
While training, those probabilities come from models that did not see the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.texts import ALPHANUMERIC, as_bytes, slices

# Labelled rows that training takes at most: those of the smallest hash of their doc_id.
TRAINING_ROWS = 6000
FEATURES = 600
FOLDS = 5
LIMIT = 0.5

# Lengths, in bytes, of the word beginnings that count as features beside whole words.
STEMS = range(4, 9)


def features_of(word: bytes) -> list[bytes]:
    """The word with an end mark, and its beginnings."""
    return [word + b"$", *(word[:n] for n in STEMS if len(word) >= n)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the constant, which
    the penalty leaves out."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p) + 1e-6).astype(x.dtype)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Category:
    """One link of the chain: features with their weights, then those of earlier categories."""

    name: str
    features: dict[bytes, int]
    weights: np.ndarray

    def score(self, found: list[int], earlier: list[float]) -> float:
        n = len(self.features)
        total = self.weights[found].sum() + np.dot(self.weights[n:-1], earlier) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class FeatureTable:
    """The features of all training texts by number, and each text as an array of numbers."""

    def __init__(self, texts: list[bytes]) -> None:
        numbers: dict[bytes, int] = {}
        of_word: dict[bytes, np.ndarray] = {}
        self.docs = []
        for text in texts:
            parts = [np.empty(0, np.int32)]
            for word in text.split():
                if word not in of_word:
                    of_word[word] = np.array([numbers.setdefault(f, len(numbers)) for f in features_of(word)], np.int32)
                parts.append(of_word[word])
            self.docs.append(np.unique(np.concatenate(parts)))
        self.names = list(numbers)

    def telling(self, rows: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` features whose presence departs furthest from the category's share."""
        def count(chosen: np.ndarray) -> np.ndarray:
            return np.bincount(np.concatenate([np.empty(0, np.int32), *(self.docs[i] for i in chosen)]).astype(np.int64), minlength=len(self.names))

        present, positive = count(rows), count(rows[y > 0])
        strength = np.where(present >= 3, (positive - present * y.mean()) ** 2 / np.maximum(present, 1), 0)
        best = np.argsort(-strength, kind="stable")[:most]
        return np.sort(best[strength[best] > 0])


def fit_category(name: str, table: FeatureTable, rows: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> Category:
    """Fits one link of the chain on the given rows; ``earlier`` and ``y`` are theirs."""
    chosen = table.telling(rows, y, FEATURES)
    x = np.zeros((len(rows), len(chosen) + earlier.shape[1]), np.float32)
    for row, doc in enumerate(rows):
        x[row, :len(chosen)] = np.isin(chosen, table.docs[doc])
    x[:, len(chosen):] = earlier
    return Category(name, {table.names[f]: i for i, f in enumerate(chosen)}, fit_logistic(x, y))


def fit_chain(texts: list[bytes], labels: dict[str, np.ndarray]) -> list[Category]:
    """One classifier per category, in the order of ``labels``; a text is its words."""
    table = FeatureTable(texts)
    everyone = np.arange(len(texts))
    chain, earlier = [], np.zeros((len(texts), 0))
    for name, y in labels.items():
        chain.append(fit_category(name, table, everyone, earlier, y))
        if len(chain) == len(labels):
            break
        unseen = np.zeros(len(texts))
        for fold in range(FOLDS):
            rows = everyone[everyone % FOLDS != fold]
            if not len(rows):
                continue
            model = fit_category(name, table, rows, earlier[rows], y[rows])
            for i in everyone[fold::FOLDS]:
                names = (table.names[f] for f in table.docs[i])
                unseen[i] = model.score([model.features[f] for f in names if f in model.features], earlier[i])
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, str], most_rows: int = TRAINING_ROWS) -> list[Category]:
    """Fits a chain on at most ``most_rows`` labelled documents.

    ``categories`` maps each category's name to the SQL condition over ``labels`` that states
    it. Rows with a null doc_id or an undefined condition are left out. A document labelled
    several times belongs to a category if any of its labels says so. Without documents there
    is nothing to score, and a chain that knows no feature is returned; documents without any
    label are an error.
    """
    wanted = labels.select("doc_id", *(F.expr(rule).cast("int").alias(f"_{i}") for i, rule in enumerate(categories.values())))
    settled = wanted.dropna().groupBy("doc_id").agg(*(F.max(f"_{i}").alias(f"_{i}") for i in range(len(categories))))
    sample = settled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            distinct = [b" ".join(sorted(set((t or b"").translate(ALPHANUMERIC).split()))) for t in as_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(distinct, pa.binary())], ["doc_id", "words"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
            .mapInArrow(words, "doc_id long, words binary").join(sample, "doc_id").collect())
    rows.sort(key=lambda r: r["doc_id"])
    targets = {name: np.array([r[f"_{i}"] for r in rows], float) for i, name in enumerate(categories)}
    if not rows and docs.isEmpty():
        return [Category(name, {}, np.zeros(i + 1)) for i, name in enumerate(categories)]
    if not rows:
        raise ValueError("no document has a label to learn from")
    return fit_chain([bytes(r["words"]) for r in rows], targets)


def score_toxicity(docs: DataFrame, chain: list[Category], limit: float = LIMIT) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, the probability of each category
    as ``p_<name>``, and toxic: whether the last category's reaches ``limit``.

    A null or empty text has no words; it is never toxic and its probabilities are 0. Other
    columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = sent.value
        known = set().union(*(m.features for m in models))
        plain: set[bytes] = set()  # words met before that hold no feature
        telling: dict[bytes, list[bytes]] = {}
        for batch in slices(batches):
            scores = []
            for text in as_bytes(batch):
                words = set(text.translate(ALPHANUMERIC).split()) if text else set()
                found = set()
                for word in words - plain:
                    features = telling.get(word)
                    if features is None:
                        features = [f for f in features_of(word) if f in known]
                        if features:
                            telling[word] = features
                        else:
                            plain.add(word)
                    found.update(features)
                row: list[float] = []
                for model in models:
                    row.append(model.score([model.features[f] for f in found if f in model.features], row) if words else 0.0)
                scores.append(row)
            if len(plain) + len(telling) > 1_000_000:
                plain, telling = set(), {}
            table = np.array(scores).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, table), pa.array(table[-1] >= limit)],
                ["doc_id", *(f"p_{m.name}" for m in models), "toxic"])

    columns = "".join(f", `p_{m.name}` double" for m in chain)
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long{columns}, toxic boolean")
