"""Benchmark passages in documents, found by winnowing.

Of every ``WINDOW`` neighbouring word k-grams the one with the smallest hash is kept as a
fingerprint, in documents and benchmark items alike. Any shared run of
``WINDOW + GRAM - 1`` words then shares a fingerprint, so joining the fingerprints misses no
such run. Each joined fingerprint is extended to the runs of ``RUN`` words around it, which
are compared word by word. Equal runs of the benchmark are kept once, with the items that hold
them, so the work grows with the length of a text, however often it repeats itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.texts import ALPHANUMERIC, as_bytes, slices, stored

RUN = 10
GRAM = 5
WINDOW = RUN - GRAM + 1

# Benchmark text that one broadcast index may hold. A larger benchmark is read in parts of
# this size, each joined with all documents.
INDEX_BYTES = 32_000_000


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(ALPHANUMERIC).split() if text else []


def gram_hashes(values: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring word values, or of those at ``starts``."""
    n = max(0, len(values) - size + 1) if starts is None else len(starts)
    out = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        out = (out ^ (values[i:i + n] if starts is None else values[starts + i])) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` neighbours, the last one of ties."""
    if len(hashes) < window:
        return np.arange(0)
    if window == 1:
        return np.arange(len(hashes))
    turned = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    chosen = np.zeros(len(hashes), bool)
    chosen[np.arange(len(turned)) + window - 1 - turned.argmin(axis=1)] = True
    return np.flatnonzero(chosen)


def among(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


@dataclass
class RunTable:
    """Distinct runs of ``run`` words of some benchmark items."""

    run: int
    gram: int
    window: int
    prints: np.ndarray  # sorted fingerprints
    keys: np.ndarray    # sorted hashes of the runs
    places: np.ndarray  # where each run begins in the benchmark's words
    groups: np.ndarray  # number of the set of items that hold each run
    items: list[np.ndarray]


class BenchmarkIndex:
    """Fingerprints and runs of benchmark items.

    Items of fewer than ``RUN`` words match as a whole; they are indexed by one gram of
    their own length.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str | None] = []
        texts = []
        for name, text in items:
            if words := words_of(text):
                self.names.append(name)
                texts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32))
        self.words = np.concatenate([*texts, np.empty(0, np.int32)])
        rng = np.random.default_rng(7)
        self.values = rng.integers(1, 2**63, len(self.vocabulary) + 1, dtype=np.uint64)
        marks = rng.integers(1, 2**63, len(texts) + 1, dtype=np.uint64)
        by_run, begin = defaultdict(list), 0
        for item, words in enumerate(texts):
            by_run[min(RUN, len(words))].append((item, begin, words))
            begin += len(words)
        self.tables = [self._table(run, chosen, marks) for run, chosen in sorted(by_run.items())]

    def _table(self, run: int, chosen: list[tuple[int, int, np.ndarray]], marks: np.ndarray) -> RunTable:
        gram, window = (GRAM, WINDOW) if run == RUN else (run, 1)
        prints, keys, owners, places = [], [], [], []
        for item, begin, words in chosen:
            values = self.values[words]
            grams = gram_hashes(values, gram)
            prints.append(np.unique(grams[winnow(grams, window)]))
            distinct, first = np.unique(gram_hashes(values, run), return_index=True)
            keys.append(distinct)
            owners.append(np.full(len(distinct), item))
            places.append(begin + first)
        keys, owners, places = map(np.concatenate, (keys, owners, places))
        order = np.argsort(keys, kind="stable")
        owners, places = owners[order], places[order]
        keys, starts, sizes = np.unique(keys[order], return_index=True, return_counts=True)
        # Runs of one passage are mostly held by the same items, so each such set is kept once.
        _, first, groups = np.unique(np.add.reduceat(marks[owners], starts), return_index=True, return_inverse=True)
        items = [owners[starts[i]:starts[i] + sizes[i]] for i in first]
        return RunTable(run, gram, window, np.unique(np.concatenate(prints)), keys, places[starts], groups, items)

    def hits(self, words: np.ndarray) -> Iterator[tuple[RunTable, np.ndarray, np.ndarray]]:
        """For each table, where its runs begin in a sequence of word numbers, and the numbers
        of the sets of items that hold them."""
        values = self.values[words]
        for table in self.tables:
            grams = gram_hashes(values, table.gram)
            at = winnow(grams, table.window)
            at = at[among(table.prints, grams[at])[1]]
            near = np.zeros(max(0, len(words) - table.run + 1), bool)
            for back in range(table.window):  # every run that has the fingerprint among its grams
                starts = at - back
                near[starts[(starts >= 0) & (starts < len(near))]] = True
            starts = np.flatnonzero(near)
            slots, same = among(table.keys, gram_hashes(values, table.run, starts))
            starts, slots = starts[same], slots[same]
            same = np.ones(len(starts), bool)
            for i in range(table.run):
                same &= words[starts + i] == self.words[table.places[slots] + i]
            yield table, starts[same], table.groups[slots[same]]


def _scan(docs: DataFrame, index) -> DataFrame:
    """row, doc_id, n_words, runs (start, end) and items of each row of ``docs(row, doc_id, text)``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in slices(batches):
            numbers, ends = [], []
            for text in as_bytes(batch):
                numbers.extend(map(known.vocabulary.get, words_of(text), repeat(0)))
                ends.append(len(numbers))
                numbers.append(0)  # no run crosses from one document into the next
            ends = np.array(ends)
            starts = np.concatenate([[0], ends[:-1] + 1])
            runs = [[] for _ in ends]
            items = [set() for _ in ends]
            depth = np.zeros(len(numbers) + 1, np.int32)
            for table, begins, groups in known.hits(np.array(numbers, np.int32)):
                depth[begins] += 1
                depth[begins + table.run] -= 1
                for doc, group in np.unique(np.stack([np.searchsorted(ends, begins), groups], 1), axis=0):
                    items[doc].update(known.names[i] for i in table.items[group])
            edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
            for start, end in zip(edges[::2], edges[1::2]):
                doc = int(np.searchsorted(ends, start))
                runs[doc].append({"start": int(start - starts[doc]), "end": int(end - starts[doc])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id").cast(pa.int64()), pa.array(ends - starts, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string()))],
                ["row", "doc_id", "n_words", "runs", "items"])

    return docs.mapInArrow(
        scan, "row long, doc_id long, n_words long, runs array<struct<start:long,end:long>>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_words, n_hit (words inside shared runs), runs
    (start and end, in words, of each stretch of such words), items (identifiers as sorted text) and contaminated.

    A shared run has at least ``RUN`` words, or all words of a shorter benchmark item. A null
    or empty text has no words, an item without words matches nothing, and an item without
    an identifier marks words only. Repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / index_bytes))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if parts > 1:  # the results of a row are put together by its number, which must not change
        docs = stored(docs)
    found = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = BenchmarkIndex([(r["name"], r["text"] and r["text"].encode()) for r in rows])
        found.append(_scan(docs, docs.sparkSession.sparkContext.broadcast(index)))
    merged = found[0]
    if parts > 1:
        for more in found[1:]:
            merged = merged.union(more)
        merged = merged.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.aggregate(
        F.array_sort("runs"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], r["end"]).alias("upto")),
        lambda a: a["n"])
    return merged.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort("runs").alias("runs"), "items",
                         (F.size("runs") > 0).alias("contaminated"))
