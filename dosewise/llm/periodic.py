"""Stretches of words that repeat with a fixed period, such as a phrase said over and over.

Each word of a run occurs twice or more within it. So a word that occurs only once in a
segment of text belongs to no run there and splits the segment. The parts are split in the
same way until nothing changes; mostly little is left, and only that is scanned at all lags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosewise.llm.texts import as_bytes, slices

MIN_WORDS = 12

# Word pairs that are compared at a time.
PAIRS = 1 << 19

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(words: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """Rows (start, end) of the segments in which every word occurs at least twice.

    ``bounds`` has the start and end of each text in ``words``. Segments shorter than
    ``min_words`` are left out.
    """
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][again]] = order[:-1][again]
    after[order[:-1][again]] = order[1:][again]

    segments, stable = bounds, []
    while True:
        segments = segments[segments[:, 1] - segments[:, 0] >= min_words]
        if not len(segments):
            return np.concatenate(stable) if stable else segments
        sizes = segments[:, 1] - segments[:, 0]
        owner = np.repeat(np.arange(len(segments)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - segments[:, 0], sizes)
        frequent = (before[at] >= segments[owner, 0]) | (after[at] < segments[owner, 1])
        split = np.zeros(len(segments), bool)
        split[owner[~frequent]] = True
        stable.append(segments[~split])
        inside = frequent & split[owner]
        at, owner = at[inside], owner[inside]
        gap = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner) != 0)) + 1
        starts = np.append(0, gap)[:len(at)]
        ends = np.append(gap, len(at))[:len(at)]
        segments = np.column_stack([at[starts], at[ends - 1] + 1])


def gram_numbers(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each k, numbers that are equal where the 2**k words from there on are equal.

    Ends when all grams differ or would be longer than ``longest``.
    """
    numbers = [words]
    while 1 << len(numbers) <= longest:
        half, last = 1 << (len(numbers) - 1), numbers[-1].astype(np.int64)
        both = last[:-half] * (int(last.max()) + 1) + last[half:]
        distinct, grams = np.unique(both, return_inverse=True)
        if len(distinct) == len(both):
            break
        numbers.append(grams)
    return numbers


def matching_words(numbers: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` > ``a`` on are equal, or how many before them."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(numbers))):
        grams, size = numbers[level], 1 << level
        x, y = (a - length - size, b - length - size) if backwards else (a + length, b + length)
        inside = (x >= 0) & (y < len(grams))
        equal = np.zeros(len(a), bool)
        equal[inside] = grams[x[inside]] == grams[y[inside]]
        length += equal * size
    return length


def scan_lags(words: np.ndarray, longest: int, min_words: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``words``, none longer than ``longest``.

    A run of period q has at least 2 * q words, so it holds some multiple of q together with
    the word q further on. Only such pairs are compared, and extended where they match.
    """
    numbers, n = gram_numbers(words, longest), len(words)
    lags = np.arange(1, longest // 2 + 1)
    parts = np.flatnonzero(np.diff(np.cumsum((n - 1) // lags) // PAIRS)) + 1
    found = []
    for part in np.split(lags, parts):
        counts = (n - 1) // part
        lag = np.repeat(part, counts)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * lag
        match = words[at] == words[at + lag]
        at, lag = at[match], lag[match]
        start = at - matching_words(numbers, at, at + lag, backwards=True)
        end = at + lag + matching_words(numbers, at, at + lag, backwards=False)
        long = end - start >= np.maximum(min_words, 2 * lag)
        found.append(np.unique(np.column_stack([start, end, lag])[long], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch has all multiples of its period as periods, too; the smallest comes first.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    return runs[new]


def periodic_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, end, period) of the runs of all texts, by start, then period."""
    segments = surviving_segments(words, bounds, min_words)
    if not len(segments):
        return np.empty((0, 3), np.int64)
    # Segments stand side by side, each followed by a word that occurs nowhere else.
    sizes = segments[:, 1] - segments[:, 0] + 1
    firsts = np.cumsum(sizes) - sizes
    shift = np.repeat(segments[:, 0] - firsts, sizes)
    joined = np.append(words, 0)[np.arange(sizes.sum()) + shift].astype(np.int64)
    joined[firsts + sizes - 1] = int(words.max()) + 1 + np.arange(len(segments))
    runs = scan_lags(joined, int(sizes.max()) - 1, min_words)
    runs[:, :2] += shift[runs[:, :1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs(doc_id, text)``.

    Words end at ASCII white space and are numbered from 0. A run is a stretch of at least
    ``min_words`` words and two periods in which words one period apart are equal, and which
    neither neighbour extends; ``period`` is the smallest one. ``runs`` lists start, length and
    period by start, then period. ``collapsed`` has the words, joined by single spaces, without
    those that only repeat: a run keeps its first period. A null or empty text has no words and
    no runs, and its ``collapsed`` is empty. Repeated rows are handled one by one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.split() if text else [] for text in as_bytes(batch)]
            sizes = np.array([len(words) for words in texts])
            ends = np.cumsum(sizes)
            every = pa.array([word for words in texts for word in words], pa.binary())
            numbers = np.asarray(every.dictionary_encode().indices)
            runs = periodic_runs(numbers, np.column_stack([ends - sizes, ends]), min_words)
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            steps = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.add.at(steps, runs[:, 1], -1)
            kept = np.cumsum(steps)[:-1] == 0
            for row in np.unique(owner):
                stay = kept[ends[row] - sizes[row]:ends[row]]
                texts[row] = [texts[row][i] for i in np.flatnonzero(stay)]
            places = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - (ends - sizes)[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                fields=list(RUN_TYPE))
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), places),
                 pa.array([b" ".join(words).decode() for words in texts], pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
