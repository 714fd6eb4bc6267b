"""How far the sources of a language differ in their use of words.

Term counts of all sources stand in columns over one vocabulary. The vocabulary is reordered
so that equal counts lie together, and each column is kept as runs of equal values. Two
sources are then compared run by run instead of term by term: where the runs of both meet,
the difference of one term counts for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.llm.texts import as_bytes, slices, stored

MIN_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5

# Cells (terms times sources) of one part of the vocabulary, and counts held before they are sent on.
BLOCK_CELLS = 100_000
HELD_COUNTS = 200_000

# Everything but ASCII letters and non-ASCII bytes becomes a space; A-Z becomes a-z.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of each term and documents that hold it.

    Tasks add up their documents first, so a common term reaches the shuffle a few times only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def sums() -> pa.RecordBatch:
            sizes = [len(n) for n, _ in found.values()]
            groups = [np.repeat(np.array(names, object), sizes) for names in zip(*found)]
            terms = pa.array([term for n, _ in found.values() for term in n], pa.binary())
            counts = [count for n, _ in found.values() for count in n.values()]
            n_docs = [held[term] for n, held in found.values() for term in n]
            return pa.RecordBatch.from_arrays(
                [pa.array(groups[0], pa.string()), pa.array(groups[1], pa.string()), terms.cast(pa.string()),
                 pa.array(counts, pa.int64()), pa.array(n_docs, pa.int64())], ["lang", "source", "term", "n", "n_docs"])

        for batch in slices(batches):
            for group in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), as_bytes(batch)):
                words = group[2].translate(LETTERS).split()
                n, n_docs = found.setdefault(group[:2], (Counter(), Counter()))
                n.update(words)
                n_docs.update(set(words))
            if sum(len(n) for n, _ in found.values()) > HELD_COUNTS:
                yield sums()
                found.clear()
        if found:
            yield sums()

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1 on; exact for counts of any size."""
    parts = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * n_terms).cast("decimal(20,0)")
    return F.when(whole > 0, F.call_function("div", parts, whole) + 1)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and value of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return starts, values[starts]


def run_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Sum of the absolute differences of two columns of ``size`` values kept as runs."""
    bounds = np.union1d(a[0], b[0])
    x, y = (values[np.searchsorted(starts, bounds, side="right") - 1] for starts, values in (a, b))
    return int((np.abs(x - y) * np.diff(np.append(bounds, size))).sum())


def block_differences(cells: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of sources over one part of a language's vocabulary.

    ``cells`` has the share of each term that a source holds, ``groups`` every source with
    the share of a term that it lacks.
    """
    groups = groups.sort_values("source")
    names, numbers = groups["source"].to_numpy(), pd.Index(groups["source"])
    terms, distinct = pd.factorize(cells["term"])
    columns = np.repeat(groups["absent"].fillna(0).to_numpy(np.int64)[:, None], len(distinct), axis=1)
    columns[numbers.get_indexer(cells["source"]), terms] = cells["p"].to_numpy(np.int64)
    columns = columns[:, np.lexsort(columns)] if len(distinct) else columns
    runs = [runs_of(column) for column in columns]
    found = [(names[a], names[b], run_difference(runs[a], runs[b], len(distinct)))
             for a, b in combinations(range(len(names)), 2)]
    both = found + [(b, a, value) for a, b, value in found]
    return pd.DataFrame(both, columns=["source", "item", "value"]).assign(lang=groups["lang"].iloc[0])


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of ``docs`` differ.

    ``docs`` has text, lang and source; nulls count as empty. Terms are stretches of letters
    with A-Z as a-z, and a language keeps those in at least ``min_docs`` of its documents (rows).
    Each source, and each language as a whole, gives every kept term a smoothed share in
    billionths. Part ``pair`` has, for each other source of the language, the sum of the
    differences over all kept terms. Part ``term`` has the ``top_terms`` kept terms whose share in
    the source exceeds that in the language most. Ranks go by value, then item. A source
    without terms is compared like any other; a language without kept terms has differences
    of 0, and no documents give no rows. A language's sources all meet in one task, as each
    pair of them is a row of the result.
    """
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(named))
    kept = (counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n_lang"))
            .filter(F.col("n_docs") >= min_docs).select("lang", "term", "n_lang"))
    cells = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]))

    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = cells.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    by_lang = Window.partitionBy("lang")
    groups = (named.groupBy("lang", "source").agg(F.count("*").alias("n_rows"))
              .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "n_terms"])
              .withColumns({"total_lang": F.sum("total").over(by_lang), "n_sources": F.count("*").over(by_lang)})
              .withColumn("blocks", F.ceil(F.greatest(F.lit(1), F.col("n_terms") * F.col("n_sources") / BLOCK_CELLS))))
    groups = stored(groups.withColumn("absent", share(F.lit(0).cast("long"), F.col("total"), F.col("n_terms"))))

    shares = (cells.join(groups, ["lang", "source"])
              .withColumns({"p": share(F.col("n"), F.col("total"), F.col("n_terms")),
                            "q": share(F.col("n_lang"), F.col("total_lang"), F.col("n_terms")),
                            "block": F.pmod(F.xxhash64("term"), F.col("blocks"))}))
    every_block = groups.select("lang", "source", "absent", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    pairs = (shares.select("lang", "block", "source", "term", "p").groupBy("lang", "block")
             .cogroup(every_block.groupBy("lang", "block"))
             .applyInPandas(block_differences, "source string, item string, value long, lang string")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = shares.filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)
