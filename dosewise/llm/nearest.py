"""Exact search for the largest inner products, dimension block by dimension block.

Candidates lie in vertical layout: a block of dimensions holds the values of all candidates
side by side. After each block, the length of what remains of both vectors bounds how much
the product can still change; candidates that cannot reach the best ones are cast out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.llm.texts import stored

BLOCK_DIMENSIONS = 16

# Queries that are broadcast at a time.
QUERY_ROWS = 8192


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as long; null if any part is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def remaining_mass(rows: np.ndarray) -> np.ndarray:
    """Length of each row's part from every block on, and 0 at the end: blocks + 1 columns."""
    squares = np.add.reduceat(rows.astype(float) ** 2, np.arange(0, rows.shape[1], BLOCK_DIMENSIONS), axis=1)
    rest = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([rest, np.zeros((len(rows), 1))])) * (1 + 1e-9)


def search_block(query: np.ndarray, mass: np.ndarray, layout: list[np.ndarray], rest: np.ndarray,
                 alive: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and products of the candidates that may be among the best ``k``.

    ``layout`` has one array (dimensions x candidates) per block, ``rest`` the candidates'
    remaining mass (blocks + 1 x candidates), and ``floor`` a product that ``k`` candidates
    of earlier calls reach.
    """
    partial = np.zeros(len(alive), layout[0].dtype)
    for number, block in enumerate(layout):
        part = query[number * BLOCK_DIMENSIONS:number * BLOCK_DIMENSIONS + len(block)]
        whole = len(alive) == block.shape[1]
        partial = partial + part @ (block if whole else block[:, alive])
        slack = mass[number + 1] * (rest[number + 1] if whole else rest[number + 1][alive])
        if len(alive) >= k:
            floor = max(floor, np.partition(partial - slack, -k)[-k])
        stay = partial + slack >= floor
        if not stay.all():
            alive, partial = alive[stay], partial[stay]
    return alive, partial


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates of the largest inner product with
    each query, but for those of its own vec_id; fewer if there are fewer.

    Both tables have vec_id and ``vector`` (array of long). Ties go to the smaller vec_id.
    Rows with a null vec_id or vector take no part, and only vectors of the same number of
    components are compared. Products must fit in 64 bits. Repeated candidates count one by
    one. Repeated queries give one result; a vec_id with several vectors gives one for each.
    """
    rows = [t.select("vec_id", "vector").filter("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
            for t in (candidates, queries)]
    rows[1] = stored(rows[1].distinct().withColumn("query", F.monotonically_increasing_id()))
    parts = max(1, math.ceil(rows[1].count() / QUERY_ROWS))
    found = None
    for part in range(parts):
        by_size: dict[int, tuple[list, list, list]] = {}
        for row in rows[1].filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toLocalIterator():
            for values, value in zip(by_size.setdefault(len(row["vector"]), ([], [], [])), (row["vec_id"], row["vector"], row["query"])):
                values.append(value)
        sent = candidates.sparkSession.sparkContext.broadcast(
            {n: (np.array(ids), np.array(vectors, np.int64), np.array(numbers)) for n, (ids, vectors, numbers) in by_size.items()})
        best = stored(_search(rows[0], sent, k))
        sent.unpersist()
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(candidates: DataFrame, sent, k: int) -> DataFrame:
    """The best ``k`` of each query among the candidates of each task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = {n: [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids) for n, (ids, _, _) in queries.items()}
        masses = {n: remaining_mass(vectors) for n, (_, vectors, _) in queries.items()}
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(np.asarray(vectors.offsets))
            ids = np.asarray(batch.column("vec_id"), np.int64)
            for n in set(sizes.tolist()) & set(queries):
                own = ids[sizes == n]
                table = np.asarray(vectors.filter(pa.array(sizes == n)).flatten(), np.int64).reshape(-1, n)
                largest = float(max(np.abs(table).max(), np.abs(queries[n][1]).max()))
                exact = np.float64 if largest ** 2 * n < 2 ** 52 else np.int64  # either gives exact sums here
                rest = np.ascontiguousarray(remaining_mass(table).T)
                layout = [np.ascontiguousarray(table[:, a:a + BLOCK_DIMENSIONS].T.astype(exact))
                          for a in range(0, n, BLOCK_DIMENSIONS)]
                everyone = np.arange(len(own))
                for q, (query_id, vector) in enumerate(zip(*queries[n][:2])):
                    scores, names = best[n][q]
                    floor = scores[k - 1] if len(scores) >= k else -np.inf
                    spare = np.count_nonzero(own == query_id)  # its own rows take up places, then go
                    at, products = search_block(
                        vector.astype(exact), masses[n][q], layout, rest, everyone, k + spare, floor)
                    at, products = at[own[at] != query_id], products[own[at] != query_id]
                    scores = np.concatenate([scores, products.astype(np.int64)])
                    names = np.concatenate([names, own[at]])
                    top = np.lexsort((names, -scores))[:k]
                    best[n][q] = scores[top], names[top]
        for n, (ids, _, numbers) in queries.items():
            counts = [len(scores) for scores, _ in best[n]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(numbers, counts)), pa.array(np.repeat(ids, counts)),
                 pa.array(np.concatenate([b[1] for b in best[n]])), pa.array(np.concatenate([b[0] for b in best[n]]))],
                ["query", "query_id", "vec_id", "score"])

    return candidates.mapInArrow(search, "query long, query_id long, vec_id long, score long")
