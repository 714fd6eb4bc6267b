"""Removal of lines that repeat across documents, through minimal perfect hash indexes.

The hashes of repeated lines are spread over shards. Each shard stores a minimal perfect hash
over its lines once, with plain arrays for the fingerprint, the number of documents and the
last document of each line. Blocks of documents then probe these arrays with their own line
hashes, most of which belong to no repeated line.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dosewise.llm.texts import as_bytes, slices, stored

MIN_CHARS = 40
MIN_DOCS = 5
SHARD_LINES = 200_000

# Line hashes of documents that one task looks up in one shard.
PROBED_LINES = 2_000_000

ASCII_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, int]]:
    """(line number, signed key) of each line of at least ``min_chars`` code points, once
    stripped of ASCII white space at both ends; A-Z count as a-z."""
    for number, line in enumerate(text.lower().split(b"\n")):
        line = line.strip(ASCII_SPACE)
        if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
            yield number, xxhash.xxh3_64_intdigest(line) - (1 << 63)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1 without storing them.

    Each level has a bit per slot. Keys that are alone in their slot set its bit, the others
    go on to the next level; a key's number is the count of set bits before its own. A
    fingerprint tells keys of the index from others.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys, 0
        while len(left):
            size = 2 * len(left)
            slots = _mixed(left, len(self.levels)) % np.uint64(size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            self.levels.append((alone, before + np.cumsum(alone) - 1))
            left, before = left[~alone[slots]], before + int(alone.sum())
        self.fingerprints = np.zeros(len(keys), np.uint64)
        self.fingerprints[self._slots(keys)] = _mixed(keys, -1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            slots = _mixed(keys[left], level) % np.uint64(len(alone))
            hit = alone[slots]
            found[left[hit]] = ranks[slots[hit]]
            left = left[~hit]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 where its fingerprint is not the one stored."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _mixed(keys[known], -1)
        return np.where(known, slots, -1)


def _blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per slice of documents: its number, and the documents and hashes of their long
    lines. ``repeated`` tells documents whose doc_id has several rows in ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            owners, repeated, keys = [], [], []
            for doc, again, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "repeated")), as_bytes(batch)):
                if doc is not None and text:
                    found = {key for _, key in line_keys(text, min_chars)}
                    owners += [doc] * len(found)
                    repeated += [again] * len(found)
                    keys += found
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([owners], pa.list_(pa.int64())),
                 pa.array([repeated], pa.list_(pa.bool_())), pa.array([keys], pa.list_(pa.int64()))],
                ["block", "owners", "repeated", "keys"])
            block += 1

    return docs.select("doc_id", "repeated", "text").mapInArrow(
        scan, "block long, owners array<long>, repeated array<boolean>, keys array<long>")


def _line_counts(blocks: DataFrame) -> DataFrame:
    """(key, n_docs, last_doc) of each block's distinct lines, so that a line held by very many
    documents is a few rows only. Documents of several rows are counted one by one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in zip(*(batch.column(c) for c in ("owners", "repeated", "keys"))):
                owners, repeated, keys = (x.values.to_numpy(zero_copy_only=False) for x in columns)
                once, order = ~repeated, np.argsort(keys[~repeated], kind="stable")
                distinct, starts, n_docs = np.unique(keys[once][order], return_index=True, return_counts=True)
                last = np.maximum.reduceat(owners[once][order], starts) if len(starts) else distinct
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(distinct, keys[repeated])), pa.array(np.append(n_docs, np.ones(repeated.sum(), np.int64))),
                     pa.array(np.append(last, owners[repeated])), pa.array(np.append(np.zeros(len(distinct), bool), repeated[repeated]))],
                    ["key", "n_docs", "last_doc", "repeated"])

    counts = blocks.select("owners", "repeated", "keys").mapInArrow(count, "key long, n_docs long, last_doc long, repeated boolean")
    return counts.filter("NOT repeated").union(counts.filter("repeated").distinct()).drop("repeated")


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """(shard, index): the stored arrays of each shard of ``lines(key, n_docs, last_doc)``."""
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        keys = shard["key"].to_numpy()
        index = PerfectHash(keys)
        slots = index.find(keys)
        counts, keepers = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        counts[slots], keepers[slots] = shard["n_docs"], shard["last_doc"]
        return pd.DataFrame({"shard": shard["shard"][:1], "index": [pickle.dumps((index, counts, keepers))]})

    return (lines.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard")
            .applyInPandas(build, "shard long, index binary"))


def _probes(blocks: DataFrame, shards: int, parts: int) -> DataFrame:
    """The distinct line hashes of each block, one row per shard that they belong to."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys in zip(batch.column("block").to_pylist(), batch.column("keys")):
                keys = np.unique(keys.values.to_numpy())
                owner = keys % shards
                order = np.argsort(owner, kind="stable")
                names, starts = np.unique(owner[order], return_index=True)
                offsets = pa.array(np.append(starts, len(keys)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.full(len(names), block % parts)), pa.array(np.full(len(names), block)),
                     pa.ListArray.from_arrays(offsets, pa.array(keys[order]))], ["shard", "part", "block", "keys"])

    return blocks.select("block", "keys").mapInArrow(spread, "shard long, part long, block long, keys array<long>")


def _look_up(probes: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The repeated lines among the hashes of some blocks."""
    if probes.empty or shard.empty:
        return pd.DataFrame({"in_block": [], "key": [], "keeper": []}, dtype=np.int64)
    index, _, keepers = pickle.loads(shard["index"].iloc[0])
    keys = np.concatenate(probes["keys"].to_numpy())
    slots = index.find(keys)
    known = slots >= 0
    return pd.DataFrame({"in_block": np.repeat(probes["block"].to_numpy(), probes["keys"].map(len))[known],
                         "key": keys[known], "keeper": keepers[slots[known]]})


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, dropped): hashes of the lines to drop, for documents that lose any."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    several = stored(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
                     .select(F.col("doc_id").alias("several_id")))
    if several.isEmpty():
        docs = docs.withColumn("repeated", F.lit(False))
    else:
        docs = docs.join(several, F.col("doc_id") == F.col("several_id"), "left").withColumn("repeated", F.col("several_id").isNotNull())
    blocks = stored(_blocks(docs, min_chars))
    lines = stored(_line_counts(blocks).groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
                   .filter(F.col("n_docs") >= min_docs))
    shards = max(1, math.ceil(lines.count() / SHARD_LINES))
    probed = blocks.agg(F.sum(F.size("keys"))).first()[0] or 0
    parts = max(1, math.ceil(probed / shards / PROBED_LINES))
    index = stored(line_index(lines, shards)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))

    common = (_probes(blocks, shards, parts).groupBy("shard", "part").cogroup(index.groupBy("shard", "part"))
              .applyInPandas(_look_up, "in_block long, key long, keeper long")
              .groupBy("in_block").agg(F.collect_list("key").alias("common"), F.collect_list("keeper").alias("keepers")))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                owners, keys, common, keepers = (
                    batch.column(c)[row].values.to_numpy() for c in ("owners", "keys", "common", "keepers"))
                order = np.argsort(common)
                at = order[np.minimum(np.searchsorted(common, keys, sorter=order), len(common) - 1)]
                gone = (common[at] == keys) & (keepers[at] != owners)
                yield pa.RecordBatch.from_arrays([pa.array(owners[gone]), pa.array(keys[gone])], ["doc_id", "key"])

    return (blocks.join(common, F.col("block") == F.col("in_block"))
            .select("owners", "keys", "common", "keepers")
            .mapInArrow(mark, "doc_id long, key long")
            .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines taken out of ``text``, and with
    n_lines (before) and n_dropped. Columns of these names are replaced.

    A line repeats if its key (see ``line_keys``) is in at least ``min_docs`` documents. It
    stays only in the largest doc_id that holds it, there in all its copies. A null text
    counts as one empty line and stays null; rows without a doc_id keep all their lines. A
    document may lose all its lines; its text is then empty. Rows that share a doc_id are
    one document, however they are partitioned: a line counts once for all of them.
    """
    gone = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias("_losing_id"), F.col("dropped").alias("_dropped"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    schema = StructType([docs.schema[c] for c in names]).add("n_lines", "long").add("n_dropped", "long")

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, before, dropped = as_bytes(batch), [], []
            for row, gone in enumerate(batch.column("_dropped")):
                text = texts[row]
                before.append(text.count(b"\n") + 1 if text else 1)
                hashes = set(gone.as_py() or ()) if text else ()
                numbers = {number for number, key in line_keys(text, min_chars) if key in hashes} if hashes else ()
                if numbers:
                    texts[row] = b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in numbers)
                dropped.append(len(numbers))
            kept = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [kept if c == "text" else batch.column(c) for c in names] + [pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                [*names, "n_lines", "n_dropped"])

    joined = docs.select(*names).join(gone, F.col("doc_id") == F.col("_losing_id"), "left").drop("_losing_id")
    return joined.mapInArrow(without, schema)
