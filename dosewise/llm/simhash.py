"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.components import connected_components
from dosewise.llm.texts import as_bytes, slices, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64

# Fingerprints of one part of a shard; a BK-tree holds one part.
PART_VALUES = 20_000


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all word shingles.

    A-Z count as a-z and words end at ASCII white space. A text of fewer than ``size`` words
    is one shingle; a null text or one without words has the fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints under edges labelled with the exact bit distance to their parent.

    By the triangle inequality, everything within ``radius`` of a value lies behind edges
    whose label differs from the distance at hand by at most ``radius``.
    """

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        at, new = 0, len(self.values) - 1
        while new:
            edge = (self.values[at] ^ value).bit_count()
            if edge not in self.children[at]:
                self.children[at][edge] = new
                return
            at = self.children[at][edge]

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of all values within ``radius`` bits."""
        found, ahead = [], [0] if self.values else []
        while ahead:
            at = ahead.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            for edge, child in self.children[at].items():
                if distance - radius <= edge <= distance + radius:
                    ahead.append(child)
        return found


def links_within(values: list[int], others: list[int] | None, radius: int) -> list[tuple[int, int]]:
    """Links that join distinct ``values`` exactly as all pairs within ``radius`` would, or, if
    ``others`` are given, as all pairs of one of each would.

    A pair whose ends are joined already adds nothing and is left out, so n values give
    fewer than n links.
    """
    tree, parents, links = BKTree(), {v: v for v in values + (others or [])}, []

    def root(v: int) -> int:
        while parents[v] != v:
            parents[v] = v = parents[parents[v]]
        return v

    def link(value: int) -> None:
        for at in tree.near(value, radius):
            a, b = root(value), root(tree.values[at])
            if a != b:
                parents[a] = b
                links.append((value, tree.values[at]))

    for value in values:
        if others is None:
            link(value)
        tree.add(value)
    for value in others or []:
        link(value)
    return links


def _ranges(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    edges = [low + (high - low) * i // parts for i in range(parts + 1)]
    return list(zip(edges, edges[1:]))


def shard_keys(value: Column, radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    Of 2 * radius + 1 bit blocks at most ``radius`` can differ, so some ``radius + 1`` blocks
    are equal. A key is such a choice of blocks with their bits, about half the fingerprint.
    """
    blocks = _ranges(0, BITS, 2 * radius + 1)
    keys = []
    for number, kept in enumerate(combinations(blocks, radius + 1)):
        mask = sum(((1 << (b - a)) - 1) << a for a, b in kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, value) of each row; value is the fingerprint as a signed long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(values.view(np.int64))], ["doc_id", "value"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, value long")


def link_fingerprints(values: DataFrame, max_bits: int = MAX_BITS, part_values: int = PART_VALUES) -> DataFrame:
    """Links between distinct fingerprints ``value`` that differ in at most ``max_bits`` bits.

    Fingerprints that share a key are a shard. A shard of more than ``part_values`` is split
    into parts. Each part has a BK-tree of its own, and the other parts search it in tasks of
    their own, so no task holds more than two parts of a shard at a time.
    """
    keyed = values.select("value", F.explode(shard_keys(F.col("value"), max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / part_values).alias("parts"), F.count("*").alias("n")).filter("n > 1")
    part, other = F.pmod(F.xxhash64("value"), F.col("parts")), F.explode(F.expr("sequence(0L, parts - 1)"))
    shards = (keyed.join(sizes, "key").select("key", "value", part.alias("part"), other.alias("other"))
              .groupBy("key", F.least("part", "other").alias("tree"), F.greatest("part", "other").alias("probes"))
              .agg(F.collect_list(F.when(F.col("part") <= F.col("other"), F.col("value"))).alias("low"),
                   F.collect_list(F.when(F.col("part") > F.col("other"), F.col("value"))).alias("high"))
              .select("low", F.when(F.col("tree") < F.col("probes"), F.col("high")).alias("high")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                low, high = ([v % (1 << BITS) for v in sorted(x)] if x is not None else None
                             for x in (batch.column(c)[row].as_py() for c in ("low", "high")))
                ends = np.array(links_within(low, high, max_bits), np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return shards.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, its own included.
    ``fingerprint`` has 16 hexadecimal digits. Equal fingerprints are reduced to one before
    any comparison. A row without a doc_id gets the smallest one of its component.
    """
    prints = stored(fingerprints(docs, shingle_words))
    classes = stored(prints.groupBy("value").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(classes, max_bits))
    placed = (classes.join(roots, F.col("value") == F.col("node"), "left")
              .select("value", "first_id", F.coalesce("root", "value").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = (placed.join(smallest, "root").select(F.col("value").alias("named_value"), "component_id"))
    return prints.join(named, F.col("value") == F.col("named_value")).select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")
