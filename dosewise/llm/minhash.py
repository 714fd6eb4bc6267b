"""Near-duplicate documents by MinHash bands, sequential Bayesian checks and exact comparison.

Documents with the same set of word shingles are one node. Nodes that share a band of their
signatures are candidates. In each bucket of a band, one leader is compared with all other
nodes first, which joins most families of copies. Only buckets whose nodes are then not all in
one component are compared in full, block by block. A pair is given up as soon as the part of
the signatures seen so far makes the wanted similarity too unlikely; survivors are compared
as full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.components import connected_components
from dosewise.llm.texts import as_bytes, slices, stored

SHINGLE_WORDS = 2
MIN_PERCENT = 80

# 36 bands of 5 hashes miss a pair of similarity 0.8 once in 1.6 million.
BANDS = 36
BAND_HASHES = 5

# Signatures are compared in parts of this many hashes; a pair is given up when its
# similarity reaches the wanted one with less than this probability.
PART = 30
MISS_PROBABILITY = 1e-6

# Nodes and bytes of text of one block of a bucket.
BLOCK_NODES = 2000
BLOCK_BYTES = 8_000_000

_random = np.random.default_rng(17)
_MASKS = _random.integers(0, 1 << 32, BANDS * BAND_HASHES, np.uint32)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _random.integers(0, 1 << 62, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int) -> set[bytes]:
    """Distinct word shingles; A-Z count as a-z and words end at ASCII white space. A text of
    fewer than ``size`` words is one shingle; without words there is none."""
    words = text.lower().split() if text else []
    if len(words) < size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def smallest_hashes(hashes: np.ndarray) -> np.ndarray:
    """For each hash function, its smallest value over the shingles."""
    least = np.full(len(_MASKS), np.iinfo(np.uint32).max, np.uint32)
    low = hashes.astype(np.uint32)
    for start in range(0, len(low), 1024):
        mixed = (low[start:start + 1024, None] ^ _MASKS) * _FACTORS
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        np.minimum(least, mixed.min(axis=0), out=least)
    return least


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, bands, signature) of each row.

    ``set_key`` tells apart sets of shingles; ``bands`` has one key per band, and
    ``signature`` the lowest byte of each smallest hash.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, keys, bands, parts = [], [], [], []
            for text in as_bytes(batch):
                found = shingles(text, shingle_words)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
                hashes.sort()
                least = smallest_hashes(hashes)
                banded = (least * _BAND_FACTORS).reshape(BANDS, BAND_HASHES).sum(axis=1, dtype=np.uint64)
                banded = (banded ^ (banded >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                bands.append(banded.view(np.int64))
                parts.append(least.astype(np.uint8).tobytes())
            offsets = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands))),
                 pa.array(parts, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands", "signature"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        scan, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, signature binary")


def least_matches(similarity: float, miss: float = MISS_PROBABILITY) -> list[int]:
    """Equal hashes that a pair needs after each part of the signature.

    With all similarities equally likely before, m of n equal hashes leave the probability
    P(Binomial(n + 1, s) <= m) that the similarity is above s. Of different hashes, one
    in 256 has the same lowest byte.
    """
    s = similarity + (1 - similarity) / 256
    needed = []
    for n in range(PART, BANDS * BAND_HASHES + 1, PART):
        above, m = 0.0, -1
        while above < miss:
            m += 1
            above += comb(n + 1, m) * s ** m * (1 - s) ** (n + 1 - m)
        needed.append(m)
    return needed


def still_likely(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Rows in which the signatures ``a`` and ``b`` leave the wanted similarity possible."""
    alive, equal = np.arange(len(b)), np.zeros(len(b), np.int64)
    for part, least in enumerate(needed):
        seen = slice(part * PART, (part + 1) * PART)
        equal = equal + (a[alive if len(a) > 1 else [0], seen] == b[alive, seen]).sum(axis=1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def _matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def likely_pairs(pairs: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """The (leader, node) pairs whose signatures leave the wanted similarity possible."""
    needed = least_matches(min_percent / 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_matrix(batch.column(c).to_pylist()) for c in ("a", "b"))
                yield batch.select(["leader", "node"]).take(pa.array(still_likely(a, b, needed)))

    return (pairs.join(nodes.select(F.col("node").alias("leader"), F.col("signature").alias("a")), "leader")
            .join(nodes.select("node", F.col("signature").alias("b")), "node")
            .select("leader", "node", "a", "b").mapInArrow(compare, "leader long, node long"))


def texts_of(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) for the distinct ``wanted(node)``: a text that has the node's shingles."""
    first = nodes.join(wanted, "node").select("node", "first.*")
    keyed = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    return stored(first.join(keyed, first["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
                  .select("node", "text").dropDuplicates(["node"]))


def exact_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The (leader, node) pairs whose full sets of shingles are similar enough."""
    texts = texts_of(pairs.select("node").union(pairs.select("leader")).distinct(), nodes, docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = lru_cache(maxsize=16)(lambda text: shingles(text, shingle_words))
        for whole in batches:
            for batch in slices([whole], "a"):
                alike = []
                for a, b in zip(as_bytes(batch, "a"), as_bytes(batch, "b")):
                    x, y = recent(a), recent(b)
                    both = len(x & y)
                    alike.append(100 * both >= min_percent * (len(x) + len(y) - both))
                yield batch.select(["leader", "node"]).filter(pa.array(alike, pa.bool_()))

    return (pairs.join(texts.select("node", F.col("text").alias("b")), "node")
            .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("a")), "leader")
            .select("leader", "node", "a", "b").mapInArrow(compare, "leader long, node long"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one component yet."""
    for end in ("leader", "node"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        pairs = pairs.join(known, end, "left")
    return (pairs.filter(F.coalesce("leader_root", "leader") != F.coalesce("node_root", "node"))
            .select("leader", "node"))


def block_links(members: list[dict], others: list[dict] | None, bucket: int, shingle_words: int,
                min_percent: int, needed: list[int]) -> list[tuple[int, int]]:
    """Links among the members of a bucket, or between them and others of the same bucket.

    Pairs that are in one component already are left out, and so are pairs that meet in an
    earlier band as well.
    """
    everyone = members + (others or [])
    labels = np.array([m["root"] for m in everyone])
    signatures = _matrix([m["signature"] for m in everyone])
    bands = np.array([m["bands"] for m in everyone])
    earlier = bands[:, :int(np.argmax(bands[0] == bucket))]
    sets: dict[int, set[bytes]] = {}

    def set_of(i: int) -> set[bytes]:
        if i not in sets:
            sets[i] = shingles(everyone[i]["text"].encode(), shingle_words)
        return sets[i]

    links = []
    for i in range(len(members)):
        start = i + 1 if others is None else len(members)
        apart = start + np.flatnonzero(labels[start:] != labels[i])
        apart = apart[~(earlier[apart] == earlier[i]).any(axis=1)]
        for j in apart[still_likely(signatures[i:i + 1], signatures[apart], needed)].tolist():
            if labels[i] != labels[j]:
                x, y = set_of(i), set_of(j)
                both = len(x & y)
                if 100 * both >= min_percent * (len(x) + len(y) - both):
                    links.append((everyone[i]["node"], everyone[j]["node"]))
                    labels[labels == labels[j]] = labels[i]
    return links


def compare_buckets(members: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links between nodes of different components in each bucket of ``members(bucket, node, root)``.

    Large buckets are split into parts, and each two parts meet in a row of their own. Pairs
    never become rows; only links do, fewer than a block has nodes.
    """
    needed = least_matches(min_percent / 100)
    texts = texts_of(members.select("node").distinct(), nodes, docs)
    whole = members.join(nodes.select("node", "signature", "bands"), "node").join(texts, "node")
    sizes = members.join(texts.select("node", F.octet_length("text").alias("bytes")), "node").groupBy("bucket").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("parts"))
    row = F.struct("node", "root", "signature", "bands", "text")
    blocks = (whole.join(sizes, "bucket")
              .select("bucket", row.alias("row"), F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"),
                      F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
              .groupBy("bucket", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
              .agg(F.collect_list(F.when(F.col("part") <= F.col("other"), F.col("row"))).alias("low"),
                   F.collect_list(F.when(F.col("part") > F.col("other"), F.col("row"))).alias("high"))
              .select("bucket", "low", F.when(F.col("a") < F.col("b"), F.col("high")).alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                bucket, low, high = (batch.column(c)[at].as_py() for c in ("bucket", "low", "high"))
                if low:
                    links = block_links(low, high, bucket, shingle_words, min_percent, needed)
                    ends = np.array(links, np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["leader", "node"])

    return blocks.mapInArrow(compare, "leader long, node long")


def component_roots(nodes: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(node, root) for every node linked to a smaller one.

    The leader of a bucket is the node that shares its buckets with most others: the text from
    which a family of copies was made mostly leads, and joins the family at once.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"))
    members = stored(members.join(shared, "bucket"))
    central = members.groupBy("node").agg(F.struct(-F.sum("size"), F.col("node")).alias("place"))
    members = stored(members.select("bucket", "node").join(central, "node"))
    leaders = stored(members.groupBy("bucket").agg(F.min_by("node", "place").alias("leader")))
    pairs = members.join(leaders, "bucket").filter("leader <> node").select("leader", "node").distinct()
    likely = stored(likely_pairs(pairs, nodes, min_percent))
    # One pair per node is mostly enough to join it; the others count only where it was not.
    wide = likely.groupBy("leader").agg(F.count("*").alias("size"))
    one_each = stored(likely.join(wide, "leader").groupBy("node")
                      .agg(F.max_by("leader", F.struct("size", "leader")).alias("leader")).select("leader", "node"))
    links = stored(exact_links(one_each, nodes, docs, shingle_words, min_percent))
    more = stored(_apart(likely, connected_components(links)))
    links = stored(links.union(exact_links(more, nodes, docs, shingle_words, min_percent)))
    roots = connected_components(links)
    # Leaders have met all nodes of their bucket. The others go on unless all are joined.
    left = (members.join(leaders, "bucket").filter("leader <> node").select("bucket", "node")
            .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    apart = left.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most")
    left = stored(left.join(apart.select("bucket"), "bucket"))
    return connected_components(links.union(compare_buckets(left, nodes, docs, shingle_words, min_percent)))


def near_duplicate_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs(doc_id, text)``.

    Documents are linked if their sets of word shingles have at least ``min_percent`` percent of
    their union in common; ``component_id`` is the smallest doc_id that links lead to, its
    own included, and ``kept`` marks the document of that id. A null text or one without words
    has no shingles and is linked with nothing. A row without a doc_id gets the smallest one of
    its component and is not kept. Rows that share a doc_id are handled one by one.
    """
    rows = stored(signatures(docs, shingle_words))
    nodes = stored(rows.filter("n_shingles > 0").groupBy("set_key")
                   .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("least_id"),
                        F.first("bands").alias("bands"), F.first("signature").alias("signature"))
                   .withColumn("node", F.monotonically_increasing_id()))
    roots = component_roots(nodes, docs, shingle_words, min_percent)
    placed = (nodes.select("node", "set_key", "least_id").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = placed.join(smallest, "root").select("set_key", "component_id")
    joined = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(
        named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
