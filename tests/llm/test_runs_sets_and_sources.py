"""Periodic runs, near-duplicate sets and source differences, against plain versions."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import numpy as np
import pytest

from dosewise.llm import divergence, minhash, periodic, queries

MORE = "doc_id long, text string, node string, lang string"


def plain_runs(words, min_words=12):
    """Runs by comparing all words at all lags."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_words, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_sequences():
    rng = random.Random(5)
    yield from ["", " \n ", "a", "a " * 11, "a " * 12, "a b " * 6, "a b c " * 4 + "a b x", "a b c d e f g h " * 2]
    yield "x " + "a a b " * 9 + "y " + "a a b " * 9
    yield "1 2 1 3 2 4 3 5 4 6 5 7 6 8 7 9 8 " * 2
    thue = "".join("ab" if c == "a" else "ba" for c in "abbabaabbaababba" * 2)
    yield " ".join(thue)
    for size, letters in [(40, "ab"), (200, "ab"), (300, "abc"), (120, "abcdefgh")]:
        for _ in range(6):
            words = rng.choices(letters, k=size)
            at, period = rng.randrange(size), rng.randrange(1, 20)
            words[at:at] = words[at:at + period] * 3
            yield " ".join(words)


def test_runs_match_plain_scan(spark):
    texts = list(odd_sequences())
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)] + [(None, None, None, None)] * 2, MORE)
    rows = periodic.find_periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = texts[row["doc_id"]].split() if row["doc_id"] is not None else []
        runs = plain_runs(words)
        assert (row["n_words"], [tuple(r) for r in row["runs"]]) == (len(words), runs), words
        assert row["collapsed"] == plain_collapsed(words, runs)


def test_long_periodic_texts_take_little_time():
    for words in (np.zeros(200_000, np.int64), np.arange(200_000) % 7001, np.arange(200_000)):
        runs = periodic.periodic_runs(words, np.array([[0, len(words)]]))
        assert runs.tolist() == ([[0, 200_000, len(set(words.tolist()))]] if len(set(words.tolist())) < 200_000 else [])


def test_run_report_of_small_and_odd_tables(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents")
    report = queries.periodic_run_report(docs)
    assert report.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert report.count() == docs.count()
    tie = spark.createDataFrame([(1, "a b " * 6 + "x " + "c " * 12), (2, "a b c d e f " * 3 + "a")], "doc_id long, text string")
    assert [tuple(r)[:6] for r in queries.periodic_run_report(tie).orderBy("doc_id").collect()] == [
        (1, 2, 0, 12, 2, 6000), (2, 1, 0, 19, 6, 3166)]


def plain_sets(docs, percent=80):
    """(doc_id, size, smallest linked doc_id) by comparing all pairs that share a shingle."""
    sets = [minhash.shingles((text or "").encode(), 2) for _, text in docs]
    roots = list(range(len(docs)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for a in range(len(docs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                roots[root(a)] = root(b)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), least[root(i)], doc == least[root(i)]) for i, (doc, _) in enumerate(docs))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_near_duplicate_sets_match_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = [(r["doc_id"], r["text"]) for r in queries.table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, queries.near_duplicate_sets(spark, folder).collect())) == plain_sets(docs)


def test_chains_of_slightly_different_texts_are_one_component(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    docs = []
    for i in range(150):  # neighbours differ in a few words, the ends of the chain in all of them
        docs.append((1000 - i, " ".join(words)))
        for _ in range(6):
            words[(7 * i + rng.randrange(60)) % 400] = f"w{rng.randrange(10**6)}"
    base = [f"b{i}" for i in range(100)]
    for i in range(40):  # half alike: they share bands, but none is linked
        docs.append((5000 + i, " ".join(base + [f"o{i}x{j}" for j in range(40)])))
    got = minhash.near_duplicate_sets(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == plain_sets(docs)


def test_sets_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(3, "One", "n", None), (2, " one\n", "n", "x"), (4, None, None, None), (5, "", None, None), (6, " ", None, None),
         (None, "one", None, None), (None, None, None, None), (7, "a b", None, None), (7, "a b", None, None), (7, "c d", None, None)],
        MORE)
    found = sorted(map(str, map(tuple, minhash.near_duplicate_sets(docs).collect())))
    assert found == sorted(map(str, [
        (3, 1, 2, False), (2, 1, 2, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True), (None, 1, 2, False),
        (None, 0, None, False), (7, 1, 7, True), (7, 1, 7, True), (7, 1, 7, True)]))
    assert minhash.near_duplicate_sets(docs.limit(0)).collect() == []


def test_pairs_are_given_up_only_when_too_unlikely():
    rng = np.random.default_rng(1)
    needed = minhash.least_matches(0.8)
    equal = np.cumsum(rng.random((100_000, 180)) < 0.8, axis=1)[:, minhash.PART - 1::minhash.PART]
    assert (equal < needed).any(axis=1).mean() < 1e-3
    half = np.cumsum(rng.random((1000, 180)) < 0.4, axis=1)[:, minhash.PART - 1::minhash.PART]
    assert (half < needed).any(axis=1).mean() > 0.99


def in_duckdb(docs):
    con = duckdb.connect()
    con.register("documents", docs)
    return con.execute(Path(divergence.__file__).with_name("source_divergence.sql").read_text()).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_divergence_matches_sql(spark, data_root, folder):
    docs = queries.table(spark, f"{data_root}/{folder}", "documents").select("text", "lang", "source").toArrow()
    got = queries.source_divergence(spark, f"{data_root}/{folder}")
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(in_duckdb(docs))


def test_source_divergence_of_odd_rows_and_several_blocks(spark, monkeypatch):
    rows = [("Der die das", "de", "a")] * 30 + [("der Die ß9ß", "de", "b")] * 31 + [
        (None, "de", None), ("x", None, "a"), (None, None, "b"), ("the", "en", "a"), ("", "", "c")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 4)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == sorted(in_duckdb(docs.toArrow()))
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_runs_of_values_add_up_as_the_values_do():
    rng = np.random.default_rng(2)
    for size in (0, 1, 50):
        a, b = rng.integers(0, 3, (2, size))
        assert divergence.run_difference(divergence.runs_of(a), divergence.runs_of(b), size) == np.abs(a - b).sum()
