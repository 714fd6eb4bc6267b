"""Operators with exact results, against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dosewise.llm import (
    contamination, language, license_scan, line_dedup, nearest, periodic, personal_data, queries, simhash, toxicity,
)
from dosewise.llm.components import connected_components


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r["doc_id"], r["text"]) for r in queries.table(spark, folder, "documents").collect()]


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_line_dedup(docs):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    gone = {k: max(d) for k, d in holders.items() if len(k) >= 40 and len(d) >= 5}
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), doc) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return sorted(out)


def test_line_dedup_matches_plain_version(spark, folder, texts):
    got = queries.line_dedup_report(spark, folder)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_line_dedup(texts)


def test_line_dedup_of_odd_lines(spark):
    shared, short = "A line that many documents share, word for word", "é" * 39
    docs = [(i, f"{short}\n  {shared.upper() if i % 2 else shared}\t\nown {i}\n", "x") for i in range(6)]
    docs += [(6, f"{shared}\n{shared}", "x"), (7, None, "x"), (8, "", None), (None, shared, "x"), (9, "\n\n", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_lines string")
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert got[0]["text"] == f"{short}\nown 0\n" and (got[0]["n_lines"], got[0]["n_dropped"]) == (4, 1)
    assert got[6]["text"] == f"{shared}\n{shared}" and got[6]["n_dropped"] == 0
    assert got[7]["text"] is None and got[7]["n_lines"] == 1
    assert got[None]["text"] == shared and got[9]["n_lines"] == 3
    assert line_dedup.drop_repeated_lines(frame.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_rows_of_one_document_count_once_for_its_lines(spark, parts):
    shared = "a line that is long enough to be looked at by the count"
    rows = [(1, f"{shared}\nown {i}") for i in range(4)] + [(2, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    assert {r["n_dropped"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {0}
    more = docs.union(spark.createDataFrame([(i, shared) for i in (3, 4, 5)], docs.schema))
    got = sorted((r["doc_id"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(more).collect())
    assert got == [(1, 1)] * 4 + [(2, 1), (3, 1), (4, 1), (5, 0)]


def test_long_texts_of_repeated_lines_take_little_time(spark):
    text = "\n".join(f"line number {i} of a text that several documents share" for i in range(60_000))
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    start = time.perf_counter()
    got = sorted((r["doc_id"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).select("doc_id", "n_dropped").collect())
    assert got == [(i, 60_000) for i in range(4)] + [(4, 0)]
    assert time.perf_counter() - start < 60


def test_perfect_hash_numbers_all_keys_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(-2**63, 2**63, 20_000))
    index = line_dedup.PerfectHash(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 1) >= 0).mean() < 0.001


def plain_contamination(docs, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    out = []
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out.append((doc, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return sorted(out)


def test_contamination_matches_plain_version(spark, folder, texts):
    items = [(r["item_id"], r["text"]) for r in queries.table(spark, folder, "benchmark").collect()]
    want = plain_contamination(texts, items)
    assert sorted(map(tuple, queries.contamination_report(spark, folder).collect())) == want
    assert any(row[-1] for row in want)


def test_contamination_of_short_items_overlaps_and_parts(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:25])), (2, "tiny item"), (3, None), (4, ""), (5, "a a a a a a a a a a a a"),
             (11, " ".join(words[5:30]))]
    docs = [(1, "X " + " ".join(words[3:28]) + " y"), (2, "a Tiny, ITEM! tiny"), (3, "a " * 30), (4, None), (5, "..."),
            (6, " ".join(words[:9])), (7, " ".join(words[:5])), (8, " ".join(words[5:12])), (9, "tiny " * 5)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_hit int")
    for size in (10**6, 60):  # in one part, and in several
        found = contamination.find_contamination(frame, bench, size).select(
            "doc_id", "n_words", "n_hit", F.size("items"), F.sha2(F.array_join("items", ","), 256), "contaminated")
        assert sorted(map(tuple, found.collect())) == plain_contamination(docs, items)
    assert contamination.find_contamination(frame, bench.limit(0)).filter("contaminated").count() == 0


def test_contamination_of_texts_that_repeat_themselves(spark):
    items = [(1, "ha " * 300), (2, "ha ho " * 200), (3, "ho ha ha " * 9), (4, "ha"), (5, "x ha ha"), (None, "hi " * 12)]
    docs = [(1, "ha " * 500 + "ho ha " * 70), (2, "ho " * 40), (3, "hi " * 40 + "ho ha ha " * 20), (4, "ha ho ha ha " * 30)]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()}
    assert got == {1: (640, ["1", "2", "4"]), 2: (0, []), 3: (100, ["3", "4"]), 4: (90, ["4"])}


def test_contamination_grows_with_the_length_of_repetitive_texts():
    index = contamination.BenchmarkIndex([("a", b"ha " * 5_000)])
    (table, starts, groups), = index.hits(np.ones(1_000_000, np.int32))
    assert len(table.keys) == 1 and len(starts) == 999_991 and set(groups) == {0}


def test_contamination_of_rows_without_an_id_of_their_own(spark):
    bench = spark.createDataFrame([(1, "first benchmark item"), (2, "the second one"), (3, "a third")], "item_id long, text string")
    docs = [(None, "has the first benchmark item"), (None, "clean"), (4, "the second one and a third"), (4, "clean too"), (4, "clean too")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    whole, parts = (sorted(map(str, contamination.find_contamination(frame, bench, size).collect())) for size in (10**6, 10))
    assert whole == parts and len(parts) == 5 and sum("contaminated=True" in r for r in parts) == 2


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_plain_version(spark, folder, texts):
    prints = {doc: plain_simhash(text) for doc, text in texts}
    ids = sorted(prints)
    linked = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 2]
    label = plain_components(ids, linked)
    got = queries.near_duplicate_documents(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((d, f"{prints[d]:016x}", label[d]) for d, _ in texts)
    assert linked


def test_links_join_what_all_pairs_would(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 30).tolist()
    values = sorted({c ^ (1 << int(rng.integers(0, 64))) ^ (1 << int(rng.integers(0, 64))) for c in centres for _ in range(12)})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 2]
    frame = spark.createDataFrame([(v,) for v in signed], "value long")
    got = {r["node"]: r["root"] for r in connected_components(simhash.link_fingerprints(frame)).collect()}
    assert {v: got.get(v, v) for v in signed} == plain_components(signed, pairs)


def test_split_shards_give_the_same_components(spark):
    rng = np.random.default_rng(4)
    value, values = 12345, set()
    for _ in range(300):  # a family of close fingerprints, one bit apart from step to step
        value ^= 1 << int(rng.integers(0, 20))
        values.add(value)
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    whole, split = ({r["node"]: r["root"] for r in connected_components(simhash.link_fingerprints(frame, 2, size)).collect()}
                    for size in (20_000, 7))
    assert whole == split and len(whole) == len(values) - 1


def test_components_of_chains_repeats_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(5, 5), (100, 90), (90, 100), (None, 3), (7, 90 + 200)]
    frame = spark.createDataFrame(links, "x long, y long")
    got = {r["node"]: r["root"] for r in connected_components(frame).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 290: 0, 100: 90}
    assert connected_components(frame.limit(0)).count() == 0


def test_near_duplicates_of_wordless_texts(spark):
    frame = spark.createDataFrame([(4, None), (3, ""), (9, " \n"), (5, "one"), (6, "One\t"), (None, "one")], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(frame).collect()}
    assert got == {4: 3, 3: 3, 9: 3, 5: 5, 6: 5, None: 5}
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def plain_top(vectors, queried, k):
    out = []
    for query, q in queried:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query and len(v) == len(q))
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_nearest_vectors_match_plain_version(spark, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in queries.table(spark, folder, "embeddings").collect()]
    whole = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    got = sorted(map(tuple, queries.nearest_vectors(spark, folder).collect()))
    assert got == plain_top(whole, [r for r in whole if r[0] % 50 == 0], 5)


def test_nearest_vectors_with_ties_few_rows_and_bad_parts(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 33).astype(float).tolist()) for i in range(60)]
    rows += [(i, [1.0] * 33) for i in range(60, 75)] + [(80, [2.0, 1.0]), (81, [1.0, 3.0])]
    bad = [(90, None), (91, [None] * 33), (92, [float("nan")] * 33), (93, [float("inf")] * 33), (94, [])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, x array<double>").select(
        "vec_id", nearest.quantised(F.col("x"), 1).alias("vector")).repartition(3)
    whole = [(i, list(map(int, v))) for i, v in rows]
    got = sorted(map(tuple, nearest.top_products(frame, frame.filter("vec_id % 10 = 0"), 4).collect()))
    assert got == plain_top(whole, [r for r in whole if r[0] % 10 == 0], 4)
    assert nearest.top_products(frame.limit(0), frame).count() == 0
    assert nearest.top_products(frame, frame.limit(0)).count() == 0


def test_repeated_queries_give_one_result(spark):
    rows = [(50, [3, 0])] * 2 + [(i, [i, 1]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = nearest.top_products(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == [(50, rank, 9 - rank, 3 * (9 - rank)) for rank in range(1, 6)]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))
    return [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(rule, text or "") if good(m)] for kind, rule, good in rules]


def test_personal_data_matches_plain_patterns(spark, folder, texts):
    want = [(doc, *map(len, s), sha(",".join(sum(s, [])))) for doc, text in texts for s in [plain_spans(text)]]
    got = queries.personal_data_report(spark, folder)
    assert sorted(tuple(r)[:6] for r in got.collect()) == sorted(want)


def test_personal_data_in_awkward_texts():
    """The strings are made up to stress the patterns; none is a real person's."""
    automaton = personal_data.anchors()
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("01459.@+- (a%é\n"), 60)) for _ in range(3000)]
    texts += ["a@b.c@d.e@f.g", "1.2.3.4.5.6.7.8", "x@y@z.org", "+1 (555) 010-9999 +", "4111 1111-1111 1111", "9" * 5000 + ".1.1.1"]
    for text in texts:
        base = [s for s in personal_data.find_spans(text, automaton) if s[0] < 4]
        assert personal_data.listed(base) == ",".join(sum(plain_spans(text) if len(text) < 4000 else [[]], []))


def test_personal_data_behind_cues():
    """Invented account numbers and addresses; the IBAN is the public sample one."""
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678; see https://ex.org/~ann?x=1 or discount 12345678"
    kinds = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.find_spans(text, personal_data.anchors())]
    assert kinds == [("url", "https://ex.org/~ann?x=1"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678")]


@pytest.mark.parametrize("text, number", [
    ("Account Number: 12345678", "12345678"),
    ("ACCOUNT NO. 12345678", "12345678"),
    ("aCCt Id=12-345-678", "12-345-678"),
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "DE89 3704 0044 0532 0130 00"),
    ("Iban Nr. DE89370400440532013000 BANK", "DE89370400440532013000"),
    ("IBAN DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX", None),
    ("Passport No. X1234567", "X1234567"),
    ("PASSPORT NUMBER C01X00T47 ISSUED IN BERLIN", "C01X00T47"),
    ("passport AB 123456 UK", "AB 123456"),
    ("passport 123456 789", "123456 789"),
    ("PASSPORT OFFICE", None),
    ("account X1234567", None),
])
def test_spellings_of_numbers_behind_cues(text, number):
    """Invented numbers; the IBAN and the passport number C01X00T47 are public samples."""
    spans = personal_data.find_spans(text, personal_data.anchors())
    assert [text[a:b] for kind, a, b in spans if personal_data.KINDS[kind] == "account"] == [number] * (number is not None)


@pytest.mark.parametrize("text, kind, value", [
    ('token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" x', "secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
    ("API_KEY: ab12-cd34-ef56,", "secret", "ab12-cd34-ef56"),
    ("the password: something else", None, None),
    ("from 2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
    ("at 12:30:45 or std::vector", None, None),
    ("He lives at 12 Old Mill Road, they say", "address", "12 Old Mill Road"),
    ("Route 66 was a long road", None, None),
])
def test_secrets_and_addresses(text, kind, value):
    """The secrets and addresses are made up for the test."""
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.find_spans(text, personal_data.anchors())]
    assert found == ([(kind, value)] if kind else [])


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    chain = toxicity.train(docs, labels, queries.TOXICITY_CATEGORIES)
    for found in (
            toxicity.score_toxicity(docs, chain), language.predict_language(docs, language.train(docs)),
            line_dedup.drop_repeated_lines(docs), contamination.find_contamination(docs, items),
            contamination.find_contamination(docs, items.limit(0)), license_scan.scan_licenses(docs),
            simhash.near_duplicates(docs), personal_data.find_personal_data(docs), periodic.find_periodic_runs(docs),
            nearest.top_products(vectors, vectors)):
        assert found.collect() == []
    with pytest.raises(ValueError):
        toxicity.train(spark.createDataFrame([(1, "x", None, None)], docs.schema), labels, queries.TOXICITY_CATEGORIES)
