"""Trained operators by held-out accuracy, pieces by exact round trips, and the pipeline."""

from __future__ import annotations

import json
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dosewise.llm import language, license_scan, pieces, queries, tool_calls, toxicity


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(queries.piece_model_path())


ODD_TEXTS = ["", " ", "a", "  two  spaces ", "line\n\nbreak \n", "tab\there", "▁ kept", "snow ☃ 🙂 漢字", "x" * 5000, "\x00\x7f", "the cat " * 400]


def test_pieces_decode_to_the_text_and_depend_on_the_key_only(model):
    keys = np.arange(len(ODD_TEXTS))
    found = pieces.encode(model, ODD_TEXTS, keys)
    assert [model.decode(i.tolist()) for i in found] == ODD_TEXTS
    alone = [pieces.encode(model, [t], np.array([k]))[0].tolist() for t, k in zip(ODD_TEXTS, keys)]
    assert alone == [i.tolist() for i in found]
    assert pieces.encode(model, ["the cat " * 400], np.array([99]))[0].tolist() != found[-1].tolist()


def test_pieces_are_drawn_with_their_probability(model):
    word = " thing"
    weights = {p.decode(): model.weights[i] for i, p in enumerate(model.outputs) if p and i not in model.byte_ids}
    ways: list[tuple[str, ...]] = [()]
    whole = []
    while ways:
        way = ways.pop()
        at = len("".join(way))
        if at == len(word):
            whole.append(way)
        ways += [(*way, word[at:b]) for b in range(at + 1, len(word) + 1) if word[at:b] in weights]
    chances = np.exp([sum(weights[p] for p in way) for way in whole])
    chances /= chances.sum()
    drawn = pieces.encode(model, ["thing"] * 40_000, np.arange(40_000))
    counts = Counter(tuple(model.outputs[i].decode() for i in ids) for ids in drawn)
    shares = np.array([counts[w] for w in whole]) / len(drawn)
    assert sum(counts[w] for w in whole) == len(drawn)
    assert np.abs(shares - chances).max() < 0.01


def test_pieces_in_tables(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents")
    found = queries.sampled_pieces(spark, odd_dir)
    assert found.filter("NOT lossless").count() == 0 and found.count() == docs.count()
    back = pieces.decode_pieces(found, queries.piece_model_path())
    assert back.exceptAll(docs.select("doc_id", "text")).count() == 0
    none = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert {(r["doc_id"], r["n_pieces"]) for r in pieces.encode_pieces(none, queries.piece_model_path()).collect()} == {(None, 0), (1, 1)}
    assert pieces.encode_pieces(none.limit(0), queries.piece_model_path()).count() == 0


def test_language_of_held_out_documents(spark, small_dir):
    docs = queries.table(spark, small_dir, "documents")
    found = queries.language_predictions(spark, small_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"] and found.count() == docs.count()
    judged = found.filter("held_out AND lang_pred <> 'und'").join(docs.select("doc_id", "lang"), "doc_id")
    assert judged.filter("lang = lang_pred").count() > 0.95 * judged.count() > 0
    assert found.filter("score < 0 OR score > 1").count() == 0


def test_language_gradients_and_letterless_texts(spark):
    network = language.ByteLabeller(["aa", "bb"])
    network.weights = [w.astype(float) for w in network.weights]
    codes, targets = np.random.default_rng(0).integers(0, 4, (5, 3)).astype(np.uint8), np.array([0, 1, 1])
    loss = lambda: -np.log(network.label(codes)[0][targets, :, np.arange(3)]).mean()
    for weight, slope in zip(network.weights, network.gradients(codes, targets)):
        at = tuple(min(1, n - 1) for n in weight.shape)
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        below = loss()
        weight[at] += 1e-3
        assert slope[at] == pytest.approx((above - below) / 2e-3, abs=1e-5)
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "12 ÷ 3"), (4, "é"), (None, "ab" * 9000)], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_language(frame, language.ByteLabeller(["aa", "bb"])).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4][0] != "und" != got[None][0]


def test_toxicity_finds_held_out_documents(spark, data_root):
    """Trains on half of the labels and judges the other half."""
    folder = f"{data_root}/sf0.1"
    docs, labels = (queries.table(spark, folder, t) for t in ("documents", "labels"))
    chain = toxicity.train(docs, labels.filter("doc_id % 2 = 0"), queries.TOXICITY_CATEGORIES)
    assert [c.name for c in chain] == ["low_quality", "toxic"]
    assert len(chain[1].weights) == len(chain[1].features) + 2  # it sees the first category
    judged = toxicity.score_toxicity(docs, chain).withColumnRenamed("toxic", "found").join(labels.filter("doc_id % 2 = 1"), "doc_id")
    hits = {(r["found"], r["toxic"]): r["count"] for r in judged.groupBy("found", "toxic").count().collect()}
    assert hits[True, 1] > 0.8 * (hits[True, 1] + hits[False, 1])
    assert hits.get((True, 0), 0) < 0.01 * hits[False, 0]


def test_toxicity_of_odd_rows(spark):
    """Made-up rude and kind texts."""
    rows = [(i, "you are a fool" if i % 3 else "have a kind day", 1 if i % 3 else 0) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(100, None, "x"), (101, "", "x"), (None, "a FOOL", "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y, 1) for i, _, y in rows] + [(3, 0, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    chain = toxicity.train(docs, labels, queries.TOXICITY_CATEGORIES)
    got = {r["doc_id"]: r["toxic"] for r in toxicity.score_toxicity(docs, chain).collect()}
    assert got[1] and got[None] and not got[0] and not got[100] and not got[101]
    with pytest.raises(ValueError, match="label"):
        toxicity.train(docs, labels.limit(0), queries.TOXICITY_CATEGORIES)


def license_score(words):
    own = {f"{a} {b}" for a, b in zip(words, words[1:])}
    return max((2 * len(own & set(b)) / (len(own) + len(b)), name) for name, notice in license_scan.TEMPLATES
               for b in [license_scan.template_bigrams(notice)])


def split_words(text):
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def best_passage(text):
    """The best score over every passage of up to 65 words."""
    words = split_words(text or "")
    known = {w for _, notice in license_scan.TEMPLATES for w in split_words(notice)}
    found = [license_score(words[a:b]) for a in range(len(words)) if words[a] in known
             for b in range(a + 4, min(a + 65, len(words)) + 1) if words[b - 1] in known]
    return max((d for d, _ in found if d >= license_scan.THRESHOLD), default=None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_licenses_match_plain_version(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = queries.table(spark, folder, "documents").select("doc_id", "text")
    extra = [(-1, None), (-2, ""), (-3, "released UNDER the mit license!\nx\nLicensed under CC-BY NC 4.0"), (-4, "the MIT License"),
             (-5, "licensed under the apache license version 2.0 " * 3)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    rows = docs.collect()
    assert len(got) == len({r["doc_id"] for r in rows})
    for doc, text in rows:
        lines = [m for line in (text or "").split("\n") for m in [license_score(split_words(line))] if m[0] >= license_scan.THRESHOLD]
        assert {name for _, name in lines} <= set(got[doc]["licenses"]) and len(lines) <= got[doc]["n_notices"]
        assert (got[doc]["best_dice"] is None) == (got[doc]["n_notices"] == 0) == (not got[doc]["licenses"])
    for doc, text in [r for r in rows if r["doc_id"] is None or r["doc_id"] < 0 or got[r["doc_id"]]["n_notices"]][:60] + rows[:60]:
        assert got[doc]["best_dice"] == best_passage(text)
    assert [got[i]["n_notices"] for i in (-1, -2, -3, -4, -5)] == [0, 0, 2, 0, 3]
    assert got[-3]["licenses"] == ["CC-BY-NC-4.0", "MIT"]


MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.")


def test_wrapped_and_embedded_licenses(spark):
    notices = {"MIT": MIT_TEXT, **{name: notice for name, notice in license_scan.TEMPLATES if name in ("BSD-3-Clause", "GPL-3.0")}}
    rows, want = [], []
    for name, notice in notices.items():
        wrapped = textwrap.wrap(notice, 40)
        for text in (notice, "\n".join(wrapped), "\n".join(f" * {line}" for line in wrapped),
                     f"Some words of the author come first. {notice} And the paragraph goes on to other things."):
            rows.append((len(rows), text))
            want.append((1, [name], 1.0))
    rows.append((len(rows), " ".join(["Our tool is released under the MIT License.", "Its pictures are licensed under CC BY-SA 4.0, see below."])))
    want.append((2, ["CC-BY-SA-4.0", "MIT"], 1.0))
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == want


@pytest.mark.parametrize("notice, name", [
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation, version 3 of the License, or any later version.", "AGPL-3.0"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; version 2 of the License.", "GPL-2.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
     "that the above copyright notice and this permission notice appear in all copies.", "ISC"),
])
def test_close_licenses_are_told_apart(spark, notice, name):
    docs = spark.createDataFrame([(1, f"Intro.\n{notice}\nMore.")], "doc_id long, text string")
    assert license_scan.scan_licenses(docs).first()["licenses"] == [name]


def test_schemas_without_types_with_several_and_nested(spark):
    """Invented calls of an invented tool."""
    schema = {"type": "object", "required": ["place"], "properties": {
        "place": {"description": "anything"}, "note": {"type": ["string", "null"]}, "count": {"type": "integer"},
        "area": {"type": "object", "required": ["size"], "properties": {"size": {"type": "number"}}},
        "tags": {"type": "array", "items": {"type": "string", "enum": ["a", "b"]}}}}
    calls = {
        '{"place": [1], "note": null, "count": 5.0, "area": {"size": 2.5}, "tags": ["a"]}': [],
        '{"place": 1, "note": 3, "count": 5.5}': ["note is not of type string or null", "count is not of type integer"],
        '{"place": 1, "area": {"size": "x", "more": 1}}': ["area.size is not of type number", "unexpected area.more"],
        '{"area": {}, "tags": ["a", 7, 8]}': ["missing place", "missing area.size", "tags[] is not of type string", "tags[] is not an allowed value"],
    }
    rows = [("c", i, "assistant", None, str(i), "t", text, None) for i, text in enumerate(calls)]
    rows += [("c", 10 + i, "tool", "ok", str(i), None, None, None) for i in range(len(calls))]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, call_id string, tool string, arguments string, after string")
    got = {r["call_id"]: r["problems"] for r in tool_calls.link_tool_calls(messages, {"t": schema}).collect()}
    assert [got[str(i)] for i in range(len(calls))] == list(calls.values())
    with pytest.raises(ValueError, match="pattern"):
        tool_calls.link_tool_calls(messages, {"t": {"properties": {"x": {"pattern": "a+"}}}})


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """An invented conversation with every kind of fault."""
    schemas = {"add": {"properties": {"b": {"type": "number"}, "a": {"type": "integer"}, "mode": {"type": "string", "enum": ["x"]}}, "required": ["a"]}}
    rows = [
        (1, 1, "user", "hi", None, None, None, None),
        (1, 2, "assistant", None, "c3", "add", '{"b": 1.5, "a": 2}', "c2"),
        (1, 3, "assistant", None, "c1", "add", '{ "a":1,"mode":"y", "z":{"k":[1, 2],"c":null} }', None),
        (1, 4, "assistant", None, "c2", "add", '{"a":"one"}', "c1"),
        (1, 5, "tool", "3.5", "c3", None, None, None),
        (1, 6, "tool", "again", "c3", None, None, None),
        (1, 7, "tool", "lost", "c9", None, None, None),
        (1, 8, "assistant", None, "l1", "add", '{"a":1}', "l2"),
        (1, 9, "assistant", None, "l2", "sub", "{}", "l1"),
        (1, 10, "assistant", None, None, "add", "not json", None),
        (None, 1, None, None, None, None, None, None),
    ]
    schema = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string"
    frame = spark.createDataFrame(rows, schema).withColumn("depth", F.lit("x"))
    got = tool_calls.link_tool_calls(frame, schemas).collect()
    by = {(r["kind"], r["call_id"], r["turn"]): r for r in got}
    assert len(got) == 10
    assert [by["call", c, t]["depth"] for c, t in (("c1", 3), ("c2", 4), ("c3", 2), ("l1", 8))] == [0, 1, 2, None]
    assert by["call", "c3", 2]["json"] == '{"arguments":{"a":2,"b":1.5},"id":"c3","name":"add","result":"3.5","role":"tool"}'
    assert by["call", "c3", 2]["problems"] == ["repeated result"]
    again = by["repeated result", "c3", 6]
    assert again["problems"] == ["repeated result"] and json.loads(again["json"])["result"] == "again"
    assert by["call", "c1", 3]["problems"] == ["mode is not an allowed value", "unexpected z", "call without a result"]
    assert '"arguments":{"a":1,"mode":"y","z":{"c":null,"k":[1,2]}}' in by["call", "c1", 3]["json"]
    assert "a is not of type integer" in by["call", "c2", 4]["problems"]
    assert by["result", "c9", 7]["problems"] == ["result without a call"]
    assert by["call", "l2", 9]["problems"] == ["unknown tool", "call without a result", "calls wait for each other"]
    assert by["call", None, 10]["problems"][:2] == ["arguments are not a JSON object", "call without an identifier"]
    assert all(json.loads(r["json"]) is not None for r in got)
    assert tool_calls.link_tool_calls(frame.limit(0), schemas).count() == 0


def test_repeated_calls_and_results_are_rows_of_their_own(spark):
    """Made-up calls and results that share an identifier, some of them equal or without a turn."""
    call = lambda turn, query: (1, turn, "assistant", None, "c", "t", json.dumps({"q": query}), None)
    result = lambda turn, text: (1, turn, "tool", text, "c", None, None, None)
    rows = [call(1, "a"), call(1, "a"), call(4, "b"), result(2, "x"), result(2, "x"), result(5, "y"), result(5, "z"),
            (None, None, "tool", "p", "d", None, None, None), (None, None, "tool", "q", "d", None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string")
    got = tool_calls.link_tool_calls(frame, {"t": {"properties": {"q": {"type": "string"}}}}).collect()
    records = [(r["kind"], json.loads(r["json"])) for r in got]
    assert Counter((kind, j["arguments"].get("q"), j.get("result")) for kind, j in records if j["id"] == "c") == {
        ("call", "a", "x"): 1, ("repeated call", "a", None): 1, ("repeated call", "b", None): 1,
        ("repeated result", None, "x"): 1, ("repeated result", None, "y"): 1, ("repeated result", None, "z"): 1}
    assert sorted((kind, j["result"]) for kind, j in records if j["id"] == "d")[0][0] == "repeated result"
    assert {j["result"] for _, j in records if j["id"] == "d"} == {"p", "q"}
    assert all(r["depth"] is None and r["problems"] == [r["kind"]] for r in got if r["kind"].startswith("repeated"))


def test_long_chains_of_calls_are_ordered(spark):
    """Made-up calls, each using the result of the one before."""
    rows = [(1, n, "assistant", None, f"c{n}", "t", "{}", f"c{n - 1}") for n in range(70)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after string")
    got = tool_calls.link_tool_calls(frame, {"t": {"properties": {}}}).collect()
    assert sorted((r["turn"], r["depth"]) for r in got) == [(n, n) for n in range(70)]


def test_pipeline_stages_decide_by_row(spark, scratch):
    """Made-up rude and kind texts, in rows without a doc_id or with a repeated one."""
    folder = f"{scratch}/rows"
    rude, kind, passage = "you are a fool", "have a kind day", " ".join(f"passage{i}" for i in range(12))
    named = [(i, rude if i % 3 else kind) for i in range(60)]
    spark.createDataFrame([(i, int(i % 3 > 0), 1) for i, _ in named], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect()), key=str)

    unnamed = [(None, rude), (None, kind), (None, kind)]
    assert [r for r in kept(corpus_pipeline.drop_toxic, named + unnamed) if r[0] is None] == unnamed[1:]
    assert kept(corpus_pipeline.drop_contaminated, [(None, passage), (None, kind), (5, passage), (5, kind)]) == [(5, kind), (None, kind)]
    assert kept(corpus_pipeline.drop_near_duplicates, [(None, kind), (7, kind), (7, kind), (9, kind), (None, rude), (None, rude)]) == [
        (7, kind), (None, rude)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pipeline_stages_keep_columns_and_clean_documents(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    docs = queries.table(spark, folder, "documents").withColumn("toxic", F.lit("kept"))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = f"{scratch}/stage-{folder.rsplit('/', 1)[-1]}-{number}"
        stage(spark, docs, folder).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        assert 0.5 * docs.count() < after.count() <= docs.count(), name
        docs = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.filter("NOT lossless").count() == 0
