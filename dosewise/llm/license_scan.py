"""Licence notices in texts, by the Dice coefficient over word bigrams.

Only built-in functions: a text is read as one run of words, whatever its line breaks, and
the word bigrams of its passages are compared with the templates. Only passages that are
dense enough in a template's bigrams to reach the threshold are compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8

# Short notices by which texts state their licence. The second item of a pair is the notice.
TEMPLATES = (
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def template_bigrams(notice: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", notice.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _bigrams(words: Column, start: Column, count: Column) -> Column:
    """The distinct ones of ``count`` bigrams from position ``start`` (from 0) on."""
    return F.array_distinct(F.zip_with(F.slice(words, start + 1, count), F.slice(words, start + 2, count),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _matches(words: Column, hits: Column, name: str, wanted: list[str], threshold: float) -> Column:
    """Passages that reach the threshold, as (dice, license, start, end) in bigrams.

    ``hits`` has the places of known bigrams. A set of n bigrams can reach the threshold
    against m only if n lies between the two bounds, and it then shares at least as many as
    the lower one. The best passage starts and ends with a bigram of the template, so only
    such ones are tried; of those with the same start the best is returned.
    """
    m = len(wanted)
    least = math.ceil(m * threshold / (2 - threshold) - 1e-9)
    most = math.floor(m * (2 - threshold) / threshold + 1e-9)
    own = F.transform(F.filter(hits, lambda h: h["pair"].isin(wanted)), lambda h: h["at"])

    def from_start(places: Column, start: Column, i: Column) -> Column:
        def compared(end: Column) -> Column:
            passage = F.array(_bigrams(words, start, end - start + 1))
            dice = F.transform(passage, lambda p: 2 * F.size(F.array_intersect(p, F.array(*map(F.lit, wanted)))) / (F.size(p) + m))
            return F.struct(dice[0].alias("dice"), F.lit(name).alias("license"), start.alias("start"), end.alias("end"))

        ends = F.filter(F.slice(places, i + least, most - least + 1), lambda end: end - start < most)
        return F.array_max(F.transform(ends, compared))

    found = F.flatten(F.transform(F.filter(F.array(own), lambda places: F.size(places) >= least),
                                  lambda places: F.transform(places, lambda start, i: from_start(places, start, i))))
    return F.filter(found, lambda x: x["dice"] >= threshold)


def _apart(matches: Column) -> Column:
    """The best match, then the best that shares no word with it, and so on."""
    return F.aggregate(
        F.sort_array(matches, asc=False), F.slice(matches, 1, 0),
        lambda chosen, x: F.when(
            F.exists(chosen, lambda c: (x["start"] <= c["end"] + 1) & (c["start"] <= x["end"] + 1)), chosen)
        .otherwise(F.concat(chosen, F.array(x))))


def scan_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_notices (passages that match and
    share no word), licenses (their distinct names, sorted) and best_dice (null without a match).

    A notice may be wrapped over lines or stand inside a longer line. Null and empty texts
    have no notices. Of equally good templates a passage takes the name that sorts last.
    Other columns are ignored.
    """
    prepared = [(name, template_bigrams(notice)) for name, notice in templates]
    pairs = sorted({pair for _, wanted in prepared for pair in wanted})
    firsts = sorted({pair.split(" ")[0] for pair in pairs})
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    words = F.col("words")
    # Few words start a known bigram, so few bigrams are put together.
    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(firsts), i)))
    hits = F.filter(F.transform(places, lambda i: F.struct(i.alias("at"), F.concat_ws(" ", words[i], F.get(words, i + 1)).alias("pair"))),
                    lambda h: h["pair"].isin(pairs))
    return (docs.select("doc_id", F.split(plain, " ").alias("words"))
            .select("doc_id", "words", hits.alias("hits"))
            .select("doc_id", F.concat(*(_matches(words, F.col("hits"), name, wanted, threshold)
                                         for name, wanted in prepared)).alias("matches"))
            .select("doc_id", _apart(F.col("matches")).alias("found"))
            .select("doc_id",
                    F.size("found").cast("long").alias("n_notices"),
                    F.array_sort(F.array_distinct("found.license")).alias("licenses"),
                    F.array_max("found.dice").alias("best_dice")))
