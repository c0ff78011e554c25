"""Licence notices in documents, by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.license_texts import LICENSE_TEXTS
from netpulse.sources.tables import read_table

# Licence names and the wording of their usual notices, grants, headers and texts.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    *LICENSE_TEXTS,
]


# Longest window that is compared with a template, as a multiple of the template's length.
LONGER = 1.25


def _template_pairs(wording: str) -> list[str]:
    """Pairs of neighbouring words; plain values, so that Spark holds them as one literal."""
    words = [w for w in re.split(r"[\W_]+", wording.lower()) if w]
    return [f"{a} {b}" for a, b in pairwise(words)]


def _telling_pairs(pairs: list[str], ratio: float) -> dict[str, int]:
    """Pairs of which every window that is like the template has one, with their places in it.

    Such a window has at least ``ratio`` of the template's pairs, so it has one of any choice of
    more than the rest. The pairs with the longest words are chosen, as they are the rarest.
    """
    places = {pair: i for i, pair in reversed(list(enumerate(pairs)))}
    chosen = sorted(places, key=lambda pair: (-max(map(len, pair.split(" "))), places[pair]))
    return {pair: places[pair] for pair in chosen[: int(len(places) * (1 - ratio)) + 1]}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _strings(values: list[str]) -> Column:
    return F.split(F.lit("\n".join(values)), "\n")


def license_notices(text: Column, templates: list[tuple[str, str]], similarity: float = 0.8) -> Column:
    """Passages of a text that are like a licence template: array of (license, similarity, notice).

    Passage and template are compared as sets of word bigrams, in lower case and without
    punctuation, wherever lines end. Passages have about the template's length and start so that
    one of its telling pairs of words stands at its place. Of passages that overlap, the one with
    the most of its template counts, then the most similar, and of equal ones the first by name.
    Templates of one word match nothing; a null text has no notices.
    """
    ratio = similarity / (2 - similarity)
    prepared = [(name, pairs, _telling_pairs(pairs, ratio)) for name, pairs in sorted({(n, tuple(_template_pairs(w))) for n, w in templates}) if pairs]
    telling = sorted({pair for _, _, places in prepared for pair in places})
    words = sorted({max(pair.split(" "), key=len) for pair in telling})
    known = F.array(*(
        F.struct(
            F.lit(name).alias("license"), F.lit(len(pairs)).alias("size"), _strings(sorted(set(pairs))).alias("pairs"), _strings(list(places)).alias("telling"),
            F.split(F.lit(" ".join(map(str, places.values()))), " ").cast("array<int>").alias("places"),
        )
        for name, pairs, places in prepared
    ))

    def windows(template: Column, hits: Column, pairs: Column) -> Column:
        """Every passage at which the template fits."""
        placed = F.transform(hits, lambda h: h["at"] - F.element_at(template["places"], F.array_position(template["telling"], h["pair"]).cast("int")))
        starts = F.array_distinct(placed)
        spans = F.flatten(F.transform(starts, lambda s: F.transform(
            F.array(template["size"], F.ceil(template["size"] * LONGER).cast("int")), lambda n: F.struct(F.greatest(s, F.lit(0)).alias("start"), F.least(s + n, F.size(pairs)).alias("end")))))

        def scored(span: Column) -> Column:
            return _let(F.array_distinct(F.slice(pairs, span["start"] + 1, span["end"] - span["start"])), lambda own: _let(
                F.size(F.array_intersect(own, template["pairs"])), lambda common: F.struct(
                    (-common).alias("rank"), (-2.0 * common / (F.size(own) + F.size(template["pairs"]))).alias("unlike"), template["license"].alias("license"),
                    span["start"].alias("start"), span["end"].alias("end"))))

        return F.filter(F.transform(spans, scored), lambda w: -w["unlike"] >= similarity)

    def search(pieces: Column) -> Column:
        clean = F.transform(pieces, lambda p: F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", ""))
        paired = _let(clean, lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)))
        return _let(paired, lambda pairs: _let(F.array_intersect(pairs, _strings(telling)), lambda common: _let(
            F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda h: F.array_contains(common, h["pair"])),
            lambda hits: chosen(F.flatten(F.transform(
                F.filter(known, lambda t: F.arrays_overlap(t["telling"], common)),
                lambda t: windows(t, F.filter(hits, lambda h: F.array_contains(t["telling"], h["pair"])), pairs))), pieces))))

    def chosen(found: Column, pieces: Column) -> Column:
        """The best passages that don't overlap, in the order of the text."""
        best = F.aggregate(
            F.array_sort(found), F.filter(found, lambda w: F.lit(False)),
            lambda kept, w: F.when(F.exists(kept, lambda k: (k["start"] <= w["end"]) & (w["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(w))))
        ordered = F.array_sort(best, lambda a, b: a["start"] - b["start"])
        return F.transform(ordered, lambda w: F.struct(
            w["license"].alias("license"), (-w["unlike"]).alias("similarity"),
            F.trim(F.array_join(F.slice(pieces, w["start"] + 1, w["end"] - w["start"] + 1), "")).alias("notice")))

    likely = F.arrays_overlap(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), _strings(words))
    pieces = F.when(likely, F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)))
    return F.flatten(F.transform(F.filter(F.array(pieces), lambda p: F.size(p) > 1), search))


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices found in every document."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", license_notices(F.col("text"), NOTICES).alias("licenses")).withColumn("n_licenses", F.size("licenses"))
