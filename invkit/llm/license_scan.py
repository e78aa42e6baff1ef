"""Licence notices in texts: MinHash windows retrieve templates, shingle containment verifies them.

Texts and templates become hashes of five lower-cased words in a row. A
window covers ``WINDOW`` of these shingles, and a text's windows overlap by
half. Each of ``BANDS`` bands keeps the smallest shingle of a window under an
order of its own and looks it up among the bands of all windows of the
templates. Windows that share a part ``s`` of their shingles agree in some band
with probability ``1 - (1 - s) ** BANDS``: 97 percent at 0.6, and certain for
equal windows. A template of at least one and a half windows that stands in
a text word for word covers a window of it in full. Shorter templates are looked
up shingle by shingle, which misses nothing. Whatever is retrieved counts only
if the text holds at least ``CONTAINED`` of the template's shingles in that
place. Notices of related licences share most of their words, so where several
templates overlap, only the one that fits best counts. Machine-readable tags,
too short for shingles, are read as they are. All of it is done by built-in
column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.shared import let, text_or_empty

#: Words of a shingle.
SHINGLE = 5
#: Shingles of a window; a text's windows start every half window.
WINDOW = 16
STEP = WINDOW // 2
#: Orders under which a window's smallest shingle is taken.
BANDS = 4
#: Part of a template's shingles that a text must hold.
CONTAINED = 0.8
#: Templates whose index is broadcast at once; each has a few rows per word.
TEMPLATES_AT_ONCE = 500

#: What the notices of the GNU licences have in common.
_GNU = ("it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your "
        "option) any later version")
#: The conditions that both BSD licences set.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Public licence notices by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Licensed under Apache License 2.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                            "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"CC-{short}-4.0", text) for short, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ) for text in (f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {long} 4.0 International License")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Tags that name a licence for programs to read.
_TAG = r"SPDX-License-Identifier:[\x20\t]*\(?([A-Za-z0-9.+-]+)"


def _with_shingles(df: DataFrame, keep: list[str], text: Column) -> DataFrame:
    """``keep`` and ``shingles``, the hashes of all runs of ``SHINGLE`` words; none for shorter texts."""
    words = F.col("_words")
    cut = df.select(*keep, F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "").alias("_words"))
    each = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))
    return cut.select(*keep, F.slice(each, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))).alias("shingles"))


def _smallest(band: int, starts: Column) -> Column:
    """The smallest shingle of each window under a band's order, which is also that of the shingles xor a constant."""
    mask = F.lit((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64) - (1 << 63))
    return let(F.transform("shingles", lambda shingle: shingle.bitwiseXOR(mask)),
               lambda ordered: F.transform(starts, lambda at: F.array_min(F.slice(ordered, at, WINDOW))))


def _window_keys(step: int) -> Column:
    """The keys of all windows that start each ``step`` shingles, band by band; none for texts shorter than a window."""
    starts = F.sequence(F.lit(1), F.size("shingles") - WINDOW + 1, F.lit(step))
    return F.when(F.size("shingles") >= WINDOW, F.concat(*[_smallest(band, starts) for band in range(BANDS)])).otherwise(
        F.array().cast("array<bigint>"))


def _window_start(place: Column, step: int) -> Column:
    """Where the window starts whose key stands at ``place`` among :func:`_window_keys`."""
    windows = F.floor((F.size("shingles") - WINDOW) / step).cast("int") + 1
    return place % windows * step


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, text: str = "text") -> DataFrame:
    """``doc_id``, ``license``, ``first_word`` and ``contained`` of every licence found in a whole text.

    A row per document and licence: ``contained`` is the largest part of a
    template found (1 for a tag), ``first_word`` about where its first
    occurrence starts. A licence is only found where no other fits better;
    notices of related licences with fewer than ``WINDOW`` words between them
    can count as one.
    Documents without a licence have no row; neither have NULL, empty and very
    short texts. Rows with one ``doc_id`` count as one document. Templates
    need at least ``SHINGLE`` words. The index of ``TEMPLATES_AT_ONCE`` templates
    is sent to all executors; more templates are scanned for in turns.
    """
    turns = [_find(docs, templates[i:i + TEMPLATES_AT_ONCE], text) for i in range(0, len(templates), TEMPLATES_AT_ONCE)]
    best = _best_of_each_place(reduce(DataFrame.union, turns))
    return best.union(_tagged(docs, text)).groupBy("doc_id", "license").agg(
        F.min("first_word").alias("first_word"), F.max("contained").alias("contained"))


def _best_of_each_place(found: DataFrame) -> DataFrame:
    """Occurrences whose place no better one takes up: one that is contained more, or as much and longer.

    Places are known to within half a window, so two share one if more than half of the shorter template overlaps.
    """
    fit = F.struct("contained", "n", "license", "first_word")
    places = found.groupBy("doc_id", "license", "place").agg(F.max(fit).alias("fit"))
    entry = F.struct("place", "fit")
    # A document has a place for every notice in it, so these lists stay short.
    all_places = places.groupBy("doc_id").agg(F.collect_list(entry).alias("all"))

    def better(one: Column, other: Column) -> Column:
        shared = F.least(one["place"] + one["fit"]["n"], other["place"] + other["fit"]["n"]) - F.greatest(one["place"], other["place"])
        fits = [F.struct(x["fit"]["contained"], x["fit"]["n"], x["fit"]["license"]) for x in (one, other)]
        return (2 * shared > F.least(one["fit"]["n"], other["fit"]["n"])) & (fits[1] > fits[0])

    best = F.filter("all", lambda one: ~F.exists("all", lambda other: better(one, other)))
    return all_places.select("doc_id", F.explode(best).alias("one")).select(
        "doc_id", "one.fit.license", "one.fit.first_word", "one.fit.contained")


def _tagged(docs: DataFrame, text: str) -> DataFrame:
    """The licences that tags name."""
    tags = docs.select("doc_id", text_or_empty(text).alias("text")).filter(F.contains("text", F.lit("SPDX-License-Identifier:")))
    tags = tags.select("doc_id", F.split("text", _TAG).alias("parts"), F.posexplode(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1))).alias("at", "license"))
    before = F.array_join(F.slice("parts", 1, F.col("at") + 1), " ")
    return tags.select("doc_id", "license", F.size(F.array_remove(F.split(before, r"[^\p{L}\p{N}]+"), "")).alias("first_word"),
                       F.lit(1.0).alias("contained"))


def _find(docs: DataFrame, templates: list[tuple[str, str]], text: str) -> DataFrame:
    """Every verified occurrence of some templates."""
    spark = docs.sparkSession
    listed = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, text string")
    known = _with_shingles(listed, ["template", "license"], F.col("text")).withColumn("n", F.size("shingles"))
    if known.filter("n = 0").limit(1).count():
        raise ValueError(f"a template has fewer than {SHINGLE} words")
    short = F.col("n") < WINDOW + STEP
    index = known.select("*", F.posexplode(F.when(short, F.col("shingles")).otherwise(_window_keys(1))).alias("place", "key"))
    index = index.select("template", "n", "key", F.when(short, F.col("place")).otherwise(_window_start(F.col("place"), 1)).alias("offset"))

    probes = _with_shingles(docs, ["doc_id"], text_or_empty(text)).select(
        "doc_id", "shingles", F.posexplode(F.concat("shingles", _window_keys(STEP))).alias("place", "key"))
    beyond = F.col("place") - F.size("shingles")
    at = F.when(beyond < 0, F.col("place")).otherwise(_window_start(beyond, STEP))
    start = F.greatest(at - F.col("offset") - STEP, F.lit(0))
    retrieved = probes.join(F.broadcast(index), "key").select(
        "doc_id", "template", start.alias("start"), F.slice("shingles", start + 1, F.col("n") + 2 * STEP).alias("found"))
    wanted = known.select("template", "license", F.array_distinct("shingles").alias("wanted"))
    contained = F.size(F.array_intersect("wanted", "found")) / F.size("wanted")
    first = F.col("start") + F.greatest(F.array_position("found", F.element_at(F.array_intersect("found", "wanted"), 1)), F.lit(1)) - 1
    return (retrieved.join(F.broadcast(wanted), "template").select("doc_id", "license", first.alias("first_word"), contained.alias("contained"), F.size("wanted").alias("n"),
                                                                       (F.col("start") + STEP).alias("place"))
            .filter(F.col("contained") >= CONTAINED))
