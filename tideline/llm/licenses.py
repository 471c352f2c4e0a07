"""Find licence notices and texts by the Dice coefficient of word bigrams, with DataFrame operations only."""

from __future__ import annotations

import math
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Texts of at most so many pairs of words are compared with the shorter notices only.
BRIEF = 600
GNU = ("{it} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} License as published by the "
       "Free Software Foundation, either version {version} of the License, or (at your option) any later version. {it} is distributed in "
       "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
       "PARTICULAR PURPOSE. See the GNU {kind} License for more details.")
CREATIVE_COMMONS = "This work is licensed under a Creative Commons {kind} 4.0 International License."

# Usual notices and headers of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-2.0", GNU.format(it="This program", kind="General Public", version="2")),
    ("GPL-3.0", GNU.format(it="This program", kind="General Public", version="3")),
    ("AGPL-3.0", GNU.format(it="This program", kind="Affero General Public", version="3")),
    ("LGPL-2.1", GNU.format(it="This library", kind="Lesser General Public", version="2.1")),
    ("LGPL-3.0", GNU.format(it="This library", kind="Lesser General Public", version="3")),
    ("CC-BY-4.0", CREATIVE_COMMONS.format(kind="Attribution")),
    ("CC-BY-SA-4.0", CREATIVE_COMMONS.format(kind="Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CREATIVE_COMMONS.format(kind="Attribution-NonCommercial")),
]


def full_texts() -> list[tuple[str, str]]:
    """The licences whose whole text is stored with the package."""
    files = resources.files("tideline.llm").joinpath("license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def word_list(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pairs_of(text: str) -> Column:
    """A hash of each two neighbouring words, in order, in lower case and without punctuation."""
    return given(word_list(text), lambda words: F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(words, i + 1))))


def constant(values: set[int]) -> Column:
    return F.split(F.lit(",".join(map(str, sorted(values)))), ",").cast("array<bigint>")


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, dice: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``similarity`` and ``n_notices`` for every row of ``docs``.

    ``notices`` are names and texts, by default the usual notices and the full texts of common licences.  Each is
    compared with windows of a text, across lines and sentences: from every shared pair of words on, and of all
    lengths that can reach ``dice``, for notices of more than 40 words in steps of a twentieth.  Where matches
    overlap, the one that shares most beyond ``dice`` stands, so a full text outdoes a sentence of it.
    ``n_notices`` counts what stands, and the closest names the licence (ties: the first name).  Without a match,
    and for null or empty texts, ``license`` is null and the count 0.  Repeated rows are answered each.

    A match with a notice of m pairs holds at least m d / (2 - d) of them; texts that hold fewer are left out
    before windows are formed.
    """
    spark, low = docs.sparkSession, dice / (2 - dice)
    notices = [*NOTICES, *full_texts()] if notices is None else notices
    listed = F.array(*(F.struct(F.lit(i).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text")) for i, (name, text) in enumerate(notices)))
    templates = spark.range(1).select(F.inline(listed)).select("notice", "license", word_list("text").alias("words"), pairs_of("text").alias("pairs"))
    held, spare, telling = {}, {}, {}
    for row in templates.collect():
        held[row.notice] = row.pairs
        spare[row.notice] = len(row.pairs) - math.ceil(len(row.pairs) * low - 1e-9)  # how many pairs a match can lack
        length = {pair: len(a) + len(b) for pair, a, b in zip(row.pairs, row.words, row.words[1:])}
        telling[row.notice] = sorted(length, key=lambda pair: (-length[pair], pair))[:spare[row.notice] + 1]

    # Most texts have none of the long-worded pairs of which a match needs one; short texts cannot match long notices.
    brief = {pair for i, pairs in telling.items() if len(held[i]) * low <= BRIEF for pair in pairs}
    every = {pair for pairs in telling.values() for pair in pairs}

    def possible(pairs: Column) -> Column:
        """The notices of which a text has enough pairs."""
        some = F.when(F.size(pairs) <= BRIEF, F.arrays_overlap(pairs, constant(brief))).otherwise(F.arrays_overlap(pairs, constant(every)))
        enough = [F.when(F.size(F.array_intersect(pairs, constant(set(own)))) >= len(set(own)) - spare[i], F.lit(i)) for i, own in held.items()]
        return F.when(some, F.array_compact(F.array(*enough)))

    key = ["doc_id", "text_hash"]
    read = given(pairs_of("text"), lambda pairs: given(possible(pairs), lambda found: F.when(F.size(found) > 0, F.struct(pairs.alias("pairs"), found.alias("possible")))))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), read.alias("read")).filter("read is not null").select(
        *key, "read.*", F.size("read.pairs").alias("total"))

    # A further occurrence of a pair counts only in windows that begin behind as many earlier ones as the notice has.
    wanted = templates.select("notice", "license", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")).groupBy(
        "notice", "license", "size", "pair").agg(F.count("*").cast("int").alias("times"))
    shared = texts.select(*key, "total", "possible", F.posexplode("pairs").alias("at", "pair")).join(F.broadcast(wanted), "pair").filter(
        F.array_contains("possible", F.col("notice"))).drop("possible").repartition(*key, "notice")
    places = shared.groupBy(*key, "total", "notice", "license", "size", "times", "pair").agg(F.sort_array(F.collect_set("at")).alias("places"))
    earlier = F.transform("places", lambda at, i: F.struct(at.alias("at"), F.coalesce(F.get("places", i - F.col("times")), F.lit(-1)).alias("earlier")))
    step = F.greatest(F.lit(1), F.floor(F.col("size") / 20).cast("int"))
    shortest = F.col("size") - step * F.floor((F.col("size") - F.ceil(F.col("size") * low - 1e-9)) / step).cast("int")
    longest = F.greatest("size", F.floor(F.col("size") / low + 1e-9).cast("int"))
    framed = places.select(*key, "total", "notice", "license", "size", F.inline(earlier)).withColumn("length", F.explode(F.sequence(shortest, longest, step)))
    # Each occurrence counts in the windows that begin from one place on up to itself.
    since = F.greatest(F.col("earlier") + 1, F.col("at") - F.col("length") + 1)
    changes = framed.select(*key, "total", "notice", "license", "size", "length", F.inline(F.array(
        F.struct(since.alias("begin"), F.lit(1).alias("change")), F.struct((F.col("at") + 1).alias("begin"), F.lit(-1).alias("change")))))
    before = Window.partitionBy(*key, "notice", "length").orderBy("begin").rangeBetween(Window.unboundedPreceding, -1)
    n = F.least("length", F.col("total") - F.col("begin"))
    counted = changes.withColumn("both", F.sum("change").over(before)).filter("change < 0").withColumn("begin", F.col("begin") - 1).withColumn("n", n)
    close = counted.withColumn("similarity", 2 * F.col("both") / (F.col("n") + F.col("size"))).filter(F.col("similarity") >= dice)

    match = F.struct((dice * (F.col("n") + F.col("size")) - 2 * F.col("both")).alias("rank"), "license", "begin", (F.col("begin") + F.col("n")).alias("end"), "similarity")
    matches = close.groupBy(*key, "notice", "begin").agg(F.min(match).alias("match")).groupBy(*key).agg(F.sort_array(F.collect_list("match")).alias("matches"))
    none = F.slice("matches", 1, 0)
    standing = F.aggregate("matches", none, lambda kept, new: F.when(
        F.exists(kept, lambda old: (old["begin"] < new["end"]) & (new["begin"] < old["end"])), kept).otherwise(F.concat(kept, F.array(new))))
    best = F.array_min(F.transform("standing", lambda m: F.struct(-m["similarity"], m["license"].alias("license"))))
    found = matches.select(*key, standing.alias("standing")).select(*key, best.alias("best"), F.size("standing").alias("n")).toDF("d", "h", "best", "n")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(
        found, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("text_hash").eqNullSafe(F.col("h")), "left").select(
        "doc_id", F.col("best.license").alias("license"), (-F.col("best").getField("col1")).alias("similarity"), F.coalesce("n", F.lit(0)).alias("n_notices"))
