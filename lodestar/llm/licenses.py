"""Licence notices in documents, by MinHash over overlapping windows of text.

A text's word shingles are taken in windows; each window overlaps the next, so that
every shingle lies whole in one.  A window's signature has one shingle for each of many
bands, the one whose hash in that band is the smallest.  A window and a notice that share even one shingle of four agree in some band
with the probability ``CERTAINTY``, and every band of every window is looked up.  What
is retrieved is then verified: the notice is reported if the text around the window
holds at least ``containment`` of its shingles, and no more of a notice that differs from
it in a few words, as those of the GNU licences do.

A notice of fewer words than a shingle is one shingle of its own length.  Texts are taken
in shingles of each length that the notices have.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import ID_KEY, TEXT_KEY, join_rows, with_row_key

SHINGLE_WORDS = 5
WINDOW = 4
CERTAINTY = 0.999
BANDS = math.ceil(math.log(1 - CERTAINTY) / math.log(1 - 1 / WINDOW))

#: Identifiers that source files give after "SPDX-License-Identifier:".
SPDX = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

#: Common notices, as projects print them, and the openings of full licence texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    ("LGPL", "Licensed under the GNU Lesser General Public License"),
    (
        "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    ("AGPL", "Licensed under the GNU Affero General Public License"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All rights reserved", "All rights reserved."),
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: str | Column) -> Column:
    """A text's runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, length: int | Column) -> Column:
    """The hashes of the shingles of ``length`` words, in order."""
    places = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length, F.transform(places, lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(
        F.array().cast("array<long>")
    )


def _signature(window: Column) -> Column:
    """Per band the shingle of a window that has the smallest hash there.  Each band
    hashes anew, so that it orders the shingles independently of the others."""

    def smallest(band: Column) -> Column:
        return F.array_min(F.transform(window, lambda s: F.struct(F.xxhash64(s, band).alias("hash"), s.alias("shingle"))))["shingle"]

    return F.transform(F.lit(list(range(BANDS))), smallest)


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, *, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs`` its id and ``licenses``: name, ``containment`` (the largest
    share of a notice's shingles found in one place) and ``word`` (where in the text the
    first such place begins, in words from 0), by name.

    ``notices`` are pairs of a name and a text of at least one word.  Empty and NULL texts
    have no licences.  Rows that repeat an id are judged by their own texts.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, name string, text string")
    known = known.select("notice", "name", _words("text").alias("words")).where(F.size("words") > 0)
    known = known.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    known = known.withColumn("all", _shingles(F.col("words"), F.col("length"))).withColumn("wanted", F.array_distinct("all"))
    known = known.drop("words").checkpoint()  # as large as the list of notices
    # Notices of another name whose own text would pass for this one.
    other = known.select(F.col("name").alias("other_name"), F.col("wanted").alias("other"))
    passes = F.size(F.array_intersect("wanted", "other")) >= containment * F.size("wanted")
    rivals = known.join(other, (F.col("name") != F.col("other_name")) & passes).groupBy("notice").agg(F.collect_set("other").alias("rivals"))
    known = known.join(rivals, "notice", "left").withColumn("rivals", F.coalesce("rivals", F.array().cast("array<array<long>>")))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))).alias("start")
    signed = _signature(F.slice("all", F.col("start"), WINDOW))
    keys = known.select("*", starts).select("notice", "name", "length", "wanted", "rivals", F.posexplode(signed).alias("band", "value"))
    keys = keys.distinct().checkpoint()
    by_length = keys.groupBy("length").agg(F.collect_set("value").alias("minima"), F.max(F.size("wanted")).alias("reach")).collect()
    lengths = [(r.length, r.minima, r.reach) for r in by_length] or [(SHINGLE_WORDS, [], 0)]

    def windows_of(words: Column, length: int, minima: list[int], reach: int) -> Column:
        """Windows with a shingle that is the smallest of a notice's window in some band.
        No other window can agree in a band, so no other needs a signature."""

        def choose(shingles: Column) -> Column:
            at = F.transform(shingles, lambda s, i: F.when(s.isin(minima), i - i % WINDOW))

            def window(i: Column) -> Column:
                start = F.greatest(i - reach, F.lit(0))
                around = F.slice(shingles, start + 1, i - start + reach + WINDOW)
                return F.struct(F.slice(shingles, i + 1, WINDOW).alias("window"), i.alias("at"), start.alias("from"), around.alias("around"))

            return F.transform(F.array_distinct(F.filter(at, lambda i: i.isNotNull())), window)

        return _with(_shingles(words, length), choose)

    near = _with(_words(text_col), lambda words: F.concat(*[windows_of(words, *n) for n in lengths]))
    rows = with_row_key(docs, id_col, text_col).select(ID_KEY, TEXT_KEY, near.alias("windows")).checkpoint()
    found = rows.select(ID_KEY, TEXT_KEY, F.explode("windows").alias("w")).select(
        ID_KEY, TEXT_KEY, "w.at", "w.from", "w.around", F.posexplode(_signature(F.col("w.window"))).alias("band", "value")
    )
    found = found.join(keys, ["band", "value"]).dropDuplicates([ID_KEY, TEXT_KEY, "at", "notice"])

    def held(shingles: Column) -> Column:
        return F.size(F.array_intersect(shingles, F.col("around"))) / F.size(shingles)

    share = held(F.col("wanted"))
    found = found.where(~F.exists("rivals", lambda r: held(r) > share))
    first = F.array_min(F.transform("wanted", lambda s: F.nullif(F.array_position("around", s), F.lit(0)))) - 1 + F.col("from")
    verified = found.select(ID_KEY, TEXT_KEY, "name", share.alias("containment"), first.alias("word")).where(F.col("containment") >= containment)
    best = verified.groupBy(ID_KEY, TEXT_KEY, "name").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
    listed = best.groupBy(ID_KEY, TEXT_KEY).agg(F.array_sort(F.collect_list(F.struct("name", "containment", "word"))).alias("licenses"))
    out = join_rows(rows.select(ID_KEY, TEXT_KEY), listed, "left")
    empty = F.array().cast(listed.schema["licenses"].dataType)
    return out.select(F.col(ID_KEY).alias(id_col), F.coalesce("licenses", empty).alias("licenses"))
