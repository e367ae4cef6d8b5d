"""Finding the licence of every file of a tree.

A file states its licence in a notice, most often a header of a few lines.
Lines and paragraphs are compared with known notices by the cosine of their
TF-IDF vectors.  Only passages with a telling term are looked at: without one
of them the rest of a notice is too small a part of its vector to reach the
threshold, so nothing is missed.

A file without a notice has the licence of its directory, or else of the
nearest directory above, which a licence file there (LICENSE, COPYING, ...)
states.  Directories are resolved first, by joins on their paths, and files
then take over what their directory has.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved

# Names of licences by SPDX identifier.
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT", "MIT License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("BSL-1.0", "Boost Software License, version 1.0"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("Unlicense", "Unlicense"),
    *((f"CC-{kind}-{version}", name) for kind, words in _CREATIVE_COMMONS.items() for version, port in (("3.0", "Unported"), ("4.0", "International"))
      for name in (f"CC {kind} {version}", f"Creative Commons {words} {version} {port} License")),
)
# Licences with a common header: name, version, and what they call the work.
GNU = (("GPL-2.0", "GNU General Public License", "2", "program"), ("GPL-3.0", "GNU General Public License", "3", "program"),
       ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "library"), ("LGPL-3.0", "GNU Lesser General Public License", "3", "library"),
       ("AGPL-3.0", "GNU Affero General Public License", "3", "program"))
HEADER = "This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
# Titles of licence files.
TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
)
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
)
# Clauses that make one licence of another: licence with the clause, licence without it, text.
ADDED_CLAUSES = (("BSD-3-Clause", "BSD-2-Clause", BSD_CLAUSES[2]),)
# Headers of source files and opening paragraphs of licence files.
PASSAGES = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", 'Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD-2-Clause", BSD_OPENING),
    ("BSD-2-Clause", " ".join((BSD_OPENING, *BSD_CLAUSES[:2]))),
    ("BSD-3-Clause", " ".join((BSD_OPENING, *BSD_CLAUSES))),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software."),
    ("GPL-2.0", "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users. This General Public License applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it. (Some other Free Software Foundation software is covered by the GNU Lesser General Public License instead.) You can apply it to your programs, too."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright to the public domain under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
STATEMENTS = ("{}", "Licensed under the {}.", "Released under the {}.")
# Standard notices by SPDX licence identifier.
NOTICES = (
    *PASSAGES, *TITLES,
    *((licence, HEADER.format(what=what, name=name, version=version)) for licence, name, version, what in GNU),
    *((licence, form.format(name)) for licence, name in NAMES for form in STATEMENTS),
    *((licence, f"This {what} is {how} under the {name}.") for licence, name in NAMES for what, how in (("work", "licensed"), ("library", "licensed"), ("project", "released"))),
)
# Words too common to tell anything; vectors leave them out.
STOP_WORDS = "a an and any are be can has in is may not of or that the this to with you".split()
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
#: Least cosine between a passage and the notice it is taken for.
ALIKE = 0.75


def _terms(notice: str) -> Counter:
    return Counter(t for t in re.findall(r"[^\W_]+", notice.lower()) if t not in STOP_WORDS)


def notice_weights(notices: tuple[tuple[str, str], ...]) -> tuple[list[tuple[int, str, float]], dict[str, float], float]:
    """Normalised TF-IDF weights (notice, term, weight), the IDF of each term, and that of unknown terms."""
    terms = [_terms(text) for _, text in notices]
    shown = Counter(t for found in terms for t in found)
    idf = {t: math.log((1 + len(notices)) / (1 + n)) + 1 for t, n in shown.items()}
    weights = []
    for n, found in enumerate(terms):
        length = math.sqrt(sum((c * idf[t]) ** 2 for t, c in found.items()))
        weights += [(n, t, c * idf[t] / length) for t, c in found.items()]
    return weights, idf, math.log(1 + len(notices)) + 1


def telling_terms(weights: list[tuple[int, str, float]], alike: float) -> list[str]:
    """Terms of which a passage must have one to be as close as ``alike`` to any notice."""
    telling = set()
    for notice in {n for n, _, _ in weights}:
        rest = 1.0
        # Any choice of terms will do; long and heavy ones are rare elsewhere.
        for _, weight, term in sorted(((min(len(t), 5), w, t) for n, t, w in weights if n == notice), reverse=True):
            if math.sqrt(max(rest, 0.0)) < alike:
                break
            telling.add(term)
            rest -= weight**2
    return sorted(telling)


def _squares(words: Column, square: Callable[[Column], Column]) -> Column:
    """Squared length of a vector of words, ``square`` being that of a word's IDF; n equal words count n² times."""

    def add(state: Column, word: Column) -> Column:
        times = F.when(word == state["last"], state["times"] + 1).otherwise(1)
        # n² is the sum of the first n odd numbers.
        return F.struct(word.alias("last"), times.alias("times"), (state["sum"] + (2 * times - 1) * square(word)).alias("sum"))

    start = F.struct(F.lit("").alias("last"), F.lit(0).alias("times"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.array_sort(words), start, add, lambda state: state["sum"])


def stated_licences(
    files: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    alike: float = ALIKE,
    added_clauses: tuple[tuple[str, str, str], ...] = ADDED_CLAUSES,
) -> DataFrame:
    """(path, licence, score) of files that state a licence: that of the closest notice in any line or paragraph.

    Of equally close notices the first line counts, then the first paragraph.
    A file that also has the clause by which another licence extends the one
    found has that other licence.
    A single word in common is not enough, unless the notice has no more: "mit"
    is a German word as well.
    """
    notices = (*notices, *((licence, text) for licence, _, text in added_clauses))
    extended = [None] * (len(notices) - len(added_clauses)) + [without for _, without, _ in added_clauses]
    weights, idf, unknown = notice_weights(notices)
    telling = telling_terms(weights, alike)
    terms = lambda text: F.split(F.lower(text), BETWEEN_TERMS)
    worth_a_look = lambda text: F.exists(terms(text), lambda term: term.isin(telling))
    # Lines of signs only, as in comments, end a paragraph too.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}]*\n"), lambda p: p.contains("\n"))
    squares = F.create_map(*(F.lit(x) for t, w in idf.items() for x in (t, w * w)))
    passages = (
        files.filter(worth_a_look(F.col("text")))
        .select("path", F.posexplode(F.filter(F.concat(F.split("text", "\n"), paragraphs), worth_a_look)).alias("at", "passage"))
        .select("path", "at", F.filter(terms(F.col("passage")), lambda term: ~term.isin("", *STOP_WORDS)).alias("words"))
        .select("path", "at", F.filter("words", lambda w: w.isin(*idf)).alias("known"), F.filter("words", lambda w: ~w.isin(*idf)).alias("others"))
        .select("path", "at", "known", _squares(F.col("known"), lambda w: F.element_at(squares, w)).alias("near"), _squares(F.col("others"), lambda w: F.lit(unknown**2)).alias("far"))
        # No notice is closer than the part of the vector that has terms of notices.
        .filter(F.col("near") >= (F.col("near") + F.col("far")) * (alike**2 - 1e-9))
        .select("path", "at", "known", F.sqrt(F.col("near") + F.col("far")).alias("length"))
    )
    shares: list[dict[str, float]] = [{} for _ in notices]
    for n, term, weight in weights:
        shares[n][term] = weight * idf[term]
    # The notices are a parameter; their terms are few.
    index = F.broadcast(files.sparkSession.createDataFrame(
        [(notices[n][0], extended[n], found) for n, found in enumerate(shares)], "licence string, extended string, shares map<string, double>"
    ))
    dot = F.aggregate("known", F.lit(0.0), lambda total, word: total + F.coalesce(F.element_at("shares", word), F.lit(0.0)))
    common = F.size(F.array_intersect("known", F.map_keys("shares")))
    close = (
        passages.crossJoin(index)
        .filter(common >= F.least(F.lit(2), F.size("shares")))
        .select("path", "at", "licence", "extended", (dot / F.col("length")).alias("score"))
        .filter(F.col("score") >= alike)
    )
    best = F.max(F.struct(F.round("score", 9).alias("score"), (-F.col("at")).alias("order"), "licence")).alias("best")
    # At most one entry for each added clause.
    clauses = F.array_sort(F.collect_set(F.when(F.col("extended").isNotNull(), F.struct("extended", "licence")))).alias("clauses")
    by_clause = F.try_element_at(F.filter("clauses", lambda c: c["extended"] == F.col("best.licence")), F.lit(1))["licence"]
    return close.groupBy("path").agg(best, clauses).select("path", F.coalesce(by_clause, "best.licence").alias("licence"), "best.score")


def _directory(path: Column) -> Column:
    """Path of the directory a file is in; empty at the top."""
    return F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")


def file_licences(
    files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, alike: float = ALIKE, path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """One row per path: (path, licence, score, stated_in).

    ``stated_in`` is the file whose notice applies: the file itself, or the
    licence file it inherits from; of several in one directory the closest to
    a notice counts, then the first path.  Files that neither state nor inherit
    a licence have nulls.  Rows that repeat a path are taken as one file, rows
    without a path take no part, and a null text states nothing.
    """
    named = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).filter("path is not null")
    own = saved(stated_licences(named, notices, alike))
    paths = named.select("path").distinct().withColumn("directory", _directory(F.col("path")))
    known = paths.join(own, "path", "left")
    is_licence = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    offered = (
        own.filter(is_licence)
        .groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "licence")).alias("offer"))
    )
    parts = F.split("directory", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    inherited = (
        paths.select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(ancestors)).alias("above"))
        .join(offered, "above")
        .groupBy("directory").agg(F.max_by("offer", F.length("above")).alias("offer"))
    )
    return known.join(inherited, "directory", "left").select(
        "path",
        F.coalesce("licence", "offer.licence").alias("licence"),
        F.coalesce("score", -F.col("offer.order")).alias("score"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("offer.path")).alias("stated_in"),
    )
