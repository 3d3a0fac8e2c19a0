"""Licences of files, found with DataFrame expressions only.

Passages that speak of licensing are compared with licence templates by the cosine of their
TF-IDF vectors; word frequencies come from all files. A file without a notice of its own takes the
licence of the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surtidor.llm.storage import stored

#: Licences of the GNU family: identifier, name, version and date.
GNU = (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
#: What their notices and titles have in common, so that only name and version tell them apart.
GNU_NOTICES = (
    "GNU {name} Public License, version {version}, {date}",
    "Licensed under the GNU {name} Public License, version {version}.",
    "This work is licensed under the GNU {name} Public License, version {version}.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License, version {version}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License",
)
#: Notices by which licences announce themselves: SPDX identifier, words that no such notice lacks, text.
TEMPLATES = (
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "deal", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    *((spdx, name.lower(), text.format(name=name, version=version, date=date)) for spdx, name, version, date in GNU for text in GNU_NOTICES),
    ("BSD-2-Clause", "binary", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "bsd 2-clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "bsd 3-clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "isc", "Released under the ISC License."),
    ("ISC", "fee copies", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MPL-2.0", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "eclipse", "Eclipse Public License - v 1.0"),
    ("EPL-1.0", "eclipse", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "eclipse", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "eclipse", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("Unlicense", "unlicense", "Released under the Unlicense."),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    ("CC0-1.0", "cc0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "cc0", "You should have received a copy of the CC0 Public Domain Dedication along with this software"),
    ("CC0-1.0", "waived", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-4.0", "cc by", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "cc by-sa", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "cc by-nc", "Licensed under CC BY-NC 4.0."),
)
#: The first licence's text is part of the second's, so the second counts where both are found.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}
#: A passage is compared if one of these begins a word in it; every template has one.
SIGNAL = r"(?i)\b(?:(?:un)?licen[sc]|permission|redistribut|unencumbered|waived|cc0)"
#: Lower-case words; a version number or a hyphened name is one word.
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Least cosine of a passage and a template.
COSINE = 0.7
#: Names of files that hold the licence of their directory.
LICENSE_FILE = r"(?i)^(?:licen[sc]e|copying|notice)(?:\.[a-z]+)?$"


def words(text: Column) -> Column:
    """The words of a text in order, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def directory(path: Column) -> Column:
    """All before the last slash; the empty string at the top."""
    return F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")


def template_vectors(files: DataFrame) -> tuple[DataFrame, dict[str, float], float]:
    """Templates with unit TF-IDF vectors, the weight of each of their words over all files, and that of other words.

    The table has ``license``, ``needed`` words, ``size`` in words, ``signals`` (places of signal words) and ``weights``.
    """
    texts = [(name, needed.split(), re.findall(WORD, text.lower())) for name, needed, text in TEMPLATES]
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for *_, text in texts for w in text})))
    own = F.array_intersect(F.split(F.lower("text"), r"[^a-z0-9.-]+"), vocabulary)
    seen = dict(files.select(F.explode(own).alias("word")).groupBy("word").agg(F.count("*")).collect())
    n = files.count()
    # at least 1, so that a notice in every file still weighs something
    idf = {w: 1 + math.log((n + 2) / (seen.get(w, 0) + 1)) for *_, text in texts for w in text}
    rows = []
    for name, needed, text in texts:
        weights = {w: tf * idf[w] for w, tf in Counter(text).items()}
        norm = math.hypot(*weights.values())
        signals = [i for i, w in enumerate(text) if re.search(SIGNAL, w)]
        rows.append((name, needed, len(text), signals, {w: x / norm for w, x in weights.items()}))
    table = files.sparkSession.createDataFrame(rows, "license string, needed array<string>, size int, signals array<int>, weights map<string, double>")
    return table, idf, sum(idf.values()) / len(idf)


def own_licenses(files: DataFrame) -> DataFrame:
    """``path, license, score``: the best template of each file that has a passage close to one.

    Passages are as long as the template and lie so that one of its signal words meets one of
    the text, whatever the line breaks and the words around.
    """
    templates, idf, common = template_vectors(files)
    longest = max(len(re.findall(WORD, text.lower())) for *_, text in TEMPLATES)
    worth = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair))
    spots = F.filter(F.transform("words", lambda w, i: F.when(w.rlike(SIGNAL), i + 1)), lambda i: i.isNotNull())
    found = files.filter(F.col("text").rlike(SIGNAL)).select("path", words(F.col("text")).alias("words"))
    found = found.select("path", "words", F.explode(spots).alias("spot")).withColumn("first", F.greatest(F.lit(1), F.col("spot") - longest + 1))
    around = F.slice("words", F.col("first"), F.lit(2 * longest))
    found = found.select("path", around.alias("around"), (F.col("spot") - F.col("first")).alias("spot"))
    # a cosine is at most the length of the template's vector over the words that both have
    shared = F.aggregate(F.array_intersect(F.map_keys("weights"), "around"), F.lit(0.0), lambda s, w: s + F.col("weights")[w] ** 2)
    near = found.join(F.broadcast(templates), shared >= COSINE**2)
    near = near.select("path", "license", "needed", "weights", "around", "size", F.explode(F.transform("signals", lambda i: F.col("spot") - i)).alias("start"))
    window = F.slice("around", F.greatest("start", F.lit(0)) + 1, F.col("size") + F.least("start", F.lit(0)))
    near = near.select("path", "license", "needed", "weights", window.alias("window"))
    near = near.filter(F.size(F.array_except("needed", "window")) == 0)

    def weight(word: Column) -> Column:
        return F.coalesce(worth[word], F.lit(common))

    def times(word: Column) -> Column:
        return F.size("window") - F.size(F.array_remove("window", word))

    dot = F.aggregate("window", F.lit(0.0), lambda s, w: s + weight(w) * F.coalesce(F.col("weights")[w], F.lit(0.0)))
    norm = F.sqrt(F.aggregate("window", F.lit(0.0), lambda s, w: s + weight(w) ** 2 * times(w)))
    scores = near.select("path", "license", (dot / norm).alias("score")).filter(F.col("score") >= COSINE)
    scores = scores.groupBy("path", "license").agg(F.max("score").alias("score"))
    scores = scores.groupBy("path").agg(F.collect_list(F.struct("score", "license")).alias("found"))
    extended = F.create_map(*(F.lit(x) for pair in EXTENDED.items() for x in pair))
    whole = F.filter("found", lambda x: ~F.coalesce(F.array_contains("found.license", extended[x["license"]]), F.lit(False)))
    return scores.select("path", F.array_max(whole).alias("best")).select("path", "best.license", "best.score")


def file_licenses(files: DataFrame) -> DataFrame:
    """``path, license, score, found_in`` for every row of ``files(path, text)``.

    ``found_in`` is the file whose notice counts: the file itself, or the licence file in the nearest
    directory above or beside it. Licence, score and source are null where no notice applies.
    Of several notices the closest to a template counts, and at a tie the last name. Null
    and empty texts have no notice; rows without path only have their own and get none. Repeated
    paths share their findings. Other columns are ignored.
    """
    files = files.select("path", "text")
    own = stored(own_licenses(files.filter("path is not null")))
    name, here = F.regexp_extract("path", "[^/]*$", 0), directory(F.col("path"))
    declared = own.filter(name.rlike(LICENSE_FILE)).groupBy(here.alias("ancestor"))
    declared = declared.agg(F.max(F.struct("score", "license", "path")).alias("given"))
    folders = files.filter("path is not null").select(here.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    above = folders.select("folder", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("ancestor"))
    nearest = above.join(declared, "ancestor").groupBy("folder").agg(F.max_by("given", F.length("ancestor")).alias("given"))
    found = files.select("path", here.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    return found.select(
        "path",
        F.coalesce("license", "given.license").alias("license"),
        F.coalesce("score", "given.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("found_in"),
    )
