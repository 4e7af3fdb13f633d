"""Finding licence notices in documents by MinHash bands over overlapping windows.

Texts become sequences of five-word shingle hashes.  Windows of a few shingles are
described by the least hash under several permutations.  A document's window and one of a
licence template that agree in any of them make a candidate place.  There the share of the
template's shingles is counted exactly, and a notice is reported if it reaches the
threshold.  Templates are cut at every position and documents at every half window, so a
copied template always has a window that lines up with the document's.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

#: Wording of common licence grants, by SPDX identifier.
TEMPLATES = {
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT-notice": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
    "GPL-2.0-header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "LGPL-2.1-header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."
    ),
    "LGPL-3.0-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "AGPL-3.0-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."
    ),
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0-short": "Licensed under CC0 1.0.",
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _name in CREATIVE_COMMONS.items():
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _forms = {
            "short": f"Licensed under CC {_code} {_version}.",
            "long": f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License.",
        }
        TEMPLATES |= {f"CC-{_code}-{_version}-{k}": v for k, v in _forms.items() if v not in TEMPLATES.values()}


def bands_for(similarity: float, chance: float) -> int:
    """How many one-row bands make windows of this similarity meet with this chance."""
    return max(1, ceil(log(1 - chance) / log(1 - similarity)))


def _words(text: str) -> Column:
    """A text's lower-cased runs of letters and digits; null if they make no shingle."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.when(F.size(words) >= SHINGLE_WORDS, words)


def _shingle_hashes(words: str) -> Column:
    at = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    return F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))


#: Window widths, in shingles, with the steps between them in documents.  A template is cut
#: into the widest windows of which it holds one and a half, as a copy then covers one.
WINDOWS = ((1, 1), (8, 4))


def _signatures(hashes: str, width: int, step: int, bands: int) -> Column:
    """Each window's width, its place and its least hash under every permutation (an
    exclusive or with a constant).  A single shingle is its own least hash."""
    masks = [(0x9E3779B97F4A7C15 * (i + 1)) % 2**63 for i in range(bands)]
    at = F.sequence(F.lit(0), F.greatest(F.size(hashes) - width, F.lit(0)), F.lit(step))

    def signature(i: Column) -> Column:
        least = [F.get(hashes, i), *[F.lit(None).cast("long")] * (bands - 1)]
        if width > 1:
            window = F.slice(hashes, i + 1, F.lit(width))
            least = [F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(m)))) for m in masks]
        return F.struct(F.lit(width).alias("width"), i.alias("at"), *[s.alias(f"s{n}") for n, s in enumerate(least)])

    return F.transform(at, signature)


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    containment: float = 0.8,
    chance: float = 0.998,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence notices in documents: ``doc_id, license, at_word, n_words, containment``.

    ``at_word`` is the notice's first word (from 0) and ``n_words`` the template's length.
    Templates of fewer than five words are refused, as they have no shingle.  Null and short
    texts hold no notice; a notice that occurs twice is two rows; a null id is kept.  Of
    several licences that begin at one word, those with the largest share are reported.
    """
    spark: SparkSession = docs.sparkSession
    known = spark.createDataFrame(list((templates or TEMPLATES).items()), "license string, text string")
    known = known.select("license", _words("text").alias("w")).select("license", "w", _shingle_hashes("w").alias("hashes"))
    known = [(r["license"], r["hashes"]) for r in known.collect()]
    if short := [name for name, hashes in known if not hashes]:
        raise ValueError(f"templates {short} have fewer than {SHINGLE_WORDS} words")

    bands = bands_for(containment, chance)
    names = [f"s{i}" for i in range(bands)]
    table = None
    for width, step in WINDOWS:
        chosen = [r for r in known if width == max(w for w, s in WINDOWS if len(r[1]) >= w + s - 1)]
        rows = spark.createDataFrame(chosen, "license string, template array<long>")
        rows = rows.select("license", "template", F.explode(_signatures("template", width, 1, bands)).alias("t"))
        table = rows if table is None else table.unionByName(rows)
    values = {(w, n): set() for w, _ in WINDOWS for n in names}
    for t in table.select("t.*").collect():
        for n in names:
            values[t["width"], n].add(t[n])

    def hits(width: int, step: int) -> Column:
        used = [(n, sorted(values[width, n])) for n in names if values[width, n] - {None}]
        meets = lambda s: reduce(Column.__or__, [s[n].isin(v) for n, v in used], F.lit(False))
        return F.filter(_signatures("hashes", width, step, bands), meets)

    texts = docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("w"))
    texts = texts.select("doc_id", _shingle_hashes("w").alias("hashes"))
    # The row's number also keeps Spark from repeating the signatures in a pushed-down filter.
    row = F.monotonically_increasing_id().alias("row")
    found = texts.select("doc_id", row, "hashes", F.concat(*[hits(*w) for w in WINDOWS]).alias("hits"))
    found = found.where(F.size("hits") > 0).select("doc_id", "row", "hashes", F.explode("hits").alias("d"))
    agree = reduce(Column.__or__, [F.col(f"d.{n}") == F.col(f"t.{n}") for n in names])
    pairs = found.join(F.broadcast(table), (F.col("d.width") == F.col("t.width")) & agree)
    pairs = pairs.withColumn("start", F.col("d.at") - F.col("t.at"))

    n = F.size("template")
    slack = F.ceil(n * (1 - containment)).cast("int")
    first = F.greatest(F.col("start") - slack, F.lit(0))
    region = F.slice("hashes", first + 1, n + 2 * slack)
    common = F.array_intersect(region, "template")
    places = pairs.select("doc_id", "row", "license", "template", "start", n.alias("n"), first.alias("first"), region.alias("r"), common.alias("c"))
    places = places.where(F.size("c") >= containment * F.size(F.array_distinct("template")))
    # The first shared shingle tells where the template begins, unless it belongs to a copy before this one.
    begins = F.transform("c", lambda s: F.col("first") + F.array_position("r", s) - F.array_position("template", s))
    near = F.filter(begins, lambda b: F.abs(b - F.col("start")) <= F.col("n") / 2)
    begin = F.coalesce(F.get(near, F.lit(0)), F.col("start"))
    share = F.size("c") / F.size(F.array_distinct("template"))
    places = places.groupBy("doc_id", "row", "license", "n", F.greatest(begin, F.lit(0)).alias("at_word"))
    places = places.agg(F.max(share).alias("containment"))
    # Places of one notice that differ by words put in or left out are one.
    before = F.lag("at_word").over(Window.partitionBy("row", "license").orderBy("at_word", "containment"))
    places = places.withColumn("before", before).where("before is null or at_word - before >= n")
    best = F.max("containment").over(Window.partitionBy("row", "at_word"))
    places = places.withColumn("best", best).where("containment = best")
    return places.select("doc_id", "license", "at_word", (F.col("n") + SHINGLE_WORDS - 1).alias("n_words"), "containment")
