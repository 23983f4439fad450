"""Licences of files, from their headers and from licence files above them.

Whole licence files, and the paragraphs and lines of any file that speak of a
licence, are compared with full licence texts and usual headers by the cosine
of their TF-IDF weights. A file without a header of its own takes the licence of
the nearest directory above it that has a licence file. All of it is joins and
aggregates on plain columns.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual statements of common licences.
TEMPLATES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
GNU_HEADER = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
HEADERS = [(f"{name}-{version}", GNU_HEADER.format(what, kind, version.removesuffix(".0")))
           for name, what, kind, versions in [("AGPL", "program", "Affero", ("3.0",)),
                                              ("GPL", "program", "", ("1.0", "2.0", "3.0")),
                                              ("LGPL", "library", "Lesser", ("2.1", "3.0"))]
           for version in versions] + [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
]
# Lines that state a licence by its SPDX identifier.
SPDX_NAMES = ["Apache-2.0", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "MIT", "MPL-1.1", "MPL-2.0"]
SPDX_GNU_NAMES = ["AGPL-3.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"]
SPDX_LINES = [(name, f"SPDX-License-Identifier: {name}{ending}")
              for names, endings in [(SPDX_NAMES, [""]), (SPDX_GNU_NAMES, ["", "-only", "-or-later"])]
              for name in names for ending in endings]
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|permission|permitted"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)"
# From "not licensed" to the end of the sentence or paragraph.
DENIAL = (r"(?is)\bnot[^\p{L}\p{N}]+(?:\p{L}+[^\p{L}\p{N}]+)?licen[cs]ed\b"
          r".*?(?=[.;]\s|\n[^\p{L}\p{N}\n]*\n|\z)")
NO_WORDS = r"\n(?:[^\p{L}\p{N}\n]*\n)+"  # lines between paragraphs, bare comment marks included


def full_texts() -> list[tuple[str, str]]:
    """Licences and their full texts, from the files beside this module."""
    files = resources.files("keyline.llm").joinpath("licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt"))


def terms(text: Column) -> Column:
    """Lower-case words and version numbers of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def digest(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def match_templates(pieces: DataFrame, min_cosine: float) -> DataFrame:
    """``piece``, ``cosine`` and ``licence`` of the best template for each
    distinct text that is close enough to one. ``pieces`` has ``piece``, the
    digest of a text, and ``text``."""
    templates = pieces.sparkSession.createDataFrame(
        [(i, *t) for i, t in enumerate(TEMPLATES + HEADERS + SPDX_LINES + full_texts())], "template int, licence string, text string"
    ).withColumn("piece", digest(F.col("text")))
    counted = (pieces.select("piece", "text").union(templates.select("piece", "text")).dropDuplicates(["piece"])
               .select("piece", F.explode(terms(F.col("text"))).alias("term")).groupBy("piece", "term").count().checkpoint())
    idf = (counted.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
           .join(counted.agg(F.count_distinct("piece").alias("n")))
           .select("term", (F.log((1 + F.col("n")) / F.col("df")) + 1).alias("idf")))
    # The logarithm keeps the commonest words from making all long texts alike.
    weighted = counted.join(idf, "term").select("piece", "term", ((1 + F.log("count")) * F.col("idf")).alias("weight"))
    norms = weighted.groupBy("piece").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    vectors = weighted.join(norms, "piece").select("piece", "term", (F.col("weight") / F.col("norm")).alias("weight"))
    of_templates = (vectors.join(templates.select("template", "licence", "piece"), "piece")
                    .select("template", "licence", "term", F.col("weight").alias("other")))
    return (vectors.join(of_templates, "term").groupBy("piece", "template", "licence")
            .agg(F.sum(F.col("weight") * F.col("other")).alias("cosine")).where(F.col("cosine") >= min_cosine)
            .groupBy("piece").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("piece", "best.*"))


def find_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = 0.6) -> DataFrame:
    """One row per path: ``own_licence`` and its ``cosine``, and ``licence``
    with ``inherited_from``, the directory whose licence the file takes.

    A file's own licence is that of its best matching paragraph or line; a
    licence file's is that of its whole text, if close enough. Only licence files
    (LICENSE, COPYING, NOTICE and the like) speak for their directory and all
    below it; the best match wins where a directory has several. The root
    directory is the empty path. Files with neither have a null licence, and a
    null text states none. What a text says it is "not licensed" under does not
    count. Rows that repeat a path are one file; rows without a path are left out.
    """
    rows = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    parts = F.split("path", "/")
    is_licence_file = F.element_at(parts, -1).rlike(LICENCE_FILE)
    whole = F.filter(F.array("text"), lambda t: is_licence_file)
    stated = F.regexp_replace("text", DENIAL, "")
    inner = F.filter(F.array_union(F.split(stated, NO_WORDS), F.split(stated, "\n")), lambda t: t.rlike(SPEAKS_OF_LICENCE))
    pieces = (rows.where(F.col("text").rlike(SPEAKS_OF_LICENCE))
              .select("path", F.inline(F.concat(
                  F.transform(whole, lambda t: F.struct(F.lit(True).alias("whole"), t.alias("text"))),
                  F.transform(inner, lambda t: F.struct(F.lit(False).alias("whole"), t.alias("text"))))))
              .withColumn("piece", digest(F.col("text"))).checkpoint())
    own = (pieces.select("path", "whole", "piece").join(match_templates(pieces, min_cosine), "piece")
           .groupBy("path").agg(F.max(F.struct("whole", "cosine", "licence")).alias("own"))
           .select("path", "own.cosine", "own.licence").checkpoint())

    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    folders = (own.where(is_licence_file)
               .groupBy(folder.alias("folder")).agg(F.max(F.struct("cosine", "licence")).alias("best"))
               .select("folder", F.col("best.licence").alias("folder_licence")))
    known = (rows.select("path").distinct().join(own, "path", "left"))
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("folder")))
    inherited = (known.where(F.col("licence").isNull()).select("path", F.inline(above)).join(folders, "folder")
                 .groupBy("path").agg(F.max(F.struct("depth", "folder", "folder_licence")).alias("from")))
    return known.join(inherited, "path", "left").select(
        F.col("path").alias(path_col), F.col("licence").alias("own_licence"), "cosine",
        F.coalesce("licence", "from.folder_licence").alias("licence"), F.col("from.folder").alias("inherited_from"))
