"""Licences of files from their headers and the licence files above them.

1. Four kinds of passages are taken from a file that speaks of licences: the
   whole text of a file named like LICENSE or COPYING, the comment that opens a
   file, paragraphs, and single lines. Each is compared with the templates (full
   licence texts, standard headers and short notices, one for each version) by
   the cosine of TF-IDF vectors. Vectors are rows of (passage, word, weight), so
   only words that both sides share are ever joined. Equal passages are compared
   once, however many files repeat them. Document frequencies are those of the
   templates, so a file's licence doesn't depend on what else is scanned.
2. A file's own licence is that of its largest passage that matches, so a full
   text decides before a line quoted in it. An SPDX line decides before all.
   Licence files give their licence to their directory.
3. A file without a licence inherits from the nearest directory above it that
   has one. Every distinct directory is joined with its ancestors once.
"""

from __future__ import annotations

import math
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairlens.llm.fingerprints import with_value
from repairlens.session import checkpoint_root

#: Full licence texts, each in a file named after its licence.
TEXTS = Path(__file__).with_name("license_texts")

#: Names by which short notices call the licences.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: Notices that grant something in other words, and those that grant nothing.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "proprietary": ["All rights reserved.", "All rights reserved. No part may be reproduced without permission."],
}
RESERVED = "proprietary"

_GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have "
    "received a copy of the {name} along with this program; if not, "
)
_GNU_ENDS = (
    "see <http://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)

_SPEAKS = r"(?i)licen[sc]|copyright|public domain|permission|redistribution|all rights reserved|spdx"
_LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([(a-z0-9][a-z0-9.+() -]*[a-z0-9+)])"
_WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
_COMMENT = r"^\s*(?:#|//|/?\*|--|;|%|<!--|$)"
_MARKS = r"^\s*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)?\s*|\s*(?:\*+/|-->)?\s*$"
LEAST_COSINE = 0.6


def template_rows(documents: DataFrame) -> DataFrame:
    """The built-in templates as rows of ``license`` and ``notice``."""
    rows = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    rows += [(license, notice) for license, notices in NOTICES.items() for notice in notices]
    for license, names in NAMES.items():
        rows += [(license, f"{start} {name}.") for name in names for start in ("Licensed under the", "Released under the")]
        gnu, _, version = names[0].partition(", version ")
        if gnu.startswith("GNU"):
            header = _GNU.format(name=gnu, version=version)
            rows += [(license, header)] + [(license, header + _GNU_REST.format(name=gnu) + end) for end in _GNU_ENDS]
    return documents.sparkSession.createDataFrame(rows, "license string, notice string")


def _words(text: Column) -> Column:
    """Lower-case words and numbers; version 2.0 is version 2."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), r"(?<=\d)\.0\b", ""), F.lit(_WORD), F.lit(0))


def _terms(text: Column) -> Column:
    """Array of (``word``, ``tf``): the distinct words of a text, with 1 + log of how often they occur."""

    def count(words: Column) -> Column:
        # In sorted order equal words stand together, so a word's count is the distance from its start to the next one's.
        begins = F.transform(words, lambda word, i: F.when((i == 0) | (word != F.get(words, i - 1)), i))
        starts = F.concat(F.filter(begins, lambda i: i.isNotNull()), F.array(F.size(words)))
        return with_value(starts, lambda at: F.transform(F.slice(at, F.lit(1), F.size(at) - 1), lambda i, k: F.struct(
            F.get(words, i).alias("word"), (1 + F.log(F.get(at, k + 1) - i)).alias("tf")
        )))

    return with_value(F.array_sort(_words(text)), count)


def template_index(templates: DataFrame) -> tuple[DataFrame, float]:
    """The templates' words as rows of ``word``, ``idf`` and ``held`` (notice, license, weight), and the idf of other words.

    The index is written as a table, so that joins know its size: it is broadcast while it is small.
    """
    spark = templates.sparkSession
    notices = templates.distinct().select(F.sha2(F.concat("license", F.lit(" "), "notice"), 256).alias("notice"), "license", F.col("notice").alias("text"))
    n = notices.count()
    terms = notices.select("notice", F.inline(_terms(F.col("text")))).checkpoint()
    idf = terms.groupBy("word").agg((F.log(F.lit(1 + n) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    weighted = terms.join(idf, "word").withColumn("w", F.col("tf") * F.col("idf"))
    length = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    unit = F.struct("notice", "license", (F.col("w") / F.col("length")).alias("weight"))
    held = weighted.join(length, "notice").join(notices.drop("text"), "notice").groupBy("word", "idf").agg(F.collect_list(unit).alias("held"))
    path = f"{checkpoint_root(spark)}/templates-{uuid.uuid4().hex}"
    held.coalesce(1).write.parquet(path)
    return spark.read.parquet(path), math.log(1 + n) + 1


def match_passages(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Best template of every distinct ``passage``: its ``key`` (SHA-256), ``license`` and ``cosine``.

    Passages below the least cosine are left out. Ties go to the licence whose name sorts last, which is
    the latest version where a notice names none.
    """
    index, unknown = template_index(templates)
    distinct = passages.groupBy(F.sha2("passage", 256).alias("key")).agg(F.first("passage").alias("passage"))
    weight = F.col("tf") * F.coalesce("idf", F.lit(unknown))
    # Each word adds to the product with every notice that holds it, and its square to the passage's own length.
    own = F.array(F.struct(F.lit("").alias("notice"), F.lit("").alias("license"), weight.alias("weight")))
    parts = distinct.select("key", F.inline(_terms(F.col("passage")))).join(index, "word", "left").select(
        "key", weight.alias("w"), F.explode(F.concat(own, F.coalesce("held", F.filter(own, lambda _: F.lit(False))))).alias("h")
    )
    sums = parts.groupBy("key", "h.notice", "h.license").agg(F.sum(F.col("w") * F.col("h.weight")).alias("total"))
    product = F.struct(F.round("total", 6).alias("rounded"), "license", "total")
    best = sums.groupBy("key").agg(
        F.max(F.when(F.col("notice") != "", product)).alias("b"), F.max(F.when(F.col("notice") == "", F.sqrt("total"))).alias("length")
    )
    cosine = F.round(F.col("b.total") / F.col("length"), 9)
    return best.select("key", "b.license", cosine.alias("cosine")).filter(F.col("cosine") >= LEAST_COSINE)


def _passages(text: Column, is_license_file: Column) -> Column:
    """Array of (extent, passage): 4 an SPDX expression, 3 a licence file's whole text, 2 the opening comment, 1 a paragraph, 0 a line."""
    tag = F.regexp_extract(text, _SPDX, 1)
    lines = F.split(text, r"\r?\n")
    bare = F.transform(lines, lambda line: F.regexp_replace(line, _MARKS, ""))
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(_COMMENT)), True)
    opening = F.when(F.ltrim(text).startswith("/*"), F.substring_index(text, "*/", 1)).otherwise(
        F.array_join(F.slice(bare, F.lit(1), F.when(code == 0, F.size(lines)).otherwise(code - 1).cast("int")), "\n")
    )
    paragraphs = F.split(F.array_join(bare, "\n"), r"\n\n+")

    def passages(extent: int, found: Column) -> Column:
        spoken = F.filter(found, lambda passage: passage.rlike(_SPEAKS))
        return F.transform(spoken, lambda passage: F.struct(F.lit(extent).alias("extent"), F.trim(passage).alias("passage")))

    whole = F.when(is_license_file, F.array(text)).otherwise(F.array().cast("array<string>"))
    tags = F.when(tag != "", F.array(F.struct(F.lit(4).alias("extent"), tag.alias("passage"))))
    return F.concat(F.coalesce(tags, passages(4, F.array().cast("array<string>"))), passages(3, whole), passages(2, F.array(opening)), passages(1, paragraphs), passages(0, bare))


def own_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``path`` and ``own`` (``license`` and ``cosine``) of the files whose own text names a licence."""
    name = F.element_at(F.split("path", "/"), -1)
    passages = (
        files.filter(F.col("text").rlike(_SPEAKS))
        .select("path", F.explode(_passages(F.col("text"), F.coalesce(name.rlike(_LICENSE_FILE), F.lit(False)))).alias("p"))
        .select("path", "p.extent", "p.passage")
        .checkpoint()
    )
    matched = (
        passages.filter("extent < 4").select("path", "extent", F.sha2("passage", 256).alias("key"))
        .join(match_passages(passages.filter("extent < 4"), templates), "key")
        .select("path", "extent", "cosine", "license")
    )
    tagged = passages.filter("extent = 4").select("path", "extent", F.lit(1.0).alias("cosine"), F.col("passage").alias("license"))
    rank = F.struct((F.col("license") != RESERVED).alias("grants"), "extent", "cosine", "license")
    return matched.unionByName(tagged).groupBy("path").agg(F.max(rank).alias("own"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Licence of every row of ``path`` and ``text``.

    Returns ``path``, ``license`` (null if none applies), ``cosine`` of the file's
    own passage (null if inherited) and ``inherited_from``, the directory that
    gave it. Every line of the whole text counts. A notice that reserves all
    rights only counts where nothing grants any. Repeated paths share the best
    match among them; null and empty texts have no own licence, and a null path
    has no directory. SPDX expressions are returned as written. The full text of
    a licence without a template can match that of a close relative; pass
    ``templates`` (``license``, ``notice``) to tell them apart.
    """
    templates = template_rows(files) if templates is None else templates
    own = own_licenses(files, templates).checkpoint()

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")
    given = (
        own.filter(F.element_at(parts, -1).rlike(_LICENSE_FILE))
        .groupBy(folder.alias("above"))
        .agg(F.max("own").alias("given"))
    )
    folders = files.filter("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")
    ).withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(given, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "above", "given.license")).alias("from")
    )
    return (
        files.select("path", folder.alias("folder"))
        .join(own, "path", "left")
        .join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("own.license", "from.license").alias("license"),
            "own.cosine",
            F.when(F.col("own").isNull(), F.col("from.above")).alias("inherited_from"),
        )
    )
