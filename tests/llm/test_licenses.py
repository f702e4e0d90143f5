"""Licences of small made-up file trees; the notices in them are made up or standard wording."""

from __future__ import annotations

import math
import re
from collections import Counter

from repairlens.llm.licenses import LEAST_COSINE, TEXTS, match_passages, scan_licenses, template_rows

GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""


def _scan(spark, files):
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(rows) == len(files)
    return {r.path: (r.license, r.inherited_from) for r in rows}


def test_full_texts_give_their_version(spark):
    owned = "Copyright (c) 2021 The Example Authors\n\n"  # made up for the test
    files = [(f"{p.stem}/LICENSE", owned + p.read_text(encoding="utf-8")) for p in TEXTS.glob("*.txt")]
    files += [(f"{p.stem}/src/a.py", "x = 1") for p in TEXTS.glob("*.txt")]
    got = _scan(spark, files)
    assert len(files) > 20
    assert all(got[path] == (path.split("/")[0], None if path.endswith("LICENSE") else path.split("/")[0]) for path, _ in files)


def test_headers_give_their_version(spark):
    bsd = (TEXTS / "BSD-2-Clause.txt").read_text(encoding="utf-8")
    files = [
        ("a/2.py", "#!/bin/env python\n" + re.sub("(?m)^", "# ", GPL.format(2)) + "\n\nimport os\n"),
        ("a/3.c", "/*\n" + GPL.format(3) + "\n*/\nint main() {}\n"),
        ("a/star.c", "/*\n" + re.sub("(?m)^", " * ", GPL.format(2)) + "\n */\nint main() {}\n"),
        ("a/plain.txt", "About this program\n\n" + GPL.format(2)),
        ("a/bsd.js", re.sub("(?m)^", "// ", bsd) + "\nlet x;"),
        ("b/tag.rs", "// SPDX-License-Identifier: Apache-2.0\nfn main() {}"),
        ("b/tags.c", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */"),
        ("c/COPYING", "GNU GENERAL PUBLIC LICENSE, Version 2"),
        ("d/mine.txt", "Some text.\nAll rights reserved."),
        ("d/both.txt", "Copyright 2020 Example. All rights reserved.\n\nReleased under the MIT License."),
    ]
    assert {p: license for p, (license, _) in _scan(spark, files).items()} == {
        "a/2.py": "GPL-2.0", "a/3.c": "GPL-3.0", "a/star.c": "GPL-2.0", "a/plain.txt": "GPL-2.0", "a/bsd.js": "BSD-2-Clause",
        "b/tag.rs": "Apache-2.0", "b/tags.c": "(GPL-2.0-only OR MIT)", "c/COPYING": "GPL-2.0", "d/mine.txt": "proprietary",
        "d/both.txt": "MIT",
    }


def test_cosines_match_brute_force(spark):
    texts = ["Licensed under the MIT License.", "my driving licence", "License", "Apache License 2.0, or the MIT license", ""] * 2
    templates = [(r.license, r.notice) for r in template_rows(spark.range(1)).collect()]

    def words(text):
        return Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", re.sub(r"(?<=\d)\.0\b", "", text.lower())))

    every = [words(notice) for _, notice in templates]
    held = Counter(word for counts in every for word in counts)

    def vector(text):
        weights = {w: (1 + math.log(n)) * (math.log((1 + len(every)) / (1 + held[w])) + 1) for w, n in words(text).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {word: w / length for word, w in weights.items()}

    known = [(license, vector(notice)) for license, notice in templates]
    want = set()
    for text in set(texts):
        mine = vector(text)
        cosine, license = max((round(sum(w * v.get(word, 0) for word, w in mine.items()), 6), name) for name, v in known)
        if cosine >= LEAST_COSINE:
            want.add((license, cosine))
    passages = spark.createDataFrame([(t,) for t in texts], "passage string")
    keys = passages.selectExpr("sha2(passage, 256) AS key").distinct()
    got = match_passages(passages, template_rows(passages)).join(keys, "key").collect()
    assert {(r.license, round(r.cosine, 6)) for r in got} == want and len(want) >= 2


def test_odd_files(spark):
    files = [(None, "code"), (None, None), ("a", None), ("a", "Released under the MIT License."), ("LICENSE", ""), ("/x//y", "license\n" * 3000)]
    got = _scan(spark, files)
    assert got["a"] == ("MIT", None) and got[None] == got["LICENSE"] == got["/x//y"] == (None, None)
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
