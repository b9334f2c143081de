"""Recognise licence texts by a digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright line.  Those differences are taken out before a text is hashed, so that
one equality join finds every copy.  Whole documents are looked up, and whole
lines, where short licence notices stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short licence texts and usual one-line notices: identifier, text.  The folder licence_texts holds longer ones.
KNOWN_LICENCES = [
    ("MIT", """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Copyright (c) <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
#: Spellings that licence lists treat as equal: pattern, common form.
EQUIVALENT = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
              ("organisation", "organization"), ("merchantibility", "merchantability"), ("copyright owner", "copyright holder")]
#: Where licences name their holder, in canonical form.
_HOLDER = r"(neither the names? of|provided by|in no event shall) .{1,200}? (nor the names? of|as is|be liable)"
#: What follows "copyright" in running text, where a line may break before it.
_RUNNING = ("notice|also|holder|owner|law|license|licence|and|or|in|on|to|is|of|the software|resulting|interest|permission|"
            "treat|disclaimer|statement|status|doctrine|protection|like|as|for|under|does|may|applies|material|action")


def known_licences() -> list[tuple[str, str]]:
    """Every known text as ``licence_id, text``, also without its optional parts."""
    found = list(KNOWN_LICENCES)
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        name = file.name.removesuffix(".txt")
        found.append((name, file.read_text(encoding="utf-8")))
        found += [(name, f"SPDX-License-Identifier: {name}{end}") for end in ("", *(("-only", "-or-later") if "GPL" in name else ()))]
    return sorted({(name, form) for name, text in found for form in _forms(text)})


def _forms(text: str) -> Iterator[str]:
    """The text with and without a title of its own, list numbers, and advice on how to apply it."""
    title, _, rest = text.partition("\n\n")
    for body in (text, rest) if re.fullmatch(r"[\w -]+ License", title) else (text,):
        terms = re.match(r"(?s).*END OF TERMS AND CONDITIONS", body)
        for part in (body, *((terms[0], terms[0].removesuffix("END OF TERMS AND CONDITIONS")) if terms else ())):
            yield part
            yield re.sub(r"(?m)^\d\. ", "", part)


def _respelled(text: Column) -> Column:
    for spelling, common in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return text


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without empty ones and copyright lines."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright\b(?![ ,.;)\"-]*(?:$|(?:" + _RUNNING + r")))"
                            r"|\(c\)(?! +(?:you must|under patent|the licen[sc]es granted|representations))|©|all rights reserved).*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = _respelled(text)
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _whole(lines: str) -> Column:
    # A spelling may have been broken over two lines.
    return F.sha2(F.regexp_replace(_respelled(F.array_join(lines, " ")), _HOLDER, "$1 $2"), 256)


def find_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, licence_id, line`` for each licence text found in ``documents``.

    ``line`` is null where the whole document is the licence, else the number of
    the line that is, empty and copyright lines not counted.  ``known`` has
    ``licence_id, text`` and defaults to ``known_licences()``.  Null and empty texts
    hold no licence, and known texts without words match nothing.
    """
    if known is None:
        known = documents.sparkSession.createDataFrame(known_licences(), "licence_id string, text string")
    digests = (known.select("licence_id", canonical_lines(F.col("text")).alias("lines")).filter("size(lines) > 0")
               .select("licence_id", _whole("lines").alias("digest")).distinct())
    lines = documents.select(F.col("doc_id").cast("long").alias("doc_id"), canonical_lines(F.col("text")).alias("lines"))
    # A document of one line is looked up as a document only.
    digest = F.transform("lines", lambda line: F.sha2(line, 256))
    parts = F.when(F.size("lines") > 1, F.concat(F.array(_whole("lines")), digest)).otherwise(F.array(_whole("lines")))
    return (lines.filter("size(lines) > 0").select("doc_id", F.posexplode(parts).alias("line", "digest"))
            .join(digests, "digest").select("doc_id", "licence_id", F.expr("nullif(line, 0)").alias("line")))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that is, or on a line of its own names, a known licence."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
