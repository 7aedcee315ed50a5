"""Licence statements in texts, by likeness to licence templates.

A passage is a line, a sentence, or a paragraph of several lines, as licence headers
are often wrapped. Lines without letters and digits, such as the empty lines of a
comment block, end a paragraph. Passages and templates are normalised to lower-case words, and
compared by the Dice coefficient of their sets of word pairs:
2 * shared / (pairs of one + pairs of the other).

The coefficient can reach the threshold t only if the smaller set has at least
t / (2 - t) times as many pairs as the larger. That bound on sizes discards
passages before they are compared, and most templates for the rest. A passage
must also share so many pairs with a template that one of a few telling words
is in it, so texts without these words are not cut up at all.

Odd rows: NULL and empty texts have no statements. A licence stated
several times in a text is reported once, and so are repeated rows of one id. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DICE = 0.8

#: Wordings of common licence notices: (SPDX licence name, text).
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by"
        " applicable law or agreed to in writing, software distributed under the License is distributed on an"
        ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the'
        " specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software. THE"
        ' SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
        " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
        " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
        " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"
        " even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License"
        " for more details. You should have received a copy of the GNU General Public License along with this program. If not,"
        " see https://www.gnu.org/licenses/.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
        " later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
        " later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"
        " even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License"
        " for more details. You should have received a copy of the GNU General Public License along with this program. If not,"
        " see https://www.gnu.org/licenses/.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(listed: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    first = F.slice(listed, 1, F.greatest(F.size(listed) - 1, F.lit(0)))
    second = F.slice(listed, 2, F.greatest(F.size(listed) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(first, second, lambda a, b: F.concat_ws(" ", a, b)))


#: A line break, and further lines without letters and digits.
BLANK = r"\n[^\p{L}\p{N}]*\n"


def passages(text: Column) -> Column:
    """Lines, sentences, and paragraphs that have several lines."""
    paragraphs = F.filter(F.split(text, BLANK), lambda p: F.contains(F.trim(p), F.lit("\n")))
    return F.concat(F.split(text, "\n"), F.split(text, rf"(?<=[.!?:])\s+|{BLANK}"), paragraphs)


def telling_words(pairs: list[str], least: float, chosen: set[str]) -> set[str]:
    """``chosen`` and further words, of which every passage close enough to a template has one.

    Such a passage shares at least ``least`` of the template's pairs, so it shares
    one of any choice of pairs that leaves out fewer. The longest words are taken
    until enough pairs hold one, as these are rare in other text."""
    left = [p for p in (set(p.split(" ")) for p in pairs) if not p & chosen]
    for word in sorted(set().union(*left), key=lambda w: (-len(w), w)):
        if len(left) < ceil(least * len(pairs)):
            break
        chosen = chosen | {word}
        left = [p for p in left if word not in p]
    return chosen


def licence_statements(docs: DataFrame, templates: DataFrame, dice: float = DICE) -> DataFrame:
    """Per text of ``docs`` (doc_id, text) and licence found in it: doc_id,
    licence and the best dice.

    ``templates`` (licence, text) is a list of wordings for people to maintain, so
    it is small: its word pairs become constants of the query.
    """
    least = dice / (2 - dice)
    known = templates.select("licence", word_pairs(words(F.col("text"))).alias("pairs")).where(F.size("pairs") > 0).collect()
    low, high = min(len(t.pairs) for t in known), max(len(t.pairs) for t in known)
    listed = F.array(*(F.struct(F.lit(t.licence).alias("licence"), F.array(*map(F.lit, t.pairs)).alias("pairs"), F.lit(len(t.pairs)).alias("n")) for t in known))
    signs = reduce(lambda chosen, t: telling_words(t.pairs, least, chosen), sorted(known, key=lambda t: len(t.pairs)), set())
    # Texts are searched for these as substrings, so ``license`` also stands for ``sublicense``.
    signs = sorted(w for w in signs if not any(other in w for other in signs - {w}))

    def told(text: Column) -> Column:
        return reduce(Column.__or__, (F.contains(F.lower(text), F.lit(w)) for w in signs))

    def score(own: Column) -> Column:
        m = F.size(own)
        near = F.filter(listed, lambda t: (t["n"] >= least * m) & (m >= least * t["n"]))
        shared = lambda t: F.size(F.array_intersect(t["pairs"], own))
        return F.array_max(F.transform(near, lambda t: F.struct((2 * shared(t) / (t["n"] + m)).alias("dice"), t["licence"].alias("licence"))))

    # Each transform names a value, so that it is computed once for each passage.
    listed_words = F.transform(F.filter(passages(F.col("text")), told), words)
    pairs = F.transform(F.filter(listed_words, lambda w: F.size(w) > least * low), word_pairs)
    scores = F.transform(F.filter(pairs, lambda p: F.size(p) <= high / least), score)
    found = docs.where(told(F.col("text"))).select("doc_id", F.explode(F.filter(scores, lambda s: s["dice"] >= dice)).alias("best"))
    return found.groupBy("doc_id", "best.licence").agg(F.max("best.dice").alias("dice"))


def common_templates(spark: SparkSession) -> DataFrame:
    """``TEMPLATES`` as a table."""
    rows = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in TEMPLATES))
    return spark.range(1).select(F.inline(rows))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    return licence_statements(spark.read.parquet(f"{tables}/documents.parquet"), common_templates(spark))
