"""Finds license notices by diagonal voting, with SQL functions only.

Every pair of neighbouring words is hashed and joined to the places of the same pair in the
license templates. A hit votes for its diagonal: its place in the document less its place
in the template. A notice copied word for word puts all its votes on one diagonal; words put
in or left out move the rest of it to a neighbouring one, so near diagonals are merged into a
span. A span is verified by counting how much of the template it holds in the right order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that decide on their own, each with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Names of licenses that have to stand there word for word.
NAMES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "apache license version 2 0": "apache-2.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "creative commons attribution 4 0 international license": "cc-by-4.0",
    "mozilla public license": "mpl",
}

# Paragraphs of the licenses and of their notices, with the label that any one of them gives.
PARAGRAPHS = {
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
        """The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:""",
        """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.""",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
        """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
        WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
        OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software.""",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions:""",
    ],
    "apache-2.0": [
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "gpl": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
        """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    ],
    "mpl": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

# In a paragraph of more words than this, only pairs of longer words vote; the others stand in any text.
SHORT_PARAGRAPH = 64
LEAST_LETTERS = 4
# Diagonals this close together belong to one copy of a notice.
NEIGHBOURS = 4
LEAST_SHARE = 0.9

_UPPER = "".join(map(chr, range(65, 91)))
_OTHER = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def _words(text: str) -> Column:
    """Lower-cased runs of letters, digits and characters outside ASCII."""
    plain = F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER)))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def template_pairs() -> list[tuple[str, str, bool, int, int, str, str]]:
    """Template, label, whether it must stand word for word, its number of pairs, and each pair with its place."""
    texts = [(text, label, True) for names in (PHRASES, NAMES) for text, label in names.items()]
    texts += [(" ".join(re.findall("[a-z0-9]+", text.lower())), label, False) for label, group in PARAGRAPHS.items() for text in group]
    rows = []
    for text, label, exact in texts:
        words = text.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if len(words) <= SHORT_PARAGRAPH or min(len(a), len(b)) >= LEAST_LETTERS]
        rows += [(text, label, exact, len(pairs), *pair) for pair in pairs]
    return rows


def _template_grams(spark: SparkSession) -> DataFrame:
    """One row per voting word pair of a template: a fixed, small table."""
    pairs = spark.createDataFrame(template_pairs(), "template string, label string, exact boolean, pairs int, place int, a string, b string")
    phrase = F.col("template").isin(*PHRASES)
    return pairs.select(F.xxhash64("template").alias("template"), "label", "exact", phrase.alias("phrase"), "pairs", "place", F.xxhash64("a", "b").alias("gram"))


# How many hits of a span follow each other both in the text and in the template.
_IN_ORDER = """aggregate(array_sort(hits), struct(0 AS n, -1 AS at, -1 AS place),
    (done, hit) -> IF(hit.at > done.at AND hit.place > done.place, struct(done.n + 1 AS n, hit.at AS at, hit.place AS place), done), done -> done.n)"""


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word`` and ``last_word``
    (their least and greatest start, else null), ``base_labels`` and ``labels`` (distinct,
    sorted, joined by commas; empty without any) and ``score``, the best share of a template
    found in its order. A null text is empty; rows with equal id and text get equal results.
    """
    key = ["doc_id", "text_key"]
    parsed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
    pairs = "zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"
    grams = parsed.filter("size(words) > 1").select(*key, F.posexplode(F.expr(pairs)).alias("at", "gram"))
    template = ["template", "label", "exact", "phrase", "pairs"]
    votes = (
        grams.join(F.broadcast(_template_grams(docs.sparkSession)), "gram")
        .groupBy(*key, *template, F.expr("at - place").alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
        # Any text shares single pairs with a paragraph, each on a diagonal of its own.
        .filter("size(places) = pairs OR NOT exact AND size(places) > 1")
    )
    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    spans = (
        votes.withColumn("gap", F.col("diagonal") - F.lag("diagonal").over(along))
        .withColumn("new", F.expr(f"IF(exact OR gap IS NULL OR gap > {NEIGHBOURS}, 1, 0)"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy(*key, *template, "span")
        .agg(F.min("diagonal").alias("start"), F.expr("flatten(collect_list(transform(places, p -> struct(diagonal + p AS at, p AS place))))").alias("hits"))
        .withColumn("share", F.expr(f"{_IN_ORDER} / pairs"))
    )
    found = spans.groupBy(*key).agg(
        F.count_if("phrase").alias("n_base"),
        F.expr("min(start) FILTER (WHERE phrase)").cast("long").alias("first_word"),
        F.expr("max(start) FILTER (WHERE phrase)").cast("long").alias("last_word"),
        F.expr("array_join(array_sort(collect_set(label) FILTER (WHERE phrase)), ',')").alias("base_labels"),
        F.expr(f"array_join(array_sort(collect_set(label) FILTER (WHERE share >= {LEAST_SHARE})), ',')").alias("labels"),
        F.max("share").alias("score"),
    )
    left, right = parsed.select(*key, F.size("words").cast("long").alias("n_words")).alias("d"), found.alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_key") == F.col("f.text_key"))
    return left.join(right, same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
