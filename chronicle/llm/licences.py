"""Licence notices in text: exact phrases, and blocks that contain most words of a known notice."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.scratch import written
from chronicle.sources.tables import read_table

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Paragraphs of widely used notices, each found on its own: the opening words first, then what follows them.
NOTICES = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
        "the License for the specific language governing permissions and limitations under the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative "
        "Commons, PO Box 1866, Mountain View, CA 94042, USA.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
        "for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "provided that the above copyright notice and this permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
        "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA "
        "OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
# All ASCII signs but letters and digits stand between words; other characters belong to them.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The words of a text, each with one blank before and after it."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _BETWEEN, " ")), F.lit(" "))


def _n_words(spaced: Column) -> Column:
    """Words in a part that starts with a blank: one for each blank that a word follows."""
    return F.regexp_count(spaced, F.lit(" [^ ]")).cast("long")


def phrase_places(documents: DataFrame, text_column: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words, n_base, first_word, last_word`` and ``base``, the labels of the phrases found.

    A place is a word from which the words of a phrase follow each other, A-Z
    and a-z being alike. All places count, overlapping ones too. A NULL text is empty.
    """
    columns = {"n_words": _n_words(F.col("spaced"))}
    for n, phrase in enumerate(phrases):
        # Cutting before each place leaves the words before the first place in the first part.
        cut = F.split("spaced", f"(?i)(?= {phrase} )")
        columns[f"parts{n}"] = F.when(F.col("spaced").rlike(f"(?i) {phrase} "), cut)
    parts = [F.col(f"parts{n}") for n in range(len(phrases))]
    labels = [F.when(part.isNotNull(), F.lit(label)) for part, label in zip(parts, phrases.values(), strict=True)]
    first = [_n_words(F.element_at(part, 1)) for part in parts]
    last = [F.col("n_words") - _n_words(F.element_at(part, -1)) for part in parts]
    return (
        # No place is at the very start, where cutting would leave no part before it.
        documents.withColumn("spaced", F.concat(F.lit("."), _spaced(F.coalesce(text_column, F.lit("")))))
        .withColumns(columns)
        .withColumns(
            {
                "n_base": sum(F.coalesce(F.size(part) - 1, F.lit(0)) for part in parts).cast("long"),
                "first_word": F.array_min(F.array(*first)),
                "last_word": F.array_max(F.array(*last)),
                "base": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
            }
        )
        .drop("spaced", *[f"parts{n}" for n in range(len(phrases))])
    )


def notice_blocks(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: dict[str, tuple[str, ...]] = NOTICES, percent: int = 80) -> DataFrame:
    """``(id, block, label, share)``: every block of text with ``percent`` of the distinct words of a notice's paragraph.

    Blocks are parted by blank lines and numbered from 0; ``share`` is that of
    the label's best paragraph. An exact join of word sets:

    * words are ordered by the number of blocks that hold them, rarest first;
    * a block that is similar enough holds one of the paragraph's first words, as
      too few would be left otherwise, so only those words are joined;
    * blocks with too few words, and pairs whose words after the first common
      one can't suffice, are dropped before whole sets are compared.

    NULL and empty texts have no such block. The notices are a parameter and small.
    """
    sets = [
        (label, set(re.sub(_BETWEEN, " ", text.lower()).split())) for label, texts in notices.items() for text in texts
    ]
    every = set().union(*[words for _, words in sets])
    known = F.array(*[F.lit(word) for word in sorted(every)])
    fewest = min(math.ceil(len(words) * percent / 100) for _, words in sets)
    block = F.posexplode(F.split(text_column, r"\n[ \t\r]*\n")).alias("block", "part")
    blocks = written(
        documents.where(F.col(text_column).isNotNull())
        .select(F.col(id_column).alias("id"), block)
        .select("id", "block", F.array_intersect(F.split(F.lower(_spaced(F.col("part"))), " "), known).alias("words"))
        .where(F.size("words") > 0)
    )
    seen = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    counts = {row["word"]: row["n"] for row in seen}
    rarest = sorted(every, key=lambda word: (counts.get(word, 0), word))

    rows = []
    for label, words in sets:
        notice = [word for word in rarest if word in words]
        need = math.ceil(len(notice) * percent / 100)
        rows += [(label, notice, need, place, notice[place]) for place in range(len(notice) - need + 1)]
    first = documents.sparkSession.createDataFrame(
        rows, "label string, notice array<string>, need int, place int, word string"
    )
    common = F.size(F.array_intersect("words", "notice"))
    left_over = F.least(F.size("words") - F.col("at"), F.size("notice") - F.col("place"))
    return (
        # In the notices' order, so that a word's place tells how many can follow it.
        blocks.withColumn("words", F.array_intersect(F.array(*map(F.lit, rarest)), "words"))
        .where(F.size("words") >= fewest)
        .select("id", "block", "words", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(first), "word")
        .where((F.size("words") >= F.col("need")) & (left_over + F.col("place") >= F.col("need")))
        .where(common >= F.col("need"))
        .groupBy(F.col("id").alias(id_column), "block", "label")
        .agg(F.max(common / F.size("notice")).alias("share"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    notices = notice_blocks(documents).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return phrase_places(documents).drop("text").join(notices, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
