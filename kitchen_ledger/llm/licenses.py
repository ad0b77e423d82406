"""License texts and notices found in documents by patience alignment.

Words that occur once in a stretch of the document and once in a license text
anchor the two to each other.  The longest run of anchors in the same order is
kept, and the gaps between them are aligned in the same way.  What share of the
license's words is covered then tells how much of it the document quotes, also
when names, years or line breaks differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import table
from kitchen_ledger.llm.license_forms import usual_forms

#: Usual short notices and the full texts of short licenses, by license and form.
#: Words in braces decide which license it is: a text has to quote them all, with nothing between.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0-notice": "Licensed under the {Apache License, Version 2.0}.",
    "cc-by-nc-4.0-notice": "Licensed under {CC BY-NC 4.0}.",
    "gpl-3.0-notice": "This work is licensed under the {GNU General Public License, version 3}.",
    "mit-notice": "Released under the {MIT License}.",
    "apache-2.0-header": """
        Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "gpl-3.0-header": """
        This program is free software: you can redistribute it and/or modify it under the terms of the {GNU
        General Public License} as published by the Free Software Foundation, either {version 3} of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but
        WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
        PURPOSE. See the GNU General Public License for more details.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
        OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
        OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}
#: A license is reported from this covered share of its words on.
LEAST_COVERAGE = 0.85
#: Words foreign to a license that may stand between two of its words.
MOST_BETWEEN = 6

_WORD = re.compile(r"\w+")
_WORD_OR_BRACE = re.compile(r"\w+|[{}]")


class Template(NamedTuple):
    name: str
    words: list[str]
    vocabulary: frozenset[str]
    opening: list[str]
    deciding: list[int]
    follows: list[int]


def _opening(words: list[str]) -> list[str]:
    """The shortest start, of two words or more, that does not come again later in the same license."""
    n = 2
    while any(words[k : k + n] == words[:n] for k in range(1, len(words) - n + 1)):
        n += 1
    return words[:n]


def _template(name: str, text: str) -> Template:
    words, deciding, follows, inside = [], [], [], False
    for word in _WORD_OR_BRACE.findall(text.lower()):
        if word in "{}":
            inside, first = word == "{", True
            continue
        if inside:
            deciding.append(len(words))
            if not first:
                follows.append(len(words))
            first = False
        words.append(word)
    return Template(name, words, frozenset(words), _opening(words), deciding, follows)


#: Templates by the deciding words that a text must have for any of them.
Known = dict[frozenset[str], list[Template]]


def templates(texts: dict[str, str | list[str]]) -> Known:
    """Templates of all texts; a license may have several."""
    known: Known = {}
    for name, forms in texts.items():
        for text in [forms] if isinstance(forms, str) else forms:
            if (t := _template(name, text)).words:
                known.setdefault(frozenset(t.words[k] for k in t.deciding), []).append(t)
    return known


def all_texts() -> dict[str, list[str]]:
    """``TEMPLATES`` and the usual forms of the common license families."""
    forms = usual_forms()
    return forms | {name: [text, *forms.get(name, [])] for name, text in TEMPLATES.items()}


def _increasing(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of ``pairs``, sorted by the first number, in which the second also grows."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, at) in enumerate(pairs):
        pile = bisect_left(ends, at)
        before[k] = last[pile - 1] if pile else -1
        ends[pile : pile + 1] = [at]
        last[pile : pile + 1] = [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Positions ``(in text, in template)`` of the words that align, in order."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # equal words at both ends belong together, unique or not
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: k for k, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = _increasing([(k, place[w]) for k, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        if anchors:
            out += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(out)


def _decided(found: list[tuple[int, int]], template: Template) -> bool:
    """Whether all deciding words are aligned, those of one phrase without other words between."""
    place = {there: here for here, there in found}
    return all(k in place for k in template.deciding) and all(place[k] == place[k - 1] + 1 for k in template.follows)


def _stretches(words: list[str], template: Template) -> Iterator[tuple[int, int]]:
    """Parts of the text where the license's words lie close together.

    A part never runs on over a new start of the license, so repeated notices
    are aligned one by one.
    """
    places = [k for k, w in enumerate(words) if w in template.vocabulary]
    opening = template.opening
    first = 0
    for k in range(1, len(places) + 1):
        if k == len(places) or places[k] - places[k - 1] > MOST_BETWEEN or words[places[k] : places[k] + len(opening)] == opening:
            yield places[first], places[k - 1] + 1
            first = k


def find_licenses(text: str, known: Known, least: float = LEAST_COVERAGE) -> list[dict]:
    """The best match of each license in a text, if it covers enough."""
    words = _WORD.findall(text.lower())
    present, best = set(words), {}
    for template in (t for needed, group in known.items() if needed <= present for t in group):
        n = len(template.words)
        # every missing word leaves at least one word of the license uncovered
        if len(template.vocabulary - present) > (1 - least) * n:
            continue
        for start, end in _stretches(words, template):
            if end - start < least * n:
                continue
            found = align(words[start:end], template.words)
            if len(found) >= least * n and len(found) > best.get(template.name, (0,))[0] and _decided(found, template):
                best[template.name] = len(found), len(found) / n, start + found[0][0], found[-1][0] - found[0][0] + 1
    return [{"license": k, "coverage": b[1], "first_word": b[2], "words": b[3]} for k, b in best.items()]


def scan(docs: DataFrame, keys: list[str], texts: dict[str, str | list[str]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """``keys`` of ``docs`` with each license found: ``license``, ``coverage``, ``first_word``, ``words``.

    One row per document and license, for the best match in its whole text;
    documents without a license, null and empty texts give none.  Case,
    punctuation and line breaks don't matter.  ``words`` is the length of the
    matched stretch.
    """
    known = templates(texts or all_texts())

    def run(values: pd.Series) -> pd.Series:
        return pd.Series([find_licenses(t or "", known, least) for t in values])

    run.__annotations__ = {"values": pd.Series, "return": pd.Series}
    found = F.pandas_udf(run, "array<struct<license: string, coverage: double, first_word: int, words: int>>")
    return docs.select(*keys, F.explode(found("text")).alias("found_")).select(*keys, "found_.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and texts in all documents."""
    return scan(table(spark, folder, "documents"), ["doc_id"])
