"""Licenses and license notices in texts, found by fingerprints and aligned word by word.

Templates are the full texts in ``licenses``, the notices that their authors recommend for
source files, and short sentences such as "Released under the MIT License". Words that
tell a license or version from its relatives must all be there, in a row. A
``SPDX-License-Identifier`` counts as a notice of the license that it names.

Texts and templates are cut into words of letters and digits, without case. In every
window of three 3-word shingles the smallest hash is a fingerprint, so text and template share
one wherever they share five words in a row. An inverted index of the templates'
fingerprints proposes places; there a banded alignment counts the template's words
found in order, and gives the span that they cover.

Positions count code points, ends are exclusive. Of notices that overlap, the one
with the most matched words, then the best coverage, is reported. NULL, empty and blank texts
have none; repeated rows give repeated results.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kpiloom.llm.text import table
from kpiloom.llm.tokens import PUNCTUATION, Words, find, grams, pieces, words


class Template(NamedTuple):
    """License, wording, and up to two runs of words without which it is another license or version."""

    license: str
    text: str
    needs: str = ""
    needs_too: str = ""


#: What the full texts need, for those with close relatives.
FULL_TEXTS = {
    "MIT": "",
    "Apache-2.0": "Version 2.0",
    "BSD-2-Clause": "",
    "BSD-3-Clause": "endorse or promote products",
    "ISC": "",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "Unlicense": "",
}
GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: License, article and name, as sentences use them.
NAMES = (
    ("MIT", "the", "MIT License"),
    ("ISC", "the", "ISC License"),
    ("BSD-2-Clause", "the", "BSD 2-Clause License"),
    ("BSD-3-Clause", "the", "BSD 3-Clause License"),
    ("Apache-2.0", "the", "Apache License, Version 2.0"),
    ("MPL-2.0", "the", "Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "", "CC0 1.0 Universal"),
    *[(key, "the", f"GNU {kind}General Public License{how}{version}") for key, kind, version in GNU for how in (", version ", " v")],
    *[(f"CC-{key}-{v}", "", f"CC {key} {v}") for key in CREATIVE_COMMONS for v in ("3.0", "4.0")],
    *[(f"CC-{key}-{v}", "a", f"Creative Commons {name} {v} {scope}") for key, name in CREATIVE_COMMONS.items() for v, scope in (("3.0", "Unported"), ("4.0", "International"))],
)
#: What precedes a license's short name in source files.
TAG = "SPDX-License-Identifier"
LEADS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under")
NOTICES = (
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    Template(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
        "Version 2.0",
    ),
    Template(
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "v. 2.0",
    ),
    *[
        Template(
            key,
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
            f"License as published by the Free Software Foundation, either version {version} of the License",
            f"GNU {kind}General Public License",
            f"version {version} of the License",
        )
        for key, kind, version in GNU
    ],
    Template(
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "GNU General Public License",
    ),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def known_templates() -> tuple[Template, ...]:
    """Full texts, notices and sentences of the common licenses."""
    folder = files("kpiloom.llm") / "licenses"
    full = [Template(key, (folder / f"{key}.txt").read_text("utf-8"), needs) for key, needs in FULL_TEXTS.items()]
    sentences = [Template(key, f"{lead} {article} {name}", name) for key, article, name in NAMES for lead in LEADS]
    tags = [Template(key, f"{TAG}: {key}", key) for key in sorted({key for key, *_ in NAMES} | set(FULL_TEXTS))]
    return (*full, *NOTICES, *sentences, *tags)


SHINGLE, WINDOW = 3, 3
#: Words that may be missing or added between text and template, as far as the band reaches.
BAND = 6
LEAST_COVERAGE = 0.85
RESULT = "license string, coverage double, n_matched long, start long, end long"


@cache
def tag_shingle() -> np.uint64:
    """Hash of the three words of ``TAG``; notices that begin with it are shorter than a window."""
    _, _, data, bounds = next(pieces(pa.array([TAG])))
    found = words(data, bounds, PUNCTUATION)
    return grams(found.code, found.row, SHINGLE)[0][0]


def fingerprints(code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest shingle hash of every window and every ``TAG``, and the index of its first word."""
    shingle, at = grams(code, row, SHINGLE)
    padded = np.full(len(code) + 2 * WINDOW, np.iinfo(np.uint64).max)
    padded[at + WINDOW] = shingle
    lowest = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).min(axis=1)
    chosen = shingle == tag_shingle()
    for back in range(WINDOW):
        chosen |= lowest[at + WINDOW - back] == shingle
    return shingle[chosen], at[chosen]


def align(text: np.ndarray, template: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Template words found in order near a diagonal, and the first and last text word among them.

    ``shift`` is the text word that faces the template's first one. Of equally good
    alignments the one that starts latest counts, so the span is tight.
    """
    best = [(0, -1, -1)] * (2 * BAND + 2)
    for i, word in enumerate(template):
        left = (0, -1, -1)
        for k in range(2 * BAND + 1):
            j = shift + i + k - BAND
            above, diagonal = best[k + 1], best[k]
            here = max(left, above)
            if 0 <= j < len(text) and text[j] == word:
                n, first, _ = diagonal
                here = max(here, (n + 1, first if n else j, j))
            best[k] = left = here
    return max(best)


class Index:
    """Fingerprints of all templates, with the places where they stand."""

    def __init__(self, templates: tuple[Template, ...]):
        self.names = [t.license for t in templates]
        found = self.read([t.text for t in templates])
        self.code = [found.code[found.row == k] for k in range(len(templates))]
        needs = [self.read([t.needs, t.needs_too]) for t in templates]
        self.needs = [[n.code[n.row == k] for k in range(2) if (n.row == k).any()] for n in needs]
        # Missing words cut the others into runs; a run has a fingerprint for every three words after its fourth.
        missing = 1 - LEAST_COVERAGE
        self.least_hits = [max(1, ((LEAST_COVERAGE - 4 * missing) * len(c) - 4 - 8 * BAND) / 3) for c in self.code]
        first = np.searchsorted(found.row, np.arange(len(templates)))
        shingle, at = fingerprints(found.code, found.row)
        order = np.argsort(shingle, kind="stable")
        self.shingle, at = shingle[order], at[order]
        self.template = found.row[at]
        self.place = at - first[self.template]
        self.unique = np.unique(self.shingle)

    @staticmethod
    def read(texts: list[str]) -> Words:
        _, _, data, bounds = next(pieces(pa.array(texts), 1 << 40))
        return words(data, bounds, PUNCTUATION)

    def has_needs(self, text: np.ndarray, template: int) -> bool:
        """Whether the words that tell the license from others stand in the text, each run unbroken."""
        runs = lambda code, n: grams(code, np.zeros(len(code), np.int64), n)[0]
        return all(np.isin(runs(need, len(need)), runs(text, len(need))).all() for need in self.needs[template])

    def matches(self, code: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, template, matched words, first and last matched word, for each notice."""
        shingle, at = fingerprints(code, row)
        hit = find(self.unique, shingle) >= 0
        places: Counter[tuple[int, int, int]] = Counter()
        for value, word in zip(shingle[hit], at[hit], strict=True):
            for k in range(*np.searchsorted(self.shingle, [value, value + np.uint64(1)])):
                places[int(row[word]), int(self.template[k]), int(word - self.place[k])] += 1
        found, last = [], None
        ranked = sorted(places)
        hits = [0, *accumulate(places[p] for p in ranked)]
        for place in ranked:
            r, k, shift = place
            around = bisect_right(ranked, (r, k, shift + BAND)), bisect_left(ranked, (r, k, shift - BAND))
            if hits[around[0]] - hits[around[1]] < self.least_hits[k]:
                continue
            near = last and place[:2] == last[:2] and place[2] - last[2] <= BAND // 2
            last = last if near else place
            if near:
                continue
            low, high = np.searchsorted(row, [r, r + 1])
            n, first, end = align(code[low:high], self.code[k], shift - low)
            if n >= LEAST_COVERAGE * len(self.code[k]) and self.has_needs(code[low + first : low + end + 1], k):
                found.append((-n, -n / len(self.code[k]), r, low + first, low + end, k))
        taken: list[tuple[int, int]] = []
        for n, _, r, first, end, k in sorted(found):
            if all(end < a or b < first for a, b in taken):
                taken.append((first, end))
                yield r, k, -n, int(first), int(end)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple[Template, ...] | None = None) -> DataFrame:
    """One row for each notice: the document's key, license, coverage, matched words and span."""
    index = Index(templates or known_templates())
    kind = dict(docs.dtypes)[key]
    names = ["key", "license", "coverage", "n_matched", "start", "end"]

    def notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for top, _, data, bounds in pieces(batch.column(1)):
                w = words(data, bounds, PUNCTUATION)
                for r, k, n, first, end in index.matches(w.code, w.row):
                    place = lambda byte, r=r: int(np.count_nonzero((data[bounds[r] : byte] & 0xC0) != 0x80))
                    rows.append(top + r)
                    found.append((index.names[k], n / len(index.code[k]), n, place(w.start[first]), place(w.end[end])))
            if rows:
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names)

    return docs.select(docs[key], docs[text]).mapInArrow(notices, f"key {kind}, {RESULT}").withColumnRenamed("key", key)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan(table(spark, data_dir, "documents"))
