"""Licence notices in documents, found by patience alignment with templates.

A passage and a template are anchored on the words that both have exactly once. The
longest run of anchors in the same order is kept, and the gaps between them are aligned
in the same way. Coverage is the share of aligned words in the template or, if that is
longer, in the stretch of text they span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.texts import text_function

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
BSD_TWO = (
    f"{BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution."
)
BSD_THREE = (
    f"{BSD_TWO} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written permission."
)


def gnu(kind: str, version: str) -> tuple[str, ...]:
    """How projects name a licence of the GNU family."""
    name = f"GNU {kind} Public License"
    return (
        f"{name}, version {version}",
        f"{name} v{version}",
        f"{name} as published by the Free Software Foundation; either version {version} of the License",
        f"{name} as published by the Free Software Foundation, version {version}",
    )


# Public licence notices as projects print them, by SPDX name where there is one.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": gnu("Affero General", "3"),
    "All-rights-reserved": ("All rights reserved",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "BSD": (BSD,),
    "BSD-2-Clause": (BSD_TWO,),
    "BSD-3-Clause": (BSD_THREE,),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "GPL-2.0": gnu("General", "2"),
    "GPL-3.0": gnu("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    "LGPL-2.1": gnu("Lesser General", "2.1"),
    "LGPL-3.0": gnu("Lesser General", "3"),
    "MIT": ("Released under the MIT License",),
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "this software and associated documentation files",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
}
# Words that make one licence another: besides these, all numbers.
DECIDING = {"affero", "lesser", "library", "nc", "nd", "sa", "v2", "v3"}
WORD = re.compile(r"[^\W_]+")


def rising(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            piles.append(k)
        else:
            tops[pile], piles[pile] = value, k
    chain = []
    at = piles[-1] if piles else -1
    while at >= 0:
        chain.append(at)
        at = before[at]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in order in both lists."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        spot = {w: k for k, w in enumerate(template[c:d], c) if theirs[w] == 1}
        both = [(k, spot[w]) for k, w in enumerate(text[a:b], a) if ours[w] == 1 and w in spot]
        anchors = [both[k] for k in rising([y for _, y in both])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(pairs)


def deciding(words: list[str]) -> list[str]:
    return [w for w in words if w in DECIDING or w.isdigit()]


class Scanner:
    """Templates as words, with the few rare ones of which any notice must have one."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float):
        self.least = least
        self.templates = [(k, WORD.findall(v.lower())) for k, own in templates.items() for v in own]
        use = Counter(w for _, words in self.templates for w in set(words))
        self.needed = []
        for _, words in self.templates:
            spare = len(words) - int(-(-least * len(words) // 1)) + 1
            ranked = sorted(range(len(words)), key=lambda k: (use[words[k]], -len(words[k]), k))
            self.needed.append({words[k] for k in ranked[:spare]})

    @staticmethod
    def regions(words: list[str], needed: set[str], reach: int) -> list[tuple[int, int]]:
        """Stretches of a text around the needed words, wide enough for a whole notice."""
        found: list[tuple[int, int]] = []
        for k, word in enumerate(words):
            if word in needed:
                start, end = max(0, k - reach), min(len(words), k + reach + 1)
                if found and start <= found[-1][1]:
                    start = found.pop()[0]
                found.append((start, end))
        return found

    def candidates(self, words: list[str]) -> Iterator[tuple[int, float, str, int, int]]:
        """Aligned words, coverage, licence and place of every stretch like a template."""
        present = set(words)
        for (name, template), needed in zip(self.templates, self.needed):
            if needed.isdisjoint(present):
                continue
            size, key = len(template), deciding(template)
            for start, end in self.regions(words, needed, size + 2):
                # Each window holds one whole notice at most, and each notice lies in a window.
                for at in range(start, end, max(1, size // 2)):
                    pairs = align(words[at : min(end, at + size + size // 2 + 2)], template)
                    if len(pairs) < self.least * size:
                        continue
                    first, last = at + pairs[0][0], at + pairs[-1][0]
                    # Words put into a notice may make it another one, so they count against it.
                    coverage = len(pairs) / max(size, last - first + 1)
                    if coverage >= self.least and deciding(words[first : last + 1]) == key:
                        yield len(pairs), coverage, name, first, last

    def scan(self, text: str) -> list[dict]:
        """All notices in a text; of those that overlap, the one with the most aligned words."""
        taken: list[tuple[int, int, str, float]] = []
        for _, coverage, name, first, last in sorted(
            self.candidates(WORD.findall(text.lower())), key=lambda c: (-c[0], -c[1], c[3], c[2])
        ):
            place = bisect_left(taken, (first,))
            before = taken[place - 1][1] if place else -1
            after = taken[place][0] if place < len(taken) else last + 1
            if before < first and last < after:
                taken.insert(place, (first, last, name, coverage))
        return [
            {"license": name, "coverage": coverage, "first_word": first, "last_word": last}
            for first, last, name, coverage in taken
        ]


def notices(
    text: Column, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = 0.9
) -> Column:
    """An array of the licences whose notice a text has, with coverage and word positions."""
    scanner = Scanner(templates, least)
    kind = pa.struct(
        [("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()),
         ("last_word", pa.int64())]
    )

    def body(column: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(t) if t else [] for t in column.to_pylist()], pa.list_(kind))

    returns = "array<struct<license:string,coverage:double,first_word:long,last_word:long>>"
    return text_function(body, returns)(text)


def scan(
    docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, least: float = 0.9
) -> DataFrame:
    """One row per document and notice found in it; the same licence may stand in several places.

    Texts that are null or empty have none. Repeated rows are reported as often as they
    occur. A notice may stand anywhere in a text, also with a few of its words changed, but not
    those that tell licences apart: names such as ``lesser`` and version numbers.
    """
    found = docs.select("doc_id", F.explode(notices(F.col("text"), templates, least)).alias("n"))
    return found.select("doc_id", "n.*")
