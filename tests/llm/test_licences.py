"""Licences told apart, every notice found, and the alignment against brute force."""

from __future__ import annotations

import random

import pytest

from fundlens.llm import licenses

SCANNER = licenses.Scanner(licenses.TEMPLATES, 0.9)
HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)


def names(text: str) -> list[str]:
    return [n["license"] for n in SCANNER.scan(text)]


@pytest.mark.parametrize(
    "text, found",
    [
        ("licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
        ("under the GNU Lesser General Public License version 3.", ["LGPL-3.0"]),
        ("under the GNU Affero General Public License v3", ["AGPL-3.0"]),
        (HEADER.format("General", 2), ["GPL-2.0"]),
        (HEADER.format("General", 3), ["GPL-3.0"]),
        (HEADER.format("Lesser General", "2.1"), ["LGPL-2.1"]),
        (HEADER.format("Affero General", 3), ["AGPL-3.0"]),
        (licenses.BSD, ["BSD"]),
        (licenses.BSD_TWO, ["BSD-2-Clause"]),
        (licenses.BSD_THREE.replace("copyright holder", "university"), ["BSD-3-Clause"]),
        ("the general public may license version 3", []),
    ],
)
def test_licences_are_told_apart(text, found):
    assert names(f"Some words before. {text} And some after it.") == found


def test_every_notice_of_a_text_is_found():
    line = "Released under the MIT License. "
    assert names(line * 3 + "More words here. " * 5 + line + licenses.BSD_TWO + line) == (
        ["MIT"] * 4 + ["BSD-2-Clause", "MIT"]
    )


def longest_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_of_distinct_words_is_the_longest():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(30)]
    for _ in range(300):
        a, b = (rng.sample(words, rng.randint(0, 20)) for _ in range(2))
        pairs = licenses.align(a, b)
        assert len(pairs) == longest_common(a, b)
        assert all(a[x] == b[y] for x, y in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
