"""Matching misspelt names against brute force; all names are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fundlens.operators import names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_every_close_pair_is_found(spark, most):
    rng = random.Random(5)
    base = [
        "ana", "jo", "é", "maria del mar lópez", "x" * 23, "anna-sofia von der heide zu lauenstein",
        "ab" * 13, "名前 の 人", "a" * 60,
    ]
    known = {"".join(rng.choices("ab é", k=rng.randint(1, 5))).strip() or "b" for _ in range(60)}
    for name in base:
        for _ in range(12):
            letters = list(name)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(letters) + 1)
                letters[at : at + rng.randint(0, 1)] = rng.choices("abz", k=rng.randint(0, 1))
            known.add("".join(letters) or "q")
    listed = {*base, *rng.sample(sorted(known), 40)}
    frames = [
        spark.createDataFrame([(n,) for n in [*sorted(some), "", None]], "name string")
        for some in (listed, known)
    ]
    found = sorted(map(tuple, names.match_names(*frames, max_errors=most).collect()))
    every = ((a, b, distance(a, b)) for a in listed for b in known)
    assert found == sorted(p for p in every if p[2] <= most)


def test_clean_names(spark):
    rows = spark.createDataFrame([("  Ana\t\n MARÍA ",), (" ",), (None,)], "name string")
    assert [r[0] for r in rows.select(names.clean_name(F.col("name"))).collect()] == ["ana maría", "", None]
