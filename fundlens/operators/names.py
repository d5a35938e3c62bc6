"""Names written with typing errors, matched to the names on record.

Two names at most ``e`` edits apart become equal when the right letters, at most ``e``,
are left out of each. Short names are therefore joined on all their shortened forms. Long
names have too many of those; they are cut into ``e + 1`` pieces instead, of which one
must be unaltered and stand at nearly the same place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.schema import Tables

# Up to this many characters names are joined on their shortened forms.
SHORT = 24


def clean_name(name: Column) -> Column:
    """Lower case, with white space taken off both ends and reduced to one space inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t-\r]+", " "))


def known_names(t: Tables, members: DataFrame) -> DataFrame:
    """``name``: the distinct clean names of donors, volunteers and members, without blank ones."""
    people = [
        df.select(clean_name(F.col("name")).alias("name")) for df in (t.donors, t.volunteers, members)
    ]
    return reduce(DataFrame.union, people).where("name <> ''").distinct()


def shortened(name: Column, most: int) -> Column:
    """All strings left of a name after leaving out up to ``most`` of its characters."""

    def without(word: Column, k: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.char_length(word)))

    forms = F.array(name)
    for _ in range(most):
        less = F.transform(
            forms,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length(w), F.lit(1))), lambda k: without(w, k)
            ),
        )
        forms = F.array_distinct(F.concat(forms, F.flatten(less)))
    return forms


def piece(name: Column, length: Column, pieces: int, k: int, shift: int) -> Column:
    """Piece number ``k`` of a name of ``length`` characters, read ``shift`` places off."""
    start, end = F.floor(length * k / pieces), F.floor(length * (k + 1) / pieces)
    at = (start + 1 + shift).cast("int")
    return F.when(at >= 1, F.substring(name, at, (end - start).cast("int")))


def keys(names: DataFrame, name: str, most: int, listed: bool) -> DataFrame:
    """``name`` and every ``key`` under which it may meet a name at most ``most`` edits away."""
    value, size = F.col(name), F.char_length(name)
    short = names.where(size <= SHORT + most).select(
        name, F.explode(F.transform(shortened(value, most), lambda w: F.xxhash64(w))).alias("key")
    )
    # Pieces are cut from names on record; listed names are read wherever one may have moved.
    moves = range(-most, most + 1) if listed else (0,)
    found = []
    for change in moves:
        for shift in moves:
            for k in range(most + 1):
                length = size + change
                part = piece(value, length, most + 1, k, shift)
                found.append(F.when(part.isNotNull(), F.xxhash64(F.lit(k), length, part)))
    long = names.where(size > SHORT).select(
        name, F.explode(F.array_compact(F.array_distinct(F.array(*found)))).alias("key")
    )
    return short.union(long)


def match_names(listed: DataFrame, known: DataFrame, max_errors: int = 2) -> DataFrame:
    """Every listed and known name at most ``max_errors`` characters apart, with ``errors``.

    Both tables have distinct names in a column ``name``; null and blank ones match none. An
    error is one inserted, deleted or replaced character.
    """
    ours = listed.where("name <> ''").select(F.col("name").alias("listed_name"))
    theirs = known.where("name <> ''").select(F.col("name").alias("known_name"))
    pairs = (
        keys(ours, "listed_name", max_errors, True)
        .join(keys(theirs, "known_name", max_errors, False), "key")
        .select("listed_name", "known_name")
    )
    errors = F.levenshtein("listed_name", "known_name", max_errors)
    return pairs.withColumn("errors", errors).where("errors >= 0").distinct()
