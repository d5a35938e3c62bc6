"""Quality rules: a table of thresholds compiled into one projection of a text column.

Every measure is a built-in Spark expression, so a filter on the verdict runs in
the scan's own stage without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STOP_LANGUAGES = ("en", "de", "fr", "es")
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las los no para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie between two bounds, both included."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("mean_word_length", 2, 14),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.04),
    Rule("repeated_line_share", most=0.5),
)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = 5) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the list.

    Windows are compared by a 64-bit hash. Texts without a repeated window, nearly
    all, need no more than the hashes and their distinct count.
    """

    def covered(hashes: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def positions(ordered: Column) -> Column:
            n = F.size(ordered)
            twice = F.filter(
                ordered,
                lambda x, k: ((k > 0) & (F.get(ordered, k - 1)["h"] == x["h"]))
                | ((k < n - 1) & (F.get(ordered, k + 1)["h"] == x["h"])),
            )
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def words_in(starts: Column) -> Column:
            last = F.lit(size)
            return F.aggregate(
                F.transform(
                    starts,
                    lambda s, k: F.least(last, F.coalesce(F.get(starts, k + 1) - s, last)),
                ),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            )

        return bound(bound(F.sort_array(at), positions), words_in)

    def over(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - size),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]),
        )
        return bound(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0),
        )

    return F.when(F.size(words) >= size, over(words)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    stops = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
            .cast("long")
            .alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long")
            .alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.rtrim(w, F.lit(".,;:!?")).isin(stops)))
            .cast("long")
            .alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return bound(F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0)), of)


def verdict(
    counts: Column, rules: tuple[Rule, ...] = RULES, lang: Column | None = None
) -> Column:
    """A struct of ``base_failed`` and ``kept`` from the counts of ``measures``.

    The share of stop words is only judged in languages whose stop words are known.
    """
    words = F.greatest(counts["n_words"], F.lit(1))
    values = {
        "mean_word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        # One more stop word than found, so that a short text is not refused for having none.
        "stop_word_share": (counts["n_stop_words"] + 1) / words,
        "repeated_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
    }
    failed = (counts["n_words"] < 10) | (
        100 * counts["n_repeat_words"] > 20 * counts["n_words"]
    )
    kept = ~failed
    listed = F.lit(True) if lang is None else F.coalesce(lang.isin(*STOP_LANGUAGES), F.lit(False))
    values["stop_word_share"] = F.when(listed, values["stop_word_share"])
    for rule in rules:
        if rule.least != float("-inf"):
            kept = kept & F.coalesce(values[rule.measure] >= rule.least, F.lit(True))
        if rule.most != float("inf"):
            kept = kept & F.coalesce(values[rule.measure] <= rule.most, F.lit(True))
    return F.struct(failed.alias("base_failed"), kept.alias("kept"))


def lang_of(docs: DataFrame) -> Column:
    """The language that documents are marked with, null if there is no such column."""
    return F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its counts and the verdict.

    Null and empty texts have no words and fail. Repeated rows are judged alike;
    other columns are ignored, whatever their names.
    """
    counted = docs.select(
        "doc_id", measures(F.col(text)).alias("counts"), lang_of(docs).alias("lang")
    )
    judged = verdict(F.col("counts"), rules, F.col("lang"))
    return counted.select("doc_id", "counts.*", judged.alias("v")).select("*", "v.*").drop("v")


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns as they were."""
    return docs.where(verdict(measures(F.col(text)), rules, lang_of(docs))["kept"])
