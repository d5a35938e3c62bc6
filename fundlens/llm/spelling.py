"""Spelling variants: words one edit apart, each traced to the frequent form behind it.

Two words one edit apart have equal beginnings or equal ends, so words are dealt to
groups that share one of them, and no group sees the whole vocabulary. Within a group the
sorted words are scanned once. The rows of the edit matrix, a band of three cells, are
kept for the letters that a word shares with the one before it, and words that share a
beginning already more than one edit away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.texts import coded_words, slices
from fundlens.plans.storage import cut_lineage

SLICE_BYTES = 4_000_000
GROUP = 1_000
# ASCII letters in lower case and those from U+00C0 to U+00FF as they are; else a blank.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256)
)
KEY = ["m", "a", "b", "head", "tail"]


def latin_words(texts: pa.Array) -> pa.Array:
    """Each text with only its runs of Latin letters, ASCII letters in lower case."""
    plain = [(t or "").encode("latin-1", "replace").translate(LETTERS) for t in texts.to_pylist()]
    return pa.array([p.decode("latin-1") for p in plain], pa.string())


def vocabulary(
    docs: DataFrame, text: str = "text", least_length: int = 6, least: int = 5
) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences in all documents.

    A word is a run of Latin letters, ASCII letters in lower case. Null texts have none;
    repeated rows count as often as they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                codes, _, distinct = coded_words(latin_words(part))
                long_enough = pc.greater_equal(pc.utf8_length(distinct), least_length)
                n = np.bincount(codes, minlength=len(distinct))
                found = pa.RecordBatch.from_arrays([distinct, pa.array(n)], ["word", "n"])
                yield found.filter(long_enough)

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def in_group(a: Column, b: Column) -> list[Column]:
    """The key of a group: the first ``a`` and last ``b`` letters that its words share."""
    tail = F.when(b > 0, F.substring(F.col("word"), F.char_length("word") - b + 1, b)).otherwise("")
    return [a.alias("a"), b.alias("b"), F.substring(F.col("word"), F.lit(1), a).alias("head"),
            tail.alias("tail")]


def halve(rows: DataFrame) -> DataFrame:
    """Put each word in two smaller groups, by either half of the letters still open.

    An edit lies in one half, so the two words share the other one.
    """
    half = F.floor((F.col("m") - F.col("a") - F.col("b")) / 2).cast("int")
    first = F.struct((F.col("a") + half).alias("a"), F.col("b").alias("b"))
    last = F.struct(F.col("a").alias("a"), (F.col("m") - F.col("a") - half).alias("b"))
    halves = rows.select("word", "n", "m", F.explode(F.array(first, last)).alias("h"))
    return halves.select("word", "n", "m", *in_group(F.col("h.a"), F.col("h.b")))


def grouped(words: DataFrame, most: int) -> DataFrame:
    """All words in groups of at most ``most``, such that words one edit apart share one.

    ``m`` is the length of the shorter word of a pair, so a word stands in groups of its
    own length and of one less. Groups that are too large are halved until they fit or
    only one letter is open; then their words differ in that letter alone.
    """
    size = F.char_length("word")
    both = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("m")).where("m > 0")
    whole = both.withColumns({"a": F.lit(0), "b": F.lit(0)})
    todo, done = cut_lineage(halve(whole)), None
    while True:
        large = todo.groupBy(KEY).count().where((F.col("count") > most) & F.expr("m - a - b > 1"))
        large = cut_lineage(large.select(KEY))
        if large.isEmpty():
            return todo if done is None else done.union(todo)
        small = todo.join(large, KEY, "left_anti").select(todo.columns)
        done = small if done is None else done.union(small)
        todo = cut_lineage(halve(todo.join(large, KEY, "left_semi").select(todo.columns)))


def shared_letters(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray):
    """How many first letters each word shares with the one before it in its group, else -1."""
    shared = np.where(group == np.roll(group, 1), 0, -1)
    shared[0] = -1
    rows = np.flatnonzero(shared == 0)
    depth = 0
    while len(rows):
        rows = rows[np.minimum(sizes[rows], sizes[rows - 1]) > depth]
        rows = rows[flat[starts[rows] + depth] == flat[starts[rows - 1] + depth]]
        depth += 1
        shared[rows] = depth
    return shared


def near_pairs(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of words of one group that are exactly one edit apart, both ways round.

    Words are distinct within a group, sorted, and follow each other. All are compared at
    once with the sorted list, letter by letter: words that share a beginning share the
    row of the edit matrix for it, and drop out together when every cell exceeds one edit.
    A row has the least edits between a beginning of ``i`` letters and the other word's
    first ``i - 1``, ``i`` and ``i + 1``. The third array has how many first letters the
    two words share.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(f"\0\0{w}\0\0" for w in words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(sizes + 4) - sizes - 2
    shared = shared_letters(flat, starts, sizes, group)
    edges = np.flatnonzero(shared < 0)
    ends = np.append(edges[1:], len(words))
    # One state per word and stretch of the list that begins like it, at most one edit away.
    other = np.arange(len(words))
    first, end = edges[np.cumsum(shared < 0) - 1], ends[np.cumsum(shared < 0) - 1]
    below, level, above = (np.full(len(words), v, np.int8) for v in (2, 0, 1))
    equal = np.zeros(len(words), np.int64)
    found = []
    depth = 0
    while len(other):
        # Each stretch is cut where the next letter changes.
        cuts = np.flatnonzero(shared <= depth)
        begin = cuts[sizes[cuts] > depth]
        left, right = np.searchsorted(begin, first), np.searchsorted(begin, end)
        of = np.repeat(np.arange(len(other)), right - left)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)
        first = begin[left[of] + nth]
        end = np.append(cuts, len(words))[np.searchsorted(cuts, first, side="right")]
        other, equal = other[of], equal[of]
        letter, size = flat[starts[first] + depth], sizes[other]
        at = starts[other] + np.minimum(depth, size)
        depth += 1
        same = flat[at] == letter
        new_below = np.minimum(below[of] + (flat[at - 1] != letter), level[of] + 1)
        new_level = np.minimum(np.minimum(level[of] + ~same, above[of] + 1), new_below + 1)
        new_above = np.minimum(above[of] + (flat[at + 1] != letter), new_level + 1)
        new_below[depth - 1 > size] = 2
        new_level[depth > size] = 2
        new_above[depth + 1 > size] = 2
        equal += same & (equal == depth - 1) & (depth <= size)
        whole = sizes[first] == depth
        edits = np.select([size == depth - 1, size == depth, size == depth + 1],
                          [new_below, new_level, new_above], 2)
        hit = whole & (edits == 1)
        found.append((first[hit], other[hit], equal[hit]))
        alive = np.minimum(np.minimum(new_below, new_level), new_above) <= 1
        other, first, end, equal = other[alive], first[alive], end[alive], equal[alive]
        below, level, above = new_below[alive], new_level[alive], new_above[alive]
    return tuple(np.concatenate(x) for x in zip(*found))


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs within each group; the rows of a group follow each other, words sorted."""

    def pairs(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
        words, counts = rows["word"].combine_chunks(), rows["n"].to_numpy()
        one, other, equal = near_pairs(words.to_pylist(), group)
        m, a, b = (rows[k].to_numpy()[one] for k in KEY[:3])
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        # Only the group whose open letters hold the edit reports a pair.
        equal = np.minimum(equal, m - 1)
        own = (np.minimum(sizes[one], sizes[other]) == m) & (a <= equal) & (equal < m - b)
        one, other = one[own], other[own]
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(one)), words.take(pa.array(other)), pa.array(counts[other])],
            ["word", "near", "near_n"],
        )

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows]).combine_chunks()
        if len(waiting):
            group = group_numbers(waiting)
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield pairs(waiting.slice(0, last), group[:last])
            waiting = waiting.slice(last)
    if waiting is not None and len(waiting):
        yield pairs(waiting, group_numbers(waiting))


def group_numbers(rows: pa.Table) -> np.ndarray:
    """Numbers groups of rows with an equal key that follow each other."""
    new = np.zeros(len(rows), bool)
    for name in KEY:
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word.

    Each round doubles the steps taken. A form is several times as frequent as its word,
    so chains are short.
    """
    now = cut_lineage(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        ahead = now.where("word <> root").select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        further = cut_lineage(now.join(ahead, "root", "left"))
        if further.where("next is not null").isEmpty():
            return now
        now = further.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, ratio: int = 5, most: int = GROUP) -> DataFrame:
    """One row per word: its more frequent form, if any, and the root of the chain of forms.

    ``words`` has distinct ``word`` and ``n``. Two words are near if one inserted, deleted
    or replaced letter turns one into the other. The form of a word is its most frequent
    near word, the first in code-point order among equals, if it is at least ``ratio``
    times as frequent. ``n_near`` counts near words. An empty table gives no rows; null
    and empty words are left out.
    """
    words = cut_lineage(words.where("word <> ''").select("word", "n"))
    dealt = grouped(words, most).select(*KEY, "word", "n")
    ordered = dealt.repartition(*KEY).sortWithinPartitions(*KEY, "word")
    pairs = ordered.mapInArrow(search, "word string, near string, near_n long")
    best = pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"),
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = cut_lineage(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    return found.join(roots(found), "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )
