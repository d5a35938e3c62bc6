"""Phrases whose words stand together more often than by chance, counted in suffix trees.

All occurrences of words up to the longest phrase are suffixes of the texts, cut to that
depth. They are divided vertically: every group takes the suffixes with certain first
words, chosen so that it fits its memory, and builds its part of the tree by itself. The
suffixes under a node add up to the count of the phrase that leads there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.texts import coded_words, slices
from fundlens.plans.storage import cut_lineage

SLICE_BYTES = 4_000_000
WAITING_ROWS = 600_000
GROUP = 200_000
# Runs of two and three words are counted by hash before suffixes are made.
LONGEST_RUN = 3
HASH_BITS = 40
SLOT_BITS = 25
PART_BITS = 15
# ASCII letters in lower case; whatever ends a piece of text becomes a full stop.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)
)
EXACT = "decimal(38,0)"


class Words:
    """The words of some texts as codes, with breaks between pieces and between texts."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        joined = [
            (t or "").encode("utf-8").translate(PLAIN).replace(b".", b" . ") + b" ."
            for t in texts.to_pylist()
        ]
        codes, of_text, self.distinct = coded_words(pa.array(joined, pa.binary()).cast(pa.string()))
        stop = pc.index(self.distinct, pa.scalar(".")).as_py()
        self.codes, self.word = codes.astype(np.int64), codes != stop
        coded = langs.dictionary_encode()
        self.langs = coded.dictionary
        self.lang = coded.indices.to_numpy(zero_copy_only=False)[of_text].astype(np.int64)

    def counts(self) -> pa.RecordBatch:
        """``lang``, ``word`` and ``n`` of each language."""
        keys = (self.lang << 32 | self.codes)[self.word]
        keys, n = np.unique(keys, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(keys >> 32)), self.distinct.take(pa.array(keys & 0xFFFFFFFF)),
             pa.array(n)],
            ["lang", "word", "n"],
        )

    def runs(self, frequent: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Where runs of two words, three words and so on may be frequent.

        ``frequent`` has a table of slots for each length from 2 on. Returns the positions
        that pass each of them, then those of runs one word longer, with their hashes.
        """
        hashes = text_hashes(self.distinct)[self.codes]
        at = np.flatnonzero(self.word[:-1] & self.word[1:])
        mixed = text_hashes(self.langs)[self.lang[at]] ^ hashes[at]
        passed = []
        for length in range(2, 99):
            mixed = (mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at + length - 1])
            mixed ^= mixed >> np.uint64(29)
            runs = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            if len(passed) == len(frequent):
                return passed, at, runs
            slots = runs >> (HASH_BITS - SLOT_BITS)
            on = frequent[len(passed)][slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
            at, mixed = at[on], mixed[on]
            passed.append(at)
            # A longer run can only be frequent if the one from its second word on is, too.
            known = np.zeros(len(self.codes) + 1, bool)
            known[at] = True
            both = known[at + 1]
            at, mixed = at[both], mixed[both]

    def suffixes(self, frequent: list[np.ndarray], depth: int) -> pa.RecordBatch:
        """``lang``, up to ``depth`` ``words`` and ``n``, wherever a frequent pair starts.

        A suffix ends before a word that no frequent phrase holds after those before it.
        """
        passed, _, _ = self.runs(frequent)
        starts = np.zeros((len(passed), len(self.codes) + depth), bool)
        for own, at in zip(starts, passed):
            own[at] = True
        at = passed[0]
        codes = np.append(self.codes, np.zeros(depth, np.int64))
        columns, inside = [codes[at], codes[at + 1]], np.ones(len(at), bool)
        for k in range(2, depth):
            known = min(k + 1, len(passed) + 1)
            inside = inside & starts[known - 2][at + k + 1 - known]
            columns.append(np.where(inside, codes[at + k], -1))
        rows = np.column_stack([self.lang[at], *columns]).astype(np.int32)
        order = np.lexsort(rows.T[::-1])
        rows = rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        first = np.flatnonzero(new)
        rows, n = rows[first], np.diff(np.append(first, len(order)))
        parts = [self.distinct.take(pa.array(c, mask=c < 0)) for c in rows[:, 1:].T]
        words = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
        langs = self.langs.take(pa.array(rows[:, 0]))
        return pa.RecordBatch.from_arrays([langs, words, pa.array(n)], ["lang", "words", "n"])


def text_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every worker."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset :][: len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    data = np.append(data.astype(np.uint64) + np.uint64(1), np.uint64(0))
    sizes = np.diff(offsets).astype(np.int64)
    place = np.arange(len(data) - 1) - np.repeat(offsets[:-1] - offsets[0], sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, 0x100000001B3, np.uint64))
    data[:-1] *= powers[place]
    sums = np.add.reduceat(data, offsets[:-1] - offsets[0]) if len(values) else data[:0]
    sums = np.where(sizes > 0, sums, 0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return sums ^ sums >> np.uint64(32)


def each_slice(docs: DataFrame, body, returns: str) -> DataFrame:
    """Run ``body`` on the words of runs of documents of bounded size.

    It returns counts ``n`` in its last column. Those of equal rows are added up within a
    task, as far as a bounded number of rows allows, before they leave it.
    """

    def added(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        *keys, n = table.column_names
        total = table.group_by(keys).aggregate([(n, "sum")]).rename_columns([*keys, n])
        return total.combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            start = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                if len(part):
                    found = body(Words(batch.column(0).slice(start, len(part)), part))
                    waiting += [found] if len(found) else []
                start += len(part)
                if sum(map(len, waiting)) > WAITING_ROWS:
                    waiting = [added(waiting)]
                    if len(waiting[0]) > WAITING_ROWS // 2:
                        yield waiting.pop()
        if waiting:
            yield added(waiting)

    return docs.mapInArrow(run, returns)


def frequent_runs(docs: DataFrame, least: int, shorter: list[np.ndarray]) -> np.ndarray:
    """One bit per slot: whether one of its runs of words occurs ``least`` times or more.

    Runs are one word longer than those of the last table in ``shorter``. Every frequent
    run has its bit set; a few others share a slot with one, which costs work but changes
    no count. The table has 4 MB, however large the input. Runs are counted by a longer hash
    than their slot: in much text, the rare runs of any slot reach ``least`` together.
    """

    def count(words: Words) -> pa.RecordBatch:
        runs, n = np.unique(words.runs(shorter)[2], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n)], ["run", "n"])

    def bits(table: pa.Table) -> pa.Table:
        slots = table["slot"].to_numpy()
        on = np.zeros(1 << PART_BITS, np.uint8)
        on[slots & ((1 << PART_BITS) - 1)] = 1
        packed = np.packbits(on, bitorder="little").tobytes()
        return pa.table({"part": pa.array([int(slots[0]) >> PART_BITS], pa.int32()), "bits": [packed]})

    full = each_slice(docs, count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    full = full.where(F.col("n") >= least)
    full = full.select(F.shiftright("run", HASH_BITS - SLOT_BITS).alias("slot"))
    parts = full.groupBy(F.shiftright("slot", PART_BITS)).applyInArrow(bits, "part int, bits binary")
    table = np.zeros((1 << (SLOT_BITS - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for part, packed in parts.collect():
        table[part] = np.frombuffer(packed, np.uint8)
    return table.reshape(-1)


def first_words(depth: int) -> Column:
    return F.substring_index("words", " ", depth)


def vertical_groups(suffixes: DataFrame, depth: int, most: int) -> DataFrame:
    """Add ``prefix``, the first ``level`` words, by which a suffix is put in a bounded group.

    Prefixes with more than ``most`` different suffixes are made one word longer, until
    they have fewer or are whole phrases, of which each occurs once.
    """
    todo, done = suffixes.withColumns({"prefix": first_words(1), "level": F.lit(1)}), None
    for level in range(2, depth + 1):
        sizes = todo.groupBy("lang", "prefix").count().where(F.col("count") > most)
        large = cut_lineage(sizes.select("lang", "prefix"))
        if large.isEmpty():
            break
        small = todo.join(large, ["lang", "prefix"], "left_anti").select(todo.columns)
        done = small if done is None else done.union(small)
        todo = todo.join(large, ["lang", "prefix"], "left_semi").select(todo.columns)
        todo = todo.withColumns({"prefix": first_words(level), "level": F.lit(level)})
    return todo if done is None else done.union(todo)


def subtrees(least: int):
    """A function from sorted suffixes to the phrases of two or more words in their tree.

    Open nodes lead to the latest suffix; one is counted when the next suffix leaves it.
    Nodes within a prefix are complete and only returned if they reach ``least``. Those
    above it have a part of their count in each group.
    """
    names, kinds = ["lang", "phrase", "n"], (pa.string(), pa.string(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, level = None, 0
        path: list[str] = []
        totals: list[int] = []

        def leave(depth: int) -> Iterator[tuple]:
            while len(path) > depth:
                if len(path) > 1 and (len(path) < level or totals[-1] >= least):
                    yield lang, " ".join(path), totals[-1]
                path.pop()
                below = totals.pop()
                if totals:
                    totals[-1] += below

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            rows: list[tuple] = []
            for own, text, n, depth in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.split(" ")
                shared = 0
                if own == lang:
                    while shared < min(len(path), len(words)) and path[shared] == words[shared]:
                        shared += 1
                rows += leave(shared)
                lang, level = own, depth
                path += words[shared:]
                totals += [0] * (len(words) - shared)
                totals[-1] += n
            yield out(rows)
        yield out(list(leave(0)))

    return run


def phrase_counts(docs: DataFrame, longest: int, least: int, most: int = GROUP) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of two or more words found often enough."""
    frequent: list[np.ndarray] = []
    for _ in range(2, min(longest, LONGEST_RUN) + 1):
        frequent.append(frequent_runs(docs, least, frequent))
    leaves = each_slice(
        docs, lambda words: words.suffixes(frequent, longest), "lang string, words string, n long"
    )
    leaves = cut_lineage(leaves.groupBy("lang", "words").agg(F.sum("n").alias("n")))
    dealt = vertical_groups(leaves, longest, most).repartition("lang", "prefix")
    # Sorted word by word, so that all suffixes under a node follow each other.
    ordered = dealt.sortWithinPartitions("lang", F.split("words", " "))
    nodes = ordered.select("lang", "words", "n", "level").mapInArrow(
        subtrees(least), "lang string, phrase string, n long"
    )
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def phrase_part(first: Column, last: Column) -> Column:
    """The words of ``phrase`` from number ``first`` up to and with ``last``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(
    docs: DataFrame,
    text: str = "text",
    longest: int = 5,
    least: int = 100,
    top: int = 2000,
    covered: int = 100,
) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    A phrase has 2 to ``longest`` words between marks and line breaks and occurs at least
    ``least`` times. It is scored at its weakest cut: 1000 times its count ``a`` times all
    words ``n``, by the counts ``l`` and ``r`` of both parts, rounded down. Phrases inside a
    longer one that has at least ``covered`` per cent of their count are left out. Rows
    without a language count as ``und``; null and empty texts have no words. Repeated rows
    count as often as they occur, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = each_slice(rows, Words.counts, "lang string, word string, n long")
    words = cut_lineage(words.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    phrases = cut_lineage(phrase_counts(rows, longest, least))
    size = F.size(F.split("phrase", " "))

    # Every shorter phrase inside each phrase, with the largest count of those around it.
    inner = phrases.withColumn("size", size).where("size > 2").select(
        "lang", "phrase", "size", F.col("n").alias("around"),
        F.explode(F.expr("sequence(2, size - 1)")).alias("length"),
    )
    inner = inner.select(
        "lang", "phrase", "around", "length",
        F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"),
    )
    inner = inner.select(
        "lang", phrase_part(F.col("start"), F.col("start") + F.col("length") - 1).alias("phrase"),
        "around",
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < covered * F.col("n"), F.lit(True))
    )

    known = words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), "n")
    known = known.union(phrases.select("lang", "phrase", "n"))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))
    cuts = cuts.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    for name, part in (
        ("l", phrase_part(F.lit(1), F.col("k"))),
        ("r", phrase_part(F.col("k") + 1, F.col("size"))),
    ):
        count = known.select("lang", F.col("part").alias(f"{name}_part"), F.col("n").alias(name))
        cuts = cuts.withColumn(f"{name}_part", part).join(count, ["lang", f"{name}_part"])
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    # Whole numbers beyond 64 bits: what is left over is taken off, so the division is exact.
    over = (F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(16,0)")
            * F.col("n").cast("decimal(16,0)")).cast(EXACT)
    under = (F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)")).cast(EXACT)
    scored = cuts.join(totals, "lang").withColumns({"over": over, "under": under})
    scored = scored.withColumn(
        "score", ((F.col("over") - F.col("over") % F.col("under")) / F.col("under")).cast("long")
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    weakest = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # The first of each part of a language, then the first of those: no task ranks them all.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = weakest.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    )
    ranked = first.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    )
    return ranked.where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
