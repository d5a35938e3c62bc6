"""Exact token counts of every prefix of a text, by dynamic programming.

The count of each prefix is kept as its step from the one before, two bytes a
character. Questions about truncation and budgets are then answered from the
steps alone; nothing is encoded again.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.llm import bpe
from fundlens.llm.texts import text_function

# Parts of a text whose prefixes can be counted by themselves: one piece of the
# vocabulary's pattern, with a run of two or more blanks before it.
PARTS = (
    r"(?:\s{2,}(?=\S))?(?:(?<! )'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+)"
)
MOST_PARTS = 800_000
MOST_NEIGHBOURS = 300_000


class PrefixCounter(dict):
    """Steps of each part of a text, worked out when first asked for.

    The last token of a prefix is the one vocabulary entry that ends there and that
    BPE leaves standing beside the last token of the prefix before it.
    """

    def __init__(self, vocabulary: bpe.Vocabulary):
        super().__init__()
        self.ids = {t: i for t, i in vocabulary.ids.items() if t not in vocabulary.added}
        self.reach: dict[str, int] = {}
        for token in self.ids:
            end = token[-3:]
            self.reach[end] = max(len(token), self.reach.get(end, 0))
        self.merge = vocabulary.tokenizer.model.tokenize
        self.letters = {b: letter for b, letter in enumerate(bpe.byte_letters())}
        self.beside: dict[tuple[str, str], bool] = {}
        self.parts = regex.compile(PARTS)
        self.added = re.compile("|".join(map(re.escape, vocabulary.added)) or r"(?!)")

    def stands(self, left: str, right: str) -> bool:
        known = self.beside.get((left, right))
        if known is None:
            want = [left, right] if left else [right]
            known = [t.value for t in self.merge(left + right)] == want
            if len(self.beside) > MOST_NEIGHBOURS:
                self.beside.clear()
            self.beside[left, right] = known
        return known

    def piece(self, text: str) -> list[int]:
        """Token counts of the prefixes of one piece, from its first character on."""
        data = text.encode("utf-8")
        name = data.decode("latin-1").translate(self.letters)
        ids, beside, reach = self.ids, self.beside, self.reach
        last, count = [""], [0]
        for end in range(1, len(name) + 1):
            longest = reach.get(name[end - 3 : end], 2) if end > 2 else end
            for start in range(max(0, end - longest), end):
                token = name[start:end]
                if token in ids and (
                    beside.get((last[start], token)) or self.stands(last[start], token)
                ):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        if len(data) == len(text):
            return count[1:]
        ends = [k for k in range(1, len(data) + 1) if k == len(data) or data[k] & 0xC0 != 0x80]
        return [count[k] for k in ends]

    def counts(self, part: str) -> list[int]:
        """Token counts of the prefixes of one part."""
        word = part.lstrip()
        blanks = len(part) - len(word)
        if blanks < 2 or not word:
            if part[0] == "'" and len(part) > 1 and part[1].isalpha():
                head = [self.piece("'")[0] + n for n in (0, *self.piece(part[1:]))]
                return [*head[:-1], self.piece(part)[-1]]
            return self.piece(part)
        run = self.piece(part[:blanks])
        before = run[blanks - 2]
        if part[blanks - 1] == " ":
            return run + [before + n for n in self.piece(part[blanks - 1 :])[1:]]
        before += self.piece(part[blanks - 1])[-1]
        return run + [before + n for n in self.counts(word)]

    def __missing__(self, part: str) -> bytes:
        counts = self.counts(part)
        steps = struct.pack(f"<{len(counts)}h", *map(sub, counts, [0, *counts]))
        if len(self) > MOST_PARTS:
            self.clear()
        self[part] = steps
        return steps

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.parts.findall(text)))

    def steps(self, text: str) -> bytes:
        """Steps of all prefixes of a text, added tokens inside it counted as one."""
        found, start = [], 0
        for match in self.added.finditer(text):
            before = total(self.plain(text[start : match.start()]))
            inside = self.plain(text[start : match.end() - 1])
            found += [inside, np.array(before + 1 - total(inside), "<i2").tobytes()]
            start = match.end()
        return b"".join([*found, self.plain(text[start:])])


def total(steps: bytes) -> int:
    return int(np.frombuffer(steps, "<i2").sum(dtype=np.int64))


@lru_cache(maxsize=2)
def counter(source: str) -> PrefixCounter:
    return PrefixCounter(bpe.load(source))


def prefix_steps(text: Column, vocabulary_file: str) -> Column:
    """For each character of a text, by how much the token count of the prefix grows.

    Little-endian 16-bit integers; their running sum is the exact count of each
    prefix. Null and empty texts have no steps.
    """
    source = bpe.read_vocabulary(vocabulary_file)

    def body(column: pa.Array) -> pa.Array:
        steps = counter(source).steps
        return pa.array([steps(t) if t else b"" for t in column.to_pylist()], pa.binary())

    return text_function(body, "binary")(text)


def fit(steps: Column, limit: int) -> Column:
    """From stored steps: the tokens of the whole text and what fits a budget.

    A struct of ``n_tokens`` and ``n_chars_fit``, the length of the longest prefix
    with at most ``limit`` tokens.
    """

    def body(column: pa.Array) -> pa.Array:
        tokens, fits = [], []
        for raw in column.to_pylist():
            counts = np.cumsum(np.frombuffer(raw or b"", "<i2"), dtype=np.int64)
            within = np.flatnonzero(counts <= limit)
            tokens.append(int(counts[-1]) if len(counts) else 0)
            fits.append(int(within[-1]) + 1 if len(within) else 0)
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()), pa.array(fits, pa.int64())], ["n_tokens", "n_chars_fit"]
        )

    return text_function(body, "n_tokens long, n_chars_fit long")(steps)


def tokens_between(steps: Column, start: Column, end: Column) -> Column:
    """How many tokens the prefix of ``end`` characters has beyond that of ``start``."""

    def body(raw: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        rows = zip(raw.to_pylist(), a.to_pylist(), b.to_pylist())
        return pa.array(
            [
                None if r is None or x is None or y is None else total(r[2 * x : 2 * y])
                for r, x, y in rows
            ],
            pa.int64(),
        )

    body.__annotations__ = dict.fromkeys(("raw", "a", "b", "return"), pa.Array)
    return F.arrow_udf(body, "long")(steps, start, end)
