"""A byte-level BPE vocabulary file, loaded once per worker."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging; the public pattern of such vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 100_000
LONG_BLANKS = regex.compile(r"\p{White_Space}{%d,}+" % LONG)


def read_vocabulary(path: str) -> str:
    """The file's text. It is read where the job starts and travels with its functions."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_letters() -> str:
    """The character that stands for each byte in a vocabulary file, in byte order.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}
    return "".join(letters[b] for b in range(256))


class Vocabulary:
    """Token ids, their bytes and an encoder for one vocabulary file."""

    def __init__(self, source: str):
        model = json.loads(source)
        if model["normalizer"] or (model["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        self.source = source
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        order = [self.ids[a + b] for a, b in merges]
        if any(a >= b for a, b in zip(order, order[1:])):
            raise ValueError("token ids must rise in the order of the merges")
        back = {letter: byte for byte, letter in enumerate(byte_letters())}
        own = {name: i for name, i in self.ids.items() if name not in self.added}
        ranks = {bytes(back[c] for c in name): i for name, i in own.items()}
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.added
        )
        size = max([*self.ids.values(), *self.added.values()]) + 1
        first, last = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.added.items())]:
            first[i], last[i] = token[0], token[-1]
        self.starts_blank = (first == 32) | ((first >= 9) & (first <= 13))
        self.ends_solid = (last > 32) & (last < 127)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer, made when first needed as it takes much memory."""
        return Tokenizer.from_str(self.source)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; added tokens inside it count as such.

        Very long runs of blanks, which the pattern can't match, are merged by themselves:
        all of a run before the end or an added token is one piece, else all but its last blank.
        """
        parts, start = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= LONG else ():
            end = run.end()
            if end < len(text) and not text.startswith(tuple(self.added), end):
                end -= 1
            parts += [self.plain(text[start : run.start()]), self.merged(text[run.start() : end])]
            start = end
        return np.concatenate([*parts, self.plain(text[start:])]) if parts else self.plain(text)

    def plain(self, text: str) -> np.ndarray:
        return np.asarray(
            self.encoding.encode(text, allowed_special="all", disallowed_special=()), np.uint32
        )

    def merged(self, piece: str) -> np.ndarray:
        """Ids of one piece of the vocabulary's pattern."""
        name = piece.encode("utf-8").decode("latin-1").translate(dict(enumerate(byte_letters())))
        return np.array([t.id for t in self.tokenizer.model.tokenize(name)], np.uint32)


@lru_cache(maxsize=2)
def load(source: str) -> Vocabulary:
    return Vocabulary(source)
