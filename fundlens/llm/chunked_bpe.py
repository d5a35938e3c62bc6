"""BPE encoding that reuses the ids of chunks which documents share, and decoding.

A rolling hash of the bytes decides where a text is cut, so equal passages are cut
alike wherever they stand, and each worker encodes such a chunk once. Next to a cut
the ids may differ from those of the whole text. There the tokens are taken back to
the nearest places on both sides where any encoding must agree - a blank after a
visible character, which no token spans - and the text between is encoded again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fundlens.llm import bpe
from fundlens.llm.texts import text_function

WINDOW = 16
LEAST_BYTES = 256
MASK = np.uint64(0x1FF)
KEPT_BYTES = 24_000_000


def cuts(data: bytes) -> list[int]:
    """Where to cut UTF-8 text: after a hash hit of the last bytes, never inside a character."""
    n = len(data)
    if n < 2 * LEAST_BYTES:
        return [0, n]
    raw = np.frombuffer(data, np.uint8)
    rolling = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    rolling ^= rolling >> np.uint64(29)
    factor, width = np.uint64(0x100000001B3), 1
    while width < WINDOW:
        rolling[width:] += rolling[:-width] * factor
        factor, width = np.uint64(int(factor) ** 2 % 2**64), 2 * width
    hits = np.flatnonzero((rolling[WINDOW - 1 : -1] >> np.uint64(40)) & MASK == 0) + WINDOW
    hits = hits[(raw[hits] & 0xC0) != 0x80]
    found = [0]
    for hit in hits.tolist():
        if hit - found[-1] >= LEAST_BYTES and n - hit >= LEAST_BYTES:
            found.append(hit)
    return [*found, n]


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the ids of recent chunks."""

    def __init__(self, vocabulary: bpe.Vocabulary):
        self.vocabulary = vocabulary
        self.chunks: dict[bytes, tuple[np.ndarray, int, int]] = {}
        self.kept = 0

    def chunk(self, data: bytes) -> tuple[np.ndarray, int, int]:
        """Ids of a chunk by itself and its first and last safe position, -1 for none."""
        found = self.chunks.get(data)
        if found is None:
            v = self.vocabulary
            ids = v.encode(data.decode("utf-8"))
            safe = np.flatnonzero(v.ends_solid[ids[:-1]] & v.starts_blank[ids[1:]]) + 1
            found = (ids, int(safe[0]), int(safe[-1])) if len(safe) else (ids, -1, -1)
            if self.kept > KEPT_BYTES:
                self.chunks.clear()
                self.kept = 0
            self.chunks[data] = found
            self.kept += len(data) + ids.nbytes + 200
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, the same as the tokenizer's."""
        data = text.encode("utf-8")
        at = cuts(data)
        if len(at) == 2:
            return self.chunk(data)[0] if data else np.zeros(0, np.uint32)
        bytes_of = self.vocabulary.encoding.decode_bytes
        parts: list[np.ndarray] = []
        open_end = b""
        for k, (start, end) in enumerate(zip(at, at[1:])):
            ids, first, last = self.chunk(data[start:end])
            if first < 0:
                open_end += data[start:end]
                continue
            if k:
                joint = open_end + bytes_of(ids[:first].tolist())
                parts.append(self.vocabulary.encode(joint.decode("utf-8")))
            parts.append(ids[first if k else 0 : last])
            open_end = bytes_of(ids[last:].tolist())
        parts.append(self.vocabulary.encode(open_end.decode("utf-8")))
        return np.concatenate(parts)


_ENCODERS: dict[int, ChunkEncoder] = {}


def encoder(source: str) -> ChunkEncoder:
    """This worker's encoder for a vocabulary, with the chunks that it has seen."""
    vocabulary = bpe.load(source)
    if id(vocabulary) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[id(vocabulary)] = ChunkEncoder(vocabulary)
    return _ENCODERS[id(vocabulary)]


def encode(text: Column, vocabulary_file: str) -> Column:
    """Token ids as binary: little-endian unsigned 32-bit integers in text order.

    Null and empty texts give empty binary.
    """
    source = bpe.read_vocabulary(vocabulary_file)

    def body(column: pa.Array) -> pa.Array:
        one = encoder(source)
        return pa.array(
            [one.encode(t).astype("<u4").tobytes() if t else b"" for t in column.to_pylist()],
            pa.binary(),
        )

    return text_function(body, "binary")(text)


def decode(ids: Column, vocabulary_file: str) -> Column:
    """The text of such ids, added tokens included; null ids give an empty text."""
    source = bpe.read_vocabulary(vocabulary_file)

    def body(column: pa.Array) -> pa.Array:
        bytes_of = bpe.load(source).encoding.decode_bytes
        return pa.array(
            [
                bytes_of(np.frombuffer(x or b"", "<u4").tolist()).decode("utf-8", "replace")
                for x in column.to_pylist()
            ],
            pa.string(),
        )

    return text_function(body, "string")(ids)
