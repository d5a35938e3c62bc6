"""Running Python over text columns in Arrow batches, and hashed pieces of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of rows with about ``limit`` bytes of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        yield column.slice(start, end - start)


def text_function(body: Callable[[pa.Array], pa.Array], returns: str, limit: int = SLICE_BYTES):
    """A column function over one text or binary column.

    ``body`` gets runs of rows of bounded size, so a worker's memory follows the
    longest text and not the number of rows in a batch.
    """

    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([body(part) for part in slices(column, limit)])

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returns)


def gram_ids(words: list[str], orders: tuple[int, ...], buckets: int):
    """Hashed character n-grams of words, with ``<`` and ``>`` marking their edges.

    Returns ids of shape (characters, orders), where the id ``buckets`` stands for
    "no n-gram here", the row at which each word starts, and how many n-grams it has.
    """
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), np.uint32)
    codes = codes.astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
    ids = np.full((len(codes), len(orders)), buckets, np.int64)
    counts = np.zeros(len(words), np.int64)
    rolling = np.zeros(len(codes), np.uint64)
    for order in range(1, max(orders, default=0) + 1):
        shifted = np.zeros_like(codes)
        shifted[: max(0, len(codes) - order + 1)] = codes[order - 1 :]
        rolling = rolling * np.uint64(0x100000001B3) + shifted
        if order in orders:
            mixed = rolling * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order)
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            fits = left >= order
            ids[fits, orders.index(order)] = ((mixed >> np.uint64(33)) % np.uint64(buckets))[fits]
            counts += np.maximum(lengths - order + 1, 0)
    return ids, starts, np.maximum(counts, 1)


def sum_grams(table: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray):
    """Mean of a table's rows over each word's n-grams; the table's last row is zero."""
    if not len(starts):
        return np.zeros((0, table.shape[1]), table.dtype)
    rows = table[ids[:, 0]]
    for k in range(1, ids.shape[1]):
        rows += table[ids[:, k]]
    return np.add.reduceat(rows, starts, axis=0) / counts[:, None].astype(table.dtype)


def add_rows(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows with each of the given rows added to the row its id names."""
    columns = [np.bincount(ids, rows[:, k], size) for k in range(rows.shape[1])]
    return np.column_stack(columns).astype(np.float32)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of some texts as codes, the text each stands in, and the distinct words.

    Words are what ASCII white space separates. Null texts have none.
    """
    lists = pc.ascii_split_whitespace(texts)
    of_text = pc.list_parent_indices(lists)
    coded = pc.list_flatten(lists).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    filled = codes != blank
    return codes[filled], of_text.to_numpy(zero_copy_only=False)[filled], coded.dictionary
