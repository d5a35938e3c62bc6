"""Near copies of documents: SimHash fingerprints searched with vantage-point trees.

A tree grown on a bounded sample of fingerprints deals all of them to shards. At
each branch a fingerprint goes to the near or the far side of a circle around a
vantage point; those just outside the circle go to both sides. By the triangle
inequality every pair within the linking distance then meets in a shard, where the
same rule narrows the search further before bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.components import components
from fundlens.llm.samples import in_share
from fundlens.llm.texts import text_function
from fundlens.plans.storage import cut_lineage

SEED = 42
LEAST_SAMPLE = 30_000
MOST_SAMPLE = 2_000_000
SHARD = 20_000
LEAF = 400
BLOCK = 1 << 16
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str, size: int = 3) -> int:
    """The fingerprint of a text's shingles of ``size`` words, as a signed 64-bit number."""
    words = text.encode("utf-8").translate(ASCII_LOWER).split()
    if not words:
        return 0
    if len(words) < size:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*[words[k:] for k in range(size)]))
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        raw = hashes[start : start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, size: int = 3) -> Column:
    """SimHash of each text; null texts and texts without a word give zero."""

    def body(column: pa.Array) -> pa.Array:
        return pa.array([simhash(t, size) if t else 0 for t in column.to_pylist()], pa.int64())

    return text_function(body, "long")(text)


def distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    """Differing bits between each of the points and one."""
    return np.bitwise_count(points ^ point)


def circle(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide the points with little overlap.

    None if every circle tried leaves nearly all points on one side, as among
    fingerprints that are all close to each other.
    """
    best, found = 0.9 * float(len(points)) ** 2, None
    for vantage in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
        within = np.cumsum(np.bincount(distance(points, vantage), minlength=65 + reach))
        near, far = within[reach : 64 + reach].astype(float), len(points) - within[:64]
        cost = near**2 + far.astype(float) ** 2
        radius = int(cost.argmin())
        if cost[radius] < best:
            best, found = cost[radius], (vantage, radius)
    return found


def halves(points: np.ndarray, vantage, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the near side, with those just outside the circle, and on the far side."""
    away = distance(points, vantage)
    return np.flatnonzero(away <= radius + reach), np.flatnonzero(away > radius)


def grow(points: np.ndarray, leaf: int, reach: int):
    """A tree of circles over sampled points; None stands for a shard."""
    found = circle(points, reach) if len(points) > leaf else None
    if found is None:
        return None
    near, far = halves(points, *found, reach)
    return (*found, grow(points[near], leaf, reach), grow(points[far], leaf, reach))


def deal(tree, points: np.ndarray, reach: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The points of each shard, named by its path through the tree."""
    if tree is None:
        yield path, points
        return
    vantage, radius, inner, outer = tree
    near, far = halves(points, vantage, radius, reach)
    yield from deal(inner, points[near], reach, 2 * path)
    yield from deal(outer, points[far], reach, 2 * path + 1)


def pairs_within(points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all points within ``reach`` bits of each other.

    Points are compared in leaves of the tree. Where no circle divides them, all lie
    close together; equal halves of their bits then group the candidates.
    """
    if len(points) < 2:
        return
    found = circle(points, reach) if len(points) > LEAF else None
    if found is not None:
        for side in halves(points, *found, reach):
            yield from pairs_within(points[side], reach)
        return
    if len(points) <= 8 * LEAF:
        for start in range(0, len(points), LEAF):
            some = points[start : start + LEAF]
            a, b = np.nonzero(np.bitwise_count(some[:, None] ^ points[None, start:]) <= reach)
            yield some[a], points[start:][b]
        return
    yield from dense_pairs(points, reach)


def dense_pairs(points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for many points in a small region.

    Two points within ``reach`` bits agree on one of ``reach + 1`` parts of the bits
    that vary among the points, so only points that share a part are compared.
    """
    varying = np.flatnonzero(
        np.unpackbits(
            (np.bitwise_or.reduce(points) ^ np.bitwise_and.reduce(points)).reshape(1).view(np.uint8),
            bitorder="little",
        )
    )
    for part in range(reach + 1):
        mask = np.uint64(sum(1 << int(b) for b in varying[part :: reach + 1]))
        order = np.argsort(points & mask, kind="stable")
        keys = points[order] & mask
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        for start, end in zip(edges, edges[1:]):
            group = points[order[start:end]]
            for row in range(0, len(group) - 1, LEAF):
                some = group[row : row + LEAF]
                a, b = np.nonzero(np.bitwise_count(some[:, None] ^ group[None, row:]) <= reach)
                yield some[a], group[row:][b]


def roots(points: np.ndarray, reach: int) -> np.ndarray:
    """For each of the sorted distinct points the smallest one that links lead to."""
    label = np.arange(len(points))
    for a, b in pairs_within(points, reach):
        a, b = np.searchsorted(points, a), np.searchsorted(points, b)
        while True:
            left, right = label[a], label[b]
            if (left == right).all():
                break
            np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
            while (label != label[label]).any():
                label = label[label]
    return points[label]


def link(prints: DataFrame, reach: int) -> DataFrame:
    """``(a, b)`` links that connect all distinct fingerprints within ``reach`` bits.

    ``prints`` has one row per distinct ``print``. Each shard returns at most one link
    per fingerprint, however many copies stand close together.
    """
    n = prints.count()
    # The sample grows with the table up to a fixed size, so that shards stay small.
    share = min(1.0, min(max(LEAST_SAMPLE, n // 1_000), MOST_SAMPLE) / max(n, 1))
    sample = prints.where(in_share(F.col("print"), share))
    points = np.sort(
        sample.toArrow().column("print").to_numpy().astype(np.int64).view(np.uint64)
    )
    tree = grow(points, max(16, int(SHARD * share)), reach)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for shard, part in deal(tree, values.view(np.uint64), reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard)), pa.array(part.view(np.int64))],
                    ["shard", "print"],
                )

    def search(table: pa.Table) -> pa.Table:
        values = table.column("print").to_numpy().astype(np.int64).view(np.uint64)
        values = np.unique(values)
        least = roots(values, reach)
        linked = values != least
        return pa.table(
            {"a": values[linked].view(np.int64), "b": least[linked].view(np.int64)}
        )

    dealt = prints.select("print").mapInArrow(shards, "shard long, print long")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def named_copies(known: DataFrame, reach: int) -> DataFrame:
    """``print`` and its ``component_id``, the smallest ``doc_id`` that its links lead to."""
    groups = known.groupBy("print").agg(F.min("doc_id").alias("least"))
    linked = components(link(groups.select("print"), reach))
    rooted = groups.join(linked, groups["print"] == linked["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(named, "root").select("print", "root", "component_id")


def near_copies(
    docs: DataFrame, text: str = "text", size: int = 3, reach: int = 2
) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``reach`` bits; the
    component is named by the smallest ``doc_id`` that links lead to. Texts without a
    word have fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` are linked but never name a component, unless none in it has one.
    """
    known = cut_lineage(docs.select("doc_id", fingerprints(F.col(text), size).alias("print")))
    return known.join(named_copies(known, reach), "print").select("doc_id", "print", "component_id")


def keep_first(docs: DataFrame, text: str = "text", size: int = 3, reach: int = 2) -> DataFrame:
    """One row of each group of near copies, that with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text: of different texts under one ``doc_id``
    each is judged by itself, and of repeated rows one stays. Rows without a ``doc_id``
    stay only where no other row of their group has one.
    """
    mark = F.xxhash64(text)
    known = cut_lineage(
        docs.select("doc_id", mark.alias("mark"), fingerprints(F.col(text), size).alias("print"))
    )
    rows = known.groupBy("doc_id", "mark", "print").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(named_copies(known, reach), "print")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    first = rows.groupBy("root").agg(F.min(F.struct(place.alias("row"), "n")).alias("first"))
    first = cut_lineage(
        first.select(
            F.col("first.row.doc_id").alias("_doc_id"), F.col("first.row.mark").alias("_mark"),
            (F.col("first.n") > 1).alias("_repeated"),
        )
    )

    def those(some: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(some["_doc_id"]) & (mark == some["_mark"])
        return docs.join(some, same, "left_semi")

    kept = those(first.where("not _repeated"))
    repeated = first.where("_repeated")
    if repeated.isEmpty():
        return kept
    return kept.union(those(repeated).dropDuplicates(["doc_id", text]))
