"""Benchmark passages inside documents, found by latent semantic retrieval.

Word weights come from all passages of the corpus. A randomised singular value
decomposition, spread over the benchmark's passages, gives small spaces in which each
window of a document is compared with every passage by cosine. Windows that come close
are then aligned with the passage word by word, and checked for its answer, its last
sentence, so that reworded copies count and chance resemblance does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.texts import slices, text_function

TERM_BITS = 18
PASSAGE = 64
WINDOW, STRIDE = 32, 8
RANK = 512
# Neighbouring windows that are compared at once, as they share most words.
TOGETHER = 64
PIECES_A_SCAN = 2_000
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
IN_WORD = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
BASE = 0x100000001B3


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2 to the 64."""
    both = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts in order, and how many each text has.

    Words are runs of letters and digits, with A to Z as a to z. They are hashed in
    place in the Arrow buffer; no Python object is made per word.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = IN_WORD[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (first[1:] | ~np.r_[inside[1:], False])) + 1
    up, down = (p[: len(raw)] for p in powers(1 << max(21, int(len(raw)).bit_length())))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((LETTERS[raw] + np.uint64(1)) * up, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def terms(hashes: np.ndarray) -> np.ndarray:
    """Rows of the weight table that words fall on."""
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def term_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse passage frequency of each term, counted over all passages of all documents.

    The table has a fixed size whatever the corpus; rare words may share a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, passages = np.zeros(1 << TERM_BITS, np.int64), 0
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, lengths = word_hashes(part)
                nth = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                passage = np.cumsum(nth % PASSAGE == 0)
                keys = np.sort((passage << TERM_BITS) | terms(hashes))
                keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
                seen += np.bincount(keys & ((1 << TERM_BITS) - 1), minlength=len(seen))
                passages += int(passage[-1]) if len(passage) else 0
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(seen[found], passages))],
            ["term", "n"],
        )

    counts = (
        docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    ).toArrow()
    term, n = (c.to_numpy() for c in counts.columns)
    seen = np.zeros(1 << TERM_BITS)
    seen[term[term >= 0]] = n[term >= 0]
    total = float(n[term < 0].sum())
    return np.log((total + 1) / (seen + 1)).astype(np.float32)


def noise(term: np.ndarray, rank: int) -> np.ndarray:
    """The rows of a fixed random matrix that belong to some terms."""
    mixed = term.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    mixed = mixed + np.arange(1, rank + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(40)).astype(np.float32) / 2**23 - 1).astype(np.float32)


def passage_rows(words: pa.Array, weights: np.ndarray):
    """The non-zero cells of the TF-IDF matrix of some passages: passage, term and value."""
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = words.flatten().to_numpy().view(np.uint64)
    keys = np.repeat(np.arange(len(lengths)), lengths) << TERM_BITS | terms(hashes)
    keys, times = np.unique(keys, return_counts=True)
    passage, term = keys >> TERM_BITS, keys & ((1 << TERM_BITS) - 1)
    value = np.sqrt(times) * weights[term]
    size = np.sqrt(np.bincount(passage, value**2, len(lengths)))
    return passage, term, value / np.maximum(size, 1e-9)[passage]


@dataclass
class Space:
    """A latent space with the pieces it was fitted to, from the number ``first`` on.

    ``nearness`` is the product of each term's vector in the space with those of the pieces,
    so that the cosines of a window are sums of its words' rows. Its last row, for words
    outside the space, is zero.
    """

    first: int
    row_of_term: np.ndarray
    nearness: np.ndarray


def latent_spaces(session: SparkSession, words: list[np.ndarray], weights: np.ndarray) -> list[Space]:
    """The leading right singular vectors of the passages' TF-IDF matrix, in groups.

    A space of lower rank than it has passages would shorten every vector in it, so each
    group has at most as many passages as its space has axes. The passages are spread
    over the cluster: one job multiplies them with a random matrix, whose orthogonal
    bases a second job applies from the left; only results of the spaces' own size come
    to the driver.
    """
    rank = -(-len(words) // -(-len(words) // RANK))
    lists = pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64()))
    items = session.createDataFrame(pa.table({"item": pa.array(range(len(words)), pa.int64()), "words": lists}))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage, term, value = passage_rows(batch.column("words"), weights)
            out = np.zeros((batch.num_rows, rank))
            np.add.at(out, passage, noise(term, rank) * value[:, None])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array(list(out), pa.list_(pa.float64()))], ["item", "row"]
            )

    rows = items.mapInArrow(sketch, "item long, row array<double>").toArrow().sort_by("item")
    sketches = pc.list_flatten(rows.column("row")).to_numpy().reshape(-1, rank)
    bases = [np.linalg.qr(sketches[k : k + rank])[0] for k in range(0, len(words), rank)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage, term, value = passage_rows(batch.column("words"), weights)
            item = batch.column("item").to_numpy()[passage]
            for k in np.unique(item // rank).tolist():
                mine = item // rank == k
                used, at = np.unique(term[mine], return_inverse=True)
                out = np.zeros((len(used), bases[k].shape[1]))
                np.add.at(out, at, bases[k][item[mine] % rank] * value[mine][:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), k)), pa.array(used),
                     pa.array(list(out), pa.list_(pa.float64()))],
                    ["space", "term", "row"],
                )

    parts = items.mapInArrow(apply, "space long, term long, row array<double>").toArrow()
    spaces = []
    for k, basis in enumerate(bases):
        part = parts.filter(pc.equal(parts.column("space"), k))
        term, at = np.unique(part.column("term").to_numpy(), return_inverse=True)
        small = np.zeros((len(term), basis.shape[1]))
        np.add.at(small, at, pc.list_flatten(part.column("row")).to_numpy().reshape(len(at), -1))
        left, strength, _ = np.linalg.svd(small, full_matrices=False)
        axes = left[:, strength > 1e-6 * strength.max(initial=0)].astype(np.float32)
        row_of_term = np.full(1 << TERM_BITS, -1, np.int32)
        row_of_term[term] = np.arange(len(term))
        own = words[k * rank : (k + 1) * rank]
        points = np.stack([project(w, weights, row_of_term, axes) for w in own])
        nearness = np.vstack([axes @ points.T, np.zeros((1, len(points)), np.float32)])
        spaces.append(Space(k * rank, row_of_term, nearness.astype(np.float32)))
    return spaces


@dataclass
class Index:
    """Benchmark passages in latent spaces, with what is needed to align them."""

    items: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    item_of_piece: np.ndarray
    weights: np.ndarray
    spaces: list[Space]


def piece_counts(lengths: np.ndarray) -> np.ndarray:
    """How many pieces passages of some lengths are compared as."""
    return np.where(lengths <= PASSAGE, 1, -(-lengths // (WINDOW // 2)) - 1)


def pieces(words: np.ndarray) -> list[np.ndarray]:
    """A passage as it is, or overlapping pieces of a window's length if it is long.

    A window is too small a part of a long passage to come close to the whole of it.
    """
    if len(words) <= PASSAGE:
        return [words]
    starts = np.arange(piece_counts(np.array(len(words)))) * (WINDOW // 2)
    return [words[k : k + WINDOW] for k in starts]


def last_sentence(text: str) -> str:
    parts = [p for p in re.split(r"[.!?\n]+", text) if re.search(r"\w", p)]
    return parts[-1] if parts else ""


def build_index(items: DataFrame, weights: np.ndarray) -> Index | None:
    """An index of passages ``(item_id, text)``, at most a few thousand pieces of them."""
    rows = items.where("text is not null").select("item_id", "text").distinct().toArrow()
    hashes, lengths = word_hashes(pa.concat_arrays(rows.column("text").chunks or [pa.array([], "string")]))
    rows = rows.filter(pa.array(lengths > 0))
    words = [w for w in np.split(hashes, np.cumsum(lengths)[:-1]) if len(w)] if len(lengths) else []
    if not words:
        return None
    texts = rows.column("text").to_pylist()
    answers = [word_hashes(pa.array([last_sentence(t)]))[0] for t in texts]
    names = rows.column("item_id").to_pylist()
    parts = [pieces(w) for w in words]
    item_of_piece = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    spaces = latent_spaces(items.sparkSession, [piece for p in parts for piece in p], weights)
    return Index(names, words, answers, item_of_piece, weights, spaces)


def project(words: np.ndarray, weights: np.ndarray, row_of_term: np.ndarray, axes: np.ndarray):
    """The unit vector of some words in latent space."""
    term, times = np.unique(terms(words), return_counts=True)
    known = row_of_term[term] >= 0
    term, times = term[known], times[known]
    point = (np.sqrt(times) * weights[term]) @ axes[row_of_term[term]]
    return point / max(float(np.linalg.norm(point)), 1e-9)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each element of ``a``."""
    spots: dict[int, int] = {}
    for k, word in enumerate(a):
        spots[word] = spots.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & spots.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def centres(starts: list[int], length: int) -> Iterator[int]:
    """Windows around which to align a passage of some length, so that each start is covered.

    Overlapping windows are one stretch, which is aligned once in every ``length`` words.
    """
    first = 0
    for k, start in enumerate(starts):
        if k + 1 == len(starts) or starts[k + 1] - start >= WINDOW:
            yield from range(starts[first], start, length)
            yield start
            first = k + 1


def occurrences(windows: np.ndarray) -> np.ndarray:
    """How often each word of a window stands in it, for one window a row."""
    words = np.ascontiguousarray(windows.T)
    times = np.ones(words.shape, np.uint8)
    for apart in range(1, len(words)):
        same = words[apart:] == words[:-apart]
        times[apart:] += same
        times[:-apart] += same
    return times.T


def search(index: Index, words: np.ndarray, lengths: np.ndarray, cosine: float) -> Iterator[tuple]:
    """Stretches of some texts that come close to a passage: text, item, cosine and both checks.

    The cosine is that of the text's closest window, the same for all its stretches.
    """
    term = terms(words)
    mass = index.weights[term].astype(np.float64) ** 2
    sums = np.concatenate([[0], np.cumsum(mass)])
    counts = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    begin = np.cumsum(lengths) - lengths
    start = begin[text] + (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * STRIDE
    end = np.minimum(start + WINDOW, (begin + lengths)[text])
    size = np.maximum(sums[end] - sums[start], 1e-9)
    windows: dict[tuple[int, int], dict[int, float]] = {}
    for space in index.spaces:
        row = space.row_of_term[term]
        known = row >= 0
        known_sums = np.concatenate([[0], np.cumsum(np.where(known, mass, 0))])
        # No cosine exceeds the share of a window's weight that lies on the passages' terms.
        heavy = np.flatnonzero(known_sums[end] - known_sums[start] >= cosine**2 * size)
        place = np.zeros(len(space.nearness), np.int64)
        for some in np.array_split(heavy, max(1, len(heavy) // TOGETHER)):
            at = np.minimum(start[some][:, None] + np.arange(WINDOW), len(words) - 1)
            own = np.where((at < end[some][:, None]) & known[at], row[at], -1)
            place[own] = 1
            used = np.flatnonzero(place)
            place[used] = np.arange(len(used))
            # A word that a window repeats counts as the root of its number, as in the passages.
            value = np.zeros((len(some), len(used)), np.float32)
            value[np.arange(len(some))[:, None], place[own]] = index.weights[term[at]] * np.sqrt(occurrences(own))
            place[used] = 0
            near = value @ space.nearness[used]
            near /= np.sqrt(size[some])[:, None]
            for k, piece in zip(*np.nonzero(near >= cosine)):
                key = int(text[some[k]]), int(index.item_of_piece[space.first + piece])
                found, at_word = windows.setdefault(key, {}), int(start[some[k]])
                found[at_word] = max(found.get(at_word, 0.0), float(near[k, piece]))
    for (k, item), near in windows.items():
        own = index.words[item]
        for at in centres(sorted(near), len(own)):
            region = words[
                max(begin[k], at - len(own)) : min(begin[k] + lengths[k], at + WINDOW + len(own))
            ]
            aligned = common_subsequence(own.tolist(), region.tolist()) / len(own)
            answered = float(np.isin(index.answers[item], region).mean())
            yield k, item, max(near.values()), aligned, answered


def leaks_in(index: Index, text: Column, cosine: float, least: float) -> Column:
    """An array of the benchmark passages that each text contains."""
    kind = pa.struct(
        [("item", pa.int64()), ("cosine", pa.float64()), ("aligned", pa.float64()),
         ("answered", pa.float64())]
    )

    def body(column: pa.Array) -> pa.Array:
        found: list[dict[int, dict]] = [{} for _ in range(len(column))]
        for k, item, value, aligned, answered in search(index, *word_hashes(column), cosine):
            if aligned >= 0.8 or (aligned >= least and answered >= 0.5):
                row = {"item": item, "cosine": value, "aligned": aligned, "answered": answered}
                found[k][item] = max(found[k].get(item, row), row, key=lambda r: r["aligned"])
        return pa.array([list(rows.values()) for rows in found], pa.list_(kind))

    returns = "array<struct<item:long,cosine:double,aligned:double,answered:double>>"
    return text_function(body, returns)(text)


def indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """Indexes that cover the whole benchmark, each small enough to send to every task."""
    count = text_function(lambda column: pa.array(piece_counts(word_hashes(column)[1])), "long")
    n = benchmark.agg(F.sum(count("text"))).first()[0] or 0
    weights = term_weights(docs) if n else None
    scans = -(-n // PIECES_A_SCAN)
    for k in range(scans):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == k)
        index = build_index(part, weights)
        if index:
            yield index


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, least: float = 0.6
) -> DataFrame:
    """Every pair of a document and a benchmark passage that it contains.

    ``cosine`` is that of the closest window in latent space, ``aligned`` the share of
    the passage's words found in order, ``answered`` the share of its last sentence
    found. A pair needs four fifths aligned, or ``least`` and half of the answer. Null
    texts and texts or passages without a word are in no pair.
    """
    found = None
    for index in indexes(docs, benchmark):
        names = F.array(*[F.lit(i) for i in index.items])
        hit = docs.select(
            "doc_id", F.explode(leaks_in(index, F.col("text"), cosine, least)).alias("hit")
        ).select(
            "doc_id",
            F.get(names, F.col("hit.item").cast("int")).alias("item_id"),
            "hit.cosine", "hit.aligned", "hit.answered",
        )
        found = hit if found is None else found.union(hit)
    if found is None:
        kind = "item_id long, cosine double, aligned double, answered double"
        empty = docs.sparkSession.createDataFrame([], kind)
        return docs.select("doc_id").limit(0).join(empty, F.lit(False), "left")
    return found


def keep_clean(
    docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, least: float = 0.6
) -> DataFrame:
    """The documents that contain no benchmark passage, with their columns."""
    for index in indexes(docs, benchmark):
        docs = docs.where(F.size(leaks_in(index, F.col("text"), cosine, least)) == 0)
    return docs
