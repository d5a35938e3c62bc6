"""Token ids of documents in binary files, each id in as few bits as the vocabulary needs.

A folder holds files in the order of ``doc_id`` and a manifest with the first position
of each. A file consists of blocks of equally many ids, an index and a trailer, each
followed by a zero byte. The index has where each block starts and, for each document,
its id, whether it has one, and where its ids end. Any run of ids is thus found by
arithmetic and unpacked with numpy, also from a memory map.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm.bpe import byte_letters, read_vocabulary
from fundlens.llm.texts import coded_words, slices

BLOCK = 1 << 16
MAGIC = b"PACKIDS1"
# Magic, bits per id, ids, documents, blocks, where the index starts.
TRAILER = struct.Struct("<8sqqqqq")
# A word in Latin letters, with marks after it: one piece, or two, in the vocabulary's pattern.
PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"
# Recent pieces and other words whose ids a worker keeps.
MOST_PIECES, MOST_WORDS = 120_000, 20_000
IDS = pa.large_binary()
# Text per file, of which ids take about three quarters. A file is read whole by one task.
FILE_BYTES = 64_000_000
# Text whose words are encoded together.
SLICE_BYTES = 1_000_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` side by side, ``width`` bits each, lowest bits first."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), width + 8), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        moved = rows[:, lane] << np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            out[:, byte + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :width].tobytes()[: (len(ids) * width + 7) // 8]


def unpack(data: np.ndarray, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    n = -(-count // 8)
    rows = np.zeros((n, width + 8), np.uint8)
    whole = np.zeros(n * width, np.uint8)
    some = data[: n * width]
    whole[: len(some)] = some
    rows[:, :width] = whole.reshape(n, width)
    out = np.empty((n, 8), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = np.zeros(n, np.uint64)
        for k in range((shift + width + 7) // 8):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[:count]


class PackedFile:
    """Random access to one file, given its bytes or a memory map of them."""

    def __init__(self, data):
        self.raw = np.frombuffer(data, np.uint8)
        magic, self.width, self.n_ids, self.n_docs, blocks, index = TRAILER.unpack(
            self.raw[-TRAILER.size - 1 : -1].tobytes()
        )
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        sizes = (8 * blocks, 8 * self.n_docs, 8 * self.n_docs, self.n_docs)
        cuts = index + np.cumsum((0, *sizes))
        parts = [self.raw[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        self.blocks, self.doc_ids, self.ends = (np.frombuffer(p, "<i8") for p in parts[:3])
        self.named = np.frombuffer(parts[3], np.uint8).astype(bool)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end`` of this file."""
        found = [np.zeros(0, np.uint32)]
        while start < end:
            block, skip = divmod(start, BLOCK)
            stop = min(end, (block + 1) * BLOCK)
            # Eight ids fill whole bytes, so reading starts at a multiple of eight.
            first = skip - skip % 8
            at = int(self.blocks[block]) + first * self.width // 8
            count = stop - block * BLOCK - first
            data = self.raw[at : at + (count * self.width + 7) // 8]
            found.append(unpack(data, self.width, count)[skip - first :])
            start = stop
        return np.concatenate(found)

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's document number ``k``, from 0."""
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class PackedWriter:
    """Turns the ids of documents into the records of one file."""

    def __init__(self, width: int):
        self.width = width
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.written = 0
        self.blocks: list[int] = []
        self.docs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def record(self, data: bytes) -> bytes:
        self.written += len(data) + 1
        return data

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
        """Take some documents and return the blocks that they fill."""
        known = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8")
        named = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self.docs.append((known, self.n_ids + np.cumsum(lengths, dtype="<i8"), named))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            yield from self.flush(self.n_waiting // BLOCK * BLOCK)

    def flush(self, upto: int) -> Iterator[bytes]:
        ids = np.concatenate(self.waiting)
        for start in range(0, upto, BLOCK):
            self.blocks.append(self.written)
            yield self.record(pack(ids[start : min(start + BLOCK, upto)], self.width))
        self.waiting = [ids[upto:]]
        self.n_waiting = len(ids) - upto

    def close(self) -> Iterator[bytes]:
        """The last block, the index and the trailer."""
        if self.n_waiting:
            yield from self.flush(self.n_waiting)
        index = self.written
        doc_ids, ends, named = (np.concatenate(x) for x in zip(*self.docs))
        yield self.record(
            np.array(self.blocks, "<i8").tobytes()
            + doc_ids.tobytes() + ends.tobytes() + named.astype(np.uint8).tobytes()
        )
        counts = (self.n_ids, len(doc_ids), len(self.blocks), index)
        yield self.record(TRAILER.pack(MAGIC, self.width, *counts))


class WordEncoder:
    """Encodes texts word by word and keeps the ids of recent words and pieces of words.

    For vocabularies whose pieces never hold white space, so that a text's ids are those
    of its words one after another.
    """

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        mixed = self.tokenizer.encode("a b", add_special_tokens=False).ids
        alone = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in "ab"]
        if mixed != alone[0] + alone[1]:
            raise ValueError("this vocabulary does not encode words by themselves")
        self.letters = dict(enumerate(byte_letters()))
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.piece = lru_cache(MOST_PIECES)(self.encode_piece)
        self.word = lru_cache(MOST_WORDS)(self.encode_word)

    def encode_piece(self, text: str) -> bytes:
        """Ids of a run of letters or of marks, in lower case."""
        if not text.isascii():
            text = text.encode("utf-8").decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(text)], "<u4").tobytes()

    def encode_word(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each word. Plain words are put together from their letters and marks."""
        parts = pc.extract_regex(words, PLAIN)
        letters, marks = pc.utf8_lower(pc.struct_field(parts, 0)), pc.struct_field(parts, 1)
        known = pc.binary_join_element_wise(
            encoded(self.piece, letters), encoded(self.piece, marks), pa.scalar(b"", IDS)
        )
        other = parts.is_null()
        return pc.replace_with_mask(known, other, encoded(self.word, words.filter(other)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has with its end id."""
        codes, of_text, distinct = coded_words(texts)
        end = pa.array([np.array(end_id, "<u4").tobytes()], IDS)
        known = pa.concat_arrays([self.encode_words(distinct), end])
        # The end id is one more word after the last word of each text.
        ends = np.searchsorted(of_text, np.arange(len(texts)), side="right")
        found = known.take(pa.array(np.insert(codes, ends, len(distinct))))
        _, offsets, ids = found.buffers()
        after = np.frombuffer(offsets, "<i8", len(found) + 1)[1:] // 4
        last = after[ends + np.arange(len(texts))]
        return np.frombuffer(ids, "<u4", after[-1]), np.diff(last, prepend=0)


def encoded(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    """Ids of each text, every distinct one encoded once; null stays null."""
    coded = texts.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array([*map(encode, distinct)], IDS).take(coded.indices)


@lru_cache(maxsize=1)
def encoder(source: str) -> WordEncoder:
    return WordEncoder(source)


def files_for(docs: DataFrame, text: str, most_bytes: int) -> int:
    """How many files to write: some for each core, and none with much more than ``most_bytes``."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return 1 + max(size // most_bytes, min(4 * cores, 8 * size // most_bytes))


def write_ids(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str,
    end_id: int,
    text: str = "text",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Encode every text, append ``end_id`` and write the ids to a new folder.

    Documents stand in ascending order of ``doc_id``, those without one first; texts with
    an equal ``doc_id`` follow each other, repeated rows as often as they occur. Null and
    empty texts have just the end id. Other columns are ignored. An empty table gives a
    folder without documents.
    """
    source = read_vocabulary(vocabulary_file)
    width = max(1, int(encoder(source).size - 1).bit_length(), int(end_id).bit_length())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = PackedWriter(width)

        def sent(found: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
            for data in found:
                yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            start = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                if len(part):
                    ids, lengths = encoder(source).encode(part, end_id)
                    doc_ids = batch.column(0).slice(start, len(part))
                    yield from sent(writer.add(doc_ids, lengths, ids))
                    start += len(part)
        if writer.docs:
            yield from sent(writer.close())

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    files = files_for(rows, "text", file_bytes)
    ordered = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    # The text writer passes the bytes of a value on as they are and ends each with a zero byte.
    ordered.mapInArrow(records, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", "\0"
    ).text(os.path.join(folder, "ids"))
    write_manifest(spark, folder)


def packed_files(spark: SparkSession, folder: str) -> DataFrame:
    found = spark.read.format("binaryFile").load(os.path.join(folder, "ids"))
    return found.where("length > 0").withColumn("file", F.element_at(F.split("path", "/"), -1))


def write_manifest(spark: SparkSession, folder: str) -> None:
    """Store which position the first id of each file has among all ids.

    One number per file passes through the driver.
    """
    count = F.substring("content", -(TRAILER.size + 1) + 16, 8)
    sizes = packed_files(spark, folder).select("file", count)
    rows, start = [], 0
    number = re.compile(r"part-(\d+)")
    for file, stored in sorted(sizes.collect(), key=lambda x: int(number.match(x[0])[1])):
        n_ids = int.from_bytes(stored, "little")
        rows.append((file, start, n_ids))
        start += n_ids
    manifest = spark.createDataFrame(rows, "file string, start long, n_ids long")
    manifest.coalesce(1).write.parquet(os.path.join(folder, "manifest"))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in a folder.

    ``start`` counts the ids of all documents before it; ``ids`` has little-endian
    unsigned 32-bit integers.
    """
    names = ["doc_id", "start", "n_tokens", "ids"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(*batch.columns):
                file = PackedFile(content.as_buffer())
                ends = np.concatenate([[0], file.ends])
                k = 0
                while k < file.n_docs:
                    # About a million ids at a time, or one longer document.
                    until = int(np.searchsorted(ends, ends[k] + (1 << 20), side="right")) - 1
                    until = max(k + 1, until)
                    ids = file.ids(int(ends[k]), int(ends[until])).astype("<u4")
                    offsets = pa.py_buffer((4 * (ends[k : until + 1] - ends[k])).astype("<i4"))
                    packed = pa.Array.from_buffers(
                        pa.binary(), until - k, [None, offsets, pa.py_buffer(ids)]
                    )
                    columns = [
                        pa.array(file.doc_ids[k:until], mask=~file.named[k:until]),
                        pa.array(first.as_py() + ends[k:until]),
                        pa.array(np.diff(ends[k : until + 1])),
                        packed,
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    k = until

    manifest = spark.read.parquet(os.path.join(folder, "manifest"))
    files = packed_files(spark, folder).join(manifest, "file").select("start", "content")
    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
