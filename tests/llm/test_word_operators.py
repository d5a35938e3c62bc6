"""Spelling variants, phrases and packed token ids against brute force on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundlens.llm import packed_ids, phrases, spelling

DOCUMENTS = "doc_id long, text string, lang string, word string, n long"


def documents(spark, texts, langs=None):
    """Rows with columns whose names the operators also use for their own."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame(
        [(k, t, lang, "other", -1) for k, (t, lang) in enumerate(zip(texts, langs))], DOCUMENTS
    )


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_variants(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w]))
                  for w, n in counts.items())


@pytest.mark.parametrize("most", [1_000, 3])
def test_spelling_variants_are_those_of_brute_force(spark, most):
    rng = np.random.default_rng(1)
    words = {"abcabc", "aaaaaa", "aaaaaaa", "éclair", "eclair", "x" * 40, "x" * 41, "ab", "a", "b"}
    while len(words) < 150:
        base = list(rng.choice(sorted(words)))
        at = int(rng.integers(len(base)))
        base[at : at + int(rng.integers(2))] = rng.choice(list("abé"), int(rng.integers(1, 3)))
        words.add("".join(base))
    counts = {w: int(5 ** rng.integers(0, 5)) for w in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), ("", 3), (None, 3)], "word string, n long")
    found = sorted(map(tuple, spelling.variants(rows, most=most).collect()))
    assert found == expected_variants(counts)


def test_vocabulary_counts_runs_of_latin_letters(spark):
    texts = ["Winter winter, WINTER-winter7winter", "ÉTÉétés Étéétés", None, "", "中winter\x00sommer",
             "letter " * 30_000]
    found = dict(spelling.vocabulary(documents(spark, texts), least=1).collect())
    counts: Counter = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    assert found == {w: n for w, n in counts.items() if len(w) >= 6}
    empty = spelling.variants(spelling.vocabulary(documents(spark, [])))
    assert empty.collect() == []


def expected_phrases(rows, least: int, top: int, longest: int = 5) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, longest + 1):
                own.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + k]
            for p, a in often.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if a >= own[p[i : i + k]]
        }
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min(
                    (1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                    for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [
            (lang, k + 1, p.decode(), -a, left, right, n, -score)
            for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top])
        ]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2_000])
def test_phrases_are_those_of_brute_force(spark, top):
    rng = np.random.default_rng(2)
    words = ["New", "york", "city", "the", "of", "ß", "a\x01", "\x00", "c-d"]
    marks = [" ", " ", " ", " ", "\t ", ". ", "\n", ", ", "  "]
    texts = [
        "".join(w + m for w, m in zip(rng.choice(words, 60), rng.choice(marks, 60)))
        for _ in range(40)
    ]
    texts += [None, "", "...", "the very same line again", "the very same line again"] * 2
    langs = [["en", "de", None][k % 3] for k in range(len(texts))]
    rows = documents(spark, texts, langs)
    found = sorted(map(tuple, phrases.collocations(rows, least=4, top=top).collect()))
    assert found == expected_phrases(zip(texts, langs), 4, top)


def test_counts_do_not_depend_on_the_size_of_groups(spark):
    texts = [" ".join("a b c d e f g"[2 * (k % 4) :].split() * 3) for k in range(40)]
    rows = documents(spark, texts).select("lang", "text")
    whole = sorted(map(tuple, phrases.phrase_counts(rows, 5, 2).collect()))
    assert whole == sorted(map(tuple, phrases.phrase_counts(rows, 5, 2, most=1).collect()))
    assert phrases.collocations(documents(spark, [])).collect() == []


def test_rare_runs_do_not_count_as_frequent_together(spark):
    texts = [". ".join(f"a{k} b{k}" for k in range(i, i + 1_000)) for i in range(0, 50_000, 1_000)]
    rare = documents(spark, texts).select("lang", "text")
    assert not phrases.frequent_runs(rare, 2, []).any()
    more = rare.union(documents(spark, ["a7 b7"]).select("lang", "text"))
    assert np.unpackbits(phrases.frequent_runs(more, 2, [])).sum() == 1


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.data())
def test_packed_ids_come_back(width, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**width - 1), max_size=70)), np.uint32)
    packed = packed_ids.pack(ids, width)
    assert len(packed) == (len(ids) * width + 7) // 8
    assert (packed_ids.unpack(np.frombuffer(packed, np.uint8), width, len(ids)) == ids).all()


def test_packed_files_hold_the_library_s_ids(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [
        None, "", " ", "It's 12 o'clock now!!", "été ÉTÉ İstanbul", "end<|endoftext|> x",
        "́ a b", "中文 字 🙂🙂", "long " * 100_000, "same", "same", "x" * 5_000,
    ]
    docs = documents(spark, texts).repartition(3)
    folder = os.path.join(scratch_dir, "ids")
    packed_ids.write_ids(docs, folder, file, end_id=2)
    start = 0
    found = packed_ids.read_ids(spark, folder).orderBy("start").collect()
    for k, (row, text) in enumerate(zip(found, texts, strict=True)):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert (row.doc_id, row.start, row.n_tokens) == (k, start, len(want))
        start += len(want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abTé ÀßΣ'.,!&<|>`~_1\u0301\u00a0\n"), min_size=1, max_size=5))
def test_words_put_together_from_pieces_have_the_library_s_ids(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packed_ids.encoder(file.read())
    ids, lengths = encoder.encode(pa.array(texts), 2)
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == [*map(len, want)]


def test_a_file_s_number_of_ids_may_look_like_text(spark, scratch_dir):
    # The bytes of this number, lowest first, are the letter "Á" in UTF-8.
    count = int.from_bytes("Á".encode(), "little")
    texts = ["a " * (count - 1), "b"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = os.path.join(scratch_dir, "ids")
    packed_ids.write_ids(documents(spark, texts), folder, file, end_id=2, file_bytes=2 * count)
    found = packed_ids.read_ids(spark, folder).orderBy("doc_id").select("start", "n_tokens").collect()
    assert found == [(0, count), (count, 2)]


def test_any_stretch_of_a_packed_file_can_be_read(spark, scratch_dir):
    writer = packed_ids.PackedWriter(17)
    ids = np.random.default_rng(3).integers(0, 2**17, 200_000).astype(np.uint32)
    lengths = np.array([1, 70_000, 0, 129_999])
    records = [*writer.add(pa.array([4, None, 6, 7]), lengths, ids), *writer.close()]
    file = packed_ids.PackedFile(b"".join(r + b"\0" for r in records))
    for start, end in [(0, 0), (0, 5), (65_530, 65_541), (3, 199_999), (131_072, 200_000)]:
        assert (file.ids(start, end) == ids[start:end]).all()
    assert (file.document(1) == ids[1:70_001]).all() and len(file.document(2)) == 0
    assert file.named.tolist() == [True, False, True, True]


def test_a_folder_without_documents_can_be_read(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = os.path.join(scratch_dir, "none")
    packed_ids.write_ids(documents(spark, []), folder, file, end_id=2)
    assert packed_ids.read_ids(spark, folder).collect() == []
