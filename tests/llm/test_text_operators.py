"""Text operators against brute force, the tokenizer library and exact round trips."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import bpe, chunked_bpe, html_text, licenses, near_copies, quality, token_counts

DOCS = "doc_id long, text string, lang string, print string, counts int, v int, p int, hit int"
LONG = "one two three four five six seven " * 3000

# Made-up texts, among them null, empty, blank, repeated and very long ones.
TEXTS = [
    None, "", "   ", "\n\n", "a", "Hello  world\n\nIt's  'll <|endoftext|> end", LONG,
    "É ß 日本語 🙂🙂  　x", "the cat sat on the mat and the dog sat on the log today",
    "The cat sat on the mat and the dog sat on the log today", "same line\nsame line\nsame line",
]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "x", 1, 2, 3, 4) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", *rows[0][2:])], DOCS)


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    letters = "ab'sretvml d  \n\t.,!<|>éß½1"
    return ["".join(rng.choices(letters, k=rng.randint(1, 50))) for _ in range(n)]


def test_every_prefix_has_the_tokenizers_count(vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    counter = token_counts.counter(bpe.read_vocabulary(vocabulary_path))
    for text in [t for t in TEXTS if t and len(t) < 100] + random_texts(300):
        counts = np.cumsum(np.frombuffer(counter.steps(text), "<i2")).tolist()
        want = [
            len(tokenizer.encode(text[: k + 1], add_special_tokens=False).ids)
            for k in range(len(text))
        ]
        assert counts == want, text


def test_budget_answers(docs, vocabulary_path):
    steps = token_counts.prefix_steps(F.col("text"), vocabulary_path)
    found = docs.select("text", token_counts.fit(steps, 5).alias("fit")).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path)
    for text, fit in found:
        text = text or ""
        assert fit.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert len(tokenizer.encode(text[: fit.n_chars_fit], add_special_tokens=False).ids) <= 5


def test_chunks_give_the_tokenizers_ids_and_the_text_back(docs, vocabulary_path):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    encoder = chunked_bpe.encoder(bpe.read_vocabulary(vocabulary_path))
    joined = "".join(random_texts(2000))
    for text in [joined, joined[500:] + joined, "x" * 5000 + " y" * 3000, *random_texts(200)]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(chunked_bpe.cuts(joined.encode())) > 10
    ids = docs.select("text", chunked_bpe.encode(F.col("text"), vocabulary_path).alias("ids"))
    for text, back in ids.select("text", chunked_bpe.decode(F.col("ids"), vocabulary_path)).collect():
        assert back == (text or "")


def counts_of(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times = Counter(grams)
    covered = {k + j for k, g in enumerate(grams) if times[g] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts(docs):
    found = quality.judge(docs).collect()
    texts = [r.text for r in docs.select("text").collect()]
    assert Counter((r[0], r[1:6]) for r in found) == Counter(
        (d, counts_of(t)) for d, t in zip([r.doc_id for r in docs.select("doc_id").collect()], texts)
    )
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {8, 9}
    assert quality.judge(docs.limit(0)).count() == 0


def shingle_print(text: str) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_of_prints_match_brute_force():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 2**63, 1500).astype(np.uint64)
    ball = np.full(4000, points[0])
    for _ in range(5):
        ball ^= np.uint64(1) << rng.integers(0, 64, len(ball)).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:300] ^ np.uint64(5), ball]))
    root = points.copy()
    while True:
        new = np.array([root[np.bitwise_count(points ^ p) <= 2].min() for p in points])
        if (new == root).all():
            break
        root = new
    assert (near_copies.roots(points, 2) == root).all()


def test_near_copies_of_documents(docs):
    text = "The cat sat on the mat and the dog sat on the log today"
    assert near_copies.simhash(text) & (2**64 - 1) == shingle_print(text)
    found = near_copies.near_copies(docs).collect()
    group = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert len(found) == docs.count()
    assert group[0] == group[1] == group[2] == group[3] == 0
    assert group[8] == group[9] == 8
    kept = near_copies.keep_first(docs)
    assert kept.columns == docs.columns
    assert {1, 2, 3, 9}.isdisjoint(r.doc_id for r in kept.collect())
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_licence_notices(spark, docs):
    text = "Some words. Licensed under CC BY-NC 4.0. More, and then released under the MIT License"
    rows = spark.createDataFrame([(1, text), (1, text), (2, "the license"), (3, None)], "doc_id long, text string")
    found = Counter((r.doc_id, r.license) for r in licenses.scan(rows).collect())
    assert found == {(1, "CC-BY-NC-4.0"): 2, (1, "MIT"): 2}
    assert licenses.scan(docs).count() == 0
    assert licenses.rising([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4])


def test_every_kind_of_licence_line_is_found(spark):
    lines = {
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "All-rights-reserved": "All rights reserved.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    }
    rows = [(k, f"All the rooms were reserved. {line}") for k, line in enumerate(lines.values())]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(lines))


def test_page_text():
    page = (
        "<title>no</title><p>One<br>two <b>bold</b> &amp; x<p>Next<div hidden>no</div>"
        "<ul><li>a<li>b</ul><ol start=3><li>x</ol><table><tr><th>Name<th>Qty<tr><td>apple<td>3"
        "</table><script>no()</script><span style='display: none'>no</span>end"
    )
    assert html_text.visible_text(page) == (
        "One\ntwo bold & x\n\nNext\n\n- a\n- b\n\n3. x\n\nName   Qty\napple  3\n\nend"
    )
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_page_without_end_of_head():
    for page in ("<head><title>T</title><p>Text", "<html><head><meta charset=utf-8>\n<title>T</title> Text"):
        assert html_text.visible_text(page) == "Text"


def test_page_with_formula_drawing_and_choice():
    page = (
        "<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>no</annotation>"
        "</semantics></math> then <select><option>no<option selected>yes</select> or "
        "<select><option>first<option>no</select>"
        "<svg><title>no</title><defs><text>no</text></defs><g>no<text>Label</text></g></svg>end"
    )
    assert html_text.visible_text(page) == "If x=1 then yes or first\nLabel\nend"
