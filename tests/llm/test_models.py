"""Fitted models on held-out made-up texts, benchmark search, and tool calls."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fundlens.llm import decontaminate, language, tool_calls, toxicity

# Made-up syllables that stand for two languages.
SOUNDS = {"aa": ["tha", "ing", "er", "on", "wh", "ly"], "bb": ["sch", "ung", "keit", "ü", "ein", "be"]}


def speak(rng: random.Random, kind: str, n: int) -> list[str]:
    return ["".join(rng.choices(SOUNDS[kind], k=rng.randint(1, 4))) for _ in range(n)]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = [rng.choice(["aa", "bb"]) for _ in range(300)]
    texts = [" ".join(speak(rng, k, 30)) for k in kinds]
    rows = [(k, t, x) for k, (t, x) in enumerate(zip(texts, kinds))]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 %", "bb"), (None, texts[0], "aa"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit_documents(docs)
    found = language.identify(docs, model).collect()
    assert len(found) == len(rows) + len(odd)
    tested = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert len(tested) > 30
    assert np.mean([r.lang_pred == kinds[r.doc_id] for r in tested]) > 0.97
    assert {r.lang_pred for r in found if r.doc_id in (900, 901, 902)} == {"und"}
    switched = speak(rng, "aa", 40) + speak(rng, "bb", 40)
    per_word, _ = language.label_words(model, [switched])
    assert (per_word.argmax(axis=1) == [0] * 40 + [1] * 40).mean() > 0.9
    empty = docs.limit(0)
    assert language.identify(empty, language.fit_documents(empty)).count() == 0


def test_forward_backward_of_long_and_short_texts():
    rng = np.random.default_rng(0)
    moves, lengths = rng.random((3, 3)), np.array([1, 64, 65, 200])
    potentials = rng.random((lengths.sum(), 3))
    found, start = language.posteriors(potentials, lengths, moves), 0
    for n in lengths:
        own, ahead = potentials[start : start + n], [np.ones(3) / 3]
        for row in own:
            ahead.append((ahead[-1] @ moves) * row / ((ahead[-1] @ moves) * row).sum())
        behind, want = np.ones(3), []
        for t in reversed(range(n)):
            want.append(ahead[t + 1] * behind / (ahead[t + 1] * behind).sum())
            behind = moves @ (own[t] * behind)
            behind /= behind.sum()
        assert np.allclose(found[start : start + n], want[::-1])
        start += n


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(500):
        words, toxic = speak(rng, "aa", rng.randint(5, 120)), k % 3 == 0
        if toxic:  # made-up insults
            for _ in range(3):
                words[rng.randrange(len(words))] = "grob" + rng.choice(["", "ian", "er"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "x")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (900, None), (1, 0)], "doc_id long, toxic int")
    found = toxicity.rate(docs, toxicity.fit_documents(docs, marks)).collect()
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found)
    tested = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert np.mean([r.predicted == labels[r.doc_id][1] for r in tested]) > 0.9
    assert toxicity.rate(docs, toxicity.fit_documents(docs, marks.limit(0))).count() == len(found)


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    size, h = toxicity.CHAR_SIZE + toxicity.WORD_SIZE, toxicity.HIDDEN
    w = {"look": rng.normal(size=2 * h), "out": rng.normal(size=2 * h), "shift": np.zeros(1)}
    for side in ("_on", "_back"):
        w |= {"in" + side: rng.normal(size=(size, 3 * h)) / 3, "bias" + side: np.zeros(3 * h)}
        w["again" + side] = rng.normal(size=(h, 3 * h)) / 3
    x, codes, truth = rng.normal(size=(6, size)), rng.integers(-1, 6, (4, 7)), np.array([0, 1, 1, 0])
    codes[:, 0] = 2
    grads, _ = toxicity.step(w, x, codes, truth)

    def loss() -> float:
        p = toxicity.sigmoid(toxicity.window_logits(x, codes, w).astype(float))
        return -np.mean(np.log(np.where(truth == 1, p, 1 - p)))

    for name in grads:
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        kept = w[name][at]
        w[name][at] = kept + 0.01
        high = loss()
        w[name][at] = kept - 0.01
        slope = (high - loss()) / 0.02
        w[name][at] = kept
        assert abs(slope - grads[name][at]) < 0.03 * abs(slope) + 1e-3, name


def test_benchmark_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(4)
    items = [" ".join(speak(rng, "aa", rng.randint(15, 60))) + "." for _ in range(30)]
    docs = [[*speak(rng, "aa", rng.randint(0, 300))] for _ in range(120)]
    want = set()
    for k in range(0, 60):
        words = items[k % 30].split()
        if k >= 30:  # reworded: every eighth word replaced
            words[::8] = speak(rng, "bb", len(words[::8]))
        docs[k][10:10] = words
        want.add((k, k % 30))
    rows = [(k, " ".join(d)) for k, d in enumerate(docs)] + [(500, None), (501, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "...")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_passages(table, bench).collect()}
    assert len(found & want) >= 0.9 * len(want) and found <= want
    clean = decontaminate.keep_clean(table, bench)
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in found}
    assert decontaminate.leaked_passages(table, bench.limit(0)).count() == 0
    assert decontaminate.leaked_passages(table.limit(0), bench).count() == 0


def test_passages_of_a_large_benchmark_are_found(spark):
    # Made-up passages, more than one latent space holds, all copied with some words replaced.
    rng = random.Random(5)
    items = [speak(rng, "aa", rng.randint(30, 60)) for _ in range(1500)]
    copies = [[w if rng.random() < 0.7 else speak(rng, "bb", 1)[0] for w in words] for words in items]
    docs = [speak(rng, "aa", 40) + words + speak(rng, "aa", 40) for words in copies]
    frame = lambda rows, name: spark.createDataFrame(
        [(k, " ".join(words)) for k, words in enumerate(rows)], f"{name} long, text string"
    )
    index = next(decontaminate.indexes(frame(docs, "doc_id"), frame(items, "item_id")))
    hashes, lengths = decontaminate.word_hashes(pa.array([" ".join(words) for words in docs]))
    hits = decontaminate.search(index, hashes, lengths, 0.4)
    near = {k for k, item, *_ in hits if index.items[item] == k}
    assert len(near) >= 0.9 * len(items)


def test_passage_is_found_behind_a_repeated_fragment(spark):
    # Made-up words: a fragment of the passage is repeated, a copy with words put in stands far behind.
    rng = random.Random(6)
    passage, other = speak(rng, "aa", 50), speak(rng, "bb", 600)
    copy = [w for k in range(0, 50, 3) for w in [*passage[k : k + 3], *speak(rng, "bb", 1)]]
    text = passage[:8] * 6 + other[:300] + copy
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(other))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    (found,) = decontaminate.leaked_passages(docs, bench).collect()
    assert (found.doc_id, found.item_id) == (1, 7)
    assert found.aligned == 1 and found.cosine <= 1.001


def test_long_passages_are_found(spark):
    # Made-up passages as long as those that reading questions come with, copied word by word.
    rng = random.Random(7)
    items = [speak(rng, "aa", n) for n in [65, 100, 300, 500, 800] * 4]
    docs = [speak(rng, "aa", 50) + words + speak(rng, "aa", 50) for words in items]
    frame = lambda rows, name: spark.createDataFrame(
        [(k, " ".join(words)) for k, words in enumerate(rows)], f"{name} long, text string"
    )
    found = decontaminate.leaked_passages(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(len(items))]


def test_tool_calls_are_linked_and_ordered(spark):
    schema = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}
    # Made-up calls: a chain out of order, a circle, a lone result and broken arguments.
    records = [
        (1, "c", "call", "b", "find", '{"q": "z", "a": 1}'),
        (1, "a", "call", None, "find", '{"q": 5}'),
        (1, "b", "call", "a", "find", "not json"),
        (1, "a", "result", None, None, 'said "yes"'),
        (1, "a", "result", None, None, 'said "yes"'),
        (1, "x", "call", "y", "find", "{}"),
        (1, "y", "call", "x", "other", None),
        (2, "a", "result", None, None, "lost"),
        (2, None, "call", None, "find", "{}"),
    ]
    table = spark.createDataFrame(
        records, "conv_id long, id string, kind string, after string, tool string, body string"
    )
    rows = tool_calls.link_calls(table, {"find": schema}).collect()
    (lost,) = [r for r in rows if r.conv_id == 2]
    assert (lost.id, lost.tool, lost.result, lost.depth) == ("a", None, "lost", None)
    found = {r.id: r for r in rows if r.conv_id == 1}
    assert {k: r.depth for k, r in found.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None}
    assert found["c"].arguments == '{"a":1,"q":"z"}' and found["c"].faults == []
    assert found["a"].faults == ["$.q: not of type string"] and found["b"].faults == ["$: not JSON"]
    for row in found.values():
        line = json.loads(row.json)
        assert line["id"] == row.id and line["result"] == row.result and list(line) == sorted(line)
    assert tool_calls.link_calls(table.limit(0), {}).agg(F.count("*")).first()[0] == 0
