"""Toxicity of documents by a bidirectional gated recurrent network with attention.

Every word enters as the mean of its character n-gram vectors and, if the fitted texts
have it often enough, a vector of its own. Two recurrent passes read each window of
words, attention weighs their states, and a document's score combines all of its
overlapping windows. Fitting and scoring are plain numpy.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.language import WORD
from fundlens.llm.samples import held_out, labelled_sample
from fundlens.llm.texts import add_rows, gram_ids, sum_grams, text_function

ORDERS = (3, 4, 5)
BUCKETS = 1 << 15
WINDOW, STRIDE = 32, 16
HIDDEN, CHAR_SIZE, WORD_SIZE = 8, 8, 4
FAR = np.float32(30)


@dataclass
class Model:
    """Vectors of n-grams and words, network weights and how windows make up a score."""

    grams: np.ndarray
    words: dict[str, int]
    vectors: np.ndarray
    weights: dict[str, np.ndarray]
    combine: np.ndarray

    def inputs(self, words: list[str]) -> np.ndarray:
        """The input vector of each of the distinct words."""
        rows = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        chars = sum_grams(self.grams, *gram_ids(words, ORDERS, BUCKETS))
        return np.hstack([chars, self.vectors[rows]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all overlapping windows of some texts, -1 past a text's end.

    Also returns how many windows each text has; an empty text has one, of no words.
    """
    counts = np.maximum(1, -(-(lengths - STRIDE) // STRIDE))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    inner = nth[:, None] * STRIDE + np.arange(WINDOW)
    start = np.repeat(np.cumsum(lengths) - lengths, counts)
    return np.where(inner < np.repeat(lengths, counts)[:, None], start[:, None] + inner, -1), counts


def gates(x: np.ndarray, weights: dict[str, np.ndarray], side: str) -> np.ndarray:
    """What each word adds to the gates of one pass; the last row leaves a state as it is."""
    idle = np.zeros((1, 3 * HIDDEN), np.float32)
    idle[:, :HIDDEN] = FAR
    return np.vstack([x @ weights["in" + side] + weights["bias" + side], idle])


def scan(table: np.ndarray, codes: np.ndarray, weight: np.ndarray, trace: list | None = None):
    """States of one recurrent pass over windows of word codes, shape (step, window, unit)."""
    h = np.zeros((len(codes), HIDDEN), np.float32)
    out = np.empty((codes.shape[1], *h.shape), np.float32)
    for t in range(codes.shape[1]):
        x, back = table[codes[:, t]], h @ weight
        zr = sigmoid(x[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + r * back[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((h, z, r, new, back[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        out[t] = h
    return out


def unscan(grad: np.ndarray, weight: np.ndarray, trace: list):
    """Gradients of a pass: of each step's gates and of the recurrent weights."""
    d_gates = np.empty((*grad.shape[:2], 3 * HIDDEN), np.float32)
    d_weight, dh = np.zeros_like(weight), np.zeros_like(grad[0])
    for t in reversed(range(len(trace))):
        h, z, r, new, back = trace[t]
        dh = dh + grad[t]
        d_new = dh * (1 - z) * (1 - new**2)
        d_z, d_r = dh * (h - new) * z * (1 - z), d_new * back * r * (1 - r)
        d_gates[t] = np.hstack([d_z, d_r, d_new])
        through = np.hstack([d_z, d_r, d_new * r])
        d_weight += h.T @ through
        dh = dh * z + through @ weight.T
    return d_gates, d_weight


def pool(states: np.ndarray, empty: np.ndarray, weights: dict[str, np.ndarray]):
    """Attention over the steps: the weighted mean state of each window and the weights."""
    pull = states @ weights["look"] - FAR * empty
    pull = np.exp(pull - pull.max(axis=0))
    pull /= pull.sum(axis=0)
    return (pull[:, :, None] * states).sum(axis=0), pull


def window_logits(x: np.ndarray, codes: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """A score of each window; ``codes`` name rows of ``x``, -1 no word."""
    found = []
    left, right = gates(x, weights, "_on"), gates(x, weights, "_back")
    for start in range(0, len(codes), 4096):
        some = codes[start : start + 4096]
        on = scan(left, some, weights["again_on"])
        back = scan(right, some[:, ::-1], weights["again_back"])[::-1]
        mean, _ = pool(np.concatenate([on, back], axis=2), (some < 0).T, weights)
        found.append(mean @ weights["out"] + weights["shift"])
    return np.concatenate(found)


def combined(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What a document's score is made of: its highest window, their mean, and their number."""
    starts = np.cumsum(counts) - counts
    top = np.maximum.reduceat(logits, starts)
    mean = np.add.reduceat(logits, starts) / counts
    return np.column_stack([top, mean, np.log(counts), np.ones(len(counts))])


def step(weights: dict, x: np.ndarray, codes: np.ndarray, truth: np.ndarray):
    """Gradients of the log loss of some windows: of the weights and of the input rows."""
    traces: tuple[list, list] = ([], [])
    on = scan(gates(x, weights, "_on"), codes, weights["again_on"], traces[0])
    back = scan(gates(x, weights, "_back"), codes[:, ::-1], weights["again_back"], traces[1])[::-1]
    states = np.concatenate([on, back], axis=2)
    mean, pull = pool(states, (codes < 0).T, weights)
    wrong = (sigmoid(mean @ weights["out"] + weights["shift"]) - truth).astype(np.float32)
    wrong /= len(truth)
    d_mean = wrong[:, None] * weights["out"]
    d_pull = (states * d_mean).sum(axis=2)
    d_pull = pull * (d_pull - (pull * d_pull).sum(axis=0))
    d_states = pull[:, :, None] * d_mean + d_pull[:, :, None] * weights["look"]
    grads = {
        "out": mean.T @ wrong,
        "shift": wrong.sum(keepdims=True),
        "look": np.einsum("tnh,tn->h", states, d_pull),
    }
    d_x = np.zeros_like(x)
    for side, part, trace, order in (
        ("_on", d_states[:, :, :HIDDEN], traces[0], codes),
        ("_back", d_states[::-1, :, HIDDEN:], traces[1], codes[:, ::-1]),
    ):
        d_gates, grads["again" + side] = unscan(part, weights["again" + side], trace)
        per_row = add_rows(order.T.ravel() + 1, d_gates.reshape(-1, 3 * HIDDEN), len(x) + 1)[1:]
        grads["in" + side] = x.T @ per_row
        grads["bias" + side] = per_row.sum(axis=0)
        d_x += per_row @ weights["in" + side].T
    return grads, d_x


class Adam:
    """Adam with its usual constants, over named arrays changed in place."""

    def __init__(self, rate: float):
        self.rate, self.time, self.moments = rate, 0, {}

    def move(self, values: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.time += 1
        scale = self.rate * (1 - 0.999**self.time) ** 0.5 / (1 - 0.9**self.time)
        for name, grad in grads.items():
            first, second = self.moments.setdefault(
                name, (np.zeros_like(values[name]), np.zeros_like(values[name]))
            )
            first += 0.1 * (grad - first)
            second += 0.001 * (grad**2 - second)
            values[name] -= (scale * first / (np.sqrt(second) + 1e-8)).astype(np.float32)


def fit(
    texts: list[str], labels: list[int], stands_for: np.ndarray, epochs: int = 3, seed: int = 0
) -> Model:
    """Fit to whole texts that are labelled 1 (toxic) or 0.

    A toxic text need not be toxic everywhere: the network learns from the windows of
    it that stand out most, judged first by how n-grams are spread over the labels and
    then by the network itself. ``stands_for`` says how many documents each text stands
    for, so that scores fit the true share of toxic ones. With one label only, the score
    is close to that label.
    """
    rng = np.random.default_rng(seed)
    stands_for = np.asarray(stands_for, float) / max(np.sum(stands_for), 1e-9)
    truth = np.asarray(labels, np.float32)
    texts = [WORD.findall(t.lower()) for t in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes, distinct = pd.factorize(np.array([w for own in texts for w in own], object))
    counts = Counter(w for own in texts for w in set(own))
    known = {w: i for i, w in enumerate(sorted(w for w, c in counts.items() if c >= 5))}

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    size = CHAR_SIZE + WORD_SIZE
    weights = {"look": small(2 * HIDDEN), "out": small(2 * HIDDEN), "shift": np.zeros(1, "f4")}
    for side in ("_on", "_back"):
        weights |= {
            "in" + side: small(size, 3 * HIDDEN),
            "again" + side: small(HIDDEN, 3 * HIDDEN),
            "bias" + side: np.zeros(3 * HIDDEN, np.float32),
        }
    model = Model(
        np.zeros((BUCKETS + 1, CHAR_SIZE), np.float32),
        known,
        np.zeros((len(known) + 1, WORD_SIZE), np.float32),
        weights,
        np.array([0, 0, 0, np.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5))]),
    )
    if truth.min(initial=1) == truth.max(initial=0) or not len(distinct):
        return model

    # Start from log-odds: how much more often toxic texts have an n-gram or a word.
    ids, starts, sizes = gram_ids(list(distinct), ORDERS, BUCKETS)
    rows = np.fromiter((known.get(w, -1) for w in distinct), np.int64, len(distinct))
    spans = np.diff([*starts, len(ids)])
    text_of_word = np.repeat(np.arange(len(texts)), lengths)
    text, word = np.divmod(np.unique(text_of_word * len(distinct) + codes), len(distinct))
    per_word = add_rows(word, np.eye(2)[truth[text].astype(int)], len(distinct))
    per_gram = np.repeat(per_word, spans, axis=0)
    seen = (
        sum(add_rows(ids[:, k], per_gram, BUCKETS + 1) for k in range(len(ORDERS))),
        add_rows(rows + 1, per_word, len(known) + 1)[[*range(1, len(known) + 1), 0]],
    )
    odds = [np.log((t[:, 1] + 1) / (t[:, 0] + 1)) for t in seen]
    odds = [o - np.log((per_word[:, 1].sum() + 1) / (per_word[:, 0].sum() + 1)) for o in odds]
    model.grams[:, 1:] = rng.normal(0, 0.1, (BUCKETS + 1, CHAR_SIZE - 1))
    model.vectors[:, 1:] = rng.normal(0, 0.1, (len(known) + 1, WORD_SIZE - 1))
    model.grams[:, 0], model.vectors[:, 0] = odds[0], odds[1]
    model.grams[BUCKETS] = model.vectors[-1] = 0

    at, per_text = windows(lengths)
    of_text = np.repeat(np.arange(len(texts)), per_text)
    in_window = np.where(at >= 0, np.append(codes, 0)[at], -1)
    first = model.inputs(list(distinct))[:, [0, CHAR_SIZE]].sum(axis=1)
    logits = np.sort(np.append(first, 0)[in_window], axis=1)[:, -4:].sum(axis=1)
    adam, gram_adam = Adam(0.01), Adam(0.01)
    for _ in range(epochs):
        best = np.lexsort((-logits, of_text))
        rank = np.empty(len(best), np.int64)
        rank[best] = np.arange(len(best)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        toxic = truth[of_text] == 1
        chosen = np.flatnonzero(np.where(toxic, rank < 2, (rank < 2) | (rng.random(len(rank)) < 0.1)))
        rng.shuffle(chosen)
        for start in range(0, len(chosen), 256):
            some = chosen[start : start + 256]
            used, local = np.unique(in_window[some], return_inverse=True)
            local = local.reshape(len(some), WINDOW) - (used[0] < 0)
            used = used[used >= 0]
            if not len(used):
                continue
            own = np.repeat(starts[used] - np.cumsum(spans[used]) + spans[used], spans[used])
            own_ids = ids[own + np.arange(len(own))]
            own_starts = np.cumsum(spans[used]) - spans[used]
            x = np.hstack(
                [sum_grams(model.grams, own_ids, own_starts, sizes[used]), model.vectors[rows[used]]]
            )
            grads, d_x = step(weights, x, local, truth[of_text[some]])
            adam.move(weights, grads)
            spread = np.repeat(d_x[:, :CHAR_SIZE] / sizes[used][:, None], spans[used], axis=0)
            d_grams = sum(add_rows(i, spread, BUCKETS + 1) for i in own_ids.T)
            d_words = np.zeros_like(model.vectors)
            np.add.at(d_words, rows[used], d_x[:, CHAR_SIZE:])
            d_grams[BUCKETS] = d_words[-1] = 0
            gram_adam.move(
                {"grams": model.grams, "words": model.vectors}, {"grams": d_grams, "words": d_words}
            )
        logits = window_logits(model.inputs(list(distinct)), in_window, weights)

    features = combined(logits, per_text)
    middle, spread = features[:, :3].mean(axis=0), features[:, :3].std(axis=0) + 1e-6
    scaled = np.column_stack([(features[:, :3] - middle) / spread, features[:, 3]])
    w = np.zeros(4)
    for _ in range(3000):
        w -= 1.0 * (scaled.T @ ((sigmoid(scaled @ w) - truth) * stands_for) + 0.0003 * w)
    model.combine = np.append(w[:3] / spread, w[3] - (w[:3] / spread * middle).sum())
    return model


def score_texts(model: Model, texts: list[str | None]) -> np.ndarray:
    """A score from 0 to 1 for each text, over all of its overlapping windows."""
    words = [WORD.findall(t.lower()) if t else [] for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes, distinct = pd.factorize(np.array([w for own in words for w in own], object))
    at, counts = windows(lengths)
    in_window = np.where(at >= 0, np.append(codes, 0)[at], -1)
    logits = window_logits(model.inputs(list(distinct)), in_window, model.weights)
    return sigmoid(combined(logits, counts) @ model.combine)


def score(model: Model, text: Column) -> Column:
    """How likely each text is toxic, from 0 to 1; null and empty texts are scored as empty."""

    def body(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, column.to_pylist()), pa.float64())

    return text_function(body, "double")(text)


def fit_documents(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> Model:
    """Fit to about ``per_label`` documents of each ``toxic`` label that are not held out."""
    rows = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labelled_sample(rows.join(marked, "doc_id"), "toxic", per_label)
    return fit(sample["text"].tolist(), sample["toxic"].tolist(), sample["stands_for"].to_numpy())


def rate(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score at least 0.5) of every document."""
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score")
    )
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
