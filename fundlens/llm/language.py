"""Language of each word by a linear-chain conditional random field.

Each word scores the languages by its character n-grams, its beginning and end, and
lexicons of the fitted texts. Learned transitions between neighbours and
forward-backward turn the scores into a probability for every word, so a text may
switch language; a document gets the language that holds most of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.samples import held_out, labelled_sample
from fundlens.llm.texts import add_rows, gram_ids, sum_grams, text_function

WORD = re.compile(r"[^\W\d_]+")
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 15
RUN = 64
UNKNOWN = "und"


@dataclass
class Model:
    """Weights of a fitted field; without languages it calls every text unknown."""

    languages: list[str]
    grams: np.ndarray
    lexicon: dict[str, int]
    lexicon_scores: np.ndarray
    lexicon_weight: float
    transitions: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """What each of the distinct words says about the languages, as log weights."""
        out = sum_grams(self.grams, *gram_ids(words, ORDERS, BUCKETS)) * 8
        rows = np.fromiter((self.lexicon.get(w, -1) for w in words), np.int64, len(words))
        return out + self.lexicon_weight * self.lexicon_scores[rows]


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; no letter, no words."""
    words = WORD.findall(text.lower()) if text else []
    return words if any(any(map(str.isalpha, w)) for w in words) else []


def posteriors(potentials: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over many texts at once.

    ``potentials`` has a row per word, text after text; the result has the probability
    of each language for each word. Texts are cut into runs whose combined transition
    matrices are chained first, so the number of steps follows the square root of the
    longest text and not its length, and nothing is approximated.
    """
    kinds = potentials.shape[1]
    runs = -(-lengths // RUN)
    text_of = np.repeat(np.arange(len(lengths)), runs)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(runs) - runs, runs)
    start = (np.cumsum(lengths) - lengths)[text_of] + nth * RUN
    size = np.minimum(lengths[text_of] - nth * RUN, RUN)
    rows = np.minimum(start[:, None] + np.arange(RUN), len(potentials) - 1)
    inside = np.arange(RUN) < size[:, None]
    steps = potentials[rows]

    def level(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    across = np.tile(np.eye(kinds, dtype=potentials.dtype), (len(text_of), 1, 1))
    for t in range(RUN):
        on = inside[:, t]
        if not on.any():
            break
        across[on] = level((across[on] @ moves) * steps[on, t, None, :])

    first = np.cumsum(runs) - runs
    enter = np.full((len(text_of), kinds), 1 / kinds, potentials.dtype)
    leave = np.ones((len(text_of), kinds), potentials.dtype)
    for k in range(1, int(runs.max(initial=0))):
        at = first[runs > k] + k
        enter[at] = level(np.einsum("ni,nij->nj", enter[at - 1], across[at - 1]))
        at = (first + runs)[runs > k] - k
        leave[at - 1] = level(np.einsum("nij,nj->ni", across[at], leave[at]))

    forward = np.empty_like(steps)
    for t in range(RUN):
        enter = np.where(inside[:, t, None], level((enter @ moves) * steps[:, t]), enter)
        forward[:, t] = enter
    for t in reversed(range(RUN)):
        forward[:, t] *= leave
        moved = level((leave * steps[:, t]) @ moves.T)
        leave = np.where(inside[:, t, None], moved, leave)
    found = forward[inside]
    return found / found.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], rounds: int = 160, seed: int = 0) -> Model:
    """Fit a field to texts in one language each.

    Sequences for fitting splice runs of words from texts in different languages, so
    the transitions learn how long a language lasts in code-switched text.
    """
    kinds = sorted(set(labels))
    words = [words_of(t) for t in texts]
    by_kind = [[w for w, x in zip(words, labels) if x == k and w] for k in kinds]
    kinds = [k for k, own in zip(kinds, by_kind) if own]
    by_kind = [own for own in by_kind if own]
    n = len(kinds)
    grams = np.zeros((BUCKETS + 1, n), np.float32)
    if not n:
        return Model([], grams, {}, np.zeros((1, 0), np.float32), 0.0, np.zeros((0, 0)))

    counts = [Counter(w for own in texts for w in own) for texts in by_kind]
    total = Counter()
    for c in counts:
        total.update(c)
    lexicon = {w: i for i, w in enumerate(sorted(w for w, c in total.items() if c >= 3))}
    table = np.array([[c[w] for c in counts] for w in lexicon], np.float32).reshape(-1, n)
    shares = np.log((table + 0.5) / np.maximum(1, [sum(c.values()) for c in counts]))
    shares = shares - shares.mean(axis=1, keepdims=True) if len(shares) else shares
    lexicon_scores = np.vstack([shares, np.zeros((1, n))]).astype(np.float32)
    model = Model(kinds, grams, lexicon, lexicon_scores, 0.1, np.zeros((n, n)))

    rng = np.random.default_rng(seed)
    pace = np.full_like(grams, 1e-3)
    transition_pace = np.full((n, n), 1e-3)
    batch, length = 48, 32
    for _ in range(rounds):
        tokens: list[str] = []
        truth = np.empty((batch, length), np.int64)
        for row in range(batch):
            filled = 0
            while filled < length:
                kind = int(rng.integers(n))
                own = by_kind[kind][int(rng.integers(len(by_kind[kind])))]
                start = int(rng.integers(len(own)))
                some = own[start : start + min(length - filled, 1 + int(rng.geometric(0.08)))]
                tokens += some
                truth[row, filled : filled + len(some)] = kind
                filled += len(some)
        codes, distinct = pd.factorize(np.array(tokens, object))
        ids, starts, sizes = gram_ids(list(distinct), ORDERS, BUCKETS)
        known = np.fromiter((lexicon.get(w, -1) for w in distinct), np.int64, len(distinct))
        scores = sum_grams(grams, ids, starts, sizes) * 8
        scores = (scores + model.lexicon_weight * lexicon_scores[known])[codes]
        emit = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(batch, length, n)
        moves = np.exp(model.transitions)
        alpha, beta = np.empty_like(emit, float), np.ones((batch, length, n))
        state = np.full((batch, n), 1 / n)
        for t in range(length):
            state = (state @ moves) * emit[:, t]
            state /= state.sum(axis=1, keepdims=True)
            alpha[:, t] = state
        for t in reversed(range(length - 1)):
            back = (beta[:, t + 1] * emit[:, t + 1]) @ moves.T
            beta[:, t] = back / back.sum(axis=1, keepdims=True)
        found = alpha * beta
        found /= found.sum(axis=2, keepdims=True)
        wrong = (np.eye(n)[truth] - found).reshape(-1, n)

        pairs = alpha[:, :-1, :, None] * moves * (emit * beta)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        gradient = -pairs.sum(axis=(0, 1))
        np.add.at(gradient, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        gradient /= batch * length
        transition_pace += gradient**2
        model.transitions += 0.1 * gradient / np.sqrt(transition_pace)

        per_word = np.zeros((len(distinct), n))
        np.add.at(per_word, codes, wrong)
        model.lexicon_weight += 0.02 * float((lexicon_scores[known] * per_word).sum()) / batch
        model.lexicon_weight = min(max(model.lexicon_weight, 0.0), 2.0)
        spread = np.repeat(per_word / sizes[:, None], np.diff([*starts, len(ids)]), axis=0)
        change = sum(add_rows(ids[:, k], spread, BUCKETS + 1) for k in range(len(ORDERS)))
        change[BUCKETS] = 0
        pace += change**2
        grams += 0.2 * change / np.sqrt(pace)
    return model


def label_words(model: Model, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of all words of some texts, one after another, and text sizes."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes, distinct = pd.factorize(np.array([w for own in texts for w in own], object))
    scores = model.scores(list(distinct)).astype(np.float32)
    scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
    filled = lengths > 0
    return posteriors(scores[codes], lengths[filled], np.exp(model.transitions).astype("f4")), lengths


def predict(model: Model, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of words in that language.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if
    the model knows no language.
    """

    def body(column: pa.Array) -> pa.Array:
        texts = [words_of(t) for t in column.to_pylist()]
        names = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        filled = np.array([bool(t) for t in texts], bool)
        if model.languages and filled.any():
            found, lengths = label_words(model, texts)
            lengths = lengths[filled]
            sums = np.add.reduceat(found, np.cumsum(lengths) - lengths, axis=0, dtype=np.float64)
            names[filled] = np.array(model.languages, object)[sums.argmax(axis=1)]
            score[filled] = np.minimum(sums.max(axis=1) / lengths, 1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"]
        )

    return text_function(body, "lang_pred string, score double")(text)


def fit_documents(docs: DataFrame, per_language: int = 400) -> Model:
    """Fit to about ``per_language`` documents of each ``lang`` that are not held out."""
    rows = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    sample = labelled_sample(rows, "lang", per_language)
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document."""
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(model, F.col("text")).alias("p")
    )
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def keep_known(docs: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """The documents with a known language for at least a share ``least`` of their words."""
    found = predict(model, F.col("text"))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))
