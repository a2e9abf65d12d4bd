"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Training uses non-negative positive-unlabelled (PU) learning: the unlabelled
documents hold an unknown few toxic ones, so their risk as "clean" documents
is corrected by the share of toxic documents (the class prior), and that
corrected risk is kept from falling below zero.  The classifier is linear over
the distinct words of a text.

Only the fit uses a bounded sample (``MAX_TOXIC`` and ``MAX_UNLABELLED``
documents).  The prior covers all labels, and every document is scored over
its whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import documents, per_task

#: Most confirmed toxic documents, and most unlabelled ones for each classifier, that are fitted to.
MAX_TOXIC = 6_000
MAX_UNLABELLED = 9_000
#: Classifiers, each with unlabelled documents of its own; their weights are averaged.
MEMBERS = 3
#: A word must occur in this many documents of a sample to get a weight.
LEAST_DOCUMENTS = 5
#: Standard errors by which its shares among toxic and unlabelled documents must differ.
LEAST_CONTRAST = 4.0
STEPS, RATE, DECAY = 600, 0.05, 1e-5
#: Distinct words to remember while scoring; it only saves time.
CACHE_WORDS = 200_000

_WORD = re.compile(r"\w+")


def distinct_words(text: str | None) -> set[str]:
    """Lower-case letter and digit runs of a text."""
    return set(_WORD.findall(text.lower())) if text else set()


def _word_id(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) - (1 << 63)


def _counted(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of several arrays in order, and how often each occurs; sorted in place to save memory."""
    every = np.concatenate(words)
    every.sort()
    first = np.flatnonzero(np.concatenate([np.ones(min(len(every), 1), bool), every[1:] != every[:-1]]))
    return every[first], np.diff(first, append=len(every))


def _places(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Where in the sorted `vocabulary` those of `words` are that it holds."""
    at = np.searchsorted(vocabulary, words)
    inside = at < len(vocabulary)
    at, words = at[inside], words[inside]
    return at[vocabulary[at] == words]


def fit_pu(words: list[np.ndarray], toxic: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit word weights to documents given as arrays of word ids: (word ids, weights, bias).

    `toxic` marks the confirmed documents; the others are unlabelled.  The
    risk is ``prior * R_p(toxic) + max(0, R_u(clean) - prior * R_p(clean))``
    with logistic loss; where the second part is negative, a step raises it.
    """
    n_toxic, n_open = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    vocabulary, found = _counted(words)
    among_toxic = np.zeros(len(vocabulary))
    if toxic.any():
        ids, times = _counted([w for w, t in zip(words, toxic) if t])
        among_toxic[np.searchsorted(vocabulary, ids)] = times
    share = found / (n_toxic + n_open)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_open)) + 1e-12
    contrast = np.abs(among_toxic / n_toxic - (found - among_toxic) / n_open) / error
    keep = (found >= LEAST_DOCUMENTS) & (contrast >= LEAST_CONTRAST)
    vocabulary = vocabulary[keep]
    places = [_places(w, vocabulary) for w in words]
    rows, columns = np.repeat(np.arange(len(words)), list(map(len, places))), np.concatenate(places)
    w, moment, spread = np.zeros(len(vocabulary) + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, w[columns], len(words)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        corrected = as_clean[~toxic].sum() / n_open - prior * as_clean[toxic].sum() / n_toxic
        clean_part = np.where(toxic, -prior * p / n_toxic, p / n_open)
        slope = np.where(toxic, prior * (p - 1) / n_toxic, 0.0) + clean_part if corrected >= 0 else -clean_part
        grad = np.append(np.bincount(columns, slope[rows], len(vocabulary)) + DECAY * w[:-1], slope.sum())
        moment = 0.9 * moment + 0.1 * grad
        spread = 0.999 * spread + 0.001 * grad**2
        w -= RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
    return vocabulary, w[:-1], float(w[-1])


class ToxicityModel:
    """Word weights and a bias; scores are probabilities."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias

    def scorer(self):
        """A function from text to score with a word cache of its own."""
        weights, bias = self.weights, self.bias

        class Known(dict):
            def __missing__(self, word: str) -> float:
                value = self[word] = weights.get(_word_id(word), 0.0)
                return value

        known = Known()

        def score(text: str | None) -> float:
            if len(known) > CACHE_WORDS:
                known.clear()
            margin = bias + sum(map(known.__getitem__, distinct_words(text)))
            return 1 / (1 + math.exp(-margin)) if margin > -700 else 0.0

        return score


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to `docs` (doc_id, text), taking as toxic those that `labels` (doc_id, toxic) marks with 1.

    Labels of 0 serve only to tell the class prior; those documents stay
    unlabelled.  Repeated or null labels and labels without a document are
    harmless.  Without any toxic document the model scores everything 0.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.join(docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "doc_id", "left_semi")
    n, n_toxic = known.agg(F.count("*"), F.sum((F.col("toxic") == 1).cast("long"))).first()
    if not n_toxic:
        return ToxicityModel({}, -np.inf)
    prior = min(max(n_toxic / n, 1e-4), 0.5)

    order = F.xxhash64("doc_id")
    confirmed = known.filter("toxic = 1").orderBy(order, "doc_id").limit(MAX_TOXIC).select("doc_id", F.lit(-1).alias("member"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null")
    others = ids.orderBy(order, "doc_id").limit(MAX_UNLABELLED * MEMBERS).select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(MEMBERS)).cast("int").alias("member"))
    sample = confirmed.unionByName(others)  # at most MAX_TOXIC + MAX_UNLABELLED * MEMBERS rows of two numbers
    members = F.when(F.col("member") < 0, F.sequence(F.lit(0), F.lit(MEMBERS - 1))).otherwise(F.array("member"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(map(_word_id, sorted(distinct_words(t))), np.int64).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("member"), pa.array(found, pa.binary())], names=["member", "words"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        words = [np.frombuffer(b, np.int64) for b in rows["words"]]
        vocabulary, weights, bias = fit_pu(words, rows["toxic"].to_numpy(bool), prior)
        used = np.abs(weights) > 1e-3
        return pd.DataFrame({"words": [vocabulary[used].tobytes()], "weights": [weights[used].astype("<f8").tobytes()], "bias": [bias]})

    texts = documents(docs, "doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "member")
    rows = texts.mapInArrow(features, "member int, words binary")
    rows = rows.select("words", (F.col("member") < 0).alias("toxic"), F.explode(members).alias("member"))
    fitted = rows.groupBy("member").applyInPandas(fit, "words binary, weights binary, bias double").collect()
    weights: dict[int, float] = {}
    for m in fitted:
        for word, weight in zip(np.frombuffer(m.words, np.int64).tolist(), np.frombuffer(m.weights, "<f8").tolist()):
            weights[word] = weights.get(word, 0.0) + weight / len(fitted)
    return ToxicityModel(weights, sum(m.bias for m in fitted) / len(fitted))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append a toxicity `score` from 0 to 1 to (doc_id, text): one row per row of `docs`.

    Empty and missing texts get the score of a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        of = shared.value.scorer()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = pa.array([of(t) for t in batch.column("text").to_pylist()], pa.float64())
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

        return work

    return documents(docs, "doc_id", "text").mapInArrow(per_task(make), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores below `limit`, as they are; each is judged on its own."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        of = shared.value.scorer()
        return lambda batch: batch.filter(pa.array([of(t) < limit for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(per_task(make), docs.schema)
