"""Quality rules: reject documents whose text statistics are robust multivariate outliers.

Every document gets counts over its whole text.  Four shares derived from
them form a vector.  For each language and source a minimum-covariance-
determinant (MCD) estimate describes the tight majority of the vectors, and a
document far from it by Mahalanobis distance is rejected.  The fewer documents
a group has, the more its estimate leans on that of its language.

The estimate uses every document without gathering them: vectors are counted
per grid cell before they leave the workers, so a group of any size reaches
its estimating task as at most ``LEVELS ** 4`` weighted cells.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import per_task, stored
from hourcast.llm.words import WordHashes, text_bytes, window_hashes

#: Words of a window whose repetition within a text counts as repeated words.
REPEAT_WINDOW = 8
#: Grid levels of each of the four features.
LEVELS = 32
#: Share of the documents that an estimate is fitted to; the others may be anything.
MAJORITY = 0.75
#: A document is rejected beyond this many standard deviations in any direction.
CUTOFF = 6.0
#: Smallest standard deviation of a feature, so that a constant one rejects no near miss.
LEAST_SPREAD = 0.04
#: Documents that the estimate of the wider group counts as: that of the language for a source, that of all for a language.
PRIOR_DOCUMENTS = 200

FEATURES = ["f_length", "f_symbols", "f_marks", "f_stuck"]
_SYMBOLS = b"#*$%&|<>"
_MARKS = re.compile(r"[^\w\s.,;:'\"()\[\]-]|[A-ZÀ-ÖØ-Þ]{2,}")

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_marks long, n_stuck_words long"


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of `n` positions lie in a window of `width` beginning at one of `starts` (a mask)."""
    step = np.zeros(n + 1, np.int32)
    at = np.flatnonzero(starts)
    step[at] += 1
    np.subtract.at(step, at + width, 1)
    return np.cumsum(step[:-1]) > 0


def repeated_words(words: np.ndarray, width: int) -> int:
    """Words covered by windows of `width` words that occur at least twice."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    twice = pd.Series(windows).duplicated(keep=False).to_numpy()
    return int(covered(twice, width, len(words)).sum()) if twice.any() else 0


def _statistics(text: str | None, hashes: WordHashes) -> tuple[int, ...]:
    if not text:
        return (0,) * 7
    data = text_bytes(text)
    words = hashes.of(data)
    spaces = sum(data.count(c) for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    symbols = sum(data.count(bytes([c])) for c in _SYMBOLS)
    marks = sum(1 for _ in _MARKS.finditer(text))
    stuck = int((words[1:] == words[:-1]).sum())
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words, REPEAT_WINDOW), marks, stuck


def _count() -> object:
    hashes = WordHashes()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [_statistics(text, hashes) for text in batch.column("text").to_pylist()]
        found = np.array(rows, np.int64).reshape(len(rows), 7)
        carried = [name for name in batch.schema.names if name != "text"]
        kept = [batch.column(name) for name in carried]
        names = [*carried, *(c.split()[0] for c in COUNTS.split(", "))]
        return pa.RecordBatch.from_arrays([*kept, *(pa.array(found[:, k]) for k in range(7))], names=names)

    return work


def text_statistics(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Word, symbol and repetition counts of every document's whole text; with `whole_rows`, also each row as a struct `row`."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("lang", "source"))]
    if whole_rows:
        columns.append(F.struct(*docs.columns).alias("row"))
    schema = docs.select(*columns).schema
    for name, kind in (c.split() for c in COUNTS.split(", ")):
        schema.add(name, kind)
    return docs.select(*columns, F.col("text").cast("string").alias("text")).mapInArrow(per_task(_count), schema)


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much to be judged further."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _with_features(stats: DataFrame) -> DataFrame:
    """Shares on scales where ordinary documents vary alike, each within 0 to 1.

    They stand for word length, markup symbols, other marks and capitals, and
    words that repeat the word before them.  Repeated passages are left to the
    base rules, as sound documents quote themselves.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c: F.least(F.sqrt(F.col(c) / n), F.lit(2.0)) / 2
    return stats.withColumns({
        "f_length": F.least(F.log2(F.greatest(F.col("word_chars") / n, F.lit(1.0))) / 6, F.lit(1.0)),
        "f_symbols": share("n_symbols"),
        "f_marks": share("n_marks"),
        "f_stuck": F.sqrt(F.col("n_stuck_words") / n),
    })


def fit_mcd(points: np.ndarray, weights: np.ndarray, majority: float = MAJORITY) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the `majority` of weighted points with the smallest determinant.

    Concentration steps run from several starts, among them the weighted
    median and the centres of the lower and upper half of every feature.
    """
    total, k = weights.sum(), points.shape[1]
    floor = np.eye(k) * LEAST_SPREAD**2
    # Consistency of a truncated covariance with that of a normal distribution.
    scale = 1.0 / max(majority * 0.8, 0.1)

    def moments(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre = w @ points / w.sum()
        apart = points - centre
        return centre, (apart * w[:, None]).T @ apart / w.sum()

    def median(w: np.ndarray) -> np.ndarray:
        orders = np.argsort(points, axis=0, kind="stable")
        at = [np.searchsorted(np.cumsum(w[o]), w.sum() / 2) for o in orders.T]
        return np.array([points[o[min(i, len(o) - 1)], j] for j, (o, i) in enumerate(zip(orders.T, at))])

    middle = median(weights)
    starts = [middle]
    for j in range(k):
        for half in (points[:, j] <= middle[j], points[:, j] >= middle[j]):
            starts.append(median(np.where(half, weights, 0)))
    best = None
    for centre in starts:
        cov, last = np.eye(k), math.inf
        for _ in range(50):
            apart = points - centre
            far = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart)
            order = np.argsort(far, kind="stable")
            before = np.cumsum(weights[order]) - weights[order]
            part = np.zeros(len(weights))
            part[order] = np.clip(majority * total - before, 0, weights[order])
            centre, cov = moments(part)
            cov = cov + floor
            size = np.linalg.det(cov)
            if size >= last * (1 - 1e-9):
                break
            last = size
        if best is None or last < best[0]:
            best = (last, centre, (cov - floor) * scale + floor)
    return best[1], best[2]


_ESTIMATE = "level string, lang string, source string, documents double, centre array<double>, cov array<double>"
_MODEL = "lang string, source string, centre array<double>, precision array<double>"


def _estimate(cells: pd.DataFrame) -> pd.DataFrame:
    weights = cells["n"].to_numpy(float)
    centre, cov = fit_mcd(cells[FEATURES].to_numpy(float), weights)
    first = cells.iloc[0]
    row = [first.level, first.lang, first.source, weights.sum(), centre.tolist(), cov.ravel().tolist()]
    return pd.DataFrame([row], columns=["level", "lang", "source", "documents", "centre", "cov"])


def blend(wide: tuple[np.ndarray, np.ndarray], own: tuple[np.ndarray, np.ndarray], documents: float) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of a mixture of a wider group's estimate and a group's own, which weighs more the more documents it has.

    The covariance includes the distance between both centres, so a small
    group that differs as a whole isn't far from its blended estimate.
    """
    w = documents / (documents + PRIOR_DOCUMENTS)
    apart = own[0] - wide[0]
    return wide[0] + w * apart, (1 - w) * wide[1] + w * own[1] + w * (1 - w) * np.outer(apart, apart)


def _blended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    k = len(FEATURES)
    for batch in batches:
        rows = []
        for r in batch.to_dict("records"):
            overall, lang, source = ((np.array(r[f"{level}_centre"]), np.array(r[f"{level}_cov"]).reshape(k, k)) for level in ("all", "lang", "source"))
            centre, cov = blend(blend(overall, lang, r["lang_documents"]), source, r["source_documents"])
            rows.append([r["lang"], r["source"], centre.tolist(), np.linalg.inv(cov).ravel().tolist()])
        yield pd.DataFrame(rows, columns=["lang", "source", "centre", "precision"])


def outlier_models(stats: DataFrame) -> DataFrame:
    """Centre and precision per language and source: its MCD estimate blended with those of its language and of all documents."""
    cell = [F.floor(F.col(f) * (LEVELS - 1) + 0.5).cast("int").alias(f"c{i}") for i, f in enumerate(FEATURES)]
    keys = [F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")]
    at = [f"c{i}" for i in range(len(FEATURES))]
    means = [(F.sum(F.col(f) * F.col("n")) / F.sum("n")).alias(f) for f in FEATURES]
    cells = stats.filter(~base_failed()).select(*keys, *cell, *FEATURES).groupBy("lang", "source", *at).agg(F.count("*").alias("n"), *(F.avg(f).alias(f) for f in FEATURES))
    levels = F.explode(F.array(
        F.struct(F.lit("source").alias("level"), F.col("lang").alias("l"), F.col("source").alias("s")),
        F.struct(F.lit("lang").alias("level"), F.col("lang").alias("l"), F.lit("").alias("s")),
        F.struct(F.lit("all").alias("level"), F.lit("").alias("l"), F.lit("").alias("s")),
    ))
    cells = cells.withColumn("at", levels).select(F.col("at.level").alias("level"), F.col("at.l").alias("lang"), F.col("at.s").alias("source"), *at, "n", *FEATURES)
    cells = cells.groupBy("level", "lang", "source", *at).agg(F.sum("n").alias("n"), *means)
    found = stored(cells.groupBy("level", "lang", "source").applyInPandas(_estimate, _ESTIMATE), "group-estimates")

    def of(level: str, *kept: str) -> DataFrame:
        return found.filter(F.col("level") == level).select(*kept, *(F.col(c).alias(f"{level}_{c}") for c in ("documents", "centre", "cov")))

    joined = of("source", "lang", "source").join(F.broadcast(of("lang", "lang")), "lang").crossJoin(F.broadcast(of("all")))
    return joined.mapInPandas(_blended, _MODEL)


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: one row per row of `docs`.

    `docs` has doc_id, text, lang and source; other columns are ignored.  A
    missing text counts as empty and fails the base rules; a missing language
    or source forms a group of its own; repeated rows get the same verdict
    each; no rows give no rows.  `outlier_distance` is null where the base
    rules failed.
    """
    return _judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "outlier_distance"
    )


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `judge` keeps, as they are; each row carries its own verdict."""
    return _judged(docs, whole_rows=True).filter("kept").select("row.*")


def _judged(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """`text_statistics` with base_failed, outlier_distance and kept."""
    stats = stored(_with_features(text_statistics(docs, whole_rows)), "text-statistics")
    models = stored(outlier_models(stats), "outlier-models")
    rows = stats.withColumns({"l": F.coalesce("lang", F.lit("")), "s": F.coalesce("source", F.lit(""))})
    models = models.select(F.col("lang").alias("l"), F.col("source").alias("s"), F.struct("centre", "precision").alias("model"))
    rows = rows.join(models, ["l", "s"], "left")
    m = F.col("model")
    apart = [F.col(f) - m["centre"][i] for i, f in enumerate(FEATURES)]
    k = len(FEATURES)
    squared = sum((apart[i] * apart[j] * m["precision"][i * k + j] for i in range(k) for j in range(k)), F.lit(0.0))
    distance = F.when(~base_failed(), F.sqrt(F.greatest(squared, F.lit(0.0))))
    rows = rows.withColumn("base_failed", base_failed()).withColumn("outlier_distance", distance)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.coalesce("outlier_distance", F.lit(0.0)) <= CUTOFF))
