"""Approximate nearest neighbours by few stable projections and kd-trees.

Vectors are projected to a few dimensions with independent normal weights.
The squared ratio of projected to true distance then follows a chi-square
distribution, which tells when to stop: once the next projected neighbour is
so far that a true neighbour would lie beyond it only with a small
probability, none of the rest is looked at.

Largest inner products are turned into nearest distances by one more
component that gives all vectors the same length.

A kd-tree fitted to a bounded sample of projections cuts all vectors into
cells, which become blocks of bounded size with a kd-tree each.  A query first
searches blocks of its own cell, then those other blocks that the stopping
test leaves open, so the work spreads over blocks and no task holds all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import stored

#: Projected dimensions.
DIMENSIONS = 8
#: Probability with which each true neighbour must lie before the point where a search stops.
CONFIDENCE = 0.97
#: Vectors of a block; they and their kd-tree are one task's unit of work.
BLOCK_ROWS = 16_384
#: Vectors that a leaf of a block's kd-tree holds at most.
LEAF_ROWS = 256
#: Queries that are searched together in a block.
QUERY_ROWS = 1_024
#: Vectors that the cells are fitted to; every vector is indexed.
SAMPLE_ROWS = 20_000
SEED = 17


def chi_square_quantile(p: float, k: int) -> float:
    """The value below which a chi-square variable with an even number `k` of degrees of freedom lies with probability `p`."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class Projection:
    """The normal weights for vectors of `size` components and one more that evens out lengths."""

    def __init__(self, size: int, longest: float):
        self.weights = np.random.default_rng(SEED).standard_normal((size + 1, DIMENSIONS))
        self.longest = longest

    def of(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Projections of vectors; queries are scaled to the length of the longest vector."""
        squares = np.einsum("ij,ij->i", vectors, vectors)
        if query:
            return vectors @ self.weights[:-1] * (self.longest / np.sqrt(squares))[:, None]
        rest = np.sqrt(np.maximum(self.longest**2 - squares, 0))
        return vectors @ self.weights[:-1] + rest[:, None] * self.weights[-1]


def kd_split(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Cut points at medians of their widest dimension until no part has more than `rows`; gives row numbers."""
    parts, done = [np.arange(len(points))], []
    while parts:
        part = parts.pop()
        if len(part) <= rows:
            done.append(part)
            continue
        span = np.ptp(points[part], axis=0)
        order = part[np.argsort(points[part, span.argmax()], kind="stable")]
        parts += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def _cells(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """A complete kd-tree of `depth` levels in heap order: the dimension and threshold of every inner node."""
    nodes, level = [], [points]
    for _ in range(depth):
        after = []
        for part in level:
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            at = float(np.median(part[:, axis])) if len(part) else 0.0
            nodes.append((axis, at))
            after += [part[part[:, axis] <= at], part[part[:, axis] > at]]
        level = after
    return nodes


def _cell_of(points: np.ndarray, nodes: list[tuple[int, float]]) -> np.ndarray:
    if not nodes:
        return np.zeros(len(points), np.int64)
    axes, cuts = np.array([a for a, _ in nodes]), np.array([c for _, c in nodes])
    at = np.zeros(len(points), np.int64)
    for _ in range((len(nodes) + 1).bit_length() - 1):
        at = 2 * at + 1 + (points[np.arange(len(points)), axes[at]] > cuts[at])
    return at - len(nodes)


def _box_gap(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    gap = np.maximum(low[None] - points[:, None], points[:, None] - high[None]).clip(0)
    return np.einsum("ijk,ijk->ij", gap, gap)


class Block:
    """Vectors of one block with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.of(vectors, query=False)
        leaves = kd_split(points, LEAF_ROWS)
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        self.longest = projection.longest

    def search(self, own: int, query: np.ndarray, point: np.ndarray, k: int, worst: float, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Up to `k` nearest (ids, inner products) that beat `worst`, an inner product that `k` others reach."""
        gaps = _box_gap(point[None], self.low, self.high)[0]
        length = math.sqrt(query @ query)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(gaps, kind="stable"):
            # Squared distance of a vector with inner product `worst` once the query has the common length.
            reach = 2 * self.longest**2 - 2 * worst * self.longest / length
            if gaps[leaf] > stop * max(reach, 0):
                break
            rows = slice(self.ends[leaf], self.ends[leaf + 1])
            found = self.vectors[rows] @ query
            keep = (found >= worst) & (self.ids[rows] != own)
            if not keep.any():
                continue
            ids, scores = np.append(ids, self.ids[rows][keep]), np.append(scores, found[keep])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                worst = max(worst, scores.min())
        return ids, scores


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(len(column), -1)


def _prepared(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows that take part: finite vectors other than zero, in double precision."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return rows.filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))


def nearest(vectors: DataFrame, queries, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors of largest inner product with each query: (query_id, rank, vec_id, score).

    `queries` is a condition on vec_id that picks the queries among `vectors`;
    a query is no candidate for itself.  Null, zero and non-finite vectors
    take no part.  Ties go to the smaller id.  Vectors must be of one length;
    those of another than most are left out.  Repeated ids are searched as
    they are and may appear repeatedly.
    """
    spark = vectors.sparkSession
    rows = _prepared(vectors, id_col, vector_col)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("longest"))
    main = sizes.orderBy(F.desc("n"), "size").first()
    if main is None:
        return empty
    size, projection = main["size"], Projection(main["size"], main["longest"])
    rows = rows.filter(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    depth = min(12, max(0, math.ceil(math.log2(main["n"] / BLOCK_ROWS * 2))))
    nodes = _cells(projection.of(_matrix(sample["vector"]), query=False), depth)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = projection.of(_matrix(batch["vector"]), query=False)
                yield batch.assign(cell=_cell_of(points, nodes), point=list(points))

    placed = stored(rows.mapInPandas(locate, "vec_id long, vector array<double>, cell long, point array<double>"), "projected-vectors")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n")).withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS))
    parts = {r.cell: r.parts for r in cells.collect()}  # at most 2 ** 12 cells
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    table = F.create_map(*(F.lit(x) for c in parts for x in (c, first[c])))
    count = F.create_map(*(F.lit(x) for c in parts for x in (c, parts[c])))
    block = (table[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), count[F.col("cell")])).cast("long")
    placed = placed.withColumn("block", block)
    edges = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIMENSIONS)]
    boxes = placed.groupBy("block").agg(*edges).toPandas().sort_values("block")  # a row per block
    blocks = boxes["block"].to_numpy()
    low, high = boxes[[f"low{i}" for i in range(DIMENSIONS)]].to_numpy(), boxes[[f"high{i}" for i in range(DIMENSIONS)]].to_numpy()
    stop = chi_square_quantile(CONFIDENCE, DIMENSIONS)

    asked = placed.filter(queries).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("block"))
    found = stored(_search(asked.withColumn("worst", F.lit(float("-inf"))), placed, projection, k, stop), "home-neighbours")
    kth = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    kth = kth.select("query_id", F.when(F.col("n") >= k, F.col("score")).otherwise(float("-inf")).alias("worst"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                query = _matrix(part["query"])
                gaps = _box_gap(projection.of(query, query=True), low, high)
                lengths = np.sqrt(np.einsum("ij,ij->i", query, query))
                reach = 2 * projection.longest**2 - 2 * part["worst"].to_numpy() * projection.longest / lengths
                open_ = (gaps <= stop * np.maximum(reach, 0)[:, None]) & (blocks[None] != part["block"].to_numpy()[:, None])
                row, at = np.nonzero(open_)
                yield part.iloc[row].assign(block=blocks[at])

    asked = asked.join(kth, "query_id", "left").fillna(float("-inf"), ["worst"])
    routed = asked.mapInPandas(route, asked.schema)
    everything = found.unionByName(_search(routed, placed, projection, k, stop))
    return _best(everything, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The first `k` of each query; it has at most `k` rows from every block searched."""
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)").cast("int")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(asked: DataFrame, placed: DataFrame, projection: Projection, k: int, stop: float) -> DataFrame:
    """Search queries (query_id, query, block, worst) in their blocks, many queries of a block at a time."""
    batches = F.floor(F.col("n") / QUERY_ROWS).cast("int")
    per_block = asked.groupBy("block").agg(F.count("*").alias("n")).select(F.col("block").alias("block"), F.explode(F.sequence(F.lit(0), batches)).alias("part"), (batches + 1).alias("parts"))
    groups = per_block.groupBy("block").agg(F.max("parts").alias("parts"))
    asked = asked.join(groups, "block").withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int")).drop("parts")
    candidates = placed.select(*(F.col(c).alias(c) for c in ("block", "vec_id", "vector"))).join(per_block.drop("parts"), "block")

    def run(_key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(queries) and len(rows):
            block = Block(rows["vec_id"].to_numpy(), _matrix(rows["vector"]), projection)
            matrix = _matrix(queries["query"])
            points = projection.of(matrix, query=True)
            for i, (query_id, worst) in enumerate(zip(queries["query_id"], queries["worst"])):
                ids, scores = block.search(query_id, matrix[i], points[i], k, worst, stop)
                results.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return asked.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInPandas(run, "query_id long, vec_id long, score double")
