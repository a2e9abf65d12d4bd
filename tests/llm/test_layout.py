"""Vector search and resharding on made-up rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import nearest, resharding


def _brute(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query]
    return [int(ids[i]) for i in order[:k]]


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 2000)] * 2 + rng.normal(size=(2000, 16))
    vectors[500:600] = vectors[500]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(3000, None, 1), (3020, [0.0] * 16, 1), (3040, [float("nan")] * 16, 1), (3060, [None] * 16, 1), (3080, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block int")
    found = {}
    for r in nearest.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id]) and r.rank == len(found[r.query_id])
    assert sorted(found) == list(range(0, 2000, 20))
    ids = np.arange(2000)
    assert np.mean([len(set(got) & set(_brute(ids, vectors, q, 20))) / 20 for q, got in found.items()]) >= 0.95


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [1.0, 0.0]), (7, [0.5, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in rows] == [(0, 20), (0, 7), (20, 0), (20, 7)]
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_flow_moves_the_least():
    flow = resharding.min_cost_flow([10, 4, 1], [5, 5, 5], [0, 1, 2])
    assert sum(flow.values()) == 15 and sum(n for (i, j), n in flow.items() if i != j) == 5


def test_shards_are_even_and_mostly_stay(spark, tmp_path):
    rows = [(i, 10 + i % 7, i % 3) for i in range(6000)] + [(i, 13, 3) for i in range(6000, 7000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, old_shard int")
    found = resharding.plan(docs, 4).cache()
    by = found.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert sum(r.n for r in by) == 7001 and all(r.last + 1 == r.slots == r.n for r in by)
    total = sum(r["size"] for r in by)
    assert max(r["size"] for r in by) - min(r["size"] for r in by) <= 40
    moved = found.filter("shard != old_shard").agg(F.sum("size")).first()[0]
    assert moved <= total / 4 - 13_000 + 200
    assert resharding.plan(docs.limit(0), 4).count() == 0
    kept = resharding.rewrite_shards(found, str(tmp_path / "out"))
    assert kept == [] and spark.read.parquet(str(tmp_path / "out")).count() == 7001


@pytest.mark.parametrize("files,shards", [(3, 4), (6, 2), (2, 2)])
def test_resharding_moves_whole_rows(spark, tmp_path, files, shards):
    rows = [(i, f"text {i}", "en") for i in range(400)] + [(7, "again", None), (7, "again", None), (None, "no id", "de"), (None, None, None)]
    for k in range(files):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    found = resharding.reshard(spark.read.parquet(str(tmp_path / "in")), shards)
    got = found.collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in got) == Counter(rows * files)
    for shard in range(shards):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    written = [path for path in found.inputFiles() if "/shard=" in path]
    assert bool(written) == (files % shards != 0)
