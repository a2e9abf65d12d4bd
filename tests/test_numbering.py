import os

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.jobs import forecasts as J
from hourcast.jobs import snapshot as SJ
from hourcast.operators.numbering import number_blocks, number_rows
from tests import model
from tests.compare import assert_same_bag


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=0, max_size=60), st.integers(1, 7))
def test_numbers_are_gap_free_and_split_independent(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    got = number_rows(df, ["k", "i"], "n", start=1, num_partitions=parts).orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, len(keys) + 1))
    assert [(r.k, r.i) for r in got] == sorted((k, i) for i, k in enumerate(keys))


def _model_order(data_root, sf, run=None):
    path = os.path.join(data_root, sf, "forecast_payloads.parquet")
    where = f"WHERE run_id = {run}" if run is not None else ""
    rows = duckdb.sql(f"SELECT run_id, loc_ord, status, fetched_at, body FROM '{path}' {where}").fetchall()
    rows = [r for r in rows if model.reason(r[2], r[4]) is None]
    rows.sort(key=lambda r: (r[0], r[1], r[3], r[4]))
    out = []
    for r in rows:
        out += [(r[0], r[1]) + h for h in model.hourly(r[4])]
    return out


def test_with_row_index_matches_model(spark, data_root):
    want = [(i, r[0], r[1]) + r[4:] for i, r in enumerate(_model_order(data_root, "sf0.01"))]
    got = J.with_row_index(spark, os.path.join(data_root, "sf0.01")).collect()
    assert_same_bag(got, want)


def test_refresh_snapshot_matches_model(spark, data_root):
    runs = duckdb.sql(f"SELECT max(run_id) FROM '{os.path.join(data_root, 'sf0.01', 'fetch_runs.parquet')}'").fetchall()[0][0]
    want = [(i + 1,) + r[4:] for i, r in enumerate(_model_order(data_root, "sf0.01", runs))]
    got = SJ.refresh_snapshot(spark, os.path.join(data_root, "sf0.01"), name="snapshot_under_test").collect()
    assert_same_bag(got, want)
    again = SJ.refresh_snapshot(spark, os.path.join(data_root, "sf0.01"), name="snapshot_under_test").collect()
    assert_same_bag(again, want)


def test_failed_refresh_keeps_published_snapshot(spark, data_root, tmp_path):
    from hourcast.plans import snapshot as S

    tables = os.path.join(data_root, "sf0.01")
    payloads = spark.read.parquet(os.path.join(tables, "forecast_payloads.parquet"))
    first = S.refresh_snapshot(payloads, 8, "snapshot_kept", str(tmp_path)).count()
    try:
        S.refresh_snapshot(payloads, 7, "snapshot_kept", str(tmp_path))
        raised = False
    except S.InvalidRun:
        raised = True
    assert raised
    assert spark.table("snapshot_kept").count() == first


def test_row_index_does_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = J.with_row_index(spark, tables).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = J.with_row_index(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_copies_of_one_row_are_spread_over_partitions(spark):
    from pyspark.sql import functions as SF

    from hourcast.operators.numbering import range_sorted

    # A third of the rows (here: most) are exact copies sharing one key.
    rows = [(7, "same")] * 3000 + [(i, "other") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(4)
    parts = range_sorted(df, ["k", "v"], 4).groupBy(SF.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in parts) < 0.5 * len(rows)
    got = number_rows(df, ["k", "v"], "n", start=0, num_partitions=4).orderBy("n").collect()
    assert [r.n for r in got] == list(range(len(rows)))
    assert [(r.k, r.v) for r in got] == sorted(rows)


def test_hours_are_numbered_without_storing_them(spark, data_root, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    stored, write = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a, **b: stored.append(self.columns) or write(self, *a, **b))
    J.with_row_index(spark, os.path.join(data_root, "sf0.001"))
    assert stored and not any("hour" in columns for columns in stored)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=40), st.integers(1, 5))
def test_blocks_follow_each_other(spark, sizes, parts):
    df = spark.createDataFrame(list(enumerate(sizes)), "i int, n int")
    got = number_blocks(df, ["i"], "n", "first", start=1, num_partitions=parts).orderBy("i").collect()
    assert [r["first"] for r in got] == [1 + sum(sizes[:i]) for i in range(len(sizes))]
