import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from hourcast.operators import payloads as P
from hourcast.plans import history_load as L
from hourcast.plans import snapshot as S
from hourcast.plans import tables as T
from hourcast.schemas import HISTORY, PAYLOADS, STAGING
from hourcast.sources import csv_io

LINES = "file_id bigint, line_no int, line string, file_name string, delivered_at timestamp"
WHEN = dt.datetime(2026, 2, 20, 3, 0)


def _history_table(spark, tmp_path):
    name = f"hist_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("A", dt.date(2026, 2, 1), 1, 1.0, 700.0, 0)], HISTORY).write.option(
        "path", str(tmp_path / name)
    ).saveAsTable(name)
    return name


# The delivered files below are made up for the tests.
@pytest.mark.parametrize(
    "lines,reason",
    [
        ([(1, "City,dt,hour,temperature_c,pressure,is_rainy")], "no_rows"),
        ([(1, "City,dt,hour,humidity"), (2, "B,2026-02-02,3,80")], "unknown_column"),
        ([(1, "City,dt,hour"), (2, "B,2026-02-02,40000")], "bad_value"),
        ([(1, "City,dt,hour"), (2, "B,2026-02,4")], "bad_value"),
        ([(1, "City,dt,hour"), (2, "B,2026-02-02")], "field_count"),
    ],
)
def test_rejected_file_adds_nothing(spark, tmp_path, lines, reason):
    table = _history_table(spark, tmp_path)
    df = spark.createDataFrame([(7, n, l, "f.csv", WHEN) for n, l in lines], LINES)
    with pytest.raises(L.RejectedFile) as err:
        L.load_file(df, 7, table)
    assert err.value.reason == reason
    assert spark.table(table).count() == 1


def test_accepted_file_appends_each_time(spark, tmp_path):
    table = _history_table(spark, tmp_path)
    df = spark.createDataFrame(
        [(7, 1, "is_rainy,CITY,Dt,hour", "f.csv", WHEN), (7, 2, '2,"B, b",2026-02-02,3', "f.csv", WHEN)], LINES
    )
    L.load_file(df, 7, table)
    L.load_file(df, 7, table)
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert rows == sorted([("A", dt.date(2026, 2, 1), 1, 1.0, 700.0, 0)] + [("B, b", dt.date(2026, 2, 2), 3, None, None, 2)] * 2)


def test_publish_keeps_old_version_when_write_fails(spark, tmp_path):
    first = spark.range(3).withColumn("v", F.lit(1))
    T.publish(first, "published_under_test", str(tmp_path))
    failing = spark.range(3).withColumn("v", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        T.publish(failing, "published_under_test", str(tmp_path))
    assert sorted(r.id for r in spark.table("published_under_test").collect()) == [0, 1, 2]


def test_recreate_twice_and_missing_table(spark):
    name = f"snap_{uuid.uuid4().hex[:8]}"
    assert T.recreate_table(spark, name).count() == 0
    assert T.recreate_table(spark, name).count() == 0


def test_require_rows(spark):
    with pytest.raises(T.EmptyInput):
        T.require_rows(spark.range(0))
    assert T.require_rows(spark.range(2)).count() == 2


def _payload(loc, city, hours):
    # A made-up forecast body with one day.
    return json.dumps({"geo_object": {"locality": {"name": city}},
                       "forecasts": [{"date": "2024-01-01", "hours": hours}, {"date": "2024-01-02", "hours": []}]})


def test_refresh_numbers_blocks_and_keeps_shared_city(spark, tmp_path):
    h = lambda hour, p: {"hour": hour, "temp": -4, "pressure_mm": 745, "prec_strength": p}
    t = dt.datetime(2026, 3, 9)
    rows = [
        (1, 2, 200, t, _payload(2, "Город-0", [h("0", 0), h(1, 1.25)])),
        (1, 1, 200, t, _payload(1, "Город-0", [h("5", 0.25), h("5", 0.24)])),
        (1, 1, 200, t, _payload(1, "Город-0", [h("5", 0.25), h("5", 0.24)])),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    out = S.refresh_snapshot(df, 1, "snapshot_blocks", str(tmp_path)).orderBy("id").collect()
    assert [(r.id, r.hour, r.is_rainy) for r in out] == [(1, 5, 1), (2, 5, 0), (3, 5, 1), (4, 5, 0), (5, 0, 0), (6, 1, 2)]
    assert {r.city for r in out} == {"Город-0"}


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up city names with a comma, quotes, outer spaces and a line break.
    rows = [("a, b", dt.date(2026, 2, 1), 1, float("nan"), None, 0),
            ('Пос. "Ясный"', dt.date(2026, 2, 2), 2, -6.5, 740.0, 1),
            ("  spaced ", None, None, None, None, None),
            ("two\nlines", dt.date(2026, 2, 3), 3, -13.0, 747.0, 2)]
    df = spark.createDataFrame(rows, STAGING)
    csv_io.write_csv(df, str(tmp_path / "out"))
    csv_io.write_csv(df, str(tmp_path / "out"))
    back = csv_io.read_written(spark, str(tmp_path / "out"), STAGING).collect()
    norm = lambda r: tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_union_keeps_every_row(spark, data_root):
    import os

    payloads = spark.read.parquet(os.path.join(data_root, "sf0.01", "forecast_payloads.parquet"))
    a = P.project_hourly(payloads.filter("run_id = 8"))
    assert P.union_forecasts(a, a).count() == 2 * a.count()


def test_rows_tied_on_keys_are_ordered_by_body(spark, tmp_path):
    h = lambda hour: {"hour": hour, "temp": 1, "pressure_mm": 745, "prec_strength": 0}
    t = dt.datetime(2026, 3, 9)
    late = _payload(1, "Б", [h(7), h(8)])
    early = _payload(1, "А", [h(3)])
    assert early < late
    rows = [(1, 1, 200, t, late), (1, 1, 200, t, early), (1, 1, 200, t, late)]
    df = spark.createDataFrame(rows, PAYLOADS)
    out = S.refresh_snapshot(df, 1, "snapshot_ties", str(tmp_path)).orderBy("id").collect()
    assert [(r.id, r.city, r.hour) for r in out] == [(1, "А", 3), (2, "Б", 7), (3, "Б", 8), (4, "Б", 7), (5, "Б", 8)]


# Made-up CSV files for the path-based load.
@pytest.mark.parametrize(
    "text,reason",
    [
        ("City,dt,hour,temperature_c,pressure,is_rainy\n", "no_rows"),
        ("City,dt,humidity\nB,2026-02-02,80\n", "unknown_column"),
        ("City,dt,hour\nB,2026-02-02,40000\n", "bad_value"),
        ("City,dt,hour\nB,2026-02-02\n", "field_count"),
        (",City,date,hour\n0,\"B, b\",2026-02-02,3\r\n", None),
    ],
)
def test_load_csv_file(spark, tmp_path, text, reason):
    table = _history_table(spark, tmp_path)
    f = tmp_path / "in.csv"
    f.write_bytes(text.encode("utf-8"))
    if reason is None:
        rows = sorted(tuple(r) for r in L.load_csv(spark, str(f), table).collect())
        assert ("B, b", dt.date(2026, 2, 2), 3, None, None, None) in rows and len(rows) == 2
    else:
        with pytest.raises(L.RejectedFile) as err:
            L.load_csv(spark, str(f), table)
        assert err.value.reason == reason
        assert spark.table(table).count() == 1


def test_latest_delivery_upsert_is_order_independent(spark, data_root, tmp_path):
    import os

    from hourcast.plans.history_load import upsert_latest

    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "delivered_lines.parquet"))
    even, odd = lines.filter("file_id % 2 = 0"), lines.filter("file_id % 2 = 1")
    cols = ["city", "dt", "hour", "temperature_c", "pressure", "is_rainy", "file_id", "delivered_at"]
    found = []
    for i, steps in enumerate([[lines], [even, odd], [odd, even]]):
        name = f"latest_{i}_{uuid.uuid4().hex[:8]}"
        for step in steps:
            table = upsert_latest(step, name, str(tmp_path / name))
        found.append(table.select(*cols).collect())
    at_once, even_then_odd, odd_then_even = found
    norm = lambda rows: sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=str)
    assert norm(at_once) == norm(even_then_odd) == norm(odd_then_even)


def test_shared_city_names_and_missing_localities(spark):
    from hourcast.operators.runs import city_name_conflicts

    t = dt.datetime(2026, 3, 9)
    h = {"hour": 0, "temp": 1, "pressure_mm": 745, "prec_strength": 0}
    no_name = json.dumps({"geo_object": {}, "forecasts": []})
    rows = [(1, 1, 200, t, _payload(1, "Город-0", [h])), (1, 2, 200, t, _payload(2, "Город-0", [h])),
            (2, 2, 200, t, _payload(2, "Город-0", [h])), (1, 3, 200, t, _payload(3, "город-0", [h])),
            (1, 4, 200, t, no_name), (1, 5, 200, t, no_name)]
    got = [tuple(r) for r in city_name_conflicts(spark.createDataFrame(rows, PAYLOADS)).collect()]
    assert got == [("Город-0", 2, 3)]


def test_history_rewrites_are_idempotent(spark, data_root, tmp_path):
    import os

    from hourcast.jobs import history as HJ
    from hourcast.operators import history as H

    tables = os.path.join(data_root, "odd")
    once = H.distinct_rows(spark.read.parquet(os.path.join(tables, "weather_history.parquet")))
    norm = lambda df: sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)
    assert norm(H.distinct_rows(once)) == norm(once)
    first = HJ.history_by_dt(spark, tables, path=str(tmp_path / "by_dt"))
    n = first.count()
    day = sorted(r.dt for r in first.select("dt").distinct().collect() if r.dt is not None)[0]
    again = HJ.history_by_dt(spark, tables, path=str(tmp_path / "by_dt"))
    assert again.count() == n == spark.read.parquet(os.path.join(tables, "weather_history.parquet")).count()
    pruned = spark.read.parquet(str(tmp_path / "by_dt")).filter(f"dt = DATE'{day}'")
    assert "PartitionFilters: [isnotnull(dt" in pruned._jdf.queryExecution().executedPlan().toString()


# The rows and deliveries below are made up for the tests.
def _delivery(file_id, name, *data):
    return [(file_id, n, line, name, WHEN + dt.timedelta(days=file_id)) for n, line in enumerate(["City,dt,hour,temperature_c,pressure,is_rainy", *data], 1)]


def test_a_delivery_rewrites_only_its_days(spark, tmp_path):
    name, path = f"latest_{uuid.uuid4().hex[:8]}", tmp_path / "latest"
    L.upsert_latest(spark.createDataFrame(_delivery(1, "a", "B,2026-02-02,3,1,1,0", "B,2026-02-03,3,1,1,0"), LINES), name, str(path))
    files = lambda day: {f.name for f in (path / f"dt=2026-02-{day}").glob("*.parquet")}
    before = files("02"), files("03")
    table = L.upsert_latest(spark.createDataFrame(_delivery(2, "b", "B,2026-02-03,3,5,,1", "B,2026-02-04,3,1,1,0"), LINES), name, str(path))
    assert (files("02") == before[0]) and not (files("03") & before[1])
    assert sorted((r.dt.day, r.temperature_c, r.file_id) for r in table.collect()) == [(2, 1.0, 1), (3, 5.0, 2), (4, 1.0, 2)]


def test_lines_are_read_at_most_twice_per_load(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame(_delivery(1, "a", *["B,2026-02-02,3,1,1,0"] * 50), LINES)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    table = _history_table(spark, tmp_path)
    assert L.backfill(rows.mapInArrow(counted, rows.schema), table, str(tmp_path / "rejected")).count() == 51
    assert reads.value == 2 * 51


def test_appended_rows_are_kept_as_they_are(spark, tmp_path):
    table = _history_table(spark, tmp_path)
    rows = spark.createDataFrame([(1, None, None, None, float("nan"), None, None), (1, None, None, None, float("nan"), None, None)], "id long, " + T.ddl_of(HISTORY))
    T.append_rows(rows.select(*reversed(rows.columns)), table)
    assert T.append_rows(rows, table).filter("isnan(temperature_c) and city is null").count() == 4
    with pytest.raises(Exception):
        T.append_rows(rows.withColumn("city", F.when(F.col("id") == 1, F.raise_error(F.lit("boom")))), table)
    assert spark.table(table).count() == 5


def test_reconciled_history_counts_every_delivery_once(spark, tmp_path):
    a, b, c = "B,2026-02-02,3,1,1,0", "B,2026-02-02,4,,1,0", "B,2026-02-02,5,1,1,0"
    lines = spark.createDataFrame(
        [*_delivery(1, "a", a, b), *_delivery(2, "a", a, b), *_delivery(3, "a", a), *_delivery(4, "z", c, c), *_delivery(5, "bad", a, "x")], LINES
    )
    day = dt.date(2026, 2, 2)
    old = [("B", day, 4, None, 1.0, 0)] * 3 + [("B", day, 4, float("nan"), 1.0, 0)] * 2 + [("B", day, 5, 1.0, 1.0, 0)]
    table = f"hist_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(old, HISTORY).write.option("path", str(tmp_path / table)).saveAsTable(table)
    for _ in range(2):
        found = sorted((r.hour, str(r.temperature_c)) for r in L.reconcile(lines, table, str(tmp_path / "new")).collect())
        assert found == [(3, "1.0"), (3, "1.0"), (4, "None"), (4, "nan"), (4, "nan"), (5, "1.0"), (5, "1.0")]


def test_reconcile_sends_no_delivery_whole_to_every_task(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame(_delivery(1, "a", "B,2026-02-02,3,1,1,0"), LINES)
    monkeypatch.setattr(L, "replace_rows", lambda df, table, root: df)
    plan = L.reconcile(lines, _history_table(spark, tmp_path), "")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
