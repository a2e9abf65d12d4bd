"""Inputs at the edge of the payload and CSV rules.  All texts are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.functions import split_csv_line, strip_cr
from hourcast.jobs import history as history_jobs
from hourcast.operators import deliveries, payloads, runs
from hourcast.schemas import HISTORY, PAYLOADS
from hourcast.sources import csv_io
from hourcast.sources.fetch import fetch_forecasts
from hourcast.streaming import jobs as streams

BODY = '{"geo_object":{"locality":{"name":"X"}},"forecasts":[{"date":"2026-03-09","hours":[{"hour":1,"temp":2,"prec_strength":0.5}]}]}'


@pytest.mark.parametrize("body,reason", [
    (BODY, None),
    (BODY + "\n" * 40, None),
    ("  " + BODY.replace('"temp":2', '"temp":NaN'), None),
    (BODY.replace('"X"', '"Infinity \\" INF"'), None),
    (BODY + "}", "json"),
    (BODY + ' {"x":1}', "json"),
    (BODY + "," + BODY, "json"),
    (BODY + " junk }", "json"),
    (BODY[:-1], "json"),
    ("[" + BODY + "]", "json"),
    ("", "json"),
    (BODY.replace('"temp":2', '"temp":Infinity'), "json"),
    ('{"forecasts": 5}', "forecasts"),
    ('{"forecasts": 5} junk }', "json"),
])
def test_a_body_is_one_json_object(spark, body, reason):
    rows = spark.createDataFrame([(1, 1, 200, dt.datetime(2026, 3, 9), body)], PAYLOADS)
    assert payloads.validate_payloads(rows).first().reason == reason


@pytest.mark.parametrize("line,fields", [
    (",".join(['"a"'] * 20_000), ["a"] * 20_000),
    ('"' + '""' * 20_000 + '",b', ['"' * 20_000, "b"]),
    ('"a"b,c', ['"a"b', "c"]),
    ("a,\r\r", ["a", "\r"]),
])
def test_long_and_odd_lines(spark, line, fields):
    rows = spark.createDataFrame([(line,)], "line string")
    assert rows.select(split_csv_line(strip_cr(F.col("line")))).first()[0] == fields


def test_a_file_without_its_header_is_rejected(spark):
    when = dt.datetime(2026, 3, 1)
    lines = [(1, 2, "X,2026-03-01,1,2,3,0", "a.csv", when), (2, 1, "City,dt,hour,temperature_c,pressure,is_rainy", "b.csv", when), (2, 2, "X,2026-03-01,1,2,3,0", "b.csv", when)]
    rows = spark.createDataFrame(lines, "file_id long, line_no int, line string, file_name string, delivered_at timestamp")
    found = {r.file_id: (r.data_lines, r.verdict, r.reason) for r in deliveries.validate_deliveries(rows).collect()}
    assert found == {1: (1, "rejected", "unknown_column"), 2: (1, "accepted", None)}


def test_empty_null_and_nan_survive_csv(spark, tmp_path):
    rows = [("", None, 1, float("nan"), None, 1), (None, dt.date(2026, 3, 1), None, -0.5, 1.0, None), (' a,"b"\nc ', None, 2, None, None, 0)]
    rows += [("\u0001" * n, None, n, None, None, 0) for n in (1, 2, 3)] + [("\u0001\n", None, 4, None, None, 0)]
    table = spark.createDataFrame(rows, HISTORY).withColumnRenamed("city", "City")
    csv_io.write_csv(table, str(tmp_path / "out"))
    back = csv_io.read_written(spark, str(tmp_path / "out"), table.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_history_by_day_without_rows_or_days(spark, tmp_path):
    for k, rows in enumerate(([], [("X", None, 1, 1.0, 1.0, 0)])):
        folder = str(tmp_path / str(k))
        spark.createDataFrame(rows, HISTORY).write.parquet(f"{folder}/weather_history.parquet")
        back = history_jobs.history_by_dt(spark, folder)
        assert back.schema["dt"].dataType == HISTORY["dt"].dataType and back.count() == len(rows)


def test_hour_gaps_over_the_whole_range(spark):
    body = BODY.replace('{"hour":1,', '{"hour":-5,"prec_strength":0},{"hour":32767,')
    rows = spark.createDataFrame([(1, 1, 200, dt.datetime(2026, 3, 9), body)], PAYLOADS)
    assert runs.hour_gaps(rows, 1).first().missing == 32771


def test_fetched_runs_reach_the_snapshot_stream(spark, tmp_path):
    """A stand-in answers the requests; the session's zone is not UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        requests = spark.createDataFrame([(1, 1.0, 2.0, "ru_RU", 7, True, True)], "loc_ord long, lat double, lon double, lang string, limit int, hours boolean, extra boolean")
        landing, markers = str(tmp_path / "run5"), str(tmp_path / "markers")
        landed = fetch_forecasts(requests, "https://forecast.invalid", {}, landing, 5, transport=lambda *_: (200, BODY), partitions=1, markers_path=markers)
        age = landed.select(F.unix_seconds(F.current_timestamp()) - F.unix_seconds("fetched_at")).first()[0]
        assert 0 <= age < 600
        streams.stream_snapshot(spark, markers, landed, "fetched_snapshot", str(tmp_path / "root"), str(tmp_path / "checkpoint")).awaitTermination()
        assert [r.city for r in streams.published_snapshot(spark, str(tmp_path / "root")).collect()] == ["X"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
