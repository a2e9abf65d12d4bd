import os

import duckdb
import pytest
from pyspark.sql import functions as F

from hourcast.operators import payloads as P
from hourcast.schemas import PAYLOADS
from tests import model
from tests.compare import assert_same_bag

SCALES = ["sf0.01", "odd"]


def _rows(data_root, sf):
    path = os.path.join(data_root, sf, "forecast_payloads.parquet")
    return duckdb.sql(f"SELECT run_id, loc_ord, status, fetched_at, body FROM '{path}'").fetchall()


def _spark_payloads(spark, data_root, sf):
    return spark.read.parquet(os.path.join(data_root, sf, "forecast_payloads.parquet"))


@pytest.mark.parametrize("sf", SCALES)
def test_validate_matches_model(spark, data_root, sf):
    want = [(r, l, model.reason(s, b)) for r, l, s, _, b in _rows(data_root, sf)]
    got = P.validate_payloads(_spark_payloads(spark, data_root, sf)).select("run_id", "loc_ord", "reason").collect()
    assert_same_bag(got, want)


@pytest.mark.parametrize("sf", SCALES)
def test_project_hourly_matches_model(spark, data_root, sf):
    want = []
    for r, l, s, _, b in _rows(data_root, sf):
        if model.reason(s, b) is None:
            want += [(r, l) + h for h in model.hourly(b)]
    got = P.project_hourly(_spark_payloads(spark, data_root, sf)).collect()
    assert_same_bag(got, want)


@pytest.mark.parametrize("sf", SCALES)
def test_parse_report_matches_model(spark, data_root, sf):
    want = [(r, l) + model.parse_report(b) for r, l, s, _, b in _rows(data_root, sf)]
    got = P.parse_report(_spark_payloads(spark, data_root, sf)).collect()
    assert_same_bag(got, want)


# Bodies below are made up for the test; each triggers one rule.
GOOD_HOUR = '{"hour": "3", "temp": 1, "pressure_mm": 700, "prec_strength": 0.25}'
CASES = [
    (200, '{"geo_object": {"locality": {"name": "A"}}, "forecasts": [{"date": "2024-01-01", "hours": [%s]}]}' % GOOD_HOUR, None),
    (503, '{"status": 503}', "status"),
    (None, None, "status"),
    (200, None, "json"),
    (200, '{"forecasts": [', "json"),
    (200, "[1, 2]", "json"),
    (200, '{"forecasts": []} trailing', "json"),
    (200, '{"error": "quota"}', "forecasts"),
    (200, '{"forecasts": {"a": 1}}', "forecasts"),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": null}]}', "hours"),
    (200, '{"forecasts": [{"date": "2024-01-01"}]}', "hours"),
    (200, '{"forecasts": [{"date": "2024-02", "hours": [%s]}]}' % GOOD_HOUR, "date"),
    (200, '{"forecasts": [{"date": "2024-02", "hours": []}]}', None),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [{"hour": "40000", "prec_strength": 0}]}]}', "hour"),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [{"hour": 2, "prec_strength": NaN}]}]}', "prec_strength"),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [{"hour": 2}]}]}', "prec_strength"),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [{"hour": 2, "prec_strength": "0.5"}]}]}', "prec_strength"),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [{"hour": 2, "prec_strength": 1}]}]}', "locality"),
    (200, '{"geo_object": {}, "forecasts": []}', None),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [5]}]}', "hour"),
    (200, '{"forecasts": [7]}', "hours"),
    (200, '{"forecasts": [{"date": "2024-01-01", "hours": [%s]}, "x"]}' % GOOD_HOUR, "hours"),
    (200, '{"geo_object": "x", "forecasts": [{"date": "2024-01-01", "hours": [%s]}]}' % GOOD_HOUR, "locality"),
    (200, '{"geo_object": {"locality": {"name": "A"}}, "forecasts": [{"date": "2024-01-01", "hours": [%s, {"hour": 4, "temp": "warm", "prec_strength": 0}]}]}' % GOOD_HOUR, None),
]


def test_rules_on_made_up_bodies(spark):
    import datetime as dt

    rows = [(1, i, s, dt.datetime(2026, 3, 9), b) for i, (s, b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, PAYLOADS)
    got = {r.loc_ord: r.reason for r in P.validate_payloads(df).collect()}
    for i, (s, b, want) in enumerate(CASES):
        assert got[i] == want, (b, got[i], want)
        if b is None or "trailing" in b:
            continue
        assert model.reason(s, b) == want


def test_flattening_has_no_exchange_and_no_python(spark, data_root):
    plan = P.project_hourly(_spark_payloads(spark, data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") >= 1


def test_repeated_rows_are_kept(spark, data_root):
    df = _spark_payloads(spark, data_root, "sf0.01").filter(F.col("run_id") == 8)
    doubled = df.unionByName(df)
    assert P.project_hourly(doubled).count() == 2 * P.project_hourly(df).count()


def test_parse_report_on_made_up_bodies(spark):
    import datetime as dt

    rows = [(1, i, s, dt.datetime(2026, 3, 9), b) for i, (s, b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, PAYLOADS)
    got = {r.loc_ord: (r.parsed, r.city, r.n_days, r.n_hours) for r in P.parse_report(df).collect()}
    for i, (s, b, _) in enumerate(CASES):
        if b is None or "trailing" in b:
            continue
        assert got[i] == model.parse_report(b), b
