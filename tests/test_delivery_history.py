import datetime as dt
import json

import pytest

from hourcast.operators import delivery_history as V
from hourcast.operators import history as H
from hourcast.operators.requests import build_requests
from hourcast.operators.runs import rain_spells
from hourcast.plans import snapshot as S
from hourcast.schemas import DELIVERED_LINES, HISTORY, LOCATIONS, PAYLOADS, SNAPSHOT
from hourcast.sources import csv_io

HEADER = "City,dt,hour,temperature_c,pressure,is_rainy"
DAY = dt.date(2026, 3, 2)


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 23, 30)


def _lines(spark, *files):
    """Made-up deliveries, each (file_id, day delivered, data lines)."""
    rows = [(f, n, line, f"{f}.csv", _at(day)) for f, day, data in files for n, line in enumerate([HEADER, *data], 1)]
    return spark.createDataFrame(rows, DELIVERED_LINES)


@pytest.fixture(scope="module")
def deliveries(spark):
    return _lines(
        spark,
        (1, 1, ["X,2026-03-02,5,1.0,700,0", "X,2026-03-02,6,1.0,,0", ",2026-03-02,5,1,1,1"]),
        (2, 2, ["X,2026-03-02,5,3.0,700,1", "X,2026-03-02,6,1.0,,0"]),
        (3, 3, ["X,2026-03-02,5,9,9,9", "X,2026-03-02,5,1.0,700,0", "X,2026-03-02,5,1.0,700,0"]),
        (4, 4, ["X,2026-03-02,5,NaN,700,0"]),  # rejected
    )


def test_versions_extend_over_equal_values_and_return(deliveries):
    rows = V.forecast_versions(deliveries).orderBy("hour", "valid_from")
    found = [(r.hour, r.temperature_c, r.valid_from, r.valid_to) for r in rows.collect()]
    assert found == [(5, 1.0, _at(1), _at(2)), (5, 3.0, _at(2), _at(3)), (5, 1.0, _at(3), None), (6, 1.0, _at(1), None)]


def test_error_by_days_ahead_of_the_utc_delivery_date(spark, deliveries):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {r[0]: tuple(r)[1:] for r in V.forecast_error_by_lead(deliveries).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {1: (2, 2, 0.0, 0.0, 1.0), 0: (2, 1, 2.0, 2.0, 0.0), -1: (3, 0, None, None, None)}


def test_audit_counts_missing_and_repeated_loads(spark, deliveries):
    a, b, c = ("X", DAY, 5, 1.0, 700.0, 0), ("X", DAY, 6, 1.0, None, 0), ("X", DAY, 5, 9.0, 9.0, 9)
    history = spark.createDataFrame([a, a, a, a, b, b, c, c, (None, DAY, 5, 1.0, 1.0, 1), (None, DAY, 5, 1.0, 1.0, 1)], HISTORY)
    found = {tuple(r) for r in V.audit_loads(deliveries, history).collect()}
    assert found == {(1, 3, 0, 2), (2, 2, 1, 0), (3, 3, 0, 2)}


def test_drift_compares_only_usable_temperatures(spark, deliveries):
    rows = [(1, "X", DAY, 5, 2.0, 1.0, 0), (1, "X", DAY, 5, -1.0, 1.0, 0), (2, "X", DAY, 6, float("nan"), 1.0, 0), (3, None, DAY, 5, 1.0, 1.0, 0)]
    found = {tuple(r) for r in V.snapshot_drift(spark.createDataFrame(rows, SNAPSHOT), deliveries).collect()}
    assert found == {("X", DAY, 3, 2, -0.5, 1.5, 2.0), (None, DAY, 1, 0, None, None, None)}


def test_one_spelling_per_city(spark):
    names = ["Орёл", " орёл", "орёл ", "ОРЁЛ", "b", "B", "b c", "b  c", None]
    rows = spark.createDataFrame([(n, DAY, i, float("nan"), None, 0) for i, n in enumerate(names)], HISTORY)
    found = {r.hour: (r.city, r.temperature_c) for r in H.repaired(rows).collect()}
    assert found == {i: (n, None) for i, n in enumerate(["орёл"] * 4 + ["B", "B", "b c", "b  c", None])}


def _body(hours: list, city: str = "X") -> str:
    days = [{"date": d, "hours": [{"hour": h, "temp": 1, "pressure_mm": 2, "prec_strength": p} for h, p in of]} for d, of in hours]
    return json.dumps({"geo_object": {"locality": {"name": city}}, "forecasts": days})


def test_rain_spells_cross_midnight_and_end_at_gaps(spark):
    body = _body([("2026-03-02", [(22, 0.5), (23, 2), (24, 3), (22, 0)]), ("2026-03-03", [(2, 1), (0, 0.25), (3, 0)])])
    payloads = spark.createDataFrame([(7, 1, 200, _at(1), body), (7, 2, 500, _at(1), body), (6, 3, 200, _at(1), body)], PAYLOADS)
    found = {tuple(r) for r in rain_spells(payloads, 7).collect()}
    later = dt.date(2026, 3, 3)
    assert found == {(1, "X", DAY, 22, later, 0, 3, 2), (1, "X", later, 2, later, 2, 1, 1)}
    assert rain_spells(payloads, None).count() == 0


def test_a_cycle_publishes_what_it_fetched_and_keeps_the_old_snapshot_on_failure(spark, tmp_path):
    places = spark.createDataFrame([(2, "b", 1.0, 1.0), (1, "a", 2.0, 2.0)], LOCATIONS)
    good = _body([("2026-03-02", [(0, 0), (1, 1)])])

    def run(run_id: int, answers: dict):
        def reply(url, params, headers, timeout):
            return (200, answers[params["lat"]]) if headers == {"key": "made-up"} else (403, None)

        return S.fetch_and_publish(build_requests(places), "https://forecast.invalid", {"key": "made-up"}, str(tmp_path / "landing"),
                                   str(tmp_path / "markers"), run_id, "cycle_test", str(tmp_path / "root"), reply)

    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        want = [(i + 1, "X", h) for i, h in enumerate([0, 1, 0, 1])]
        assert sorted((r.id, r.city, r.hour) for r in run(1, {1.0: good, 2.0: good}).collect()) == want
        with pytest.raises(S.InvalidRun):
            run(2, {1.0: good, 2.0: "{}"})
        assert sorted((r.id, r.city, r.hour) for r in spark.table("cycle_test").collect()) == want
        assert sorted(r.run_id for r in spark.read.parquet(str(tmp_path / "markers")).collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _csv(tmp_path, text: str) -> str:
    path = tmp_path / "one.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_scan_csv_types_whole_files(spark, tmp_path):
    rows = csv_io.scan_csv(spark, _csv(tmp_path, f'{HEADER}\r\n" a,""b""",2026-03-02,5,-1.5,,1\r\n,,,,,\r\n')).collect()
    assert [tuple(r) for r in rows] == [(' a,"b"', DAY, 5, -1.5, None, 1), (None,) * 6]


@pytest.mark.parametrize("line", ["", "X,2026-03-02,5,NaN,1,1", "X,2026-03-02,5,1e2,1,1", "X,2026-03-02,5,7d,1,1", "X,2026-03-02,5,1,1", "X,2026-3-2,5,1,1,1"])
def test_scan_csv_fails_on_bad_lines(spark, tmp_path, line):
    with pytest.raises(Exception, match="another length"):
        csv_io.scan_csv(spark, _csv(tmp_path, f"{HEADER}\n{line}\nX,2026-03-02,5,1,1,1\n")).count()


def test_scan_csv_strings_keeps_every_line(spark, tmp_path):
    rows = csv_io.scan_csv_strings(spark, _csv(tmp_path, ',a\n1," x"\n\n,a\n2\n'))
    assert rows.columns == ["row_index", "a"]
    assert [tuple(r) for r in rows.collect()] == [("1", " x"), (None, None), (None, "a"), ("2", None)]
    with pytest.raises(Exception, match="more fields"):
        csv_io.scan_csv_strings(spark, _csv(tmp_path, "a\n1,2\n")).collect()
