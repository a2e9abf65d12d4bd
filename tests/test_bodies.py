"""Bodies that nearly are JSON objects, and numbers sent as text.  All of them are made up for the test."""

import datetime as dt

import pytest

from hourcast.operators import payloads as P
from hourcast.plans import snapshot as S
from hourcast.schemas import PAYLOADS


def _body(prec="0.5", temp="3"):
    hour = '{"hour": 1, "temp": %s, "pressure_mm": 700, "prec_strength": %s}' % (temp, prec)
    return '{"geo_object": {"locality": {"name": "A"}}, "forecasts": [{"date": "2026-03-09", "hours": [%s]}]}' % hour


GOOD = _body()
MALFORMED = [
    GOOD + "]}", GOOD + "]} junk", GOOD + ']}{"x": 1}', GOOD + '],"b":[' + GOOD, GOOD + "}", GOOD + ',"x":1', GOOD + GOOD,
    GOOD + "," + GOOD, GOOD[:-5], GOOD + " x", "", "[" + GOOD + "]",
]


def _rows(spark, bodies):
    return spark.createDataFrame([(1, i, 200, dt.datetime(2026, 3, 9), b) for i, b in enumerate(bodies)], PAYLOADS)


def test_only_whole_objects_are_valid(spark):
    fine = [GOOD, " \n" + GOOD + "\t\n", _body(temp="NaN")]
    got = P.validate_payloads(_rows(spark, MALFORMED + fine)).orderBy("loc_ord").collect()
    assert [r.reason for r in got] == ["json"] * len(MALFORMED) + [None] * len(fine)


@pytest.mark.parametrize("body", MALFORMED[:4])
def test_refresh_fails_on_a_body_that_closes_its_context(spark, tmp_path, body):
    with pytest.raises(S.InvalidRun):
        S.refresh_snapshot(_rows(spark, [GOOD, body]), 1, "snapshot_of_bodies", str(tmp_path))


def test_quoted_measures_are_no_numbers(spark):
    quoted = ['"5"', '"NaN"', '"Infinity"', '"-INF"']
    rejected = P.validate_payloads(_rows(spark, [_body(prec=q) for q in quoted])).collect()
    assert {r.reason for r in rejected} == {"prec_strength"}
    hours = P.explode_hours(_rows(spark, [_body(temp=q) for q in quoted])).collect()
    assert [r.temp for r in hours] == [None] * len(quoted)


def test_quarantine_keeps_rejected_rows_as_they_are(spark):
    rows = _rows(spark, [GOOD, *MALFORMED, GOOD])
    clean, bad = P.quarantine(rows)
    assert sorted(r.loc_ord for r in clean.collect()) == [0, len(MALFORMED) + 1]
    assert [(r.body, r.reason) for r in bad.orderBy("loc_ord").collect()] == [(b, "json") for b in MALFORMED]
