import os
from collections import defaultdict

import duckdb
import pytest

from hourcast.operators import deliveries as D
from tests import model
from tests.compare import assert_same_bag


def _files(data_root, sf):
    path = os.path.join(data_root, sf, "delivered_lines.parquet")
    files = defaultdict(list)
    for f, n, line in duckdb.sql(f"SELECT file_id, line_no, line FROM '{path}'").fetchall():
        files[f].append((n, line))
    return files


def _lines(spark, data_root, sf):
    return spark.read.parquet(os.path.join(data_root, sf, "delivered_lines.parquet"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_verdicts_match_model(spark, data_root, sf):
    want = [(f, n, r) for f, lines in _files(data_root, sf).items() for n, r, _ in [model.file_verdict(lines)]]
    got = D.validate_deliveries(_lines(spark, data_root, sf)).select("file_id", "data_lines", "reason").collect()
    assert_same_bag(got, want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_accepted_rows_match_model(spark, data_root, sf):
    want = []
    for lines in _files(data_root, sf).values():
        _, reason, rows = model.file_verdict(lines)
        if reason is None:
            want += rows
    got = D.accepted_rows(_lines(spark, data_root, sf)).select(*model.TARGETS).collect()
    assert_same_bag(got, want)


def test_made_up_headers(spark):
    # Made-up delivered files: reordered mixed-case header, index column, unknown column.
    rows = [
        (1, 1, "hour,CITY,Dt,is_rainy,Temperature_C", "a.csv"),
        (1, 2, '3," X, Y ",2026-02-01,1,-6.5', "a.csv"),
        (2, 1, ",City,date,hour,temperature_c,pressure,is_rainy", "b.csv"),
        (2, 2, "0,Z,2026-02-01,4,-13,747,0\r", "b.csv"),
        (3, 1, "City,dt,hour,humidity", "c.csv"),
        (3, 2, "Q,2026-02-01,4,80", "c.csv"),
        (4, 1, "City,dt,hour", "d.csv"),
    ]
    import datetime as dt

    df = spark.createDataFrame([r + (dt.datetime(2026, 2, 2),) for r in rows],
                               "file_id bigint, line_no int, line string, file_name string, delivered_at timestamp")
    verdicts = {r.file_id: r.reason for r in D.validate_deliveries(df).collect()}
    assert verdicts == {1: None, 2: None, 3: "unknown_column", 4: "no_rows"}
    got = sorted(tuple(r) for r in D.accepted_rows(df).select(*model.TARGETS).collect())
    assert got == [(" X, Y ", dt.date(2026, 2, 1), 3, -6.5, None, 1), ("Z", dt.date(2026, 2, 1), 4, -13.0, 747.0, 0)]
    align = {(r.file_id, r.target): r.source for r in D.align_columns(df).collect()}
    assert align[(1, "city")] == 2 and align[(1, "pressure")] is None and align[(2, "dt")] == 3
    assert align[(3, None)] == 4
