"""Brute-force checks of the remaining jobs over the real tables."""

import os
from collections import defaultdict

import duckdb
import pytest

from hourcast.jobs import deliveries as DJ
from hourcast.jobs import forecasts as FJ
from hourcast.jobs import snapshot as SJ
from tests import model
from tests.compare import assert_same_bag

SCALES = ["sf0.01", "odd"]


def _sql(data_root, sf, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{os.path.join(data_root, sf, table + '.parquet')}'").fetchall()


def _valid(data_root, sf):
    rows = _sql(data_root, sf, "forecast_payloads", "run_id, loc_ord, status, fetched_at, body")
    return rows, [r for r in rows if model.reason(r[2], r[4]) is None]


@pytest.mark.parametrize("sf", SCALES)
def test_day_and_hour_explosions(spark, data_root, sf):
    rows, valid = _valid(data_root, sf)
    days = []
    for r, l, s, f, b in rows:
        d = model.load(b)
        if d is None or not isinstance(d.get("forecasts"), list):
            continue
        for i, day in enumerate(d["forecasts"]):
            hours = day.get("hours") if isinstance(day, dict) else None
            days.append((r, l, i, day.get("date") if isinstance(day, dict) else None,
                         len(hours) if isinstance(hours, list) else None))
    assert_same_bag(FJ.explode_days(spark, os.path.join(data_root, sf)).collect(), days)
    hours, rain = [], []
    for r, l, s, f, b in valid:
        d = model.load(b)
        for i, day in enumerate(d["forecasts"]):
            for j, h in enumerate(day["hours"]):
                p = float(h["prec_strength"])
                hours.append((r, l, i, j, model.hour_value(h["hour"]), model.measure(h.get("temp")),
                              model.measure(h.get("pressure_mm")), p))
                rain.append((r, l, i, j, p, int(p + 0.75)))
    assert_same_bag(FJ.explode_hours(spark, os.path.join(data_root, sf)).collect(), hours)
    assert_same_bag(FJ.rain_indicator(spark, os.path.join(data_root, sf)).collect(), rain)


@pytest.mark.parametrize("sf", SCALES)
def test_union_of_two_runs(spark, data_root, sf):
    _, valid = _valid(data_root, sf)
    want = []
    for run in (7, 8):
        for r, l, s, f, b in valid:
            if r == run:
                want += [(r, l) + h[2:] for h in model.hourly(b)]
    assert_same_bag(FJ.union_forecasts(spark, os.path.join(data_root, sf)).collect(), want)
    twice = [(r, l) + h[2:] for r, l, s, f, b in valid if r == 8 for h in model.hourly(b)] * 2
    assert_same_bag(FJ.union_forecasts(spark, os.path.join(data_root, sf), 8, 8).collect(), twice)


def test_export_matches_model(spark, data_root):
    _, valid = _valid(data_root, "sf0.01")
    run = max(r[0] for r in _sql(data_root, "sf0.01", "fetch_runs", "run_id"))
    ordered = sorted((p for p in valid if p[0] == run), key=lambda p: (p[1], p[3], p[4]))
    rows = [h[2:] for p in ordered for h in model.hourly(p[4])]
    want = [(i,) + r for i, r in enumerate(rows)]
    assert_same_bag(SJ.export_forecasts(spark, os.path.join(data_root, "sf0.01")).collect(), want)


def _files(data_root, sf):
    files = defaultdict(list)
    meta = {}
    for f, n, line, name, at in _sql(data_root, sf, "delivered_lines", "file_id, line_no, line, file_name, delivered_at"):
        files[f].append((n, line))
        meta[f] = (name, at.replace(tzinfo=None))
    return files, meta


@pytest.mark.parametrize("sf", SCALES)
def test_cast_and_align_match_model(spark, data_root, sf):
    files, _ = _files(data_root, sf)
    cast, align = [], []
    for f, lines in files.items():
        lines.sort()
        header = model.split(lines[0][1])
        names = [c.lower() for c in header]
        index = names and names[0] in ("", "row_index")
        src, unknown = {}, []
        for i, n in enumerate(names):
            if i == 0 and index:
                continue
            t = "dt" if n == "date" else n
            if t in model.TARGETS:
                src.setdefault(t, i)
            else:
                unknown.append(i + 1)
        align += [(f, t, src[t] + 1 if t in src else None) for t in model.TARGETS] + [(f, None, u) for u in unknown]
        if unknown:
            continue
        for n, l in lines[1:]:
            fields = model.split(l)
            if len(fields) != len(header):
                continue
            vals, bad = [], False
            for t in model.TARGETS:
                v, b = model.convert(t, fields[src[t]] if t in src else None)
                vals.append(v)
                bad |= b
            cast.append((f, n, *vals, bad))
    assert_same_bag(DJ.align_columns(spark, os.path.join(data_root, sf)).collect(), align)
    assert_same_bag(DJ.cast_columns(spark, os.path.join(data_root, sf)).collect(), cast)


@pytest.mark.parametrize("sf", SCALES + ["sf0.1"])
def test_latest_delivery_and_redeliveries_match_model(spark, data_root, sf):
    files, meta = _files(data_root, sf)
    best = {}
    for f, lines in files.items():
        _, reason, rows = model.file_verdict(lines)
        if reason is not None:
            continue
        data = sorted(lines)[1:]
        for (n, _), row in zip(data, rows):
            if row[0] is None or row[1] is None or row[2] is None:
                continue
            rank = (meta[f][1], f, n)
            k = row[:3]
            if k not in best or rank > best[k][0]:
                best[k] = (rank, row + (f, meta[f][1]))
    assert_same_bag(DJ.history_latest_delivery(spark, os.path.join(data_root, sf)).collect(), [v[1] for v in best.values()])
    by_name = defaultdict(dict)
    for f, lines in files.items():
        by_name[meta[f][0]][f] = (frozenset(lines), meta[f][1])
    red = []
    for name, fs in by_name.items():
        if len(fs) >= 2:
            ats = [v[1] for v in fs.values()]
            red.append((name, len(fs), min(ats), max(ats), len({v[0] for v in fs.values()}) == 1))
    assert_same_bag(DJ.redelivered_files(spark, os.path.join(data_root, sf)).collect(), red)
