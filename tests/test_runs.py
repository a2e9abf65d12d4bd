import os
from collections import defaultdict

import duckdb
import pytest

from hourcast.jobs import forecasts as J
from tests import model
from tests.compare import assert_same_bag

SCALES = ["sf0.01", "odd"]


def _read(data_root, sf, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{os.path.join(data_root, sf, table + '.parquet')}'").fetchall()


def _payloads(data_root, sf):
    return _read(data_root, sf, "forecast_payloads", "run_id, loc_ord, status, fetched_at, body")


def _marked(data_root, sf):
    return {r[0] for r in _read(data_root, sf, "fetch_runs", "run_id")}


def _chosen(rows, newest_run=False):
    """Per loc (and run unless newest_run): the valid payload with latest fetched_at, then smallest body."""
    best = {}
    for r, l, s, f, b in rows:
        if model.reason(s, b) is not None:
            continue
        key = l if newest_run else (l, r)
        rank = (-r if newest_run else 0, -f.timestamp(), b)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (r, l, f, b))
    return {k: v[1] for k, v in best.items()}


def _entries(body):
    first = {}
    for day_pos, hour_pos, city, dt, hour, t, p, rain in model.hourly(body):
        first.setdefault((dt, hour), (t, p, rain))
    return first


@pytest.mark.parametrize("sf", SCALES)
def test_latest_forecast_matches_model(spark, data_root, sf):
    want = []
    for l, (r, _, _, b) in _chosen(_payloads(data_root, sf), newest_run=True).items():
        want += [(l, r) + h for h in model.hourly(b)]
    assert_same_bag(J.latest_forecast_per_location(spark, os.path.join(data_root, sf)).collect(), want)


@pytest.mark.parametrize("sf", SCALES)
def test_revisions_match_model(spark, data_root, sf):
    marked = _marked(data_root, sf)
    chosen = _chosen([p for p in _payloads(data_root, sf) if p[0] in marked])
    runs = defaultdict(list)
    for (l, r) in chosen:
        runs[l].append(r)
    want = []
    for l, rs in runs.items():
        rs.sort()
        for prev, cur in zip(rs, rs[1:]):
            a, b = _entries(chosen[(l, prev)][3]), _entries(chosen[(l, cur)][3])
            for k in a.keys() & b.keys():
                ta, tb = a[k][0], b[k][0]
                want.append((l, k[0], k[1], prev, cur, ta, tb, None if ta is None or tb is None else tb - ta))
    assert_same_bag(J.forecast_revisions(spark, os.path.join(data_root, sf)).collect(), want)


@pytest.mark.parametrize("sf", SCALES)
def test_run_diff_matches_model(spark, data_root, sf):
    chosen = _chosen(_payloads(data_root, sf))
    side = {run: defaultdict(dict) for run in (7, 8)}
    for (l, r), (_, _, _, b) in chosen.items():
        if r in side:
            side[r][l] = _entries(b)
    want = []
    for l in side[7].keys() | side[8].keys():
        a, b = side[7].get(l, {}), side[8].get(l, {})
        for k in a.keys() | b.keys():
            x, y = a.get(k), b.get(k)
            change = "added" if x is None else "removed" if y is None else ("changed" if x != y else None)
            if change:
                want.append((l, k[0], k[1], change, x and x[0], y and y[0], x and x[2], y and y[2]))
    assert_same_bag(J.snapshot_run_diff(spark, os.path.join(data_root, sf)).collect(), want)


@pytest.mark.parametrize("sf", SCALES)
def test_status_by_run_matches_model(spark, data_root, sf):
    marked = _marked(data_root, sf)
    acc = defaultdict(lambda: [0, set(), 0, 0, 0, 0, 0])
    for r, l, s, f, b in _payloads(data_root, sf):
        a = acc[r]
        a[0] += 1
        a[1].add(l)
        a[2] += s == 200
        a[3] += s is None
        a[4] += s is not None and s != 200
        if model.reason(s, b) is None:
            a[5] += 1
            a[6] += len(model.hourly(b))
    want = [(r, a[0], len(a[1]), a[2], a[3], a[4], a[5], a[6], r in marked) for r, a in acc.items()]
    assert_same_bag(J.payload_status_by_run(spark, os.path.join(data_root, sf)).collect(), want)


@pytest.mark.parametrize("sf", SCALES)
def test_missing_locations_and_retries_match_model(spark, data_root, sf):
    marked = _marked(data_root, sf)
    locs = _read(data_root, sf, "locations", "loc_ord, location, lat, lon")
    seen, valid = defaultdict(set), defaultdict(set)
    for r, l, s, f, b in _payloads(data_root, sf):
        seen[r].add(l)
        if model.reason(s, b) is None:
            valid[r].add(l)
    want = [(r, l, name, "invalid" if l in seen[r] else "absent")
            for r in marked for l, name, _, _ in locs if l not in valid[r]]
    assert_same_bag(J.missing_locations_by_run(spark, os.path.join(data_root, sf)).collect(), want)
    newest = max(marked)
    retry = [(l, lat, lon, "ru_RU", 7, True, True) for l, _, lat, lon in locs if l not in valid[newest]]
    assert_same_bag(J.retry_requests(spark, os.path.join(data_root, sf)).collect(), retry)


@pytest.mark.parametrize("sf", SCALES)
def test_conflicts_and_gaps_match_model(spark, data_root, sf):
    rows = _payloads(data_root, sf)
    by_city = defaultdict(lambda: [set(), 0])
    for r, l, s, f, b in rows:
        if model.reason(s, b) is None:
            c = model.city_of(model.load(b))
            if c is None:
                continue
            by_city[c][0].add(l)
            by_city[c][1] += 1
    want = [(c, len(v[0]), v[1]) for c, v in by_city.items() if len(v[0]) >= 2]
    assert_same_bag(J.city_name_conflicts(spark, os.path.join(data_root, sf)).collect(), want)
    newest = max(_marked(data_root, sf))
    unique = {(r, l, s, f, b) for r, l, s, f, b in rows if r == newest and model.reason(s, b) is None}
    days = defaultdict(list)
    for r, l, s, f, b in unique:
        for h in model.hourly(b):
            days[(l, h[3])].append(h[4])
    gaps = []
    for (l, d), hours in days.items():
        n = len(set(hours))
        missing, repeated = max(hours) - min(hours) + 1 - n, len(hours) - n
        if missing > 0 or repeated > 0:
            gaps.append((l, d, min(hours), max(hours), n, missing, repeated))
    assert_same_bag(J.hour_gaps(spark, os.path.join(data_root, sf)).collect(), gaps)


@pytest.mark.parametrize("sf", SCALES)
def test_stale_locations_match_model(spark, data_root, sf):
    newest = max(_marked(data_root, sf))
    last = {}
    for r, l, s, f, b in _payloads(data_root, sf):
        if model.reason(s, b) is None:
            last[l] = max(last.get(l, r), r)
    want = [(l, name, last.get(l), newest) for l, name, _, _ in _read(data_root, sf, "locations", "loc_ord, location, lat, lon")
            if last.get(l) is None or last[l] < newest]
    assert_same_bag(J.stale_locations(spark, os.path.join(data_root, sf)).collect(), want)
