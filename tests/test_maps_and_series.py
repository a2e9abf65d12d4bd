"""City series and weather maps against plain loops over rows made up for the tests."""

import datetime as dt
import math
import random

from hourcast.operators.city_series import fill_gaps
from hourcast.operators.grid import daily_map

DAY = dt.date(2026, 3, 1)


def test_gaps_are_filled_on_a_straight_line(spark):
    rng = random.Random(6)
    known = {}
    for city in ("A", "a", ""):
        t = rng.randrange(24)
        for _ in range(250):
            known[city, t] = (rng.choice([None, rng.uniform(-9, 9)]), float(rng.randrange(700, 760)))
            t += rng.choice([1, 1, 2, 3, 6, 7, 8, 30])
    place = lambda t: (DAY + dt.timedelta(days=t // 24), t % 24)
    rows = [(c, *place(t), *v, 1) for (c, t), v in known.items()]
    want = {(c, *place(t), False): v for (c, t), v in known.items()}
    for (c, t), v in known.items():
        for gap in range(1, 7):
            after = known.get((c, t + gap + 1))
            if after and not any((c, t + i) in known for i in range(1, gap + 1)):
                for i in range(1, gap + 1):
                    want[c, *place(t + i), True] = tuple(None if a is None or b is None else a + (b - a) * i / (gap + 1) for a, b in zip(v, after))
    df = spark.createDataFrame(rows, "city string, dt date, hour smallint, temperature_c double, pressure double, is_rainy int")
    got = fill_gaps(df).collect()
    assert len(got) == len(want)
    for r in got:
        for x, y in zip((r.temperature_c, r.pressure), want[r.city, r.dt, r.hour, r.filled]):
            assert (x is None) == (y is None) and (x is None or abs(x - y) < 1e-9)
        assert r.is_rainy == (None if r.filled else 1)


def _km(a, b):
    (p, x), (q, y) = (map(math.radians, point) for point in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_map_equals_a_loop_over_all_grid_points(spark):
    rng = random.Random(9)
    places = [(55.7, 37.6), (55.0, 38.0), (55.0, 38.0), (0.2, 179.9), (-0.4, -179.7), (89.6, 12.3), (-90.0, 5.0), (60.0, 180.0), (88.3, -100.2), (200.0, 5.0), (None, 1.0), (1.0, float("nan"))]
    temps = {i: [rng.uniform(-20, 20) for _ in range(3)] for i in range(len(places))}
    temps[0] += [float("nan"), None]
    hourly = spark.createDataFrame([(i, DAY, t) for i, ts in temps.items() for t in ts] + [(3, DAY + dt.timedelta(1), None)], "loc_ord long, dt date, temperature_c double")
    locations = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "loc_ord long, lat double, lon double")
    want = {}
    for lat in range(-90, 91):
        for lon in range(-180, 180):
            near = [(_km(p, (lat, lon)), i) for i, p in enumerate(places[:9])]
            near = [(0.0 if d < 1e-6 else d, i) for d, i in near if d <= 200]
            near_or_on = [x for x in near if x[0] == 0] or near
            if near:
                weights = [1 / d**2 if d else 1 for d, _ in near_or_on]
                usable = [[t for t in temps[i] if t is not None and t == t] for _, i in near_or_on]
                want[lat, lon] = (len(near), *(sum(w * f(u) for w, u in zip(weights, usable)) / sum(weights) for f in (min, max)))
    got = {(r.lat, r.lon): (r.n_locations, r.low, r.high) for r in daily_map(hourly, locations).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for k in want for x, y in zip(got[k], want[k]))
