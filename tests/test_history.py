import os
import uuid

import duckdb
import pytest

from hourcast.jobs import history as HJ
from hourcast.jobs import forecasts as FJ
from hourcast.jobs import deliveries as DJ
from hourcast.operators import deliveries as D
from hourcast.operators import history as H
from hourcast.operators import requests as Q
from hourcast.operators import runs as R
from hourcast.plans import history_rewrite as W
from tests.compare import assert_same_bag

TABLES = ["weather_history", "weather_snapshot", "locations", "fetch_runs", "forecast_payloads", "delivered_lines"]

CASES = [
    (HJ.daily_city_summary, H.DAILY_CITY_SUMMARY_SQL),
    (HJ.rainy_hours_by_city, H.RAINY_HOURS_BY_CITY_SQL),
    (HJ.history_exact_duplicates, H.HISTORY_EXACT_DUPLICATES_SQL),
    (HJ.history_nan_to_null, H.HISTORY_NAN_TO_NULL_SQL),
    (HJ.history_by_dt, H.HISTORY_ROWS_SQL),
    (HJ.top_rainy_cities, H.TOP_RAINY_CITIES_SQL),
    (HJ.key_violations, H.KEY_VIOLATIONS_SQL),
    (HJ.preview, H.PREVIEW_SQL),
    (HJ.scan_table, H.SNAPSHOT_ROWS_SQL),
    (HJ.publish_snapshot, H.SNAPSHOT_ROWS_SQL),
    (HJ.write_csv, H.WRITE_CSV_SQL),
    (HJ.write_csv_indexed, H.WRITE_CSV_INDEXED_SQL),
    (FJ.build_requests, Q.BUILD_REQUESTS_SQL),
    (FJ.validate_locations, Q.VALIDATE_LOCATIONS_SQL),
    (FJ.late_payloads, R.LATE_PAYLOADS_SQL),
    (DJ.require_rows, D.REQUIRE_ROWS_SQL),
    (HJ.history_city_spellings, H.HISTORY_CITY_SPELLINGS_SQL),
    (HJ.approx_heavy_cities, H.HEAVY_CITIES_SQL),
    (DJ.redelivered_files, D.REDELIVERED_FILES_SQL),
]


def _duck(data_root, sf, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_root, sf, t + '.parquet')}'")
    rows = con.execute(sql).fetchall()
    return [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in rows]


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, sf, job, sql):
    got = job(spark, os.path.join(data_root, sf)).collect()
    assert_same_bag(got, _duck(data_root, sf, sql))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("rewrite,sql", [(W.remove_repeats, H.HISTORY_DISTINCT_SQL), (W.repair_history, H.REPAIR_HISTORY_SQL)])
def test_rewrites_replace_the_table_and_change_nothing_twice(spark, data_root, tmp_path, sf, rewrite, sql):
    history = spark.read.parquet(os.path.join(data_root, sf, "weather_history.parquet"))
    table = f"rewritten_{uuid.uuid4().hex[:10]}"
    history.write.option("path", str(tmp_path / "first")).saveAsTable(table)
    for _ in range(2):
        rewrite(spark, table, str(tmp_path / "later"))
        assert_same_bag(spark.table(table).collect(), _duck(data_root, sf, sql))
    history.limit(1).write.insertInto(table)
    assert spark.table(table).count() == len(_duck(data_root, sf, sql)) + min(1, history.count())


def test_approximations_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = dict(_duck(data_root, "sf0.01", "SELECT dt, count(DISTINCT city) FROM weather_history GROUP BY dt"))
    for r in HJ.approx_distinct_cities_per_day(spark, tables).collect():
        assert abs(r.approx_cities - exact[r.dt]) <= max(1, round(0.05 * exact[r.dt]))
    counts = dict(_duck(data_root, "sf0.01", "SELECT city, count(*) FROM weather_history WHERE city IS NOT NULL GROUP BY city"))
    n = sum(_duck(data_root, "sf0.01", "SELECT count(*) FROM weather_history")[0])
    heavy = {r.city: r.approx_rows for r in HJ.approx_heavy_cities(spark, tables).collect()}
    assert all(c in heavy for c, k in counts.items() if k >= 0.02 * n)
    assert all(counts[c] >= 0.005 * n and abs(k - counts[c]) <= 0.001 * n for c, k in heavy.items())


def test_quantiles_within_rank_bounds(spark, data_root):
    import math

    tables = os.path.join(data_root, "sf0.01")
    vals = {}
    for city, t in _duck(data_root, "sf0.01", "SELECT city, temperature_c FROM weather_history WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)"):
        vals.setdefault(city, []).append(t)
    for r in HJ.approx_temperature_quantiles(spark, tables).collect():
        v = sorted(vals.get(r.city, []))
        assert r.n_values == len(v)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not v:
                assert got is None
                continue
            want_rank = max(1, math.ceil(q * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            tol = max(1, 0.01 * len(v))
            assert any(abs(k - want_rank) <= tol for k in ranks), (r.city, q, got, want_rank, len(v), ranks[:3])
