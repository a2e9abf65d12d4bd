import datetime as dt

from pyspark.sql.classic.dataframe import DataFrame

from hourcast.operators import deliveries as D
from hourcast.operators import ordering, selection
from hourcast.streaming import jobs as SJ
from tests.compare import assert_same_bag

# Made-up delivered CSV files: a plain one, an export form with an index and
# `date`, one with an unknown column and one with a bad hour.
FILES = {
    "a.csv": 'City,dt,hour,temperature_c,pressure,is_rainy\n"Мшанск, посёлок",2026-02-10,8,-1,743,1\nB,2026-02-10,9,-6.5,,0\n',
    "b.csv": ",City,date,hour,temperature_c,pressure,is_rainy\r\n0,C,2026-02-11,1,-13.0,747,2\r\n",
    "c.csv": "City,dt,hour,humidity\nD,2026-02-12,3,80\n",
    "d.csv": "City,dt,hour\nE,2026-02-12,40000\n",
}


def test_csv_folder_stream_loads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, rejected, ckpt = (str(tmp_path / n) for n in ("out", "rejected", "ckpt"))
    names = sorted(FILES)
    for name in names[:2]:
        (landing / name).write_bytes(FILES[name].encode("utf-8"))
    SJ.stream_csv_history(spark, str(landing), out, rejected, ckpt, max_files=1).awaitTermination()
    for name in names[2:]:
        (landing / name).write_bytes(FILES[name].encode("utf-8"))
    SJ.stream_csv_history(spark, str(landing), out, rejected, ckpt, max_files=1).awaitTermination()
    got = SJ.read_batches(spark, out, "city STRING").drop("batch").collect()
    want = [
        ("Мшанск, посёлок", dt.date(2026, 2, 10), 8, -1.0, 743.0, 1),
        ("B", dt.date(2026, 2, 10), 9, -6.5, None, 0),
        ("C", dt.date(2026, 2, 11), 1, -13.0, 747.0, 2),
    ]
    assert_same_bag(got, want)
    reasons = sorted(r.reason for r in SJ.read_batches(spark, rejected, "reason STRING").collect())
    assert reasons == ["bad_value", "unknown_column"]


def test_csv_files_become_lines(spark, tmp_path):
    (tmp_path / "x.csv").write_bytes(FILES["b.csv"].encode("utf-8"))
    files = spark.read.format("text").option("wholetext", "true").load(str(tmp_path)).select("value", "_metadata")
    lines = SJ.csv_files_as_lines(files)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, ",City,date,hour,temperature_c,pressure,is_rainy\r"), (2, "0,C,2026-02-11,1,-13.0,747,2\r")
    ]
    assert D.validate_deliveries(lines).first().verdict == "accepted"


def _body(city, hours):
    import json

    # A made-up forecast body with one day of hours.
    return json.dumps({"geo_object": {"locality": {"name": city}},
                       "forecasts": [{"date": "2024-01-01", "hours": [
                           {"hour": h, "temp": 1, "pressure_mm": 745, "prec_strength": 0} for h in hours]}]})


def test_snapshot_stream_ignores_older_and_keeps_last_good(spark, tmp_path):
    from hourcast.schemas import FETCH_RUNS, PAYLOADS

    t = dt.datetime(2026, 3, 9)
    payloads = spark.createDataFrame(
        [(1, 1, 200, t, _body("R1", [0])), (2, 1, 200, t, _body("R2", [0, 1])),
         (3, 1, 200, t, _body("R3", [0, 1, 2])), (4, 1, 503, t, '{"status": 503}')],
        PAYLOADS,
    )
    markers, root, ckpt = tmp_path / "markers", str(tmp_path / "root"), str(tmp_path / "ckpt")

    def deliver(run, minute):
        spark.createDataFrame([(run, t.replace(minute=minute), f"run={run}")], FETCH_RUNS).coalesce(1).write.mode(
            "append").parquet(str(markers))

    def run_stream():
        SJ.stream_snapshot(spark, str(markers), payloads, "stream_snapshot_test", root, ckpt).awaitTermination()
        return sorted((r.id, r.city) for r in SJ.published_snapshot(spark, root).collect())

    deliver(1, 1)
    deliver(3, 3)
    assert run_stream() == [(1, "R3"), (2, "R3"), (3, "R3")]
    deliver(2, 5)  # late marker of an older run
    assert run_stream() == [(1, "R3"), (2, "R3"), (3, "R3")]
    deliver(4, 7)  # newer run whose payload is invalid
    assert run_stream() == [(1, "R3"), (2, "R3"), (3, "R3")]


def test_hourly_stream_appends_once_and_quarantines(spark, tmp_path):
    from hourcast.operators import payloads as P
    from hourcast.schemas import PAYLOADS

    t = dt.datetime(2026, 3, 9)
    rows = [(8, 1, 200, t, _body("A", [0, 1])), (8, 2, 200, t, '{"forecasts": ['), (8, 3, None, t, None),
            (8, 1, 200, t, _body("A", [0, 1]))]
    landing, out, bad, ckpt = (str(tmp_path / n) for n in ("landing", "out", "bad", "ckpt"))
    for i, r in enumerate(rows):
        spark.createDataFrame([r], PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            SJ.stream_hourly_append(spark, landing, out, bad, ckpt).awaitTermination()
    SJ.stream_hourly_append(spark, landing, out, bad, ckpt).awaitTermination()
    got = SJ.read_batches(spark, out, "run_id BIGINT").drop("batch").collect()
    want = P.project_hourly(spark.createDataFrame(rows, PAYLOADS)).collect()
    assert_same_bag(got, want)
    quarantined = SJ.read_batches(spark, bad, "reason STRING").collect()
    assert sorted(r.reason for r in quarantined) == ["json", "status"]
    assert all(r.body == rows[r.loc_ord - 1][4] for r in quarantined)
    assert P.REASONS[:2] == ["status", "json"]


def _land(spark, landing, *rows):
    from hourcast.schemas import PAYLOADS

    for row in rows:
        spark.createDataFrame([row], PAYLOADS).coalesce(1).write.mode("append").parquet(landing)


def _batches(root):
    return sorted(p.name for p in root.glob("batch=*"))


def test_hourly_stream_takes_a_backlog_in_one_trigger(spark, tmp_path):
    t = dt.datetime(2026, 3, 9)
    landing, out, bad, ckpt = (str(tmp_path / n) for n in ("landing", "out", "bad", "ckpt"))
    _land(spark, landing, *[(8, i, 200, t, _body("A", [0, 1])) for i in range(3)])
    SJ.stream_hourly_append(spark, landing, out, bad, ckpt).awaitTermination()
    assert _batches(tmp_path / "out") == ["batch=0"]
    assert SJ.read_batches(spark, out, "run_id BIGINT").count() == 6


def test_hourly_stream_keeps_only_what_it_writes(spark, tmp_path, monkeypatch):
    t = dt.datetime(2026, 3, 9)
    landing, out, bad, ckpt = (str(tmp_path / n) for n in ("landing", "out", "bad", "ckpt"))
    # Made-up payloads: missing keys, an empty body and a repeat must come out as they landed.
    _land(spark, landing, (8, None, 200, None, _body("A", [0])), (None, 1, 200, t, ""), (8, 2, None, None, None), (8, 2, None, None, None))
    kept, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *a: kept.append(df.columns) or persist(df, *a))
    SJ.stream_hourly_append(spark, landing, out, bad, ckpt).awaitTermination()
    # Any further column of the verdict would decode the bodies again.
    assert kept == [["run_id", "loc_ord", "status", "fetched_at", "body", "reason", "valid", "_p"]]
    assert [(r.run_id, r.loc_ord, r.city) for r in SJ.read_batches(spark, out, "run_id BIGINT").collect()] == [(8, None, "A")]
    rejected = SJ.read_batches(spark, bad, "reason STRING").drop("batch").collect()
    assert_same_bag(rejected, [(None, 1, 200, t, "", "json"), *[(8, 2, None, None, None, "status")] * 2])


def test_latest_stream_writes_only_payloads_that_do_not_lose(spark, tmp_path):
    t = dt.datetime(2026, 3, 9)
    landing, root, ckpt = (str(tmp_path / n) for n in ("landing", "root", "ckpt"))

    def cities(*rows):
        _land(spark, landing, *rows)
        SJ.stream_latest_per_location(spark, landing, root, ckpt).awaitTermination()
        return sorted((r.loc_ord, r.run_id, r.city) for r in SJ.latest_rows(spark, root).collect())

    assert cities((8, 1, 200, t, _body("B", [0])), (7, 1, 200, t, _body("old", [0])), (7, 2, 200, t, _body("C", [0]))) == [(1, 8, "B"), (2, 7, "C")]
    assert _batches(tmp_path / "root" / "winners") == ["batch=0"]
    # Equal keys: the smaller body wins, also against an earlier batch.  An invalid or older payload changes nothing.
    assert cities((8, 1, 200, t, _body("A", [0])), (6, 2, 200, t, _body("late", [0])), (9, 2, 503, t, None)) == [(1, 8, "A"), (2, 7, "C")]
    assert cities((8, 1, 200, t, _body("Z", [0])), (8, 2, 200, t, _body("D", [0]))) == [(1, 8, "A"), (2, 8, "D")]
    kept = SJ.read_batches(spark, f"{root}/winners", "loc_ord BIGINT").collect()
    assert sorted((r.batch, r.loc_ord, r.run_id) for r in kept) == [(0, 1, 8), (0, 2, 7), (1, 1, 8), (2, 1, 8), (2, 2, 8)]


def test_latest_stream_decodes_each_payload_once(spark, tmp_path, monkeypatch):
    t = dt.datetime(2026, 3, 9)
    landing, root, ckpt = (str(tmp_path / n) for n in ("landing", "root", "ckpt"))
    decoded = []
    for module in (SJ.P, selection, ordering):
        check = module.with_verdict
        monkeypatch.setattr(module, "with_verdict", lambda df, m=module.__name__, f=check: decoded.append(m.split(".")[-1]) or f(df))
    _land(spark, landing, (8, 1, 200, t, _body("A", [0])), (7, 1, 200, t, _body("old", [0])), (8, 2, 503, t, None))
    SJ.stream_latest_per_location(spark, landing, root, ckpt).awaitTermination()
    assert decoded == ["payloads"]
    assert [(r.loc_ord, r.city) for r in SJ.latest_rows(spark, root).collect()] == [(1, "A")]
    assert decoded == ["payloads", "ordering"]


def test_latest_stream_equals_batch_on_shared_and_missing_keys(spark, tmp_path):
    from hourcast.schemas import PAYLOADS

    t = dt.datetime(2026, 3, 9)
    landing, root, ckpt = (str(tmp_path / n) for n in ("landing", "root", "ckpt"))
    # Made-up payloads: an invalid one with the keys of a valid one, repeats, and missing keys, statuses and bodies.
    rows = [(8, 1, 200, t, "{"), (8, 1, 200, t, _body("B", [0])), (8, 1, None, t, _body("A", [0])), (8, 1, 200, t, _body("B", [0])),
            (8, 2, 200, None, _body("C", [0])), (7, 2, 200, t, _body("D", [0])), (8, None, 200, t, _body("E", [0])),
            (None, 3, 200, t, _body("F", [0])), (8, 4, 200, None, ""), (7, 4, 200, t, _body("G", [0, 1]))]
    _land(spark, landing, *rows)
    SJ.stream_latest_per_location(spark, landing, root, ckpt).awaitTermination()
    kept = SJ.read_batches(spark, f"{root}/winners", "loc_ord BIGINT").collect()
    assert sorted((r.loc_ord, r.run_id, r.body) for r in kept) == [(1, 8, _body("B", [0]))] * 2 + [(4, 7, _body("G", [0, 1]))]
    got = SJ.latest_rows(spark, root).collect()
    assert_same_bag(got, selection.latest_per_location(spark.createDataFrame(rows, PAYLOADS)).collect())
    assert sorted((r.loc_ord, r.city, r.hour) for r in got) == [(1, "B", 0), (4, "G", 0), (4, "G", 1)]


def test_window_stream_takes_a_backlog_in_one_trigger(spark, tmp_path):
    t = dt.datetime(2026, 3, 9)
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _land(spark, landing, *[(8, i, 200, t.replace(minute=i * 3), _body("A", [0])) for i in range(3)], (8, 3, 503, t, None))
    SJ.stream_payload_windows(spark, landing, out, ckpt, lateness="1 day").awaitTermination()
    seen = {r.seen_in for r in SJ.read_batches(spark, out, "seen_in BIGINT").collect()}
    assert seen == {0}
    assert sorted((r.window_start.minute, r.n_rows, r.n_failed) for r in SJ.window_counts(spark, out).collect()) == [(0, 3, 1), (5, 1, 0)]
