"""Fetching forecasts: one HTTP request per location, fanned out over executors.

Requests are spread over `partitions` tasks with `mapInPandas`, so the task
count bounds the number of concurrent requests.  Responses are landed as
Parquet once and read back: a lazy plan holding the HTTP calls would call
the service again on every action or task retry.  Credentials travel only in
the task closure, never in a column.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.schemas import REQUESTS

Transport = Callable[[str, dict, dict, float], tuple]

LANDED = "run_id BIGINT, loc_ord BIGINT, status INT, fetched_at TIMESTAMP, body STRING"


def http_transport(url: str, params: dict, headers: dict, timeout: float):
    """GET `url?params` with `headers`; (status, body) or (None, None) on timeout or network error."""
    given = {k: v for k, v in params.items() if v is not None}
    query = urllib.parse.urlencode({k: str(v).lower() if isinstance(v, bool) else v for k, v in given.items()})
    req = urllib.request.Request(f"{url}?{query}", headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def fetch_forecasts(
    requests: DataFrame,
    url: str,
    headers: dict,
    out_path: str,
    run_id: int,
    transport: Transport | None = None,
    partitions: int | None = None,
    timeout: float = 10.0,
    in_flight: int = 4,
    markers_path: str | None = None,
) -> DataFrame:
    """Call the service once per request row, land (run_id, loc_ord, status, fetched_at, body).

    Columns of `requests` beyond those of `build_requests` are sent as further
    parameters.  Each of the `partitions` tasks keeps up to `in_flight` requests open, so
    at most partitions x in_flight requests run at once.  After the payloads
    are written a marker row (run_id, landed_at, path) is appended to the
    Parquet table `markers_path` (`out_path/_marker` unless given), so readers
    such as the snapshot stream only pick up finished runs.
    """
    call = transport or http_transport
    further = [c for c in requests.columns if c not in REQUESTS.names]
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def one(r) -> tuple:
        lat = None if pd.isna(r.lat) else float(r.lat)
        lon = None if pd.isna(r.lon) else float(r.lon)
        params = {"lat": lat, "lon": lon, "lang": r.lang, "limit": int(r.limit),
                  "hours": bool(r.hours), "extra": bool(r.extra)}
        params |= {c: getattr(r, c) for c in further}
        status, body = call(url, params, headers, timeout)
        return (run_id, int(r.loc_ord), status, dt.datetime.now(dt.timezone.utc), body)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, in_flight)) as pool:
            for pdf in batches:
                out = list(pool.map(one, pdf.itertuples(index=False)))
                frame = pd.DataFrame(out, columns=["run_id", "loc_ord", "status", "fetched_at", "body"])
                frame["status"] = frame["status"].astype("Int32")
                yield frame

    landed = requests.repartition(n).mapInPandas(fetch, LANDED)
    landed.write.mode("errorifexists").parquet(out_path)
    spark = requests.sparkSession
    marker = spark.createDataFrame([(run_id, out_path)], "run_id BIGINT, path STRING").withColumn(
        "landed_at", F.current_timestamp()
    )
    marker.select("run_id", "landed_at", "path").coalesce(1).write.mode("append").parquet(markers_path or f"{out_path}/_marker")
    return spark.read.parquet(out_path)


def request_params_of(body: str) -> dict:
    """The parameters echoed in a response body, for tests with an echoing transport."""
    return json.loads(body).get("echo", {})
