"""The hourly snapshot: refresh from a fetch run, export, numbered appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.ordering import decoded_with_tie_body, numbered_hours
from hourcast.plans.tables import publish
from hourcast.schemas import PAYLOADS, SNAPSHOT
from hourcast.sources.csv_io import export_frame, write_csv
from hourcast.sources.fetch import Transport, fetch_forecasts


class InvalidRun(RuntimeError):
    """A payload of the run failed validation; nothing was written."""


_KEYS = ["loc_ord", "fetched_at"]
_HOURLY = ["city", "dt", "hour", "temperature_c", "pressure", "is_rainy"]


def run_hourly_numbered(payloads: DataFrame, run_id: int, id_col: str = "id", start: int = 1) -> DataFrame:
    """The run's hourly rows numbered start.. without gaps, or InvalidRun.

    Order: loc_ord, fetched_at, body, then day and hour position, each payload
    row one block.  Every payload of the run is validated first; the decoded
    rows are checkpointed once so validation and numbering decode each body
    only once.
    """
    run = payloads.filter(F.col("run_id") == run_id)
    decoded = decoded_with_tie_body(run, _KEYS, [])
    bad = decoded.filter(~F.col("valid")).select("loc_ord", "reason").limit(5).collect()
    if bad:
        raise InvalidRun(f"run {run_id} has invalid payloads, e.g. {[tuple(r) for r in bad]}")
    return numbered_hours(decoded, _KEYS, [], id_col, start).select(id_col, *_HOURLY)


def refresh_snapshot(
    payloads: DataFrame, run_id: int, name: str, root: str, staging: str | None = None
) -> DataFrame:
    """Replace the published snapshot `name` with run `run_id`'s rows and read it back.

    Validation runs before anything is written; the new version is written
    in full and only then published, so readers never see a partial
    snapshot, and a failed refresh leaves the old one readable.  With
    `staging`, the published rows are also written there as the staging CSV
    (City,dt,hour,temperature_c,pressure,is_rainy, no index).
    """
    rows = run_hourly_numbered(payloads, run_id)
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT.fields])
    published = publish(typed, name, root, version=f"run{run_id}")
    if staging is not None:
        write_csv(published.drop("id").withColumnRenamed("city", "City"), staging)
    return published


def fetch_and_publish(
    requests: DataFrame, url: str, headers: dict, landing: str, markers_path: str, run_id: int, name: str, root: str,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch every requested forecast as run `run_id` and publish it as the snapshot `name`.

    Answers land under `landing`, the run's marker is appended to
    `markers_path` once all have, and the snapshot is built from the landed
    answers.  An invalid answer raises InvalidRun and leaves the earlier
    snapshot in place; the landed run stays for inspection.
    """
    landed = fetch_forecasts(requests, url, headers, f"{landing.rstrip('/')}/run={run_id}", run_id, transport, markers_path=markers_path)
    return refresh_snapshot(landed.select(*PAYLOADS.names), run_id, name, root)


def export_forecasts(payloads: DataFrame, run_id: int, path: str) -> None:
    """Write run `run_id` as the indexed CSV export (row_index = id - 1), replacing `path`."""
    rows = run_hourly_numbered(payloads, run_id, id_col="row_index", start=0)
    write_csv(export_frame(rows), path)


def append_with_serial_id(payloads: DataFrame, run_id: int, table: str) -> DataFrame:
    """Append run `run_id`'s rows to the snapshot `table`, ids continuing after its largest id.

    The largest existing id is one number read from the table; all new rows
    are written by one job, so either all of them are added or none.
    """
    spark = payloads.sparkSession
    current = spark.table(table).agg(F.max("id").alias("m")).first()["m"] or 0
    rows = run_hourly_numbered(payloads, run_id, start=int(current) + 1)
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT.fields])
    typed.write.insertInto(table)
    return spark.table(table)
