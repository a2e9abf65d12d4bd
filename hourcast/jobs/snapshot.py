"""Snapshot refresh and export jobs driven by the run markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.runs import newest_marked_run
from hourcast.operators.small import spread_thin_scan
from hourcast.plans import snapshot as S
from hourcast.schemas import EXPORT
from hourcast.session import read_table, scratch_path
from hourcast.sources.csv_io import read_written


def refresh_snapshot(
    spark: SparkSession, tables_dir: str, name: str = "weather_snapshot_current", root: str | None = None
) -> DataFrame:
    """Publish the newest marked run as the snapshot `name`, ids 1..N, and read it back."""
    root = root or scratch_path(spark, "snapshot")
    run = newest_marked_run(read_table(spark, tables_dir, "fetch_runs"))
    if run is None:
        raise S.InvalidRun("no marked run")
    return S.refresh_snapshot(spread_thin_scan(read_table(spark, tables_dir, "forecast_payloads")), run, name, root)


def export_forecasts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the newest marked run as the indexed CSV export and read it back."""
    path = path or scratch_path(spark, "export")
    run = newest_marked_run(read_table(spark, tables_dir, "fetch_runs"))
    if run is None:
        raise S.InvalidRun("no marked run")
    S.export_forecasts(spread_thin_scan(read_table(spark, tables_dir, "forecast_payloads")), run, path)
    return read_written(spark, path, EXPORT)
