"""Jobs over the history and snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import history as H
from hourcast.plans.tables import publish
from hourcast.schemas import EXPORT, HISTORY, STAGING
from hourcast.session import read_table, scratch_path
from hourcast.sources import csv_io
from hourcast.sources.csv_io import read_written


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_history")


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_snapshot")


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: temperature range and mean, mean pressure, rainy hours."""
    return H.daily_city_summary(_history(spark, tables_dir))


def rainy_hours_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of is_rainy per city with shares."""
    return H.rainy_hours_by_city(_history(spark, tables_dir))


def history_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows appended more than once, with their copy counts."""
    return H.exact_duplicates(_history(spark, tables_dir))


def history_nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with NaN measures turned into NULL."""
    return H.nan_measures_to_null(_history(spark, tables_dir))


def history_by_dt(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the history partitioned by dt (one folder per day) and read it back.

    Rows are clustered by dt before the write (a rebalance, which adaptive
    execution splits when one day holds a large share of the rows), so each
    task writes few day folders; reads filtered on dt prune to the matching
    folders.
    """
    path = path or scratch_path(spark, "history-by-dt")
    history = _history(spark, tables_dir)
    history.hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(path)
    return spark.read.schema(HISTORY).parquet(path).select(*H.COLUMNS)


def approx_distinct_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dt: exact rows and estimated distinct cities."""
    return H.approx_distinct_cities_per_day(_history(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: approximate 10th, 50th and 90th temperature percentiles."""
    return H.approx_temperature_quantiles(_history(spark, tables_dir))


def approx_heavy_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least 2% of history rows."""
    return H.heavy_cities(_history(spark, tables_dir))


def top_rainy_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cities with the most rainy hours."""
    return H.top_rainy_cities(_history(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot ids that are NULL or repeated."""
    return H.key_violations(_snapshot(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five snapshot rows in id order."""
    return H.preview(_snapshot(spark, tables_dir))


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole snapshot table, unordered."""
    return _snapshot(spark, tables_dir)


def write_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the history as a headed CSV folder (City,dt,...) and read it back typed."""
    path = path or scratch_path(spark, "history-csv")
    history = _history(spark, tables_dir).withColumnRenamed("city", "City")
    csv_io.write_csv(history, path)
    return read_written(spark, path, STAGING)


def write_csv_indexed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the snapshot as CSV with a 0-based row_index in snapshot order; read it back."""
    path = path or scratch_path(spark, "snapshot-csv")
    csv_io.write_csv_indexed(_snapshot(spark, tables_dir), path, H.snapshot_order())
    return read_written(spark, path, EXPORT)


def publish_snapshot(spark: SparkSession, tables_dir: str, name: str = "weather_snapshot_published", root: str | None = None) -> DataFrame:
    """Publish the snapshot rows under a stable view name and read them back."""
    root = root or scratch_path(spark, "published")
    return publish(_snapshot(spark, tables_dir), name, root)


def history_city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History city names that differ only by case or outer spaces, with row counts."""
    return H.city_spellings(_history(spark, tables_dir))
