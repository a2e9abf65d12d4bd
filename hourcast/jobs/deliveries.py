"""Jobs over the delivered CSV lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import deliveries as D
from hourcast.operators import delivery_history as V
from hourcast.operators.city_series import fill_gaps
from hourcast.operators.small import spread_thin_scan
from hourcast.plans.history_load import latest_per_key, upsert_latest
from hourcast.session import read_table, scratch_path, stored


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(read_table(spark, tables_dir, "delivered_lines"))


def require_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: data line count and whether it has rows."""
    return D.require_rows(_lines(spark, tables_dir))


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: which header cell feeds each history column, and unmatched cells."""
    return D.align_columns(_lines(spark, tables_dir))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed data lines with a flag for values that do not convert."""
    return D.cast_columns(_lines(spark, tables_dir))


def validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: verdict for the history load and the rejection reason."""
    return D.validate_deliveries(_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once and whether the copies match."""
    return D.redelivered_files(_lines(spark, tables_dir))


def history_latest_delivery(spark: SparkSession, tables_dir: str, name: str | None = None, root: str | None = None) -> DataFrame:
    """Merge the deliveries into the keyed table `name`, a new one by default: the latest value per (city, dt, hour)."""
    name = name or f"weather_history_latest_{uuid.uuid4().hex[:10]}"
    merged = upsert_latest(_lines(spark, tables_dir), name, root or scratch_path(spark, name))
    return merged.select(
        "city", "dt", "hour", "temperature_c", "pressure", "is_rainy", "file_id",
        F.col("delivered_at"),
    )


def hourly_city_series(spark: SparkSession, tables_dir: str, longest_gap: int = 6) -> DataFrame:
    """Hourly series per city from the values delivered last, short gaps filled by interpolation."""
    latest = latest_per_key(D.accepted_rows(_lines(spark, tables_dir))).filter(F.col("hour").between(0, 23))
    return fill_gaps(stored(latest, "latest-values"), longest_gap)


def forecast_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered value of a city's hour with the time span it was current."""
    return V.forecast_versions(_lines(spark, tables_dir))


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By days ahead, how far forecasts lie from the last one delivered for their hour."""
    return V.forecast_error_by_lead(_lines(spark, tables_dir))


def audit_history_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file, whether the history holds it in part, fully or several times."""
    return V.audit_loads(_lines(spark, tables_dir), read_table(spark, tables_dir, "weather_history"))


def snapshot_history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day, snapshot temperatures against those delivered last."""
    return V.snapshot_drift(read_table(spark, tables_dir, "weather_snapshot"), _lines(spark, tables_dir))
