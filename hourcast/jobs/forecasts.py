"""Jobs over the landed forecast payloads, run markers and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import payloads as P
from hourcast.operators import requests as Q
from hourcast.operators import runs as R
from hourcast.operators.grid import daily_map
from hourcast.operators.ordering import decoded_with_tie_body, numbered_hours
from hourcast.operators.selection import choose_per_run, hourly_of_chosen, latest_per_location
from hourcast.operators.small import spread_thin_scan
from hourcast.session import read_table, scratch_path


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(read_table(spark, tables_dir, "forecast_payloads"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "locations")


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and first failing check of every landed payload row."""
    return P.validate_payloads(_payloads(spark, tables_dir))


def quarantine_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean set and the quarantine as two tables; return the quarantine.

    They lie in `outcome=clean`, whose rows are as landed, and
    `outcome=quarantine`, which adds the reason.
    """
    out_dir = out_dir or scratch_path(spark, "payload-split")
    payloads = _payloads(spark, tables_dir)
    cols = payloads.columns
    clean, quarantined = P.quarantine(payloads)
    clean.write.mode("overwrite").parquet(f"{out_dir}/outcome=clean")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/outcome=quarantine")
    return spark.read.parquet(f"{out_dir}/outcome=quarantine").select(*cols, "reason")


def parse_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each body parses, with its city, day count and hour count."""
    return P.parse_report(_payloads(spark, tables_dir))


def explode_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast day of every parseable body."""
    return P.explode_days(_payloads(spark, tables_dir))


def explode_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour element of every valid payload with raw measures."""
    return P.explode_hours(_payloads(spark, tables_dir))


def rain_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_rainy for every hour element of every valid payload."""
    return P.rain_indicators(_payloads(spark, tables_dir))


def project_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly rows of every valid payload of every run."""
    return P.project_hourly(_payloads(spark, tables_dir))


def payload_status_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: outcome counts and hourly rows produced."""
    return R.payload_status_by_run(_payloads(spark, tables_dir), _runs(spark, tables_dir))


def missing_locations_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per marked run, the locations without a valid payload and why."""
    return R.missing_locations_by_run(
        _payloads(spark, tables_dir), _runs(spark, tables_dir), _locations(spark, tables_dir)
    )


def city_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names that several locations resolve to."""
    return R.city_name_conflicts(_payloads(spark, tables_dir))


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads fetched after their run's marker was written."""
    return R.late_payloads(_payloads(spark, tables_dir), _runs(spark, tables_dir))


def hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days of the newest marked run with missing or repeated hours."""
    run = R.newest_marked_run(_runs(spark, tables_dir))
    payloads = _payloads(spark, tables_dir)
    if run is None:
        payloads = payloads.limit(0)
        run = -1
    return R.hour_gaps(payloads, run)


def latest_forecast_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's hourly rows from its newest valid payload."""
    return latest_per_location(_payloads(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature changes between consecutive marked runs per location and hour."""
    return R.forecast_revisions(_payloads(spark, tables_dir), _runs(spark, tables_dir))


def snapshot_run_diff(spark: SparkSession, tables_dir: str, run_a: int = 7, run_b: int = 8) -> DataFrame:
    """Entries added, removed or changed between two runs."""
    return R.snapshot_run_diff(_payloads(spark, tables_dir), run_a, run_b)


def union_forecasts(spark: SparkSession, tables_dir: str, run_a: int = 7, run_b: int = 8) -> DataFrame:
    """Hourly rows of two runs stacked as a bag; with A = B every row twice."""
    cols = ["run_id", "loc_ord", "city", "dt", "hour", "temperature_c", "pressure", "is_rainy"]
    # Both runs come from one scan, and each body is decoded once.
    hourly = P.project_hourly(_payloads(spark, tables_dir).filter(F.col("run_id").isin(run_a, run_b))).select(*cols)
    if run_a == run_b:
        return hourly.withColumn("_copy", F.explode(F.array(F.lit(1), F.lit(2)))).select(*cols)
    return hourly


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast request per configured location."""
    return Q.build_requests(_locations(spark, tables_dir))


def validate_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with missing or out-of-range coordinates or a duplicated key."""
    return Q.validate_locations(_locations(spark, tables_dir))


def retry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for locations without a valid payload in the newest marked run."""
    run = R.newest_marked_run(_runs(spark, tables_dir))
    return Q.retry_requests(_locations(spark, tables_dir), _payloads(spark, tables_dir), run)


def with_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows of all valid payloads numbered 0..N-1 without gaps.

    Order: run_id, loc_ord, fetched_at, body, then day and hour position; each
    payload row takes one block.
    """
    keys = ["run_id", "loc_ord", "fetched_at"]
    valid = decoded_with_tie_body(_payloads(spark, tables_dir), keys, []).filter(F.col("valid"))
    return numbered_hours(valid, keys, ["run_id", "loc_ord"], "row_index").select(
        "row_index", "run_id", "loc_ord", "city", "dt", "hour", "temperature_c", "pressure", "is_rainy"
    )


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations whose newest valid forecast is older than the newest marked run."""
    return R.stale_locations(_payloads(spark, tables_dir), _runs(spark, tables_dir), _locations(spark, tables_dir))


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken stretches of rainy hours per location in the newest marked run."""
    return R.rain_spells(_payloads(spark, tables_dir), R.newest_marked_run(_runs(spark, tables_dir)))


def forecast_map(spark: SparkSession, tables_dir: str, radius_km: float = 200.0) -> DataFrame:
    """Each day's low and high of the newest marked run on a grid of whole degrees."""
    run = R.newest_marked_run(_runs(spark, tables_dir))
    payloads = _payloads(spark, tables_dir).filter(F.col("run_id") == F.lit(run))
    return daily_map(hourly_of_chosen(choose_per_run(payloads)), _locations(spark, tables_dir), radius_km)
