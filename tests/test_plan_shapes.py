"""Plan-shape checks: no fact-sized input is moved into one partition, no Python on hot paths."""

import os

import pytest

from hourcast.jobs import deliveries as DJ
from hourcast.jobs import forecasts as FJ
from hourcast.jobs import history as HJ

JOBS = [
    FJ.project_hourly, FJ.validate_payloads, FJ.latest_forecast_per_location, FJ.forecast_revisions,
    FJ.snapshot_run_diff, FJ.city_name_conflicts, FJ.hour_gaps, FJ.payload_status_by_run,
    HJ.daily_city_summary, HJ.rainy_hours_by_city, HJ.history_exact_duplicates, HJ.approx_temperature_quantiles,
    DJ.validate_deliveries, DJ.cast_columns, DJ.redelivered_files,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_partition_and_no_python(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_partition_only_over_bounded_rows(spark, data_root):
    # Numbering moves one row per partition to a single task; top-k moves k rows.
    plan = _plan(FJ.with_row_index(spark, os.path.join(data_root, "sf0.01")))
    for line in plan.split("\n"):
        if "SinglePartition" in line:
            assert "_num_part" in plan
    top = _plan(HJ.top_rainy_cities(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in top


def test_run_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    from hourcast.operators.payloads import with_verdict

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "forecast_payloads.parquet"))
    plan = _plan(with_verdict(df.filter(F.col("run_id") == 8)).select("loc_ord", "valid"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,8)]" in plan


def test_thin_scans_are_spread_and_wide_ones_left_alone(spark):
    from hourcast.operators.small import spread_thin_scan

    cores = spark.sparkContext.defaultParallelism
    thin = spark.range(100).coalesce(1)
    assert spread_thin_scan(thin).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread_thin_scan(wide) is wide
