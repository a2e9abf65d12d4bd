"""Clean-ups that replace the stored history table in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.history import distinct_rows, repaired
from hourcast.plans.tables import replace_rows
from hourcast.session import scratch_path


def remove_repeats(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """Replace the history `table` by its distinct rows; new files go under `root`."""
    return replace_rows(distinct_rows(spark.table(table)), table, root or scratch_path(spark, "history-distinct"))


def repair_history(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """Give every city of the history `table` one spelling, turn NaN into NULL and drop repeats."""
    return replace_rows(repaired(spark.table(table)), table, root or scratch_path(spark, "history-repaired"))
