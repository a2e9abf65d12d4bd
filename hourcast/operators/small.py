"""Guards for the few tables that are broadcast.

Only tables whose size is bounded by design (run markers, one row per
partition) are broadcast, and their size is checked first; above the bound
the plan falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when it has at most `max_rows` rows, else `df` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """`df` spread round-robin over the default parallelism when it has fewer partitions.

    Decoding ~35 KB bodies is CPU-bound; a small table stored in one or two
    row groups would otherwise be decoded by one or two tasks.  Large inputs
    already have more partitions than cores and are returned unchanged, so
    no shuffle is added where the data is big.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
