"""Gap-free row numbering at scale.

A global `row_number()` would pull every row into one task, and
`monotonically_increasing_id()` alone leaves gaps.  Here rows are
range-partitioned on the full ordering key (so even one hot key value is
spread over several tasks), sorted within partitions and tagged with
`monotonically_increasing_id()`, whose high bits name the partition and low
bits count rows inside it.  The tagged rows are checkpointed so the tags are
stable, rows are counted per partition (one small row per partition), a
running sum over those counts gives each partition's offset, and the offsets
are broadcast back: their size is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import checkpoint_root

_LOCAL_BITS = 33
_PART = "_num_part"
_LOCAL = "_num_local"
_TAG = "_num_tag"
_SPREAD = "_num_spread"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order_by: list[Column | str], num_partitions: int) -> DataFrame:
    """`df` range-partitioned and sorted within partitions by `order_by`.

    A per-row spread tag is the last sort key, so rows that are equal on
    `order_by` (for instance many exact copies of one row) are still split
    over several partitions instead of landing in one.  Their relative order
    is arbitrary, which is harmless because they are equal.
    """
    spread = df.withColumn(_SPREAD, F.monotonically_increasing_id())
    keys = list(order_by) + [F.col(_SPREAD)]
    return spread.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys).drop(_SPREAD)


def _placed(df: DataFrame, order_by: list[Column | str], num_partitions: int | None) -> DataFrame:
    """`df` in order, checkpointed, with every row's partition and place in it."""
    checkpoint_root(df.sparkSession)
    ordered = range_sorted(df, order_by, num_partitions or _partitions(df))
    tagged = ordered.withColumn(_TAG, F.monotonically_increasing_id()).checkpoint(eager=True)
    place = F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return tagged.withColumn(_PART, F.shiftright(F.col(_TAG), _LOCAL_BITS)).withColumn(_LOCAL, place).drop(_TAG)


def _offsets(placed: DataFrame, size: Column) -> DataFrame:
    """The total size of all partitions before each: one row per partition."""
    sizes = placed.groupBy(_PART).agg(F.sum(size).alias("_num_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select(_PART, F.coalesce(F.sum("_num_n").over(before), F.lit(0)).alias("_num_offset")))


def number_rows(df: DataFrame, order_by: list[Column | str], out_col: str, start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add `out_col` = start, start+1, ... in the total order `order_by`.

    The order must be total for the result to be deterministic, except among
    rows that are exact copies of each other, which may be numbered in any
    order among themselves.
    """
    placed = _placed(df, order_by, num_partitions)
    number = (F.lit(start) + F.col("_num_offset") + F.col(_LOCAL)).cast("bigint")
    return placed.join(_offsets(placed, F.lit(1)), _PART).withColumn(out_col, number).drop(_PART, _LOCAL, "_num_offset")


def number_blocks(df: DataFrame, order_by: list[Column | str], size_col: str, out_col: str, start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add to each row the first number of its block, where a row takes `size_col` numbers in the order `order_by`.

    Numbers thus follow from counts alone: what a row stands for needn't be
    expanded to be numbered.
    """
    placed = _placed(df, order_by, num_partitions)
    before = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    number = (F.lit(start) + F.col("_num_offset") + F.coalesce(F.sum(size_col).over(before), F.lit(0))).cast("bigint")
    return placed.join(_offsets(placed, F.col(size_col)), _PART).withColumn(out_col, number).drop(_PART, _LOCAL, "_num_offset")
