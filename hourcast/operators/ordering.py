"""Ordering helpers for payload rows.

Several jobs order payload rows by (..., fetched_at, body text).  Carrying
~35 KB bodies through a sort or shuffle would dominate the job, and bodies
only decide the order between rows that tie on every other key.  So bodies
are hashed while they are decoded, tied groups holding different bodies are
found on the compact decoded rows, and only rows of those groups get their
body back as the `tie_body` sort key; every other row gets NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.operators.numbering import number_blocks
from hourcast.operators.payloads import PARSED, explode_parsed, total_hours, typed_hourly, with_verdict
from hourcast.operators.small import checked_broadcast
from hourcast.session import checkpointed

# Tied groups are normally absent; above this many the marker table is
# joined with a shuffle instead of being broadcast.
MAX_BROADCAST_TIES = 200_000


def newest_first_key(tie_col: str = "tie_body") -> Column:
    """Sort key picking the newest payload: greater run_id, later fetched_at, smaller body."""
    return F.struct(
        (-F.col("run_id")).alias("k_run"),
        (-F.unix_micros(F.col("fetched_at"))).alias("k_fetched"),
        F.col(tie_col).alias("k_body"),
    )


def latest_fetch_key(tie_col: str = "tie_body") -> Column:
    """Sort key within one run: later fetched_at, then smaller body."""
    return F.struct(
        (-F.unix_micros(F.col("fetched_at"))).alias("k_fetched"),
        F.col(tie_col).alias("k_body"),
    )


# Bodies of tied rows are joined back; above this many rows the join shuffles.
MAX_BROADCAST_TIE_BODIES = 1_000


def decoded_with_tie_body(payloads: DataFrame, keys: list[str], keep: list[str], out_col: str = "tie_body") -> DataFrame:
    """Decode and validate `payloads` once, checkpointed, with `out_col` for ordering by body.

    Bodies are hashed in the decoding pass and dropped; ties are found on the
    compact checkpoint.  Only when some rows tie on `keys` with different
    bodies are those bodies read again, for the tied keys alone.  Returns
    `keep` columns, valid, reason, the decoded `_p`, a lasting `row_id` and
    `out_col`.
    """
    fp = [F.xxhash64(F.col("body")).alias("_fp1"), F.hash(F.col("body")).alias("_fp2")]
    cols = list(dict.fromkeys(keys + keep))
    decoded = checkpointed(with_verdict(payloads).select(*cols, "valid", "reason", "_p", F.monotonically_increasing_id().alias("row_id"), *fp))
    ties = (
        decoded.groupBy(*keys)
        .agg(F.countDistinct("_fp1", "_fp2").alias("_n_bodies"))
        .filter(F.col("_n_bodies") > 1)
        .select(*keys)
    )
    n_ties = ties.count()
    if n_ties == 0:
        return decoded.drop("_fp1", "_fp2").withColumn(out_col, F.lit(None).cast("string"))
    marker = F.broadcast(ties) if n_ties <= MAX_BROADCAST_TIES else ties
    bodies = (
        payloads.join(marker, keys, "left_semi")
        .select(*keys, F.col("body").alias(out_col), *fp)
        .dropDuplicates(keys + ["_fp1", "_fp2"])
    )
    joined = decoded.join(checked_broadcast(bodies, MAX_BROADCAST_TIE_BODIES), keys + ["_fp1", "_fp2"], "left")
    return joined.drop("_fp1", "_fp2")


def numbered_hours(decoded: DataFrame, keys: list[str], keep: list[str], out_col: str, start: int = 0, tie_col: str = "tie_body") -> DataFrame:
    """Typed hourly rows of valid `decoded_with_tie_body` rows, numbered from `start` without gaps.

    Payload rows go by `keys`, then by body; each takes one block of numbers,
    in day and array order.  Blocks follow from the payloads' hour counts, so
    only (keys, row_id, count) is sorted and hours are expanded last.
    """
    sizes = decoded.select(*keys, tie_col, "row_id", total_hours().alias("_hours")).filter("_hours > 0")
    order = [F.col(k).asc() for k in keys] + [F.col(tie_col).asc_nulls_first()]
    first = number_blocks(sizes, order, "_hours", "_first", start).select("row_id", "_first")
    # How many hours precede each day of the payload.
    days = F.transform(F.col(PARSED)["forecasts"], lambda d: F.size(d["hours"]))
    before = F.transform(days, lambda n, i: F.aggregate(F.slice(days, F.lit(1), i), F.lit(0), lambda a, b: a + b))
    rows = decoded.join(checked_broadcast(first), "row_id").withColumn("_before", before)
    hours = typed_hourly(explode_parsed(rows, [*keep, "_first", "_before"]), [*keep, "_first", "_before"])
    number = F.col("_first") + F.get("_before", "day_pos") + F.col("hour_pos")
    return hours.withColumn(out_col, number.cast("bigint")).drop("_first", "_before")
