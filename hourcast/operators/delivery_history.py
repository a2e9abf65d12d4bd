"""What successive deliveries said about the same hour, and how stored tables compare with them.

All functions take `delivered_lines` rows and use the data lines of accepted
files.  A forecast's key is (city, dt, hour), the city exactly as delivered;
lines that lack a part of the key are left out unless a whole file is audited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.values import nan_to_null
from hourcast.operators.deliveries import TARGETS, accepted_rows
from hourcast.session import checkpointed

KEY = ["city", "dt", "hour"]
MEASURES = ["temperature_c", "pressure", "is_rainy"]


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Typed data lines of accepted files that have a city, day and hour."""
    return accepted_rows(lines).dropna(subset=KEY)


def latest_values(rows: DataFrame) -> DataFrame:
    """Per key the values of the line delivered last, ties going to the greatest file_id and line_no."""
    order = F.struct("delivered_at", "file_id", "line_no")
    last = F.max_by(F.struct(*MEASURES, "delivered_at"), order).alias("last")
    return rows.groupBy(*KEY).agg(last).select(*KEY, "last.*")


def forecast_versions(lines: DataFrame) -> DataFrame:
    """Every value a forecast had, with the span in which it was the current one.

    Deliveries that repeat the value before them extend its span.  The newest
    version has no end.
    """
    value = F.max_by(F.struct(*MEASURES), F.struct("file_id", "line_no")).alias("value")
    delivered = keyed_rows(lines).groupBy(*KEY, "delivered_at").agg(value)
    in_time = Window.partitionBy(*KEY).orderBy("delivered_at")
    changed = delivered.withColumn("before", F.lag("value").over(in_time)).filter(~F.col("value").eqNullSafe(F.col("before")))
    return changed.select(
        *KEY, "value.*", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_time).alias("valid_to")
    )


def forecast_error_by_lead(lines: DataFrame) -> DataFrame:
    """How far superseded forecasts lie from the last one of their hour, by days ahead.

    Days ahead are counted from the UTC date of the delivery.  Errors are the
    forecast minus the last one.
    """
    rows = checkpointed(keyed_rows(lines))
    last = latest_values(rows).select(*KEY, *[F.col(c).alias(f"last_{c}") for c in ("temperature_c", "is_rainy", "delivered_at")])
    days_ahead = F.unix_date("dt") - F.floor(F.unix_seconds("delivered_at") / 86_400)
    superseded = F.col("delivered_at") < F.col("last_delivered_at")
    error = F.when(superseded, F.col("temperature_c") - F.col("last_temperature_c"))
    agrees = F.when(superseded, ((F.col("is_rainy") >= 1) == (F.col("last_is_rainy") >= 1)).cast("int"))
    return rows.join(last, KEY).groupBy(days_ahead.cast("int").alias("days_ahead")).agg(
        F.count("*").alias("n_lines"),
        F.count_if(superseded).alias("n_superseded"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(agrees).alias("rain_agreement"),
    )


def audit_loads(lines: DataFrame, history: DataFrame) -> DataFrame:
    """How completely, and how many times, the history holds each accepted file.

    Both sides are counted per distinct row first, so a row repeated very
    often is one row of the join.  `copies` is 0 where lines are missing.
    """
    delivered = accepted_rows(lines).groupBy("file_id", *TARGETS).agg(F.count("*").alias("m"))
    held = history.groupBy(*TARGETS).agg(F.count("*").alias("h")).select("h", *[F.col(c).alias(f"held_{c}") for c in TARGETS])
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in TARGETS]
    h = F.coalesce("h", F.lit(0))
    return delivered.join(held, same, "left").groupBy("file_id").agg(
        F.sum("m").alias("data_lines"),
        F.sum(F.greatest(F.col("m") - h, F.lit(0))).alias("missing_lines"),
        F.min(F.floor(h / F.col("m"))).cast("bigint").alias("copies"),
    )


def snapshot_drift(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """Per city and day, the snapshot's temperatures minus those delivered last for the same hours.

    Every snapshot row counts in n_rows; rows without two usable temperatures
    aren't compared.
    """
    delivered = latest_values(keyed_rows(lines)).select(*KEY, F.col("temperature_c").alias("delivered_c"))
    apart = nan_to_null(F.col("temperature_c")) - nan_to_null(F.col("delivered_c"))
    return snapshot.join(delivered, KEY, "left").groupBy("city", "dt").agg(
        F.count("*").alias("n_rows"),
        F.count(apart).alias("n_compared"),
        F.avg(apart).alias("mean_diff"),
        F.avg(F.abs(apart)).alias("mean_abs_diff"),
        F.max(F.abs(apart)).alias("max_abs_diff"),
    )
