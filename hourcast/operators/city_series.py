"""Delivered forecasts as gap-free hourly series per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hours that one window of a city's series spans, so that no long series lands in one task.
SPAN_HOURS = 24 * 28


def fill_gaps(rows: DataFrame, longest: int = 6) -> DataFrame:
    """Fill gaps of up to `longest` hours between known hours by linear interpolation.

    `rows` hold one row per city, dt and hour (0 to 23), which come back as they
    are with `filled` false.  In a filled hour temperature_c and pressure lie on
    the line between the rows around the gap, NULL if either is; is_rainy is
    NULL.  The timeline is local: hour 0 follows hour 23 of the day before.

    A row's successor matters only within reach of a gap, so series are cut
    into spans, and the first hours of a span also end the one before.
    """
    hour = F.unix_date("dt").cast("bigint") * 24 + F.col("hour")
    at = rows.select("city", "temperature_c", "pressure", hour.alias("t"))
    span = lambda t: F.floor(t / SPAN_HOURS)
    spans = F.array_distinct(F.array(span(F.col("t")), span(F.col("t") - longest - 1)))
    placed = at.select("*", F.explode(spans).alias("span"))
    following = F.lead(F.struct("t", "temperature_c", "pressure")).over(Window.partitionBy("city", "span").orderBy("t"))
    gaps = placed.withColumn("next", following).filter(
        (span(F.col("t")) == F.col("span")) & F.col("next.t").between(F.col("t") + 2, F.col("t") + longest + 1)
    )
    hours = gaps.select("*", F.explode(F.sequence(F.col("t") + 1, F.col("next.t") - 1)).alias("at"))
    share = (F.col("at") - F.col("t")) / (F.col("next.t") - F.col("t"))
    between = lambda c: (F.col(c) + (F.col(f"next.{c}") - F.col(c)) * share).alias(c)
    filled = hours.select(
        "city", F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")).alias("dt"), F.pmod("at", F.lit(24)).cast("smallint").alias("hour"),
        between("temperature_c"), between("pressure"), F.lit(None).cast("int").alias("is_rainy"), F.lit(True).alias("filled"),
    )
    return rows.select("city", "dt", "hour", "temperature_c", "pressure", "is_rainy", F.lit(False).alias("filled")).unionByName(filled)
