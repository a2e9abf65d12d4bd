"""Forecast requests built from the configured locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.payloads import with_verdict

# The four fixed request parameters: language, days requested, hourly
# detail and extra fields.
DEFAULT_LANG = "ru_RU"
DEFAULT_DAYS = 7
DEFAULT_HOURS = True
DEFAULT_EXTRA = True


def build_requests(
    locations: DataFrame,
    lang: str = DEFAULT_LANG,
    days: int = DEFAULT_DAYS,
    hours: bool = DEFAULT_HOURS,
    extra: bool = DEFAULT_EXTRA,
) -> DataFrame:
    """One request row per location row; coordinates copied as stored."""
    return locations.select(
        "loc_ord",
        "lat",
        "lon",
        F.lit(lang).alias("lang"),
        F.lit(days).cast("int").alias("limit"),
        F.lit(hours).alias("hours"),
        F.lit(extra).alias("extra"),
    )


def validate_locations(locations: DataFrame) -> DataFrame:
    """Locations whose coordinates or key cannot yield a sound request, with the first problem.

    Duplicate keys are compared with outer spaces trimmed and case ignored;
    every row of a duplicated key is flagged.  Duplicates are found with an
    aggregation and a join rather than a window, so a key shared by very many
    rows is combined map-side.
    """
    norm = F.lower(F.trim(F.col("location")))
    keyed = locations.withColumn("_key", norm)
    dup = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    flagged = keyed.join(dup, "_key", "left")
    lat, lon = F.col("lat"), F.col("lon")
    problem = (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_coordinate"))
        .when((lat < -90) | (lat > 90) | F.isnan(lat), F.lit("lat_out_of_range"))
        .when((lon < -180) | (lon > 180) | F.isnan(lon), F.lit("lon_out_of_range"))
        .when(F.col("_n").isNotNull(), F.lit("duplicate_key"))
    )
    out = flagged.select("loc_ord", "location", problem.alias("problem"))
    return out.filter(F.col("problem").isNotNull())


def retry_requests(
    locations: DataFrame, payloads: DataFrame, run_id: int | None
) -> DataFrame:
    """Requests for the locations with no valid payload in run `run_id`."""
    if run_id is None:
        return build_requests(locations)
    good = with_verdict(payloads.filter(F.col("run_id") == run_id)).filter(F.col("valid"))
    return build_requests(locations.join(good.select("loc_ord"), "loc_ord", "left_anti"))


# SQL (DuckDB dialect) stating the expected results over the input tables.
BUILD_REQUESTS_SQL = """
SELECT loc_ord, lat, lon, 'ru_RU' AS lang, CAST(7 AS INTEGER) AS "limit", true AS hours, true AS extra
FROM locations
"""

VALIDATE_LOCATIONS_SQL = """
WITH k AS (SELECT *, lower(trim(location, ' ')) AS key FROM locations),
d AS (SELECT key FROM k GROUP BY key HAVING count(*) > 1)
SELECT loc_ord, location, problem FROM (
  SELECT loc_ord, location,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinate'
         WHEN lat < -90 OR lat > 90 OR isnan(lat) THEN 'lat_out_of_range'
         WHEN lon < -180 OR lon > 180 OR isnan(lon) THEN 'lon_out_of_range'
         WHEN key IN (SELECT key FROM d) THEN 'duplicate_key' END AS problem
  FROM k) WHERE problem IS NOT NULL
"""
