"""Forecasts of scattered locations as daily maps on a regular grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.values import nan_to_null

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    h = F.pow(F.sin((lat - other_lat) / 2), F.lit(2)) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((lon - other_lon) / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def points_near(locations: DataFrame, radius_km: float) -> DataFrame:
    """Whole-degree grid points within `radius_km` of each location: (loc_ord, at_lat, at_lon, km).

    `km` is exactly 0 for a location on the point.  Locations without usable
    coordinates have none.
    """
    lat, lon = F.col("lat"), F.col("lon")
    placed = locations.filter(lat.between(-90, 90) & lon.between(-180, 180))
    reach = F.lit(radius_km / EARTH_KM)  # as an angle
    degrees = F.degrees(reach) + 1e-9
    rows = F.sequence(F.greatest(F.ceil(lat - degrees), F.lit(-90)).cast("int"), F.least(F.floor(lat + degrees), F.lit(90)).cast("int"))
    # The circle around a location spans this many degrees of longitude, or all of them if it holds a pole.
    wide = F.sin(reach) / F.cos(F.radians(lat))
    across = F.when((F.abs(lat) + degrees < 90) & (wide < 1), F.degrees(F.asin(F.least(wide, F.lit(1.0)))) + 1e-9).otherwise(F.lit(180.0))
    columns = F.array_distinct(F.transform(
        F.sequence(F.ceil(lon - across).cast("int"), F.floor(lon + across).cast("int")), lambda x: F.pmod(x + 180, F.lit(360)) - 180
    ))
    points = placed.select("loc_ord", "lat", "lon", columns.alias("columns"), F.explode(rows).alias("at_lat")).select(
        "loc_ord", "lat", "lon", "at_lat", F.explode("columns").alias("at_lon")
    )
    same = (lat == F.col("at_lat")) & ((F.abs(lat) == 90) | (F.pmod(lon - F.col("at_lon"), F.lit(360.0)) == 0))
    km = F.when(same, F.lit(0.0)).otherwise(distance_km(lat, lon, F.col("at_lat"), F.col("at_lon")))
    return points.select("loc_ord", "at_lat", "at_lon", km.alias("km")).filter(F.col("km") <= radius_km)


def daily_map(hourly: DataFrame, locations: DataFrame, radius_km: float = 200.0) -> DataFrame:
    """Each day's low and high at every grid point that has forecasts nearby.

    `hourly` holds loc_ord, dt and temperature_c of one forecast per location.
    Values are means weighted by the inverse square of the distance; locations
    exactly on a point decide alone.  Returns lat, lon, dt, n_locations, low
    and high.
    """
    warm = nan_to_null(F.col("temperature_c"))
    days = hourly.groupBy("loc_ord", "dt").agg(F.min(warm).alias("low"), F.max(warm).alias("high")).filter("low is not null")
    near = points_near(locations, radius_km).join(days, "loc_ord")
    on_point, weight = F.col("km") == 0, 1 / F.nullif(F.col("km") * F.col("km"), F.lit(0.0))
    sums = [F.avg(F.when(on_point, F.col(c))).alias(f"{c}_here") for c in ("low", "high")]
    sums += [F.sum(F.col(c) * weight).alias(f"{c}_sum") for c in ("low", "high")]
    cells = near.groupBy("at_lat", "at_lon", "dt").agg(F.count("*").alias("n_locations"), F.sum(weight).alias("weights"), *sums)
    return cells.select(
        F.col("at_lat").alias("lat"), F.col("at_lon").alias("lon"), "dt", "n_locations",
        *[F.coalesce(f"{c}_here", F.col(f"{c}_sum") / F.col("weights")).alias(c) for c in ("low", "high")],
    )
