"""Analyses and clean-ups of the append-only history table.

All of them are aggregations that Spark combines map-side (partial
aggregation), so the hot city, which holds a large share of the rows, is
reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.values import nan_to_null
from hourcast.operators.small import checked_broadcast
from hourcast.schemas import HISTORY_COLUMNS

COLUMNS = [name for name, _ in HISTORY_COLUMNS]


def _usable(col: str):
    return nan_to_null(F.col(col))


def daily_city_summary(history: DataFrame) -> DataFrame:
    """Per (city, dt): row count, temperature range and mean, mean pressure, rainy hours."""
    return history.groupBy("city", "dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(_usable("temperature_c")).alias("min_temp"),
        F.max(_usable("temperature_c")).alias("max_temp"),
        F.avg(_usable("temperature_c")).alias("avg_temp"),
        F.avg(_usable("pressure")).alias("avg_pressure"),
        F.count_if(F.col("is_rainy") >= 1).alias("rainy_rows"),
        F.max("is_rainy").alias("max_is_rainy"),
    )


def rainy_hours_by_city(history: DataFrame) -> DataFrame:
    """Rows per (city, is_rainy) and their share of the city's rows."""
    counts = history.groupBy("city", "is_rainy").agg(F.count(F.lit(1)).alias("n_rows"))
    per_city = Window.partitionBy("city")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(per_city))


def exact_duplicates(history: DataFrame) -> DataFrame:
    """Groups of rows equal in all six columns (NULL = NULL, NaN = NaN) with two or more copies."""
    counts = history.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") >= 2)


def distinct_rows(history: DataFrame) -> DataFrame:
    """Each distinct row once; nothing else changes."""
    return history.select(*COLUMNS).distinct()


def nan_measures_to_null(history: DataFrame) -> DataFrame:
    """temperature_c and pressure NULL where NaN; every row kept."""
    return history.select(
        "city", "dt", "hour",
        nan_to_null(F.col("temperature_c")).alias("temperature_c"),
        nan_to_null(F.col("pressure")).alias("pressure"),
        "is_rainy",
    )


def approx_distinct_cities_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per dt: exact row count and a HyperLogLog++ estimate of distinct cities."""
    return history.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("city", rsd).alias("approx_cities"),
    )


def approx_temperature_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: count of usable temperatures and approximate 10th, 50th, 90th percentiles."""
    t = _usable("temperature_c")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    out = history.groupBy("city").agg(F.count(t).alias("n_values"), q.alias("_q"))
    return out.select(
        "city", "n_values",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def heavy_cities(history: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Cities holding at least `min_share` of all rows, with their row counts.

    Counts are exact (a map-side-combined aggregation); only the total row
    count, one number, is brought to the driver.
    """
    total = history.count()
    counts = history.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.filter(F.col("approx_rows") >= F.lit(min_share * total))


def top_rainy_cities(history: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most rainy rows, ties by city in binary order."""
    rainy = history.filter((F.col("is_rainy") >= 1) & F.col("city").isNotNull())
    counts = rainy.groupBy("city").agg(F.count(F.lit(1)).alias("rainy_rows"))
    top = counts.orderBy(F.col("rainy_rows").desc(), F.col("city").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rainy_rows").desc(), F.col("city").asc()))
    return top.select(rank.cast("int").alias("rank"), "city", "rainy_rows")


def key_violations(table: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by two or more rows, and NULL keys, with their row counts."""
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter((F.col("n_rows") > 1) | F.col(key).isNull())


def snapshot_order(with_id: bool = True) -> list:
    """Total order of snapshot rows: id (NULL last), then every column, NaN above numbers, NULL last."""
    cols = (["id"] if with_id else []) + COLUMNS
    return [F.col(c).asc_nulls_last() for c in cols]


def preview(table: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in snapshot order."""
    return table.orderBy(*snapshot_order()).limit(n)


def city_spellings(history: DataFrame) -> DataFrame:
    """City spellings that collide once outer spaces are trimmed and case is ignored.

    One row per spelling of such a name: the folded key, the spelling as
    stored, its row count and the number of spellings sharing the key.  Rows
    are counted per spelling first (map-side combined), so only one row per
    spelling is shuffled to group spellings by key.
    """
    per_city = history.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = per_city.withColumn("city_key", F.lower(F.trim(F.col("city"))))
    per_key = Window.partitionBy("city_key")
    out = keyed.withColumn("n_spellings", F.count(F.lit(1)).over(per_key))
    return out.filter(F.col("n_spellings") > 1).select("city_key", "city", "n_rows", "n_spellings")


def one_spelling_per_city(history: DataFrame) -> DataFrame:
    """Every row with its city's most frequent spelling, without outer spaces.

    Names that differ only by case or outer spaces are one city; of equally
    frequent spellings the smallest is taken.
    """
    counts = history.filter(F.col("city").isNotNull()).groupBy(F.trim("city").alias("spelling")).agg(F.count("*").alias("n"))
    best = counts.groupBy(F.lower("spelling").alias("city_key")).agg(
        F.min_by("spelling", F.struct((-F.col("n")).alias("n"), "spelling")).alias("spelling")
    )
    keyed = history.withColumn("city_key", F.lower(F.trim("city"))).join(checked_broadcast(best), "city_key", "left")
    return keyed.withColumn("city", F.col("spelling")).select(*COLUMNS)


def repaired(history: DataFrame) -> DataFrame:
    """The history with one spelling per city, NULL for NaN measures, and no repeated rows."""
    return distinct_rows(nan_measures_to_null(one_spelling_per_city(history)))


# SQL (DuckDB dialect) stating the expected results over the input tables, registered as views
# under their own names; tests compare the DataFrame jobs with these.
DAILY_CITY_SUMMARY_SQL = """
SELECT city, dt, count(*) AS n_rows,
       min(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS min_temp,
       max(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS max_temp,
       avg(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS avg_temp,
       avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS avg_pressure,
       count(*) FILTER (WHERE is_rainy >= 1) AS rainy_rows,
       max(is_rainy) AS max_is_rainy
FROM weather_history GROUP BY city, dt
"""

RAINY_HOURS_BY_CITY_SQL = """
SELECT city, is_rainy, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY city) AS share
FROM (SELECT city, is_rainy, count(*) AS n_rows FROM weather_history GROUP BY city, is_rainy)
"""

HISTORY_EXACT_DUPLICATES_SQL = """
SELECT city, dt, hour, temperature_c, pressure, is_rainy, count(*) AS copies
FROM weather_history GROUP BY ALL HAVING count(*) >= 2
"""

HISTORY_DISTINCT_SQL = "SELECT DISTINCT city, dt, hour, temperature_c, pressure, is_rainy FROM weather_history"

REPAIR_HISTORY_SQL = """
WITH s AS (SELECT trim(city, ' ') AS spelling, count(*) AS n FROM weather_history WHERE city IS NOT NULL GROUP BY 1),
b AS (SELECT lower(spelling) AS city_key, spelling,
             row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) AS place FROM s)
SELECT DISTINCT b.spelling AS city, dt, hour,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, is_rainy
FROM weather_history h LEFT JOIN b ON lower(trim(h.city, ' ')) = b.city_key AND b.place = 1
"""

HISTORY_NAN_TO_NULL_SQL = """
SELECT city, dt, hour,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
       CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
       is_rainy
FROM weather_history
"""

HISTORY_ROWS_SQL = "SELECT city, dt, hour, temperature_c, pressure, is_rainy FROM weather_history"

TOP_RAINY_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rainy_rows DESC, city) AS INTEGER) AS rank, city, rainy_rows
FROM (SELECT city, count(*) AS rainy_rows FROM weather_history
      WHERE is_rainy >= 1 AND city IS NOT NULL GROUP BY city)
ORDER BY rainy_rows DESC, city LIMIT 10
"""

KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS n_rows FROM weather_snapshot GROUP BY id
HAVING count(*) > 1 OR id IS NULL
"""

SNAPSHOT_ROWS_SQL = "SELECT id, city, dt, hour, temperature_c, pressure, is_rainy FROM weather_snapshot"

PREVIEW_SQL = """
SELECT id, city, dt, hour, temperature_c, pressure, is_rainy FROM weather_snapshot
ORDER BY id NULLS LAST, city NULLS LAST, dt NULLS LAST, hour NULLS LAST,
         temperature_c NULLS LAST, pressure NULLS LAST, is_rainy NULLS LAST
LIMIT 5
"""

WRITE_CSV_SQL = "SELECT city AS City, dt, hour, temperature_c, pressure, is_rainy FROM weather_history"

WRITE_CSV_INDEXED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, city NULLS LAST, dt NULLS LAST, hour NULLS LAST,
         temperature_c NULLS LAST, pressure NULLS LAST, is_rainy NULLS LAST) - 1 AS BIGINT) AS row_index,
       city AS City, dt AS date, hour, temperature_c, pressure, is_rainy
FROM weather_snapshot
"""

APPEND_ROWS_SQL = """
SELECT city, dt, hour, temperature_c, pressure, is_rainy FROM weather_history
UNION ALL
SELECT city, dt, hour, temperature_c, pressure, is_rainy FROM weather_snapshot
"""

RECREATE_TABLE_SQL = """
SELECT id, city, dt, hour, temperature_c, pressure, is_rainy FROM weather_snapshot WHERE false
"""

HISTORY_CITY_SPELLINGS_SQL = """
WITH c AS (SELECT city, count(*) AS n_rows FROM weather_history WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT lower(trim(city, ' ')) AS city_key, city, n_rows FROM c)
SELECT city_key, city, n_rows, n_spellings FROM (
  SELECT *, count(*) OVER (PARTITION BY city_key) AS n_spellings FROM k) WHERE n_spellings > 1
"""

HEAVY_CITIES_SQL = """
SELECT city, count(*) AS approx_rows FROM weather_history WHERE city IS NOT NULL GROUP BY city
HAVING count(*) >= 0.02 * (SELECT count(*) FROM weather_history)
"""
