"""Run-level views of the landed payloads: outcomes, gaps, lateness, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.payloads import explode_parsed, explode_valid_hours, total_hours, typed_hourly, with_verdict
from hourcast.operators.selection import choose_per_run, first_entry_per_hour, hourly_of_chosen
from hourcast.operators.small import checked_broadcast


def newest_marked_run(fetch_runs: DataFrame) -> int | None:
    """The greatest run_id that has a marker, or None."""
    return fetch_runs.agg(F.max("run_id").alias("r")).first()["r"]


def marked_run_ids(fetch_runs: DataFrame) -> DataFrame:
    """Distinct run_id values of the markers."""
    return fetch_runs.select("run_id").distinct()


def payload_status_by_run(payloads: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per run: rows, locations, HTTP outcome counts, valid rows and hours produced."""
    v = with_verdict(payloads)
    status = F.col("status")
    per_row = v.select(
        "run_id",
        "loc_ord",
        (status == 200).alias("_ok"),
        status.isNull().alias("_timeout"),
        (status.isNotNull() & (status != 200)).alias("_err"),
        F.col("valid"),
        F.when(F.col("valid"), total_hours()).alias("_hours"),
    )
    counts = per_row.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("loc_ord").alias("n_locations"),
        F.count_if(F.col("_ok")).alias("n_ok"),
        F.count_if(F.col("_timeout")).alias("n_timeout"),
        F.count_if(F.col("_err")).alias("n_error_status"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.coalesce(F.sum("_hours"), F.lit(0)).cast("bigint").alias("n_hours"),
    )
    marked = checked_broadcast(marked_run_ids(fetch_runs).withColumn("marked", F.lit(True)))
    return counts.join(marked, "run_id", "left").select(
        "run_id", "n_rows", "n_locations", "n_ok", "n_timeout", "n_error_status",
        "n_valid", "n_hours", F.coalesce(F.col("marked"), F.lit(False)).alias("marked"),
    )


def missing_locations_by_run(
    payloads: DataFrame, fetch_runs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Per marked run, the configured locations without a valid payload and why."""
    runs = checked_broadcast(marked_run_ids(fetch_runs))
    v = with_verdict(payloads.join(runs, "run_id", "left_semi"))
    outcome = v.groupBy("run_id", "loc_ord").agg(F.max(F.col("valid").cast("int")).alias("_any_valid"))
    expected = locations.select("loc_ord", "location").crossJoin(runs)  # every such pair may be a row of the result
    joined = expected.join(outcome, ["run_id", "loc_ord"], "left")
    return joined.filter(F.coalesce(F.col("_any_valid"), F.lit(0)) == 0).select(
        "run_id",
        "loc_ord",
        "location",
        F.when(F.col("_any_valid").isNull(), F.lit("absent")).otherwise(F.lit("invalid")).alias("cause"),
    )


def city_name_conflicts(payloads: DataFrame) -> DataFrame:
    """City names reported by two or more distinct locations in valid payloads.

    A valid payload without hours may lack a locality; it reports no name.
    """
    v = with_verdict(payloads).filter(F.col("valid"))
    cities = v.select("loc_ord", F.col("_p")["geo_object"]["locality"]["name"].alias("city")).filter(
        F.col("city").isNotNull()
    )
    per_city = cities.groupBy("city").agg(
        F.countDistinct("loc_ord").alias("n_locations"),
        F.count(F.lit(1)).alias("n_payloads"),
    )
    return per_city.filter(F.col("n_locations") >= 2)


def late_payloads(payloads: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Payload rows of marked runs fetched strictly after the run's first marker."""
    markers = checked_broadcast(fetch_runs.groupBy("run_id").agg(F.min("landed_at").alias("landed_at")))
    joined = payloads.select("run_id", "loc_ord", "fetched_at").join(markers, "run_id")
    late = joined.filter(F.col("fetched_at") > F.col("landed_at"))
    return late.select(
        "run_id",
        "loc_ord",
        "fetched_at",
        "landed_at",
        (F.unix_micros("fetched_at") - F.unix_micros("landed_at")).alias("delay_us"),
    )


def _body_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("_fp1", F.xxhash64("body")).withColumn("_fp2", F.hash("body")).withColumn(
        "_len", F.length("body")
    )


def hour_gaps(payloads: DataFrame, run_id: int) -> DataFrame:
    """Location-days of one run whose hourly series misses or repeats hours.

    Exact copies of a payload row count once: they are collapsed on their
    columns and a 96-bit body fingerprint, after decoding, so bodies are not
    shuffled.
    """
    v = with_verdict(_body_fingerprint(payloads.filter(F.col("run_id") == run_id)))
    v = v.filter(F.col("valid")).select("run_id", "loc_ord", "status", "fetched_at", "_fp1", "_fp2", "_len", "_p")
    unique = v.dropDuplicates(["run_id", "loc_ord", "status", "fetched_at", "_fp1", "_fp2", "_len"])
    hours = typed_hourly(explode_valid_hours(unique.withColumn("valid", F.lit(True)), ["loc_ord"]), ["loc_ord"])
    per_day = hours.groupBy("loc_ord", "dt").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.countDistinct("hour").alias("n_distinct"),
        F.count(F.lit(1)).alias("_n"),
    )
    out = per_day.select(
        "loc_ord",
        "dt",
        "first_hour",
        "last_hour",
        "n_distinct",
        (F.col("last_hour").cast("bigint") - F.col("first_hour") + 1 - F.col("n_distinct")).alias("missing"),
        (F.col("_n") - F.col("n_distinct")).alias("repeated"),
    )
    return out.filter((F.col("missing") > 0) | (F.col("repeated") > 0))


def forecast_revisions(payloads: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Temperature changes per location, dt and hour between consecutive marked runs.

    A location's runs are those where it has a valid payload (with or without
    hours); a window over their keys alone gives each its previous run, so a
    location with very many runs never gathers its forecasts in one task.  Each hour entry then looks back to its own
    previous run with a second window and is kept only when that run is the
    location's previous run, so the payloads are decoded once and the
    entries are never joined with themselves.
    """
    marked = checked_broadcast(marked_run_ids(fetch_runs))
    chosen = choose_per_run(payloads.join(marked, "run_id", "left_semi"))
    per_location = Window.partitionBy("_loc").orderBy("_run")
    keys = chosen.select(F.col("loc_ord").alias("_loc"), F.col("run_id").alias("_run"))
    previous = keys.withColumn("prev_run", F.lag("_run").over(per_location))
    sequenced = chosen.join(previous, F.col("loc_ord").eqNullSafe(F.col("_loc")) & (F.col("run_id") == F.col("_run")))
    hours = typed_hourly(explode_parsed(sequenced, ["loc_ord", "run_id", "prev_run"]), ["loc_ord", "run_id", "prev_run"])
    first = F.min_by(F.struct("temperature_c"), F.struct("day_pos", "hour_pos"))
    entries = hours.groupBy("loc_ord", "run_id", "prev_run", "dt", "hour").agg(first.alias("_e")).select(
        "loc_ord", "run_id", "prev_run", "dt", "hour", F.col("_e")["temperature_c"].alias("temp")
    )
    per_entry = Window.partitionBy("loc_ord", "dt", "hour").orderBy("run_id")
    looked_back = entries.select(
        "*",
        F.lag("run_id").over(per_entry).alias("_entry_prev"),
        F.lag("temp").over(per_entry).alias("prev_temp"),
    )
    both = looked_back.filter(F.col("prev_run").isNotNull() & (F.col("_entry_prev") == F.col("prev_run")))
    return both.select(
        "loc_ord", "dt", "hour", "prev_run", "run_id", "prev_temp", "temp",
        (F.col("temp") - F.col("prev_temp")).alias("delta"),
    )


def rain_spells(payloads: DataFrame, run_id: int | None) -> DataFrame:
    """Unbroken stretches of rainy hours of each location in one run.

    A location's hours come from its chosen valid payload, the first element
    counting where an hour repeats.  Hours outside 0 to 23 are left out; a
    missing hour ends a spell.  No run gives no rows.
    """
    chosen = choose_per_run(payloads.filter(F.col("run_id") == F.lit(run_id).cast("bigint")))
    hours = hourly_of_chosen(chosen).filter(F.col("hour").between(0, 23))
    first = F.min_by(F.struct("city", "is_rainy"), F.struct("day_pos", "hour_pos")).alias("_e")
    rainy = hours.groupBy("loc_ord", "dt", "hour").agg(first).select("loc_ord", "dt", "hour", "_e.*").filter("is_rainy >= 1")
    # Hours in a row keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("loc_ord").orderBy("dt", "hour"))
    rainy = rainy.withColumn("_spell", F.unix_date("dt") * 24 + F.col("hour") - rank)
    at = F.struct("dt", "hour")
    spells = rainy.groupBy("loc_ord", "_spell").agg(
        F.first("city").alias("city"), F.min(at).alias("_start"), F.max(at).alias("_end"),
        F.count("*").alias("n_hours"), F.max("is_rainy").alias("peak"),
    )
    return spells.select(
        "loc_ord", "city",
        F.col("_start.dt").alias("start_dt"), F.col("_start.hour").alias("start_hour"),
        F.col("_end.dt").alias("end_dt"), F.col("_end.hour").alias("end_hour"),
        "n_hours", "peak",
    )


def snapshot_run_diff(payloads: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Entries added, removed or changed from run A to run B per (loc_ord, dt, hour).

    Both runs' entries come out of one aggregation per key (each side a
    struct that is NULL when the run lacks the entry), not a self-join.
    """
    chosen = choose_per_run(payloads.filter(F.col("run_id").isin(run_a, run_b)))
    entries = first_entry_per_hour(hourly_of_chosen(chosen))
    value = F.struct("temperature_c", "pressure", "is_rainy")
    sides = entries.groupBy("loc_ord", "dt", "hour").agg(
        F.max(F.when(F.col("run_id") == run_a, value)).alias("_a"),
        F.max(F.when(F.col("run_id") == run_b, value)).alias("_b"),
    )
    a, b = F.col("_a"), F.col("_b")
    same = (
        a["temperature_c"].eqNullSafe(b["temperature_c"])
        & a["pressure"].eqNullSafe(b["pressure"])
        & a["is_rainy"].eqNullSafe(b["is_rainy"])
    )
    change = (
        F.when(a.isNull(), F.lit("added"))
        .when(b.isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    out = sides.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        "loc_ord", "dt", "hour", "change",
        a["temperature_c"].alias("old_temp"), b["temperature_c"].alias("new_temp"),
        a["is_rainy"].alias("old_is_rainy"), b["is_rainy"].alias("new_is_rainy"),
    )


def stale_locations(payloads: DataFrame, fetch_runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Configured locations whose newest valid payload is older than the newest marked run.

    last_valid_run is the greatest run (marked or not) with a valid payload
    of the location, NULL when it never had one.
    """
    newest = newest_marked_run(fetch_runs)
    valid = with_verdict(payloads).filter(F.col("valid"))
    last = valid.groupBy("loc_ord").agg(F.max("run_id").alias("last_valid_run"))
    joined = locations.select("loc_ord", "location").join(last, "loc_ord", "left")
    out = joined.withColumn("newest_marked_run", F.lit(newest).cast("bigint"))
    stale = F.col("last_valid_run").isNull() | (F.col("last_valid_run") < F.col("newest_marked_run"))
    return out.filter(stale if newest is not None else F.lit(False))


# SQL (DuckDB dialect) stating the expected results over the input tables.
LATE_PAYLOADS_SQL = """
WITH m AS (SELECT run_id, min(landed_at) AS landed_at FROM fetch_runs GROUP BY run_id)
SELECT p.run_id, p.loc_ord, p.fetched_at, m.landed_at,
       epoch_us(p.fetched_at) - epoch_us(m.landed_at) AS delay_us
FROM forecast_payloads p JOIN m USING (run_id)
WHERE p.fetched_at > m.landed_at
"""
