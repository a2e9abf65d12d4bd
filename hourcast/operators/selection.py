"""Choosing one payload per location (or per location and run).

Payloads are decoded once into a compact checkpoint (bodies are hashed, not
kept).  Selection is an aggregation with `min_by`, which combines map-side,
so a location with very many payload rows is reduced inside each task
before the shuffle, and only the winner's decoded forecast moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.ordering import decoded_with_tie_body, latest_fetch_key, newest_first_key
from hourcast.operators.payloads import PARSED, explode_parsed, typed_hourly, with_verdict
from hourcast.operators.small import checked_broadcast
from hourcast.session import checkpointed


def pick_winners(valid: DataFrame, group_by: list[str], key) -> DataFrame:
    chosen = F.min_by(
        F.struct(
            F.col("run_id").alias("run_id"),
            F.col("fetched_at").alias("fetched_at"),
            F.col(PARSED)["geo_object"].alias("geo_object"),
            F.col(PARSED)["forecasts"].alias("forecasts"),
        ),
        key,
    )
    picked = valid.groupBy(*group_by).agg(chosen.alias("_win"))
    return picked.select(
        *group_by,
        *[F.col("_win")[c].alias(c) for c in ("run_id", "fetched_at") if c not in group_by],
        F.struct(F.col("_win")["geo_object"].alias("geo_object"), F.col("_win")["forecasts"].alias("forecasts")).alias(PARSED),
    )


def hourly_of_winners(winners: DataFrame, keep: list[str]) -> DataFrame:
    return typed_hourly(explode_parsed(winners, keep), keep)


_KEYS = ["loc_ord", "run_id", "fetched_at"]


def newest_keys(valid: DataFrame) -> DataFrame:
    """Per location the greatest run_id, and the latest fetched_at in it."""
    return valid.groupBy("loc_ord").agg(F.max(F.struct("run_id", "fetched_at")).alias("k")).select("loc_ord", "k.*")


def with_keys(payloads: DataFrame, keys: DataFrame) -> DataFrame:
    """The payloads whose loc_ord, run_id and fetched_at are among `keys`."""
    return payloads.join(checked_broadcast(keys), _KEYS, "left_semi")


def latest_per_location(payloads: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Hourly rows of each location's newest valid payload across all runs.

    Newest = greatest run_id, then latest fetched_at, then smallest body text;
    exact copies count once.  A winning payload with no hours gives no rows.

    The newest valid payload is found on its keys alone; only bodies with those
    keys are then kept decoded.  Where all payloads are known to be valid, pass
    their `newest_keys` as `newest`, which saves decoding every body to find them.
    """
    if newest is None:
        newest = newest_keys(with_verdict(payloads).filter("valid"))
    newest = checkpointed(newest)
    decoded = decoded_with_tie_body(with_keys(payloads, newest), _KEYS, [])
    winners = pick_winners(decoded.filter(F.col("valid")), ["loc_ord"], newest_first_key())
    return hourly_of_winners(winners, ["loc_ord", "run_id"])


def choose_per_run(payloads: DataFrame) -> DataFrame:
    """One valid payload per (loc_ord, run_id): latest fetched_at, then smallest body.

    Returns loc_ord, run_id, fetched_at and the decoded body `_p`.
    """
    decoded = decoded_with_tie_body(payloads, ["loc_ord", "run_id", "fetched_at"], [])
    return pick_winners(decoded.filter(F.col("valid")), ["loc_ord", "run_id"], latest_fetch_key())


def hourly_of_chosen(chosen: DataFrame) -> DataFrame:
    """Typed hourly rows of `choose_per_run` output."""
    return hourly_of_winners(chosen, ["loc_ord", "run_id"])


def first_entry_per_hour(hourly: DataFrame) -> DataFrame:
    """Per (loc_ord, run_id, dt, hour) the first hour element in day and array order."""
    order = F.struct("day_pos", "hour_pos")
    first = F.min_by(F.struct("temperature_c", "pressure", "is_rainy"), order)
    grouped = hourly.groupBy("loc_ord", "run_id", "dt", "hour").agg(first.alias("_e"))
    return grouped.select(
        "loc_ord", "run_id", "dt", "hour",
        F.col("_e")["temperature_c"].alias("temperature_c"),
        F.col("_e")["pressure"].alias("pressure"),
        F.col("_e")["is_rainy"].alias("is_rainy"),
    )
