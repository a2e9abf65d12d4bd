"""Parsing, validation and flattening of landed forecast payloads.

Every body is decoded once with `from_json` against the few fields the
flattening reads (the rest of a ~35 KB document is skipped by the parser).
Validation runs on the decoded struct with higher-order functions, inside
the row, so it needs no shuffle.  Flattening is two `posexplode` generators
that fuse into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.values import iso_date, rain_indicator, smallint_value
from hourcast.schemas import (
    CORRUPT,
    FORECAST_BODY,
    HOUR_ELEMENT,
    LENIENT_BODY,
    LENIENT_DAY,
    LENIENT_HOUR,
    MARK,
    WRAPPED_BODY,
    WRAPPED_OBJECT,
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# Reasons a payload is rejected, in the order they are checked.
REASONS = ["status", "json", "forecasts", "hours", "date", "hour", "prec_strength", "locality"]

PARSED = "_p"


def _wrapped(body: Column) -> Column:
    """The body as the middle element of an array, between two marks that hold its hash.

    The parser ignores text after the first value and lets a repeated key
    replace the earlier one.  A body that ends the array or the object itself
    therefore loses a mark, and `_between_marks` doesn't find it.
    """
    mark = F.format_string(f'{{"{MARK}":%d}}', F.xxhash64(body))
    return F.concat(F.lit('{"b":['), mark, F.lit(","), body, F.lit(","), mark, F.lit("]}"))


def _between_marks(elements: Column, body: Column) -> Column:
    """The only element between two intact marks, else NULL."""
    marked = lambda i: F.get(elements, F.lit(i))[MARK].cast("string") == F.xxhash64(body).cast("string")
    return F.when((F.size(elements) == 3) & marked(0) & marked(2), F.get(elements, F.lit(1)))


def _numbers_in_quotes(body: Column) -> Column:
    """The body with quoted measures made plain text where one of them reads as NaN or infinite.

    The parser takes such texts for numbers, but no other quoted number.
    """
    named = body.contains('NaN"') | body.contains('INF"') | body.contains('Infinity"')
    plain = F.regexp_replace(body, r'("(?:temp|pressure_mm|prec_strength)"\s*:\s*")[^"\\]*+"', '$1-"')
    return F.when(named, plain).otherwise(body)


def _has_infinity(body: Column) -> Column:
    """Whether a bare Infinity, which the parser takes along with NaN, stands outside strings."""
    named = body.contains("Infinity") | body.contains("INF")
    bare = F.regexp_replace(body, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "").rlike("Infinity|INF")
    return F.when(named, bare).otherwise(F.lit(False))


def _object_text(text: Column) -> Column:
    return F.ltrim(text).startswith("{")


def _lenient_shape(top: Column) -> Column:
    """A body read level by level, in the shape of the main decode.

    `top` is the body decoded with `forecasts` as an array of raw text.  Each
    day and then each hour element is decoded on its own (once, by an inner
    `transform`), so an element that is not an object becomes a NULL element
    instead of nulling its whole array.
    """

    def decode_hour(text: Column) -> Column:
        return F.when(_object_text(text), F.from_json(text, LENIENT_HOUR, _JSON_OPTIONS))

    def shape_hour(h: Column) -> Column:
        return F.when(h.isNotNull(), F.struct(*[h[f.name].alias(f.name) for f in HOUR_ELEMENT.fields]))

    def decode_day(text: Column) -> Column:
        return F.when(_object_text(text), F.from_json(text, LENIENT_DAY, _JSON_OPTIONS))

    def shape_day(d: Column) -> Column:
        hours = F.transform(F.transform(d["hours"], decode_hour), shape_hour)
        return F.when(d.isNotNull(), F.struct(d["date"].alias("date"), hours.alias("hours")))

    days = F.transform(F.transform(top["forecasts"], decode_day), shape_day)
    return F.struct(
        top["geo_object"].alias("geo_object"), days.alias("forecasts"), top[CORRUPT].alias(CORRUPT)
    ).cast(FORECAST_BODY)


def with_parsed_body(df: DataFrame, only_ok_status: bool = False) -> DataFrame:
    """Add the decoded body `_p` and `_json_ok` (the body is one JSON object).

    A body whose fields have unexpected types is still a JSON object, but the
    main decode marks it corrupt.  Only such rows, which are rare, are decoded
    again: level by level (`_lenient_shape`), so a non-object element nulls
    only itself, and against an empty schema, to tell them from malformed
    text.  `NaN` is accepted as a number.
    With `only_ok_status`, bodies of non-200 responses are not decoded.
    """
    df = df.withColumn("_body", _numbers_in_quotes(F.col("body")))
    body = F.col("_body")
    main = F.from_json(_wrapped(body), WRAPPED_BODY, _JSON_OPTIONS)
    if only_ok_status:
        main = F.when(F.col("status") == 200, main)
    # Producing the structs from generators keeps the optimizer from copying
    # the decoder into every filter or projection that reads a field of it,
    # so each body is decoded exactly once.
    df = df.select("*", F.explode(F.array(main)).alias("_wrapped"))
    w = F.col("_wrapped")
    one = _between_marks(w["b"], body)
    shaped = F.struct(one["geo_object"].alias("geo_object"), one["forecasts"].alias("forecasts"), w[CORRUPT].alias(CORRUPT))
    df = df.select("*", F.when(one.isNotNull() | w[CORRUPT].isNotNull(), shaped.cast(FORECAST_BODY)).alias("_main")).drop("_wrapped")
    m = F.col("_main")
    clean = m.isNull() | m[CORRUPT].isNull()
    lenient = F.when(~clean, F.from_json(body, LENIENT_BODY, _JSON_OPTIONS))
    df = df.select("*", F.explode(F.array(lenient)).alias("_top"))
    parsed = F.when(clean, m).otherwise(_lenient_shape(F.col("_top")))
    df = df.select("*", clean.alias("_clean"), F.explode(F.array(parsed)).alias(PARSED)).drop("_main", "_top")
    p = F.col(PARSED)
    second = F.from_json(_wrapped(body), WRAPPED_OBJECT, _JSON_OPTIONS)
    one_object = second[CORRUPT].isNull() & _between_marks(second["b"], body).isNotNull()
    json_ok = p.isNotNull() & (F.col("_clean") | one_object) & ~_has_infinity(body)
    return df.withColumn("_json_ok", F.coalesce(json_ok, F.lit(False))).drop("_clean", "_body")


def _forecasts() -> Column:
    return F.col(PARSED)["forecasts"]


def _city() -> Column:
    return F.col(PARSED)["geo_object"]["locality"]["name"]


def total_hours() -> Column:
    """Total length of the days' hours arrays of `_p`, missing arrays counting 0."""
    return F.aggregate(
        _forecasts(), F.lit(0), lambda acc, d: acc + F.coalesce(F.size(d["hours"]), F.lit(0))
    )


def rejection_reason() -> Column:
    """The first failing check of a parsed payload row, NULL when it is valid."""
    fc = _forecasts()
    status = F.col("status")
    return (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(~F.col("_json_ok"), F.lit("json"))
        .when(fc.isNull(), F.lit("forecasts"))
        .when(~F.forall(fc, lambda d: d.isNotNull() & d["hours"].isNotNull()), F.lit("hours"))
        .when(
            ~F.forall(fc, lambda d: (F.size(d["hours"]) == 0) | iso_date(d["date"]).isNotNull()),
            F.lit("date"),
        )
        .when(
            ~F.forall(
                fc,
                lambda d: F.forall(
                    d["hours"], lambda h: h.isNotNull() & smallint_value(F.trim(h["hour"])).isNotNull()
                ),
            ),
            F.lit("hour"),
        )
        .when(
            ~F.forall(
                fc,
                lambda d: F.forall(
                    d["hours"],
                    lambda h: h["prec_strength"].isNotNull() & ~F.isnan(h["prec_strength"]),
                ),
            ),
            F.lit("prec_strength"),
        )
        .when(_city().isNull() & (total_hours() > 0), F.lit("locality"))
    )


def with_verdict(payloads: DataFrame) -> DataFrame:
    """Parse and validate: adds `reason` (first failing check or NULL) and `valid`.

    The decoded body stays in `_p` for the flattening; `body` is kept too.
    """
    df = with_parsed_body(payloads, only_ok_status=True)
    return df.withColumn("reason", rejection_reason()).withColumn("valid", F.col("reason").isNull())


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One verdict per payload row, repeats kept: run_id, loc_ord, fetched_at, valid, reason."""
    return with_verdict(payloads).select("run_id", "loc_ord", "fetched_at", "valid", "reason")


def quarantine(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payload rows into (clean, quarantined); each row lands in exactly one.

    Rows are never altered; the quarantine adds the rejection reason.
    """
    cols = payloads.columns
    verdicts = with_verdict(payloads)
    clean = verdicts.filter(F.col("valid")).select(*cols)
    bad = verdicts.filter(~F.col("valid")).select(*cols, "reason")
    return clean, bad


def parse_report(payloads: DataFrame) -> DataFrame:
    """Per payload row: parsed, city, n_days, n_hours.  Status is not looked at."""
    df = with_parsed_body(payloads)
    parsed = F.col("_json_ok") & _forecasts().isNotNull()
    return df.select(
        "run_id",
        "loc_ord",
        parsed.alias("parsed"),
        F.when(parsed, _city()).alias("city"),
        F.when(parsed, F.size(_forecasts())).alias("n_days"),
        F.when(parsed, total_hours()).alias("n_hours"),
    )


def explode_days(payloads: DataFrame) -> DataFrame:
    """One row per element of `forecasts` of every parseable body, status ignored."""
    df = with_parsed_body(payloads)
    df = df.filter(F.col("_json_ok") & _forecasts().isNotNull())
    days = df.select("run_id", "loc_ord", F.posexplode(_forecasts()).alias("day_pos", "day"))
    return days.select(
        "run_id",
        "loc_ord",
        "day_pos",
        F.col("day")["date"].alias("date"),
        F.size(F.col("day")["hours"]).alias("n_hours"),
    )


def explode_parsed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Hour elements of the decoded bodies `_p` of `parsed`, in array order.

    Adds day_pos, hour_pos, city, the date text `_date` and the raw measures;
    `keep` names the columns carried onto every hour.  Empty arrays emit
    nothing.  The two generators fuse into the stage that decoded the body.
    """
    days = parsed.select(
        *keep,
        _city().alias("city"),
        F.posexplode(_forecasts()).alias("day_pos", "_day"),
    )
    hours = days.select(
        *keep,
        "city",
        "day_pos",
        F.col("_day")["date"].alias("_date"),
        F.posexplode(F.col("_day")["hours"]).alias("hour_pos", "_h"),
    )
    h = F.col("_h")
    return hours.select(
        *keep,
        "day_pos",
        "hour_pos",
        "city",
        "_date",
        smallint_value(F.trim(h["hour"])).alias("hour"),
        h["temp"].alias("temp"),
        h["pressure_mm"].alias("pressure_mm"),
        h["prec_strength"].alias("prec_strength"),
    )


def explode_valid_hours(verdicts: DataFrame, keep: list[str]) -> DataFrame:
    """Hour elements of the valid rows of a `with_verdict` frame (see `explode_parsed`)."""
    return explode_parsed(verdicts.filter(F.col("valid")), keep)


def explode_hours(payloads: DataFrame) -> DataFrame:
    """Every hour element of every valid payload with its positions and raw measures."""
    hours = explode_valid_hours(with_verdict(payloads), ["run_id", "loc_ord"])
    return hours.select(
        "run_id", "loc_ord", "day_pos", "hour_pos", "hour", "temp", "pressure_mm", "prec_strength"
    )


def rain_indicators(payloads: DataFrame) -> DataFrame:
    """is_rainy for every hour element of every valid payload."""
    hours = explode_valid_hours(with_verdict(payloads), ["run_id", "loc_ord"])
    return hours.select(
        "run_id",
        "loc_ord",
        "day_pos",
        "hour_pos",
        "prec_strength",
        rain_indicator(F.col("prec_strength")).alias("is_rainy"),
    )


def typed_hourly(hours: DataFrame, keep: list[str]) -> DataFrame:
    """Typed hourly columns from `explode_valid_hours` output."""
    return hours.select(
        *keep,
        "day_pos",
        "hour_pos",
        "city",
        F.to_date(F.col("_date"), "yyyy-MM-dd").alias("dt"),
        F.col("hour"),
        F.col("temp").alias("temperature_c"),
        F.col("pressure_mm").alias("pressure"),
        rain_indicator(F.col("prec_strength")).alias("is_rainy"),
    )


def project_hourly(payloads: DataFrame) -> DataFrame:
    """Typed hourly rows of every valid payload of every run, repeats kept."""
    keep = ["run_id", "loc_ord"]
    return typed_hourly(explode_valid_hours(with_verdict(payloads), keep), keep)


def union_forecasts(*frames: DataFrame) -> DataFrame:
    """Stack hourly frames by column name as a bag: every row kept, repeats included."""
    if not frames:
        raise ValueError("union_forecasts needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
