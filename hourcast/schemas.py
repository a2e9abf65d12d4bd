"""Spark schemas of the forecast payloads and of the tables the jobs write."""

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Hour elements of a forecast day.  `hour` is read as text so that a bare
# number and a quoted one both parse; it is cast afterwards.
HOUR_ELEMENT = T.StructType(
    [
        T.StructField("hour", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("pressure_mm", T.DoubleType()),
        T.StructField("prec_strength", T.DoubleType()),
    ]
)

FORECAST_DAY = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("hours", T.ArrayType(HOUR_ELEMENT)),
    ]
)

# Only the fields the flattening reads; every other field of a body is skipped.
FORECAST_BODY = T.StructType(
    [
        T.StructField(
            "geo_object",
            T.StructType(
                [T.StructField("locality", T.StructType([T.StructField("name", T.StringType())]))]
            ),
        ),
        T.StructField("forecasts", T.ArrayType(FORECAST_DAY)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# Marks put before and after a body hold a number under this name.
MARK = "_mark"

# A body between two marks, as elements of an array `b`.
WRAPPED_BODY = T.StructType(
    [
        T.StructField("b", T.ArrayType(T.StructType(FORECAST_BODY.fields[:-1] + [T.StructField(MARK, T.LongType())]))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
# The same with fields of any type: tells valid JSON objects from malformed text.
WRAPPED_OBJECT = T.StructType(
    [
        T.StructField("b", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("loc_ord", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("loc_ord", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

DELIVERED_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# Columns of the history table, in table order, with their types.
HISTORY_COLUMNS = [
    ("city", T.StringType()),
    ("dt", T.DateType()),
    ("hour", T.ShortType()),
    ("temperature_c", T.DoubleType()),
    ("pressure", T.DoubleType()),
    ("is_rainy", T.IntegerType()),
]
HISTORY = T.StructType([T.StructField(n, t) for n, t in HISTORY_COLUMNS])

SNAPSHOT = T.StructType([T.StructField("id", T.LongType())] + list(HISTORY.fields))

# The staging CSV names the city column with a capital letter.
STAGING = T.StructType(
    [T.StructField("City", T.StringType())] + list(HISTORY.fields[1:])
)

EXPORT = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("City", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + list(HISTORY.fields[2:])
)

REQUESTS = T.StructType(
    [
        T.StructField("loc_ord", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lang", T.StringType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("hours", T.BooleanType()),
        T.StructField("extra", T.BooleanType()),
    ]
)

HOURLY_COLUMNS = [
    "run_id", "loc_ord", "day_pos", "hour_pos", "city", "dt", "hour",
    "temperature_c", "pressure", "is_rainy",
]

# Lenient forms used only for bodies whose fields have unexpected types: the
# containers are read level by level, each element first as raw text.
LENIENT_BODY = T.StructType(
    [
        FORECAST_BODY["geo_object"],
        T.StructField("forecasts", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
LENIENT_DAY = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("hours", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
LENIENT_HOUR = T.StructType(list(HOUR_ELEMENT.fields) + [T.StructField(CORRUPT, T.StringType())])
