"""Conforming a CSV read as text to a table schema: match by name, then cast strictly.

These are the DataFrame forms of the header matching and typing rules used
for delivered files: names match ignoring case, `date` feeds `dt`, a first
column that is empty or named row_index is an index and is dropped, omitted
columns become NULL and any other column is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.values import decimal_value, int_value, iso_date, smallint_value
from hourcast.schemas import HISTORY

ALIASES = {"date": "dt"}
INDEX_NAMES = ("", "row_index", "_c0")


class UnknownColumn(ValueError):
    """A column of the input matches no column of the target."""


def align_to_schema(df: DataFrame, schema: T.StructType = HISTORY) -> DataFrame:
    """`df`'s columns selected by name in the target order; omitted columns NULL text."""
    targets = {f.name.lower(): f.name for f in schema.fields}
    source = {}
    for i, name in enumerate(df.columns):
        low = name.lower()
        if i == 0 and low in INDEX_NAMES:
            continue
        target = targets.get(ALIASES.get(low, low))
        if target is None:
            raise UnknownColumn(f"column {name!r} matches no column of {schema.names}")
        source.setdefault(target, name)
    return df.select(
        *[
            (F.col(f"`{source[f.name]}`") if f.name in source else F.lit(None)).cast("string").alias(f.name)
            for f in schema.fields
        ]
    )


_CONVERT = {
    T.StringType(): lambda c: c,
    T.DateType(): iso_date,
    T.ShortType(): smallint_value,
    T.IntegerType(): int_value,
    T.DoubleType(): decimal_value,
}


def cast_strict(text: DataFrame, schema: T.StructType = HISTORY, keep: list[str] | None = None) -> DataFrame:
    """Typed columns from text columns, those in `keep`, and `bad`: some non-empty value did not convert."""
    typed, failed = [], []
    for f in schema.fields:
        raw = F.when(F.col(f.name) != "", F.col(f.name))
        value = _CONVERT[f.dataType](raw)
        typed.append(value.cast(f.dataType).alias(f.name))
        failed.append(raw.isNotNull() & value.isNull())
    bad = failed[0]
    for x in failed[1:]:
        bad = bad | x
    return text.select(*typed, *(keep or []), bad.alias("bad"))
