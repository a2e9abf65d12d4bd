"""Typed conversions and the precipitation indicator, as JVM-side expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def rain_indicator(prec_strength: Column) -> Column:
    """is_rainy: integer part, toward zero, of prec_strength + 0.75.

    The addition stays in double precision (0.24999999999999997 gives 1), and
    the result is an integer, not a boolean: 1.25 gives 2.  A value too large
    for INT gives NULL instead of failing the job.
    """
    return (prec_strength.cast("double") + F.lit(0.75)).try_cast("int")


def iso_date(text: Column) -> Column:
    """A DATE from text that is exactly a valid yyyy-MM-dd date, else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def smallint_value(text: Column) -> Column:
    """A SMALLINT from an integer literal (optional sign), else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("smallint"))


def int_value(text: Column) -> Column:
    """An INT from an integer literal (optional sign), else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def decimal_value(text: Column) -> Column:
    """A DOUBLE from a plain decimal literal such as -13, -13.0 or .5, else NULL."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """NULL where a double is NaN; every other value unchanged."""
    return F.when(~F.isnan(value) | value.isNull(), value)
