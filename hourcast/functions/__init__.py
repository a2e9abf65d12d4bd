"""Column-level helpers built from Spark's built-in functions (no UDFs)."""

from hourcast.functions.values import (
    rain_indicator,
    iso_date,
    smallint_value,
    int_value,
    decimal_value,
    nan_to_null,
)
from hourcast.functions.csv_text import split_csv_line, strip_cr

__all__ = [
    "rain_indicator",
    "iso_date",
    "smallint_value",
    "int_value",
    "decimal_value",
    "nan_to_null",
    "split_csv_line",
    "strip_cr",
]
