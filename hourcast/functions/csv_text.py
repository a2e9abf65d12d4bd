"""CSV field splitting of single text lines, with Spark's built-in string functions.

Delivered CSV files arrive as one row per line.  A line is split on commas
that are outside double quotes; a quoted field loses its outer quotes and its
doubled inner quotes are undone.  Empty fields become NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field with the comma before it: a quoted part, if it starts with one, and
# the text up to the next comma.  Text after a closing quote makes the field
# count as unquoted.  Possessive repeats keep long lines from deep recursion.
_FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+)'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def split_csv_line(line: Column) -> Column:
    """ARRAY<STRING> of the parsed fields of one CSV line; empty fields are NULL."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)
