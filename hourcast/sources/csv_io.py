"""CSV interchange: exact round trips of own files, and strict scans of delivered ones.

Writes quote fields holding a comma, a quote or a line break with doubled
inner quotes, keep outer spaces, write NULL as an empty field and NaN as
`NaN`.  Delivered files have one record per line and are typed by the rules of
the history load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.csv_text import split_csv_line, strip_cr
from hourcast.operators.conform import cast_strict
from hourcast.operators.numbering import number_rows
from hourcast.operators.small import checked_broadcast
from hourcast.schemas import STAGING
from hourcast.session import checkpointed

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "mode": "FAILFAST",
}


# Stands for a quoted empty field while reading, to tell it from a missing one.
# A text made up of this character alone is written with one more of them.
_EMPTY = "\u0001"


class HeaderMismatch(ValueError):
    """The CSV header differs from the expected column names."""


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.dataType == T.StringType()]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV folder, replacing anything at `path`."""
    marks = {c: F.when(F.col(c).rlike(f"^{_EMPTY}+\\z"), F.concat(F.col(c), F.lit(_EMPTY))).otherwise(F.col(c)) for c in _texts(df.schema)}
    df = df.withColumns(marks) if marks else df
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what `write_csv` wrote: NaN, empty texts and line breaks in fields come back as they were."""
    rows = (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .options(enforceSchema="false", emptyValue=_EMPTY, multiLine="true")
        .csv(path)
    )
    return rows.withColumns({c: F.when(F.col(c).rlike(f"^{_EMPTY}+\\z"), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in _texts(schema)})


def _delivered_lines(spark: SparkSession, path: str) -> tuple[list, DataFrame]:
    """Header cells of the CSV at `path`, and the parsed `fields` of every line after a file's first.

    Blank lines count.  A first pass finds where each file begins; it returns
    one row per file.
    """
    text = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    first = checkpointed(text.groupBy("file").agg(F.min(F.struct("block", "row", "value")).alias("first")).select("file", "first.*"))
    fields = split_csv_line(strip_cr(F.col("value"))).alias("fields")
    header = first.orderBy("file").select(fields).first()
    if header is None:
        raise HeaderMismatch(f"{path} has no header")
    if first.select(fields).distinct().count() > 1:
        raise HeaderMismatch(f"files of {path} differ in their headers")
    data = text.join(checked_broadcast(first.select("file", "row")), ["file", "row"], "left_anti")
    # Filters can't be pushed through a generator, so checks of the fields never see a header.
    return header["fields"], data.select(F.explode(F.array(fields)).alias("fields"))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = STAGING) -> DataFrame:
    """Read a delivered CSV whose header must be exactly the schema's names, typed by the rules of the history load.

    Empty fields are NULL.  A line of another length, a blank one included, or
    a value that isn't a plain literal of its type (`NaN`, `1e2`) fails the read.
    """
    header, lines = _delivered_lines(spark, path)
    if header != schema.names:
        raise HeaderMismatch(f"header {header} is not {schema.names}")
    text = lines.select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(header)], (F.size("fields") == len(header)).alias("whole"))
    rows = cast_strict(text, schema, keep=["whole"])
    return rows.filter(F.assert_true(F.col("whole") & ~F.col("bad"), "a line has another length or a value of another type").isNull()).drop("whole", "bad")


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered CSV as text columns named by its header; an empty name becomes row_index.

    Every data line gives a row: a short or blank one ends in NULLs, and one
    with more fields than the header fails the read, as they have no column.
    """
    header, lines = _delivered_lines(spark, path)
    fits = F.assert_true(F.size("fields") <= len(header), "a line has more fields than the header").isNull()
    return lines.filter(fits).select(*[F.get("fields", F.lit(i)).alias(c or "row_index") for i, c in enumerate(header)])


def export_frame(df: DataFrame) -> DataFrame:
    """Snapshot-shaped rows (with row_index) in the export layout: City, date for dt."""
    return df.select(
        F.col("row_index").cast("bigint"),
        F.col("city").alias("City"),
        F.col("dt").alias("date"),
        "hour", "temperature_c", "pressure", "is_rainy",
    )


def write_csv_indexed(df: DataFrame, path: str, order_by: list) -> DataFrame:
    """Write snapshot-shaped rows with a leading 0-based row_index in `order_by` order.

    The header is row_index,City,date,hour,temperature_c,pressure,is_rainy;
    ids are not written.  Returns the numbered rows that were written.
    """
    numbered = export_frame(number_rows(df, order_by, "row_index", start=0))
    write_csv(numbered, path)
    return numbered
