"""Delivered CSV files held as one row per line: header matching, typing, verdicts.

A file is the set of `delivered_lines` rows sharing a file_id; line 1 is the
header.  Lines are split with built-in string functions, headers (one small
row per file) are joined back to their data lines on file_id, and per-file
verdicts are aggregations that combine map-side, so a very large file is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.csv_text import split_csv_line, strip_cr
from hourcast.functions.values import decimal_value, int_value, iso_date, smallint_value
from hourcast.operators.small import checked_broadcast
from hourcast.session import stored
from hourcast.schemas import HISTORY_COLUMNS

TARGETS = [name for name, _ in HISTORY_COLUMNS]
# Header names that feed another column: the export form calls the day `date`.
ALIASES = {"date": "dt"}
INDEX_NAMES = ("row_index",)
# Header rows (one per file, a few hundred bytes each) are broadcast up to
# this many files; beyond it they are joined with a shuffle.
MAX_BROADCAST_HEADERS = 100_000

_CONVERTERS = {
    "city": lambda c: c,
    "dt": iso_date,
    "hour": smallint_value,
    "temperature_c": decimal_value,
    "pressure": decimal_value,
    "is_rainy": int_value,
}


def split_lines(lines: DataFrame) -> DataFrame:
    """Add `fields`: the parsed CSV fields of each line (trailing CR dropped)."""
    return lines.withColumn("fields", split_csv_line(strip_cr(F.col("line"))))


def _position(names: Column, target: str) -> Column:
    """1-based position of the first header cell naming `target`, NULL if none."""
    spellings = [target] + [alias for alias, t in ALIASES.items() if t == target]
    found = [F.array_position(names, s) for s in spellings]
    nonzero = [F.when(p > 0, p) for p in found]
    pos = nonzero[0] if len(nonzero) == 1 else F.least(*nonzero)
    return pos.cast("int")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_id, `header` cells, their positions per target, index flag, width."""
    head = split_lines(lines.filter(F.col("line_no") == 1)).select(
        "file_id", "file_name", "delivered_at", F.col("fields").alias("header")
    )
    names = F.transform(F.col("header"), lambda c: F.coalesce(F.lower(c), F.lit("")))
    first = F.element_at(names, 1)
    has_index = (first == "") | first.isin(*INDEX_NAMES)
    known = TARGETS + list(ALIASES)
    cols = ["file_id", "file_name", "delivered_at", "header", names.alias("_names"), has_index.alias("has_index")]
    cols += [_position(names, t).alias(f"src_{t}") for t in TARGETS]
    head = head.select(*cols)
    unknown = F.filter(
        F.sequence(F.lit(1), F.size("header")),
        lambda i: ~F.element_at(F.col("_names"), i).isin(*known)
        & ~((i == 1) & F.col("has_index")),
    )
    return head.withColumn("unknown_cells", unknown).withColumn("width", F.size("header")).drop("_names")


def align_columns(lines: DataFrame) -> DataFrame:
    """Per file: one row per history column with its source cell, plus one per unmatched cell."""
    h = headers(lines)
    matched = h.select(
        "file_id",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"src_{t}").alias("source")) for t in TARGETS])
        ).alias("_m"),
    ).select("file_id", F.col("_m")["target"].alias("target"), F.col("_m")["source"].alias("source"))
    other = h.select("file_id", F.explode("unknown_cells").alias("source")).select(
        "file_id", F.lit(None).cast("string").alias("target"), F.col("source").cast("int")
    )
    return matched.unionByName(other)


def typed_lines(lines: DataFrame, head: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Data lines with typed values and per-line flags.

    Columns: file_id, line_no, the six history columns, `header_ok` (every
    header cell is matched; false without a header), `field_count_ok`, `bad`
    (some non-empty value did not convert), plus the line columns named in
    `keep`.  The header table holds one small row per file and is broadcast
    when its size allows.
    """
    head = head if head is not None else stored(headers(lines), "headers")
    head = head.select("file_id", *[c for c in head.columns if c.startswith("src_")], "width", "unknown_cells")
    joined = split_lines(lines.filter(F.col("line_no") > 1)).join(checked_broadcast(head, MAX_BROADCAST_HEADERS), "file_id", "left")
    fields = F.col("fields")
    typed, failed = [], []
    for t in TARGETS:
        src = F.col(f"src_{t}")
        raw = F.get(fields, src - 1)
        value = _CONVERTERS[t](raw)
        typed.append(value.alias(t))
        failed.append(raw.isNotNull() & value.isNull())
    field_count_ok = F.coalesce(F.size(fields) == F.col("width"), F.lit(False))
    bad = failed[0]
    for f in failed[1:]:
        bad = bad | f
    return joined.select(
        "file_id",
        "line_no",
        *(keep or []),
        *typed,
        (F.col("unknown_cells").isNotNull() & (F.size("unknown_cells") == 0)).alias("header_ok"),
        field_count_ok.alias("field_count_ok"),
        F.when(field_count_ok, bad).otherwise(F.lit(False)).alias("bad"),
    )


def cast_columns(lines: DataFrame) -> DataFrame:
    """Typed data lines of files whose header matches by name, lines of the header's width."""
    t = typed_lines(lines)
    kept = t.filter(F.col("header_ok") & F.col("field_count_ok"))
    return kept.select("file_id", "line_no", *TARGETS, "bad")


def require_rows(lines: DataFrame) -> DataFrame:
    """Per file: data line count and whether it has any data line."""
    files = lines.groupBy("file_id").agg(F.first("file_name").alias("file_name"), F.count_if(F.col("line_no") > 1).alias("data_lines"))
    return files.withColumn("has_rows", F.col("data_lines") > 0)


_FILE = ["file_name", "delivered_at"]


def _verdicts(head: DataFrame, typed: DataFrame) -> DataFrame:
    """One verdict per file from its header, if any, and its checked data lines, if any."""
    flags = typed.groupBy("file_id").agg(
        *[F.first(c).alias(f"_{c}") for c in _FILE],
        F.count("*").alias("_lines"),
        F.count_if(~F.col("header_ok")).alias("_unmatched"),
        F.count_if(~F.col("field_count_ok")).alias("_bad_width"),
        F.count_if("bad").alias("_bad_value"),
    )
    reason = (
        F.when(F.col("_lines").isNull(), F.lit("no_rows"))
        .when(F.col("_unmatched") > 0, F.lit("unknown_column"))
        .when(F.col("_bad_width") > 0, F.lit("field_count"))
        .when(F.col("_bad_value") > 0, F.lit("bad_value"))
    )
    files = head.select("file_id", *_FILE).join(flags, "file_id", "full").withColumn("reason", reason)
    return files.select(
        "file_id",
        *[F.coalesce(c, f"_{c}").alias(c) for c in _FILE],
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("verdict"),
        "reason",
    )


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Per file: verdict for the history load and the first reason it is rejected.

    Data lines are checked in one aggregation per file.  A file without its
    line 1 has no header to match and is rejected as unknown_column.
    """
    head = stored(headers(lines), "headers")
    return _verdicts(head, typed_lines(lines, head, _FILE))


def checked_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The verdicts of all files, and the history rows of the accepted ones.

    The lines are read twice: for the headers, and to type every data line
    once.  Typed lines are stored; verdicts and rows both come from them.
    Rows carry file_id, line_no, file_name and delivered_at.
    """
    head = stored(headers(lines), "headers")
    typed = stored(typed_lines(lines, head, _FILE), "typed-lines")
    verdicts = stored(_verdicts(head, typed), "verdicts")
    accepted = verdicts.filter(F.col("verdict") == "accepted").select("file_id")
    return verdicts, typed.join(checked_broadcast(accepted), "file_id", "left_semi").select(*TARGETS, "file_id", "line_no", *_FILE)


def accepted_rows(lines: DataFrame) -> DataFrame:
    """History rows (plus file_id, line_no, file_name, delivered_at) of every accepted file."""
    return checked_rows(lines)[1]


def distinct_deliveries(lines: DataFrame) -> DataFrame:
    """One file_id of each delivery: files of one name with equal lines are the same delivery again."""
    files = _fingerprints(lines)
    return files.groupBy("file_name", "_n", "_s1", "_s2").agg(F.min("file_id").alias("file_id")).select("file_id")


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Per file, its first and last delivery time and a fingerprint of its lines in any order.

    The fingerprint is the line count with sums of two 64-bit hashes of line_no
    and text, so file contents are never gathered in one place.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("bigint")
    return lines.groupBy("file_name", "file_id").agg(
        F.min("delivered_at").alias("_first"),
        F.max("delivered_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(h1.cast("decimal(38,0)")).alias("_s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_s2"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """File names delivered under two or more file_ids, and whether the deliveries are identical.

    Two deliveries are identical when they hold the same line texts at the
    same line numbers.
    """
    per_name = _fingerprints(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("_first").alias("first_delivered"),
        F.max("_last").alias("last_delivered"),
        F.countDistinct(F.struct("_n", "_s1", "_s2")).alias("_variants"),
    )
    return per_name.filter(F.col("n_deliveries") >= 2).select(
        "file_name", "n_deliveries", "first_delivered", "last_delivered",
        (F.col("_variants") == 1).alias("identical"),
    )


# SQL (DuckDB dialect) stating the expected results over the input tables.
REQUIRE_ROWS_SQL = """
SELECT file_id, any_value(file_name) AS file_name,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1) > 0 AS has_rows
FROM delivered_lines GROUP BY file_id
"""

REDELIVERED_FILES_SQL = """
WITH f AS (
  SELECT file_name, file_id, min(delivered_at) AS first_at, max(delivered_at) AS last_at,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM delivered_lines GROUP BY file_name, file_id)
SELECT file_name, count(*) AS n_deliveries, min(first_at) AS first_delivered, max(last_at) AS last_delivered,
       count(DISTINCT content) = 1 AS identical
FROM f GROUP BY file_name HAVING count(*) >= 2
"""
