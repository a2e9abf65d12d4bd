"""Loading delivered CSV files into the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators import deliveries as D
from hourcast.operators.conform import align_to_schema, cast_strict
from hourcast.plans.tables import replace_rows
from hourcast.schemas import HISTORY
from hourcast.session import stored
from hourcast.sources.csv_io import READ_OPTIONS


class RejectedFile(ValueError):
    """A delivered file failed its checks; nothing was appended."""

    def __init__(self, file_id: int, reason: str):
        super().__init__(f"file {file_id} rejected: {reason}")
        self.file_id = file_id
        self.reason = reason


def typed_history(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY.fields])


def load_file(lines: DataFrame, file_id: int, table: str) -> DataFrame:
    """Append one delivered file to the history `table`, or raise RejectedFile.

    The file is checked in full (header names, field counts, every value)
    before anything is written, then its rows are added by one job.
    """
    one = lines.filter(F.col("file_id") == file_id)
    verdicts, rows = D.checked_rows(one)
    verdict = verdicts.first()
    if verdict is None:
        raise RejectedFile(file_id, "no_such_file")
    if verdict["verdict"] != "accepted":
        raise RejectedFile(file_id, verdict["reason"])
    typed_history(rows).write.insertInto(table)
    return lines.sparkSession.table(table)


def backfill(lines: DataFrame, table: str, rejections_path: str) -> DataFrame:
    """Append every accepted file to `table` and record every rejected file with its reason.

    All files are checked and loaded by distributed jobs; the result does
    not depend on the order of the files.
    """
    verdicts, rows = D.checked_rows(lines)
    verdicts.filter(F.col("verdict") == "rejected").write.mode("overwrite").parquet(rejections_path)
    typed_history(rows).write.insertInto(table)
    return lines.sparkSession.table(table)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per (city, dt, hour): the line with the latest delivered_at, then file_id, then line_no."""
    keyed = rows.filter(F.col("city").isNotNull() & F.col("dt").isNotNull() & F.col("hour").isNotNull())
    order = F.struct("delivered_at", "file_id", "line_no")
    value = F.struct("temperature_c", "pressure", "is_rainy", "file_id", "delivered_at", "line_no")
    best = keyed.groupBy("city", "dt", "hour").agg(F.max_by(value, order).alias("_v"))
    return best.select(
        "city", "dt", "hour",
        *[F.col("_v")[c].alias(c) for c in ("temperature_c", "pressure", "is_rainy", "file_id", "delivered_at", "line_no")],
    )


LATEST = "city STRING, hour SMALLINT, temperature_c DOUBLE, pressure DOUBLE, is_rainy INT, file_id BIGINT, delivered_at TIMESTAMP, line_no INT, dt DATE"


def upsert_latest(lines: DataFrame, table: str, path: str) -> DataFrame:
    """Merge accepted deliveries into `table`, which keeps the latest value per city, day and hour.

    The table is made at `path` if it is missing, with a partition per day.
    New keys are inserted and a key is updated when a later delivery holds it;
    rejected files are skipped.  Only partitions of delivered days are read
    and replaced, each at once when the job commits.  Merging in any order
    gives the same table.
    """
    spark = lines.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LATEST}) USING parquet PARTITIONED BY (dt) LOCATION '{path}'")
    new = latest_per_key(D.accepted_rows(lines))
    new = stored(new, "delivered-values")
    days = F.broadcast(new.select("dt").distinct())
    held = spark.table(table).join(days, "dt", "left_semi")
    merged = latest_per_key(held.unionByName(new)).hint("rebalance", "dt")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def reconcile(lines: DataFrame, table: str, root: str) -> DataFrame:
    """Make the history `table` hold every row of the accepted deliveries as often as they do together.

    A file delivered again under its name with equal lines counts once.  Rows
    that no delivery holds stay as they are.  So the delivered rows replace
    their copies in the table, in one step; doing it again changes nothing.
    New files go under `root`.
    """
    delivered = typed_history(D.accepted_rows(lines).join(D.distinct_deliveries(lines), "file_id", "left_semi"))
    names = HISTORY.names
    # Sorted, as compressed files look small enough to be sent whole to every task.
    known = delivered.distinct().select(*[F.col(c).alias(f"known_{c}") for c in names]).hint("merge")
    other = lines.sparkSession.table(table).join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in names], "left_anti")
    return replace_rows(other.select(*names).unionByName(delivered), table, root)


def load_csv(spark, path: str, table: str) -> DataFrame:
    """Append one CSV file (or folder) at `path` to the history `table`, or raise RejectedFile.

    The file is read as text under its own header, matched to the history
    columns by name and cast strictly; a header-only file, an unknown column,
    a ragged line or a bad value rejects it before anything is written.  The
    accepted rows are added by one job.
    """
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    try:
        if raw.isEmpty():
            raise RejectedFile(path, "no_rows")
        try:
            aligned = align_to_schema(raw)
        except ValueError as e:
            raise RejectedFile(path, "unknown_column") from e
        has_bad = not cast_strict(aligned).filter(F.col("bad")).isEmpty()
    except RejectedFile:
        raise
    except Exception as e:
        if "MALFORMED" in str(e).upper():
            raise RejectedFile(path, "field_count") from e
        raise
    if has_bad:
        raise RejectedFile(path, "bad_value")
    cast_strict(aligned).drop("bad").write.insertInto(table)
    return spark.table(table)
