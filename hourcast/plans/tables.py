"""Table management: recreate, append, atomic publication of versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.schemas import SNAPSHOT
from hourcast.sources.jdbc import append_jdbc, scan_table_jdbc


def ddl_of(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def recreate_table(spark: SparkSession, table: str, schema: T.StructType = SNAPSHOT) -> DataFrame:
    """Drop `table` if it exists and create it again, empty and typed."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl_of(schema)}) USING parquet")
    return spark.table(table)


def append_rows(
    df: DataFrame, table: str, jdbc: dict | None = None, batch_size: int = 1000
) -> DataFrame:
    """Insert every row of `df` into an existing table, columns matched by name.

    Extra columns of `df` are dropped, missing ones fail.  A catalog insert is
    one Spark job: its tasks write in parallel and the job commits once, so a
    failed insert adds no rows.  With `jdbc` = {"url": ..., "properties": {...}}
    the rows go to a JDBC table in batches of `batch_size` and one database
    commit.  Nothing is deduplicated.
    """
    spark = df.sparkSession
    if jdbc is not None:
        target = scan_table(spark, table, jdbc).columns
        lower = {c.lower(): c for c in df.columns}
        append_jdbc(df.select(*[F.col(lower[c.lower()]).alias(c) for c in target]), jdbc["url"], table,
                    jdbc.get("properties", {}), batch_size)
        return scan_table(spark, table, jdbc)
    target = spark_table_columns(spark, table)
    df.select(*target).write.insertInto(table)
    return spark.table(table)


def scan_table(spark: SparkSession, table: str, jdbc: dict | None = None) -> DataFrame:
    """Every row and column of a catalog table, or of a JDBC table read in id ranges."""
    if jdbc is None:
        return spark.table(table)
    return scan_table_jdbc(spark, jdbc["url"], table, jdbc.get("properties", {}),
                           column=jdbc.get("column", "id"), num_partitions=jdbc.get("num_partitions", 8))


def spark_table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def publish(df: DataFrame, name: str, root: str, version: str | None = None) -> DataFrame:
    """Write `df` as a new version under `root`, then repoint the view `name` to it.

    Readers of `name` see the previous version until the write has finished
    and the view is replaced; a failed write leaves the view untouched.
    Earlier versions stay on disk for readers that still use them.
    """
    version = version or uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{name}/version={version}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def replace_rows(df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace all rows of the unpartitioned Parquet `table` by `df`, which may read that table.

    The rows are written in full to a new folder under `root`; then the
    catalog points the table there in one step.  Readers see the old or the
    new rows, and a failed write changes nothing.  The old files stay, as
    running queries may still read them.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.select(*spark.table(table).columns).write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def published_path(spark: SparkSession, name: str) -> str | None:
    """The version folder the view `name` currently reads, or None."""
    if not spark.catalog.tableExists(name):
        return None
    text = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    start = text.find("parquet.`")
    if start < 0:
        return None
    start += len("parquet.`")
    return text[start : text.find("`", start)]


class EmptyInput(ValueError):
    """An input that must hold rows holds none."""


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """`df` unchanged if it has at least one row, else EmptyInput (before anything is written)."""
    if df.isEmpty():
        raise EmptyInput(f"{what} has no rows")
    return df
