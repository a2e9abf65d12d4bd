"""JDBC tables: parallel range reads and single-commit appends.

Spark's JDBC writer commits each partition on its own.  To give a load one
commit, rows are first written in parallel to a private staging table and
then moved into the target with one INSERT ... SELECT executed in a single
transaction on the database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]):
    """(min, max) of a column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def scan_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table in parallel ranges of `column`.

    Spark's range split sends NULL keys and keys outside the bounds to the
    first and last ranges, so every row is read exactly once whatever the
    bounds; they only shape the balance of the ranges.
    """
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, column, properties)
    if lo is None or hi is None or lo == hi:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=properties,
    )


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 1000,
) -> None:
    """Append all rows of `df` to an existing JDBC table in one database commit."""
    spark = df.sparkSession
    stage = f"{table}_STAGE_{uuid.uuid4().hex[:12]}".upper()
    df.write.option("batchsize", str(batch_size)).jdbc(url, stage, mode="overwrite", properties=properties)
    cols = ", ".join(df.columns)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {stage}")
        finally:
            conn.close()
