"""Streaming loads: deliveries, snapshots, hourly appends, latest rows, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.operators import deliveries as D
from hourcast.operators import payloads as P
from hourcast.operators.selection import latest_per_location, newest_keys, with_keys
from hourcast.plans import snapshot as S
from hourcast.plans.history_load import typed_history
from hourcast.plans.tables import publish, published_path
from hourcast.schemas import DELIVERED_LINES, FETCH_RUNS, PAYLOADS, SNAPSHOT
from hourcast.session import checkpointed, path_exists


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, interval: str | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _read(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by the batches of a stream under `root`, with their `batch` number.

    `schema` describes the rows (without `batch`) for the case that no batch
    has been written yet.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", batch BIGINT")
    return spark.read.parquet(root)


def stream_history(
    spark: SparkSession, landing: str, out_root: str, rejected_root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Load delivered files (each a drop of delivered_lines rows) as they arrive.

    Every file is checked as in the batch load; accepted rows go to
    `out_root/batch=<id>`, rejected deliveries with their reason to
    `rejected_root/batch=<id>`.  The stream must be the only writer of both.
    A delivery stored as several files must land in one trigger, so limit
    `max_files` only where each delivery is one file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts, rows = D.checked_rows(batch)
        typed_history(rows).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))
        verdicts.filter(F.col("verdict") == "rejected").write.mode("overwrite").parquet(
            _batch_path(rejected_root, batch_id)
        )

    return _start(_read(spark, landing, DELIVERED_LINES, max_files), handle, checkpoint, available_now, interval)


def csv_files_as_lines(files: DataFrame) -> DataFrame:
    """Whole-text file rows (value, _metadata) as delivered_lines rows, one per line.

    The file path names the file and its hash is the file_id; the file's
    modification time is its delivery time.  A final line break does not
    make an extra line.
    """
    meta = F.col("_metadata")
    per_file = files.select(
        F.xxhash64(meta["file_path"]).alias("file_id"),
        meta["file_path"].alias("file_name"),
        meta["file_modification_time"].alias("delivered_at"),
        F.regexp_replace(F.col("value"), "\n$", "").alias("_text"),
    )
    lines = per_file.select(
        "file_id", "file_name", "delivered_at", F.posexplode(F.split("_text", "\n", -1)).alias("_pos", "line")
    )
    return lines.select(
        "file_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "file_name", "delivered_at"
    )


def stream_csv_history(
    spark: SparkSession, csv_dir: str, out_root: str, rejected_root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = 10, interval: str | None = None,
) -> StreamingQuery:
    """Load CSV files landing in `csv_dir` into the history, each file exactly once.

    Each file is read whole (one row per file, bounded by the file's size),
    split into lines and checked as a unit with the same rules as the batch
    load, so files with different headers are matched by name and a bad
    file is rejected whole.  Output layout is as in `stream_history`.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    files = reader.load(csv_dir).select("value", "_metadata")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = csv_files_as_lines(batch).persist()
        verdicts, rows = D.checked_rows(lines)
        typed_history(rows).write.mode("overwrite").parquet(
            _batch_path(out_root, batch_id)
        )
        verdicts.filter(F.col("verdict") == "rejected").write.mode("overwrite").parquet(
            _batch_path(rejected_root, batch_id)
        )
        lines.unpersist()

    return _start(files, handle, checkpoint, available_now, interval)


def stream_delivery_audit(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Emit one verdict per delivered file as files arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        D.validate_deliveries(batch).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    return _start(_read(spark, landing, DELIVERED_LINES, max_files), handle, checkpoint, available_now, interval)


def _published_run(spark: SparkSession, state_root: str):
    state = read_batches(spark, state_root, "batch_id BIGINT, run_id BIGINT, path STRING")
    row = state.orderBy(F.col("run_id").desc()).first()
    return (row["run_id"], row["path"]) if row else (None, None)


def stream_snapshot(
    spark: SparkSession, markers: str, payloads: DataFrame, name: str, root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = 1, interval: str | None = None,
) -> StreamingQuery:
    """Keep the snapshot `name` equal to the newest fully valid marked run.

    Markers whose run is not newer than the published one are ignored; a
    batch tries its new runs newest first and publishes the first one whose
    payloads are all valid.  Payloads are read only for marked runs.  The
    published run is recorded in `root/state`, so a restart resumes from it.
    """
    state_root = f"{root.rstrip('/')}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        current, _ = _published_run(spark, state_root)
        runs = sorted({r["run_id"] for r in batch.select("run_id").distinct().collect()}, reverse=True)
        for run in runs:
            if current is not None and run <= current:
                break
            try:
                rows = S.run_hourly_numbered(payloads, run)
            except S.InvalidRun:
                continue
            typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT.fields])
            publish(typed, name, root, version=f"run{run}")
            path = published_path(spark, name)
            spark.createDataFrame([(batch_id, run, path)], "batch_id BIGINT, run_id BIGINT, path STRING").write.mode(
                "overwrite"
            ).parquet(_batch_path(state_root, batch_id))
            break

    return _start(_read(spark, markers, FETCH_RUNS, max_files), handle, checkpoint, available_now, interval)


def published_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot rows last published by `stream_snapshot` under `root`, or no rows."""
    _, path = _published_run(spark, f"{root.rstrip('/')}/state")
    if path is None:
        return spark.createDataFrame([], SNAPSHOT)
    return spark.read.parquet(path)


def decoded_or_rejected(payloads: DataFrame) -> DataFrame:
    """Payload rows with their verdict and decoded body, to be kept while both outputs are written.

    Only invalid rows need their body again; the valid ones are far smaller
    decoded.  The verdict's intermediate columns are left out: as an output,
    `_json_ok` makes Spark decode every body a second time.
    """
    body = F.when(~F.col("valid"), F.col("body")).alias("body")
    columns = [body if c == "body" else F.col(c) for c in PAYLOADS.names]
    return P.with_verdict(payloads).select(*columns, "reason", "valid", P.PARSED)


def stream_hourly_append(
    spark: SparkSession, landing: str, out_root: str, quarantine_root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Flatten payload rows as they land: hourly rows to `out_root`, invalid rows verbatim to quarantine.

    A trigger takes all files that have landed, so that a backlog is decoded in parallel.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = decoded_or_rejected(batch).persist()
        keep = ["run_id", "loc_ord"]
        P.typed_hourly(P.explode_valid_hours(v, keep), keep).write.mode("overwrite").parquet(
            _batch_path(out_root, batch_id)
        )
        v.filter(~F.col("valid")).select(*PAYLOADS.names, "reason").write.mode("overwrite").parquet(
            _batch_path(quarantine_root, batch_id)
        )
        v.unpersist()

    return _start(_read(spark, landing, PAYLOADS, max_files), handle, checkpoint, available_now, interval)


_WINNERS = "loc_ord BIGINT, run_id BIGINT, fetched_at TIMESTAMP, body STRING"


def stream_latest_per_location(
    spark: SparkSession, landing: str, root: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Maintain each location's rows from its newest valid payload as payloads land.

    Each batch finds its newest valid payload per location and writes those
    that don't lose against an earlier batch under `root/winners/batch=<id>`
    (greater run_id, then later fetched_at; `latest_rows` lets the smaller
    body decide between equals).  A location's rows therefore change all at
    once, and a late payload of an older run changes nothing.  The stream
    must be the only writer of `root`.  Payloads are decoded once and compared
    by their keys, so bodies move only when they are written.
    """
    winners = f"{root.rstrip('/')}/winners"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again must not meet its own rows.
        earlier = read_batches(spark, winners, _WINNERS).filter(F.col("batch") < batch_id)
        held = newest_keys(earlier).select("loc_ord", F.struct("run_id", "fetched_at").alias("_held"))
        checked = checkpointed(P.with_verdict(batch).select("loc_ord", "run_id", "fetched_at", "valid"))
        newest = newest_keys(checked.filter("valid")).join(held, "loc_ord", "left")
        newest = checkpointed(newest.filter(F.col("_held").isNull() | (F.struct("run_id", "fetched_at") >= F.col("_held"))).drop("_held"))
        rows = with_keys(batch, newest)
        # The keys stand for valid payloads only, unless an invalid one shares them.
        if not with_keys(checked.filter("NOT valid"), newest).isEmpty():
            rows = P.with_verdict(rows).filter("valid")
        rows.select("loc_ord", "run_id", "fetched_at", "body").write.mode("overwrite").parquet(_batch_path(winners, batch_id))

    return _start(_read(spark, landing, PAYLOADS, max_files), handle, checkpoint, available_now, interval or "5 minutes")


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of the current winners kept by `stream_latest_per_location`."""
    winners = read_batches(spark, f"{root.rstrip('/')}/winners", _WINNERS)
    return latest_per_location(winners.withColumn("status", F.lit(200)), newest_keys(winners))


def stream_payload_windows(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, lateness: str,
    available_now: bool = True, max_files: int | None = None, interval: str | None = None,
) -> StreamingQuery:
    """Counts of payload rows and failed ones per five-minute fetched_at window.

    State is bounded by a watermark on fetched_at.  `lateness` must cover the
    latest row that is to count, since later ones are dropped;
    the query runs in update mode and each batch writes the windows it
    changed, so the newest row per window is its current count.  A trigger
    takes all files that have landed, so that a backlog is decoded in parallel.
    """
    v = P.with_verdict(_read(spark, landing, PAYLOADS, max_files))
    counts = (
        v.withWatermark("fetched_at", lateness)
        .groupBy(F.window("fetched_at", "5 minutes"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("valid")).alias("n_valid"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("window")["start"].alias("window_start"),
            F.col("window")["end"].alias("window_end"),
            "n_rows",
            "n_valid",
            F.lit(batch_id).cast("bigint").alias("seen_in"),
        ).write.mode("overwrite").parquet(_batch_path(out_root, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "5 minutes")
    return writer.start()


def window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current counts per window written by `stream_payload_windows`."""
    rows = read_batches(
        spark, out_root,
        "window_start TIMESTAMP, window_end TIMESTAMP, n_rows BIGINT, n_valid BIGINT, seen_in BIGINT",
    )
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "n_rows", "n_valid"), "seen_in").alias("_c")
    )
    return latest.select(
        "window_start", F.col("_c")["window_end"].alias("window_end"), F.col("_c")["n_rows"].alias("n_rows"),
        F.col("_c")["n_valid"].alias("n_valid"), (F.col("_c")["n_rows"] - F.col("_c")["n_valid"]).alias("n_failed"),
    )
