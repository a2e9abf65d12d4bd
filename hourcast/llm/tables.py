"""Small Spark helpers of the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import stored

__all__ = ["documents", "likely_among", "per_task", "row_key", "slices", "spare_name", "stored"]

#: Bytes of text that a Python task works on at once, besides one longer text.
SLICE_BYTES = 4_000_000
#: Bits of the filter that drops texts before they are shuffled; it takes at most 524,288 rows to broadcast.
FILTER_BITS = 1 << 25


def spare_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it if `df` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and text of `docs`, under the names doc_id and text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def row_key():
    """Key of a document row: rows equal in id and text share it, and also every result."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows` without most of those whose id isn't among `ids`, found without shuffling `rows`.

    Each of `ids` sets one bit of a filter of fixed size.  Rows whose bit is
    unset are dropped; the fuller the filter, the more others pass.
    """
    bit = F.pmod("id", F.lit(FILTER_BITS))
    place, mask = F.shiftright(bit, 6), F.expr(f"shiftleft(1L, cast(pmod(id, {FILTER_BITS}) % 64 as int))")
    bits = ids.groupBy(place.alias("place")).agg(F.bit_or(mask).alias("bits"))
    found = rows.withColumn("place", place).join(F.broadcast(bits), "place").filter(F.col("bits").bitwiseAND(mask) != 0)
    return found.drop("place", "bits")


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches with a `text` column so that each holds about `size` bytes of text.

    Memory of batches that are done goes back to the system, as Spark keeps idle workers for later tasks.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        pool.release_unused()
        column = batch.column(batch.schema.get_field_index("text"))
        lengths = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, n in enumerate(lengths):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)
        del batch, column
    pool.release_unused()


def per_task(make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]):
    """A mapInArrow function: `make` builds the worker of a task, which maps text slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for part in slices(batches):
            made = work(part)
            del part
            yield made
            del made

    return run
