"""Remove long word sequences that repeat across or within documents.

Every document is cut into non-overlapping reference blocks of half a window.
Any repeated window covers a whole block of its other occurrence, so rolling
windows of block length that meet an indexed block are anchors of every repeat.
Only the windows around anchors are then compared in full, which extends the
anchors to the maximal exact repeats: a word goes if a repeated window covers
it.

Windows travel as packed fingerprints, a few bytes each, to the task of their
bucket.  A worker sends a fingerprint that it holds several times only once,
so a passage that a third of all documents share stays small.  Pairs of
documents are never formed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.quality import covered
from hourcast.llm.tables import documents, likely_among, per_task, row_key, slices, spare_name, stored
from hourcast.llm.words import WordHashes, text_bytes, window_hashes

#: Consecutive words that make a repeat.
WINDOW = 35
#: Text that a worker looks through at once for its own repeats; it needs about 20 times as much memory.
SLICE_BYTES = 8_000_000
#: Text whose windows are compared in one task.
BUCKET_BYTES = 16_000_000
#: Anchors are placed to so many words, and counted up to so many places, after which the count starts anew.
SPOT_WORDS, SPOTS = 16, 1 << 16

_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Windows of a slice for one bucket.  Rows without prints hold places that the slice itself found repeated.
_PACKED = "bucket int, prints binary, blocks binary, keys binary, counts binary, starts binary"


def around_anchors(spots: bytes, n: int, width: int) -> np.ndarray:
    """Which of `n` windows may hold an anchor that lies at one of the `spots`."""
    near = np.zeros(n + 1, np.int32)
    for spot in np.unique(np.frombuffer(spots, np.uint16)).tolist():
        first = np.arange(spot * SPOT_WORDS, n + width, SPOTS * SPOT_WORDS)
        np.add.at(near, np.clip(first - width // 2, 0, n), 1)
        np.add.at(near, np.clip(first + SPOT_WORDS, 0, n), -1)
    return np.cumsum(near[:n]) > 0


def _windows(batch: pa.RecordBatch, width: int, hashes: WordHashes, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, row and first word of the windows of a slice; with `exact`, of those around anchors."""
    found = [window_hashes(hashes.of(text_bytes(t)), width) for t in batch.column("text").to_pylist()]
    at = [np.arange(len(f), dtype=np.uint32) for f in found]
    if exact:
        at = [np.flatnonzero(around_anchors(spots, len(f), width)).astype(np.uint32) for f, spots in zip(found, batch.column("spots").to_pylist())]
        found = [f[a] for f, a in zip(found, at)]
    rows = np.repeat(np.arange(len(found), dtype=np.int32), np.fromiter(map(len, found), np.int64, len(found)))
    return np.concatenate([*found, np.empty(0, np.uint64)]), rows, np.concatenate([*at, np.empty(0, np.uint32)])


def _spots(starts: np.ndarray) -> np.ndarray:
    return (starts // SPOT_WORDS % SPOTS).astype(np.uint16)


def _places(keys: np.ndarray, rows: np.ndarray, starts: np.ndarray, exact: bool) -> tuple[bytes, bytes, bytes]:
    """Pack places, which are ordered by row: each row's key and count, then the first words, or about where they are."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    counts = np.diff(np.append(first, len(rows))).astype(np.uint32)
    return keys[rows[first]].tobytes(), counts.tobytes(), (starts if exact else _spots(starts)).tobytes()


def _pack(width: int, buckets: int, exact: bool):
    """Windows of every slice, packed by bucket.

    With `exact` they carry 64 bits and their place.  Else they carry 32 bits
    and whether they are reference blocks, and their place is told roughly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, context = WordHashes(), TaskContext.get()
        turn = context.partitionId() * 7 if context else 0
        for batch in slices(batches, SLICE_BYTES):
            keys = batch.column("row_key").to_numpy()
            prints, rows, starts = _windows(batch, width, hashes, exact)
            if not len(prints):
                continue
            seen = pd.Series(prints)
            here = seen.duplicated(keep=False).to_numpy()
            made = [(turn % buckets, b"", b"", *_places(keys, rows[here], starts[here], exact))] if here.any() else []
            turn += 1
            blocks = (starts % width == 0) | here
            once = ~seen.duplicated().to_numpy()
            prints, rows, starts, blocks = prints[once], rows[once], starts[once], blocks[once]
            bucket = (prints % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            prints = prints if exact else (prints >> np.uint64(32)).astype(np.uint32)
            for b in np.flatnonzero(np.diff(ends)).tolist():
                part = order[ends[b] : ends[b + 1]]
                made.append((b, prints[part].tobytes(), b"" if exact else np.packbits(blocks[part]).tobytes(), *_places(keys, rows[part], starts[part], exact)))
            columns = list(zip(*made))
            kinds = [pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in _PACKED.split(", ")])

    return run


def _joined(column: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _keys(group: pd.DataFrame) -> np.ndarray:
    return np.repeat(_joined(group["keys"], np.int64), _joined(group["counts"], np.uint32))


def _dealt(keys: np.ndarray, starts: np.ndarray, buckets: int) -> pd.DataFrame:
    """Places packed by the bucket of their document, so that few rows tell of many documents."""
    bucket = keys % buckets
    order = np.lexsort((keys, bucket))
    keys, starts, bucket = keys[order], starts[order], bucket[order]
    found, first = np.unique(bucket, return_index=True)
    ends = np.append(first, len(keys))
    made = [(int(k), *_places(*np.unique(keys[a:b], return_inverse=True), starts[a:b], exact=True)) for k, a, b in zip(found, ends, ends[1:])]
    return pd.DataFrame(made, columns=["bucket", "keys", "counts", "starts"])


def _anchored(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """About where documents hold windows that meet a reference block elsewhere."""
    here = group["prints"].map(len) == 0
    sent, own = group[~here], group[here]
    prints = _joined(sent["prints"], np.uint32)
    blocks = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(p) // 4) for b, p in zip(sent["blocks"], sent["prints"])]
    repeated = np.flatnonzero(pd.Series(prints).duplicated(keep=False).to_numpy())
    if len(repeated):
        indexed = np.concatenate(blocks)[repeated].astype(bool)
        repeated = repeated[np.isin(prints[repeated], prints[repeated[indexed]])]
    keys = np.concatenate([_keys(sent)[repeated], _keys(own)])
    spots = np.concatenate([_joined(sent["starts"], np.uint16)[repeated], _joined(own["starts"], np.uint16)])
    found = pd.DataFrame({"key": keys, "spot": spots}).drop_duplicates()
    return _dealt(found["key"].to_numpy(), found["spot"].to_numpy(), buckets)


def _repeated(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """First words of the windows that occur more than once."""
    here = group["prints"].map(len) == 0
    sent, own = group[~here], group[here]
    repeated = pd.Series(_joined(sent["prints"], np.uint64)).duplicated(keep=False).to_numpy()
    keys = np.concatenate([_keys(sent)[repeated], _keys(own)])
    starts = np.concatenate([_joined(sent["starts"], np.uint32)[repeated], _joined(own["starts"], np.uint32)])
    return _dealt(keys, starts, buckets)


def _gathered(group: pd.DataFrame, kind: type) -> pd.DataFrame:
    """Places of every document, one row each."""
    keys, starts = _keys(group), _joined(group["starts"], kind)
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    parts = np.split(starts[order], first[1:]) if len(found) else []
    return pd.DataFrame({"row_key": found, "starts": [p.tobytes() for p in parts]})


def without_words(text: str, gone: np.ndarray) -> str:
    """`text` without the words that the mask `gone` marks and the white space before each."""
    parts, end = [], 0
    for word, drop in zip(_WORD.finditer(text), gone.tolist()):
        if not drop:
            parts.append(text[end : word.end()])
        end = word.end()
    return "".join([*parts, text[end:]])


def _cut(width: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        made: list[list] = [[], [], []]
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
            n = len(text_bytes(text).split())
            at = np.zeros(n, bool)
            at[np.frombuffer(starts, np.uint32)] = True
            gone = covered(at, width, n)
            for column, value in zip(made, (n, int(gone.sum()), without_words(text, gone))):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([batch.column("row_key"), *(pa.array(c, k) for c, k in zip(made, kinds))], names=["row_key", "n_words", "n_removed", "text"])

    return work


def shortened_documents(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that lose words, with what is left: (row_key, n_words, n_removed, text).

    A word is removed if a window of `window` words that covers it occurs
    anywhere else, in the same document or another.  `row_key` is
    `tables.row_key()` of the id and text.  Rows equal in id and text are
    copies of each other and get one result.  Texts that are missing, empty or
    shorter than a window lose nothing.
    """
    rows = documents(docs, id_col, text_col).filter("text is not null").select(row_key().alias("row_key"), "text")
    buckets = math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BUCKET_BYTES)

    def places(texts: DataFrame, width: int, find: Callable, kind: type) -> DataFrame:
        packed = texts.mapInArrow(_pack(width, buckets, exact=kind is np.uint32), _PACKED)
        found = packed.groupBy("bucket").applyInPandas(lambda group: find(group, buckets), "bucket long, keys binary, counts binary, starts binary")
        return found.groupBy("bucket").applyInPandas(lambda group: _gathered(group, kind), "row_key long, starts binary")

    anchors = stored(places(rows, (window + 1) // 2, _anchored, np.uint16).withColumnRenamed("starts", "spots"), "anchors")
    likely = likely_among(rows.withColumn("id", F.col("row_key")), anchors.select(F.col("row_key").alias("id"))).drop("id")
    texts = stored(likely.join(anchors, "row_key"), "anchored-documents")
    repeats = places(texts, window, _repeated, np.uint32)
    return texts.dropDuplicates(["row_key"]).join(repeats, "row_key").mapInArrow(per_task(lambda: _cut(window)), "row_key long, n_words long, n_removed long, text string")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` (doc_id, text and any other columns) with repeated word sequences cut from `text`.

    Rows stay, if only with an empty text; missing texts stay missing, repeated
    rows are each other's repeats, and no rows give none.
    """
    key, shorter = spare_name(docs, "row_key"), spare_name(docs, "shorter")
    short = stored(shortened_documents(docs, window).select(F.col("row_key").alias(key), F.col("text").alias(shorter)), "shortened-documents")
    return docs.withColumn(key, row_key()).join(short, key, "left").withColumn("text", F.coalesce(shorter, "text")).select(*docs.columns)
