"""Pack token sequences by harmonic classes.

A sequence of `capacity` tokens holds k pieces of up to capacity / k tokens.
Each length therefore belongs to the class of its largest k, and a worker
fills a sequence of class k with exactly k pieces, without looking at other
workers.  Documents may be cut: what exceeds the capacity, and remainders that
would leave much of their share empty, are cut at the next smaller share.
Sequences still open when a task ends are emptied and packed together, the
longest piece first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hourcast.llm.chunks import ChunkEncoder
from hourcast.llm.tables import documents, slices

CAPACITY = 1024
#: A piece is left whole if it fills its share of a sequence but for this part.
SLACK = 1 / 64
#: Id put after every document.
END_ID = 0

PLACES = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document of so many tokens is cut into."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        share = capacity // k
        if share - rest <= share * SLACK + 1:
            lengths.append(rest)
            break
        share = capacity // (k + 1)
        lengths.append(share)
        rest -= share
    return lengths


class HarmonicBins:
    """Open sequences of one worker, one per class."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.open: dict[int, list] = {}

    def add(self, length: int, piece) -> list | None:
        """Put a piece in the open sequence of its class; returns the sequence's pieces once it is full."""
        k = self.capacity // length
        held = self.open.setdefault(k, [])
        held.append((length, piece))
        return self.open.pop(k) if len(held) == k else None

    def rest(self) -> Iterator[list]:
        """Sequences made of all pieces still held, each piece put where it first fits."""
        pieces = sorted((p for held in self.open.values() for p in held), key=lambda p: -p[0])
        self.open = {}
        bins: list[list] = []
        room: list[int] = []
        for piece in pieces:
            at = next((i for i, free in enumerate(room) if free >= piece[0]), len(bins))
            if at == len(bins):
                bins.append([])
                room.append(self.capacity)
            bins[at].append(piece)
            room[at] -= piece[0]
        yield from bins


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_file(path)
    mark = tokenizer.encode("\n", add_special_tokens=False).ids

    def plain(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_lines(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of chunks, encoded many at a time with one to a line, and where each one's start and how many they are.

        A chunk that begins with a line break owns the break before its line.
        """
        ids, starts, counts, length = [], [], [], 0
        for at in range(0, len(chunks), 512):
            group = chunks[at : at + 512]
            own = np.fromiter((c[0] == "\n" for c in group), bool, len(group))
            found = plain(["".join(c if c[0] == "\n" else "\n" + c for c in group)])[0]
            first = np.flatnonzero(found == mark[0])
            last = np.append(first[1:], len(found))
            first = first + ~own
            ids.append(found)
            starts.append(first + length)
            counts.append(last - first)
            length += len(found)
        return np.concatenate(ids), np.concatenate(starts), np.concatenate(counts)

    return ChunkEncoder(plain, encode_lines if len(mark) == 1 else None)


def default_tokenizer() -> str:
    """The tokenizer file `byte_bpe_50k.json` of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", checksums: bool = False) -> DataFrame:
    """Cut every document into pieces with a place in a sequence: one row per piece.

    `sequence_id` and `offset` place the piece, `start` is its first token in
    the document, `doc_tokens` counts the document's tokens with the end id,
    `ids` are the piece's tokens.  With `checksums`, `ids_crc32` takes the place of
    `ids`: the CRC-32 of them as little-endian unsigned 32-bit numbers.
    Special tokens written in a text get their ids, as the tokenizer does.
    A missing or empty text is just the end id; repeated rows are packed each;
    other columns are ignored.  Sequence ids are unique but not consecutive.
    """

    schema = ", ".join(f"{name} long" for name in PLACES) + (", ids_crc32 long" if checksums else ", ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, bins = _encoder(tokenizer_path), HarmonicBins(capacity)
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 33

        def placed(sequences: list[list]) -> pa.RecordBatch:
            nonlocal next_id
            columns: list[list] = [[] for _ in range(6)]
            ids = []
            for held in sequences:
                offset = 0
                for length, (doc_id, start, total, tokens) in held:
                    for column, value in zip(columns, (doc_id, start, length, total, next_id, offset)):
                        column.append(value)
                    ids.append(tokens)
                    offset += length
                next_id += 1
            if checksums:
                last = pa.array([zlib.crc32(tokens.astype("<u4").tobytes()) for tokens in ids], pa.int64())
            else:
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                last = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids or [np.empty(0, np.int32)]).astype(np.int32)))
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), last], names=[*PLACES, "ids_crc32" if checksums else "ids"])

        for batch in slices(batches):
            full = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids, start = np.append(found, np.int32(END_ID)), 0
                for length in cut_lengths(len(ids), capacity):
                    if done := bins.add(length, (doc_id, start, len(ids), ids[start : start + length].copy())):
                        full.append(done)
                    start += length
            yield placed(full)
        yield placed(list(bins.rest()))

    return documents(docs, id_col, text_col).mapInArrow(run, schema)
