"""Byte-level BPE encoding and decoding with numpy.

Distinct words of a batch are merged together: words of like length form a
padded matrix of token ids, and in every round each row merges its leftmost
pair of least rank.  Pairs are looked up in a hash table of all merges, and a
merged row is compacted by one column.  The ids equal those of the usual
one-word-at-a-time merge loop.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.chunks import ChunkEncoder
from hourcast.llm.tables import documents, per_task

#: How a text is cut into words, each of which is merged on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Widths of the matrices; longer words are merged with a heap, whose cost grows slower.
WIDTHS = (2, 4, 8, 12, 16, 24, 32, 64, 128)

_NONE = np.int32(np.iinfo(np.int32).max)


class BytePairs:
    """A vocabulary of byte strings with ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.bytes_id = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        keys, merged = [], []
        for token, i in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    keys.append((a << 32) | b)
                    merged.append(i)
        self._build(np.array(keys, np.uint64), np.array(merged, np.int32))

    def _build(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Fill an open-addressing hash table; all keys of a probe round are placed at once."""
        self.bits = max(10, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.merged = np.full(1 << self.bits, _NONE)
        at = self._slot(keys)
        while len(keys):
            free = self.merged[at] == _NONE
            slots, first = np.unique(np.where(free, at, -1), return_index=True)
            first = first[slots >= 0]
            self.keys[at[first]], self.merged[at[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, merged, at = keys[rest], merged[rest], (at[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair of ids merges into, or the largest int32 where it doesn't merge."""
        shape = left.shape
        keys = ((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)).ravel()
        at = self._slot(keys)
        found = self.merged[at]
        miss = np.flatnonzero((self.keys[at] != keys) & (found != _NONE))
        while len(miss):
            at[miss] = (at[miss] + 1) & (len(self.keys) - 1)
            found[miss] = self.merged[at[miss]]
            miss = miss[(self.keys[at[miss]] != keys[miss]) & (found[miss] != _NONE)]
        return found.reshape(shape)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each non-empty word."""
        result: list[np.ndarray | None] = [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if len(rows):
                for row, ids in zip(rows.tolist(), self._merge([words[r] for r in rows], lengths[rows], width)):
                    result[row] = ids
        for row in np.flatnonzero(lengths > low).tolist():
            result[row] = self._merge_long(words[row])
        return result

    def _merge(self, words: list[bytes], lengths: np.ndarray, width: int) -> list[np.ndarray]:
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.bytes_id[raw], -1)
        pairs = np.where(ids[:, 1:] >= 0, self.merge_of(ids[:, :-1], ids[:, 1:]), _NONE)
        done: list[np.ndarray | None] = [None] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = pairs.argmin(axis=1) if pairs.shape[1] else np.zeros(len(rows), np.int64)
            least = pairs[np.arange(len(rows)), at] if pairs.shape[1] else np.full(len(rows), _NONE)
            over = least == _NONE
            for row, line in zip(rows[over].tolist(), ids[over]):
                done[row] = line[line >= 0]
            if over.all():
                break
            more = ~over
            rows, ids, pairs, at, least = rows[more], ids[more], pairs[more], at[more], least[more]
            n = np.arange(len(rows))
            ids[n, at] = least
            stay = np.ones(ids.shape, bool)
            stay[n, at + 1] = False
            ids = ids[stay].reshape(len(rows), ids.shape[1] - 1)
            stay = np.ones(pairs.shape, bool)
            stay[n, at] = False
            pairs = pairs[stay].reshape(len(rows), pairs.shape[1] - 1)
            for side in (at - 1, at):  # only the pairs beside the merged token change
                k = np.flatnonzero((side >= 0) & (side < pairs.shape[1]))
                left, right = ids[k, side[k]], ids[k, side[k] + 1]
                pairs[k, side[k]] = np.where(right >= 0, self.merge_of(left, right), _NONE)
        return done

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one long word, by a heap of pairs over linked tokens."""
        ids = [int(i) for i in self.bytes_id[np.frombuffer(word, np.uint8)]]
        texts = [bytes([b]) for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, i + 1, 1, 1) for i in range(len(ids) - 1) if (r := self.ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, j, size_i, size_j = heapq.heappop(heap)
            if ids[i] < 0 or after[i] != j or len(texts[i]) != size_i or len(texts[j]) != size_j:
                continue
            texts[i] += texts[j]
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := self.ranks.get(texts[a] + texts[b])) is not None:
                    heapq.heappush(heap, (r, a, b, len(texts[a]), len(texts[b])))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_many(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, cut into words by the split pattern; equal words are merged once."""
        cut = regex.compile(SPLIT_PATTERN)
        known: dict[str, int] = {}
        parts = [[known.setdefault(w, len(known)) for w in cut.findall(t)] for t in texts]
        ids = self.encode_words([w.encode("utf-8", "surrogatepass") for w in known])
        none = np.empty(0, np.int32)
        return [ids[p[0]] if len(p) == 1 else np.concatenate([ids[i] for i in p]) if p else none for p in parts]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of ids; unknown ids have none."""
        get = self.tokens.get
        return b"".join([get(i, b"") for i in ids])


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """Read a rank file of lines `<base64 token> <rank>`."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(byte_pairs(path).encode_many)


def default_ranks() -> str:
    """The rank file `byte_bpe_50k.tiktoken` of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token `ids` of every document's whole text: one row per row of `docs`.

    Missing and empty texts have no ids.  Other columns are ignored.
    `ranks_path` must be readable on every executor.
    """

    def make():
        encoder = _encoder(ranks_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

        return work

    return documents(docs, id_col, text_col).mapInArrow(per_task(make), "doc_id long, ids array<int>")


def decode(rows: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add the bytes that the ids stand for as column `decoded`; missing ids have none."""
    fields = [f for f in rows.schema.fields if f.name != "decoded"]
    names = [f.name for f in fields]

    def run(batches):
        tokens = byte_pairs(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = pa.array([tokens.decode(i or []) for i in part.column(names.index(ids_col)).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*names, "decoded"])

    schema = rows.select(*names).withColumn("decoded", F.lit(b"")).schema
    return rows.select(*names).mapInArrow(run, schema)
