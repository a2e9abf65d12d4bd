"""Encode and decode with merge-type (BPE) vocabularies of the sentencepiece library.

A text becomes a row of symbols, at first its characters, with spaces written
as U+2581.  An agenda holds every adjacent pair that makes up a piece of the
vocabulary; the pair of highest score is merged first, of equal ones the
leftmost, until none is left.  Characters without a piece become byte pieces.

No piece holds a space after another character, so a text's ids are those of
its space-separated chunks in a row, and each distinct chunk is encoded once.
Every Arrow batch has its new chunks encoded by the library as well; a
difference fails the job.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourcast.llm.tables import documents, per_task

#: Distinct chunks to remember between batches; it only saves time.
CACHE_CHUNKS = 500_000
#: How the vocabulary writes a space.
SPACE = "▁"

_SPACED = re.compile(" +[^ ]*")


class PieceVocabulary:
    """Pieces of a merge-type model with their scores."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        every = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in every]
        self.byte_ids = np.zeros(256, np.int64)
        self.pieces: dict[str, tuple[float, int]] = {}
        texts: list[bytes] = []
        for i, name in zip(every, names):
            text = name.replace(SPACE, " ").encode()
            if self.library.is_byte(i):
                text = bytes([int(name[3:5], 16)])
                self.byte_ids[text[0]] = i
            elif self.library.is_unknown(i) or self.library.is_control(i):
                text = b""
            elif self.library.is_unused(i) or SPACE in name.lstrip(SPACE):
                raise ValueError(f"piece {name!r} isn't supported")
            else:
                self.pieces[name] = (-self.library.get_score(i), i)
            texts.append(text)
        if self.library.encode("a b", out_type=str) != self.library.encode(" a b", out_type=str)[-2:] or not self.byte_ids.all():
            raise ValueError("the model must put a space before a text, keep all spaces and know every byte")
        self.texts = np.array(texts, object)
        self.ends = (self.library.bos_id(), self.library.eos_id())
        self.line_break = None if any("\n" in p for p in self.pieces) else int(self.byte_ids[10])

    def merge(self, text: str) -> list[int]:
        """Ids of one run of characters."""
        symbols, get = list(text), self.pieces.get
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(found[0], i, i + 1, pair) for i in range(len(symbols) - 1) if (found := get(pair := symbols[i] + symbols[i + 1]))]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, pair = heapq.heappop(agenda)
            if not symbols[j] or after[i] != j or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < len(symbols):
                before[k] = i
                if found := get(both := pair + symbols[k]):
                    heapq.heappush(agenda, (found[0], i, k, both))
            h = before[i]
            if h >= 0 and (found := get(both := symbols[h] + pair)):
                heapq.heappush(agenda, (found[0], h, i, both))
        ids = []
        for symbol in filter(None, symbols):
            if found := get(symbol):
                ids.append(found[1])
            else:
                ids.extend(self.byte_ids[list(symbol.encode("utf-8", "surrogatepass"))].tolist())
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids, without the space that encoding puts first."""
        try:
            return b"".join(self.texts[ids]).decode().removeprefix(" ")
        except UnicodeDecodeError:
            return self.library.decode(ids.tolist())


class PieceEncoder:
    """Encodes texts chunk by chunk, remembering the chunks."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self._reset()

    def _reset(self) -> None:
        self._codes = _Numbers()
        self._parts: dict[str, np.ndarray] = {}
        self._ids = np.empty(0, np.int32)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, with those that begin and end a text."""
        if len(self._codes) + len(self._parts) > CACHE_CHUNKS:
            self._reset()
        coded = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                chunks = []
            elif "  " in text or text[0] == " " or text[-1] == " ":
                chunks = [c[1:] for c in _SPACED.findall(" " + text)]
            else:
                chunks = text.split(" ")
            coded.append(np.fromiter(map(self._codes.__getitem__, chunks), np.int64, len(chunks)))
        self._learn()
        first, last = (np.array([i], np.int32) for i in self.vocabulary.ends)
        return [np.concatenate([first, self._gather(codes), last]) for codes in coded]

    def _learn(self) -> None:
        """Encode the chunks met for the first time and compare them with the library's ids."""
        new, self._codes.new = self._codes.new, []
        if not new:
            return
        found = [self._chunk(SPACE + chunk.replace(" ", SPACE)) for chunk in new]
        # The library has no ids for an empty text, which here stands for one space.
        for chunk, ids, expected in zip(new, found, self.vocabulary.library.encode(new, num_threads=1)):
            if ids != expected and chunk:
                raise ValueError(f"{chunk[:100]!r} has other ids than in the sentencepiece library")
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + self._starts[-1]
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), np.int32)])
        self._starts = np.concatenate([self._starts, ends])

    def _chunk(self, text: str) -> list[int]:
        """Ids of a chunk; what stands between line breaks is encoded apart and remembered, if no piece holds one."""
        if self.vocabulary.line_break is None or "\n" not in text:
            return self.vocabulary.merge(text)
        first, *others = text.split("\n")
        code = self._codes.get(first[1:], len(self._starts))
        ids = self._gather(np.array([code])).tolist() if code < len(self._starts) - 1 else self.vocabulary.merge(first)
        for part in others:
            if (found := self._parts.get(part)) is None:
                found = self._parts[part] = np.array(self.vocabulary.merge(part), np.int32)
            ids += [self.vocabulary.line_break, *found.tolist()]
        return ids

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        starts = self._starts[codes]
        counts = self._starts[codes + 1] - starts
        shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
        return self._ids[shift + np.arange(len(shift))]


class _Numbers(dict):
    """Numbers chunks as they come and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        code = self[chunk] = len(self)
        self.new.append(chunk)
        return code


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    """The model file at `path`, read once per Python process."""
    return PieceVocabulary(path)


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(vocabulary(path))


def default_model() -> str:
    """The model file `piece_bpe_32k.model` of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece `ids` of every document's whole text, with begin and end ids: one row per row of `docs`.

    Missing and empty texts have only the begin and end ids; repeated rows are
    encoded each, and no rows give none.  Other columns are ignored.
    `model_path` must be readable on every executor.
    """

    def make():
        encoder = _encoder(model_path)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

        return work

    return documents(docs, id_col, text_col).mapInArrow(per_task(make), "doc_id long, ids array<int>")


def decoded(ids: Column, model_path: str) -> Column:
    """The text that an array of ids stands for; a missing array gives a missing text."""

    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        pieces = vocabulary(model_path)
        return pd.Series([None if r is None else pieces.decode(np.asarray(r, np.int64)) for r in rows], dtype=object)

    return run(ids)


def sha256_of_ids(ids: Column) -> Column:
    """SHA-256, in lower-case hex, of ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else hashlib.sha256(np.asarray(r).astype("<u4").tobytes()).hexdigest() for r in rows], dtype=object)

    return run(ids)
