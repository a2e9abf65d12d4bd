"""Encode whole texts by encoding each distinct space-separated chunk once.

Byte-level BPE vocabularies split a text before every single space and
before every single line break that stand between other characters, and
never merge across such a split.  So a text's ids are the ids of its chunks
in a row, and a chunk met before need not be encoded again.  Texts with
adjoining white space are encoded whole instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

#: Distinct chunks to remember between batches; it only saves time.
CACHE_CHUNKS = 700_000


def _end_to_end(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, and where those of each text start and how many they are."""
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.concatenate(found), np.cumsum(counts) - counts, counts


class ChunkEncoder:
    """Turns texts into token ids with `encode_many`, which encodes a list of strings.

    `encode_chunks`, if given, encodes new chunks faster: it returns ids, and
    the start and count of those of each chunk.
    """

    def __init__(
        self,
        encode_many: Callable[[list[str]], list[np.ndarray]],
        encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None,
    ):
        self._encode_many = encode_many
        self._encode_chunks = encode_chunks or (lambda chunks: _end_to_end(encode_many(chunks)))
        self._reset()

    def _reset(self) -> None:
        self._codes = _Codes()
        self._ids = np.empty(0, np.int32)
        self._starts = self._counts = np.empty(0, np.int64)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        if len(self._codes) > CACHE_CHUNKS:
            self._reset()
        coded, whole = [], []
        for text in texts:
            chunks = text.replace("\n", " \n").split(" ")
            chunks[0] = (chunks[0],)
            codes = np.fromiter(map(self._codes.__getitem__, chunks), np.int64, len(chunks))
            if codes.min() < 0:
                whole.append(text)
                codes = None
            coded.append(codes)
        self._learn()
        others = iter(self._encode_many(whole))
        return [next(others) if codes is None else self._gather(codes) for codes in coded]

    def _learn(self) -> None:
        if not self._codes.new:
            return
        ids, starts, counts = self._encode_chunks(self._codes.new)
        self._codes.new = []
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._counts = np.concatenate([self._counts, counts])
        self._ids = np.concatenate([self._ids, ids])

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        counts = self._counts[codes]
        shift = np.repeat(self._starts[codes] - (np.cumsum(counts) - counts), counts)
        return self._ids[shift + np.arange(len(shift))]


class _Codes(dict):
    """Numbers chunks as they come; -1 marks one that must not be encoded alone.

    The first chunk of a text is a tuple, as no space stands before it.
    """

    def __init__(self):
        self.new: list[str] = []
        self.known = 0

    def __missing__(self, chunk: str | tuple[str]) -> int:
        first = isinstance(chunk, tuple)
        text = chunk[0] if first else chunk
        body = text[1:] if text[:1] == "\n" else text
        if not body or body[0].isspace() or body[-1].isspace():
            self[chunk] = -1
            return -1
        self.new.append(text if first or text[0] == "\n" else " " + text)
        self[chunk] = self.known
        self.known += 1
        return self.known - 1
