"""Encoding, decoding and packing against the tokenizer libraries."""

import os
import random
import struct
import zlib

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm import bpe, packing

_RNG = random.Random(4)
ODD = [
    None, "", " ", "  a  b\t c\n\n d ", "x\n y", "a   b", "don't  we'll", "\u00e9" * 300, "ab" * 3000, "\x1c a\x85b", "a\r\nb", "trail ",
    "\n", "<|endoftext|> hi", "a <|endoftext|>b", "a  <|endoftext|> \n<|endoftext|>", "\U0001f642\U0001f642 x", "same text", "same text",
    *("".join(_RNG.choice(" \n\tab'stc.1,\u00f1!") for _ in range(_RNG.randrange(40))) for _ in range(300)),
]


def test_ids_and_round_trip(frame):
    path = bpe.default_ranks()
    pairs = bpe.byte_pairs(path)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(frame(ODD), path), path).orderBy("doc_id").collect()
    for text, row in zip(ODD, rows, strict=True):
        assert row.ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded).decode() == (text or "")


def test_pieces_hold_every_id_once(frame):
    path = packing.default_tokenizer()
    library = Tokenizer.from_file(path)
    pieces = packing.pack(frame(ODD).repartition(3), path).orderBy("doc_id", "start").collect()
    ids = {}
    for p in pieces:
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.ids) > 0
        ids[p.doc_id] += p.ids
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD)}
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    held = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == held.get(p.sequence_id, 0)
        held[p.sequence_id] = p.offset + p.length
    assert max(held.values()) <= packing.CAPACITY


def test_checksums_are_those_of_the_ids(frame):
    docs, path = frame(ODD).coalesce(1), packing.default_tokenizer()
    rows = {(p.sequence_id, p.offset): p.ids_crc32 for p in packing.pack(docs, path, checksums=True).collect()}
    assert rows == {(p.sequence_id, p.offset): zlib.crc32(struct.pack(f"<{p.length}I", *p.ids)) for p in packing.pack(docs, path).collect()}


def test_packing_no_rows(frame):
    assert packing.pack(frame(["a"]).filter(F.lit(False)), packing.default_tokenizer()).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert os.path.dirname(packing.default_tokenizer()) == os.environ["TOKENIZER_DIR"]
