"""Piece encoding and decoding against the sentencepiece library."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm import pieces, queries

_RNG = random.Random(8)
ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "a     b   ", "\n", "\n\n a\n", "x\ty\r\nz", "▁a▁▁b", "<s> </s> <0x0A> <unk>",
    "ﬁ é é ２", "　x\xa0y\x00z", "\U0001f642\U0001f642 x", "ab" * 4000, "é" * 900, " " * 500, "same text", "same text",
    *("".join(_RNG.choice("  \n\tabethinor'.1,ñ▁中") for _ in range(_RNG.randrange(60))) for _ in range(400)),
]


def test_ids_and_texts_equal_the_library(frame):
    path = pieces.default_model()
    library = pieces.vocabulary(path).library
    rows = pieces.encode(frame(ODD).withColumn("ids", F.lit("clash")), path)
    rows = rows.select("*", pieces.decoded(F.col("ids"), path).alias("text")).orderBy("doc_id").collect()
    for text, row in zip(ODD, rows, strict=True):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert row.ids == ids, text
        assert row.text == library.decode(ids)


def test_any_ids_decode_as_in_the_library():
    words = pieces.vocabulary(pieces.default_model())
    for _ in range(300):
        ids = [_RNG.randrange(1, 700) for _ in range(_RNG.randrange(9))]
        assert words.decode(np.array(ids, np.int64)) == words.library.decode(ids), ids


def test_round_trip_query_gives_digests_of_whole_texts(frame, spark, tmp_path):
    frame(ODD).write.parquet(str(tmp_path / "documents.parquet"))
    library = pieces.vocabulary(pieces.default_model()).library
    for row in queries.piece_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_no_rows(frame):
    assert pieces.encode(frame(["a"]).filter(F.lit(False)), pieces.default_model()).count() == 0
