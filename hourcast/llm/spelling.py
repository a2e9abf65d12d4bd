"""Group spelling variants: words one letter apart, joined to the usual form.

A word's letters, as a multiset, make up a binary vector: one place for every
letter and repetition of it.  Words that differ by one inserted, deleted or
replaced letter have vectors that differ in at most two places.  Letters are
dealt into parts; of any `PARTS` parts, all but two at most are then equal.  So
the letters of each choice of `PARTS - 2` parts are a signature, and near words
share at least one exactly.  Words with equal signatures are joined and
compared letter by letter.

One edit also leaves two thirds of the shorter word in place.  They are part of
the join key, which keeps anagrams apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import slices, stored
from hourcast.llm.words import text_bytes

#: Parts that letters are dealt into.
PARTS = 3
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000

_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def lowered(text: str | None) -> str:
    """`text` with A to Z in lower case and all else as it is."""
    return text_bytes(text).lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n): words of `min_length` letters or more that occur `min_count` times or more in the whole texts.

    Words are maximal runs of Latin letters, A to Z in lower case.  Every task
    adds up its own words first, so frequent ones stay small in the shuffle.
    Missing texts have no words; repeated rows count each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                counts.update(_RUN.findall(lowered(text)))
            if len(counts) > HELD_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letter_signatures(word: str) -> list[str]:
    """The letters of each choice of `PARTS - 2` parts, in order, repeated ones included."""
    letters = sorted(word)
    parts = ["".join(c for c in letters if ord(c) % PARTS == part) for part in range(PARTS)]
    return [f"{i}|" + "|".join(some) for i, some in enumerate(combinations(parts, PARTS - 2))]


def kept_thirds(word: str, shorter: int) -> list[str]:
    """What an edit may leave in place, if the shorter word has `shorter` letters: all but its first, middle or last third."""
    n, third = len(word), shorter // 3
    return [f"{shorter}<{word[n - shorter + third:]}", f"{shorter}-{word[:third]}-{word[n - third:]}", f"{shorter}>{word[:shorter - third]}"]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word's keys, first as the shorter word of a pair or one of equal length, then as the longer one."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            words, keys, longer = [], [], []
            for word in batch.column("word").slice(start, 4096).to_pylist():
                letters = letter_signatures(word)
                for less in (0, 1):
                    found = [xxhash.xxh3_64_intdigest(f"{a}/{b}") - (1 << 63) for a in letters for b in kept_thirds(word, len(word) - less)]
                    words += [word] * len(found)
                    keys += found
                    longer += [bool(less)] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(keys, pa.int64()), pa.array(longer, pa.bool_())], names=["word", "signature", "longer"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, other) of distinct words one insertion, deletion or replacement apart, in both directions."""
    signed = stored(words.select("word").mapInArrow(_signed, "word string, signature long, longer boolean"), "word-signatures")
    short, other = signed.filter("not longer").drop("longer").alias("s"), signed.alias("o")
    # Of two words of equal length the first in order counts as the shorter.
    apart = F.expr("(o.longer or s.word < o.word) and levenshtein(s.word, o.word, 1) = 1")
    pairs = short.join(other, (F.col("s.signature") == F.col("o.signature")) & apart).select(F.col("s.word").alias("a"), F.col("o.word").alias("b")).distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")), F.struct(F.col("b").alias("word"), F.col("a").alias("other"))))
    return pairs.select(both.alias("p")).select("p.*")


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """The usual form of every word, from distinct words with their counts (word, n).

    Returns (word, form, root, n, n_near, form_n).  `form` is the most frequent
    near word (of equally frequent ones the first in code-point order), if it
    occurs at least `factor` times as often as the word; else it is missing.
    `root` follows forms to the last one.  No words give no rows.
    """
    words = stored(words.filter("word is not null").select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    usual = -F.col("best.rank") >= factor * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ), "word-forms")
    # Counts grow by the factor with each step to a form, which bounds the steps; every join doubles those taken.
    steps = math.log(max(2, found.agg(F.max("n")).first()[0] or 0), factor)
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps))) if factor > 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
