"""MinHash near-duplicate detection with sequential Bayesian verification.

Documents are compared as sets of word shingles.  Equal sets are merged
first.  MinHash bands then bring similar sets together.  Candidates are
checked in stages: signatures are compared batch by batch, and a pair is
dropped as soon as the posterior probability that it reaches the threshold
falls below a chosen miss probability; what is left is confirmed on the full
sets.

A band that many sets share isn't expanded into all pairs.  First every set is
compared with just one: of those in its bands, the one that shares most bands
with others.  That joins most families of copies at once.  Small bands with members still apart
are then compared in pairs.  Large ones make up families, whose full sets are
compared in blocks by matrix products; a block returns a link for each member
at most.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.tables import documents, likely_among, per_task, row_key, spare_name, stored
from hourcast.llm.words import WordHashes, text_bytes, window_hashes

#: Values of a MinHash signature that make up a band.
BAND_ROWS = 5
#: Probability with which a pair at the threshold may share no band, and with which a signature batch may drop it.
MISS = 1e-6
#: Signature values compared at a time.
BATCH = 24
#: Bands with more members than this are compared in blocks of full sets.
SMALL_BAND = 16
#: Members and shingles of such a block.
BLOCK_ROWS, BLOCK_SHINGLES = 1_024, 2_000_000


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at the threshold shares one but for the miss probability."""
    return math.ceil(math.log(MISS) / math.log1p(-(threshold**BAND_ROWS)))


def least_matches(compared: int, threshold: float) -> int:
    """Fewest equal values among `compared` with which a pair may still reach the threshold.

    With a uniform prior the posterior probability of a similarity above t is
    the chance of at most m successes among compared + 1 at rate t.
    """
    n, below = compared + 1, 0.0
    for m in range(n):
        below += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if below >= MISS:
            return m
    return n


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted fingerprints of the distinct shingles of `width` words; A to Z count as lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = hashes.of(text_bytes(text).lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


class MinHash:
    """Signatures of `size` values, each the least of a set under another permutation of 32 bits."""

    def __init__(self, size: int):
        draw = np.random.default_rng(5)
        self.factors = draw.integers(0, 1 << 32, size, np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 1 << 32, size, np.uint32)

    def of(self, found: np.ndarray) -> np.ndarray:
        values = (found >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), 4096):
            part = values[start : start + 4096]
            mixed = (part[None] ^ self.shifts[:, None]) * self.factors[:, None]
            np.minimum(least, mixed.min(axis=1), out=least)
        return least


_DESCRIBED = "doc_id long, row_key long, n_shingles long, set_key binary, bands array<long>, signature binary"


def _describe(width: int, n_bands: int):
    def make():
        hashes, minhash = WordHashes(), MinHash(n_bands * BAND_ROWS)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns: list[list] = [[], [], [], []]
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, width, hashes)
                row = (0, None, None, None)
                if len(found):
                    values = minhash.of(found)
                    bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(values.reshape(n_bands, BAND_ROWS))]
                    row = (len(found), xxhash.xxh3_128_digest(found.tobytes()), bands, values.astype(np.uint16).tobytes())
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            made = [pa.array(c, k) for c, k in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), *made], names=[c.split()[0] for c in _DESCRIBED.split(", ")])

        return work

    return per_task(make)


def _plausible(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that signature batches don't rule out."""
    size = len(MinHash(band_count(threshold) * BAND_ROWS).factors)
    ends = list(range(BATCH, size, BATCH)) + [size]
    least = [least_matches(n, threshold) for n in ends]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, size) for c in ("sig_a", "sig_b"))
            left, matches, start = np.arange(len(x)), np.zeros(len(x), int), 0
            for end, enough in zip(ends, least):
                matches[left] += (x[left, start:end] == y[left, start:end]).sum(axis=1)
                left, start = left[matches[left] >= enough], end
            yield batch.select(["a", "b"]).take(pa.array(left))

    of = lambda c: signatures.select(F.col("id").alias(c), F.col("signature").alias(f"sig_{c}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "sig_a", "sig_b").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    of = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of("b"), "b").join(of("a"), "a").filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _shared_shingles(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Set and number of every shingle that several sets hold, ordered by that number, which counts from 0."""
    every = np.concatenate(sets)
    order = np.argsort(every)
    every = every[order]
    same = every[1:] == every[:-1]
    del every
    before, after = np.concatenate([[False], same]), np.concatenate([same, [False]])
    shared = before | after
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[order[shared]]
    return rows, np.cumsum(~before[shared], dtype=np.int32) - 1


def link_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first one that links lead to; sets of equal group count as linked."""
    m, sizes = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    rows, column = _shared_shingles(sets)
    both = np.zeros((m, m), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, (start, start + 2048))
        has = np.zeros((m, 2048), np.float32)
        has[rows[low:high], column[low:high] - start] = 1
        both += has @ has.T
    close = np.empty((m, m), bool)
    for i in range(m):
        close[i] = 100 * both[i].astype(float) >= percent * (sizes[i] + sizes - both[i])
    _, group = np.unique(groups, return_inverse=True)
    label = np.arange(m, dtype=np.int32)
    while True:
        near = np.minimum(label, np.where(close, label[None], m).min(axis=1)).astype(np.int32)
        least = np.full(group.max() + 1, m, np.int32)
        np.minimum.at(least, group, near)
        if (least[group] == label).all():
            return label
        label = least[group]


def _linked_in_blocks(bands: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all members of the bands whose sets are similar enough."""
    spans = bands.filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    family = connected_components(spans).withColumnRenamed("component", "family")
    members = bands.select("id", "n", "component").distinct().join(family, "id")
    sizes = members.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every two blocks of a family meet in one group.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    groups = members.withColumn("other", other).select("id", "component", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids, components = group["id"].to_numpy(), group["component"].to_numpy()
        first = link_sets([np.asarray(s, np.int64) for s in group["shingles"]], components, percent)
        new = components != components[first]
        return pd.DataFrame({"a": ids[new], "b": ids[first[new]]})

    return groups.join(full, "id").groupBy("family", "i", "j").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` hundredths.

    Returns (doc_id, n_shingles, component_id, kept), one row per row of
    `docs`: the number of distinct shingles, the smallest id that links lead
    to, and whether that is the document's own.  Documents without words are
    linked with nothing.  Rows that share an id but not their text are compared
    each.  Rows without an id take the smallest id of their group; a group
    without any id has none, and its rows are kept.  Other columns are ignored.
    """
    groups = _groups(docs, width, percent, id_col, text_col)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` (doc_id, text and any other columns) with one row of every group of near duplicates.

    The row with the smallest id stays, and one with an id rather than one
    without.  Rows equal in id and text are copies too.  Rows without words
    all stay.
    """
    groups = stored(_groups(docs, width, percent, "doc_id", "text").filter("n_shingles > 0"), "near-duplicate-groups")
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")
    first = groups.groupBy("family").agg(F.min(place).alias("first")).select("first.row_key")
    repeated = stored(groups.groupBy("row_key").count().filter("count > 1").select("row_key").join(first, "row_key", "left_semi"), "repeated-rows")
    gone = groups.select("row_key").join(first, "row_key", "left_anti").unionByName(repeated)
    key = spare_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    again = keyed.join(repeated.withColumnRenamed("row_key", key), key, "left_semi").dropDuplicates([key])
    return keyed.join(gone.withColumnRenamed("row_key", key), key, "left_anti").unionByName(again).select(*docs.columns)


def _groups(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, family) of every row; `family` is null without words."""
    threshold, n_bands = percent / 100, band_count(percent / 100)
    rows = documents(docs, id_col, text_col).withColumn("row_key", row_key())
    described = stored(rows.mapInArrow(_describe(width, n_bands), _DESCRIBED), "shingle-signatures")
    known = described.filter("set_key is not null")
    # A set goes by the least key of its rows, as ids may be missing or repeat.
    families = stored(known.groupBy("set_key").agg(F.min("row_key").alias("id"), F.min("doc_id").alias("least")), "equal-sets")
    sets = known.withColumn("id", F.col("row_key")).join(families.select("id"), "id").dropDuplicates(["id"]).select("id", "n_shingles", "bands", "signature")

    placed = sets.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    placed = stored(placed.join(shared, "band"), "shared-bands")
    scores = placed.groupBy("id").agg(F.sum("members").alias("score"))
    members = stored(scores.join(sets.select("id", "signature"), "id"), "band-members")
    full = stored(_full_sets(rows, members, width), "full-sets")

    near = (F.col("id") != F.col("other")) & (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
    ordered = (F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))

    def similar(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(_plausible(pairs.distinct(), members.select("id", "signature"), threshold), full, percent), "similar-pairs")

    rank = F.struct("score", (-F.col("id")).alias("least"), "n")
    hubs = placed.join(members.select("id", "score"), "id").groupBy("band").agg(F.max(rank).alias("hub"))
    best = placed.join(hubs, "band").groupBy("id", "n").agg(F.max("hub").alias("hub"))
    best = best.select("id", "n", (-F.col("hub.least")).alias("other"), F.col("hub.n").alias("other_n"))
    links = similar(best.filter(near).select(*ordered))

    labels = connected_components(links)
    open_ = placed.drop("members").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = open_.groupBy("band").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("first"))
    open_ = stored(open_.join(apart.filter("low < high").drop("low", "high"), "band"), "open-bands")
    small = open_.filter(F.col("members") <= SMALL_BAND)
    others = small.select("band", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component"))
    pairs = small.join(others, "band").filter(near & (F.col("id") < F.col("other")) & (F.col("component") != F.col("other_component")))
    links = links.unionByName(similar(pairs.select(*ordered)))
    large = open_.filter(F.col("members") > SMALL_BAND)
    links = links.unionByName(stored(_linked_in_blocks(large, full, percent), "family-links"))
    labels = connected_components(links)

    linked = families.select("id", "least").join(labels, "id")
    smallest = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    families = families.join(labels.join(smallest, "component"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("family"), F.coalesce("smallest", "least").alias("component_id")
    )
    return described.select("doc_id", "row_key", "n_shingles", "set_key").join(families, "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "family"
    )


def _full_sets(rows: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets (id, shingles) of the documents that share a band with another."""

    def make():
        hashes = WordHashes()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [shingle_set(t, width, hashes).view(np.int64) for t in batch.column("text").to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            return pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))], names=["id", "shingles"])

        return work

    texts = likely_among(rows.select(F.col("row_key").alias("id"), "text"), members.select("id")).join(members.select("id"), "id")
    return texts.mapInArrow(per_task(make), "id long, shingles array<long>")
