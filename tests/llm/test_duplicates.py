"""Near duplicates and repeated passages against brute force on made-up rows."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hourcast.llm import near_dedup, quality, substring_dedup
from hourcast.llm.components import connected_components
from hourcast.llm.tables import stored
from hourcast.llm.words import WordHashes, window_hashes


def _text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def _brute_components(texts, width, percent):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and label[i] != label[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
                    changed = True
    return label


def test_near_duplicates_equal_brute_force(frame):
    rng = random.Random(7)
    base = _text(rng, 90)
    texts = [None, "", " ", "Ab c", "aB  C", "a b", base, base.upper(), _text(rng, 20_000)]
    texts += [_edited(rng, base, rng.randrange(1, 7)) for _ in range(60)]
    for _ in range(15):
        one = _text(rng, rng.randrange(5, 200))
        texts += [one, _edited(rng, one, 1), _edited(rng, one, 3)]
    docs = frame(texts).withColumn("band", F.lit(1)).withColumn("n_shingles", F.lit("x"))
    rows = near_dedup.near_duplicates(docs, width=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == _brute_components(texts, 3, 85)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    assert [r.n_shingles for r in rows[:6]] == [0, 0, 0, 1, 1, 1]


def test_families_are_settled_in_blocks(frame, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 20)
    rng = random.Random(11)
    base = _text(rng, 100)
    texts = [_edited(rng, base, rng.randrange(3, 6)) for _ in range(70)]
    rows = near_dedup.near_duplicates(frame(texts), width=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == _brute_components(texts, 3, 85)


def test_no_rows_and_rows_without_id(frame):
    docs = frame(["a b c", "a b c"])
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    rows = near_dedup.near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert [(r.component_id, r.kept) for r in rows] == [(None, True)] * 2


def test_repeated_and_missing_ids(spark):
    rng = random.Random(5)
    one, two = _text(rng, 80), _text(rng, 80)
    rows = [(4, one), (4, two), (7, _edited(rng, one, 1)), (9, _edited(rng, two, 1)), (None, one), (9, "a b"), (9, "a b"), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id int, text string, family int")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_dedup.near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 4), (3, 3), (4, 4), (4, 4), (7, 4), (9, 4), (9, 9), (9, 9)]
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([(0, ""), (3, ""), (4, one), (4, two), (9, "a b")])


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 99)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_windows_tell_sequences_apart():
    words = WordHashes().of(b"a b c a b c b a")
    for n in range(1, 9):
        texts = [tuple("abcabcba"[i : i + n]) for i in range(9 - n)]
        found = window_hashes(words, n)
        assert len(found) == len(texts) and len(set(found.tolist())) == len(set(texts))
    assert not len(window_hashes(words, 9))


def _brute_kept(texts, n):
    words = [(t or "").encode().split() for t in texts]
    seen = {}
    for w in words:
        for i in range(len(w) - n + 1):
            seen[tuple(w[i : i + n])] = seen.get(tuple(w[i : i + n]), 0) + 1
    kept = []
    for w in words:
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - n + 1):
            if seen[tuple(w[i : i + n])] > 1:
                gone[i : i + n] = True
        kept.append(b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return kept


def test_repeats_equal_brute_force(frame):
    rng = random.Random(3)
    shared = [_text(rng, k) for k in (34, 35, 36, 52, 80)]
    texts = [None, "", "short", "la " * 200, _text(rng, 30_000), "x\n y " + shared[4]]
    texts += [f"{_text(rng, rng.randrange(60))}\n{rng.choice(shared)}\t{_text(rng, rng.randrange(60))}" for _ in range(60)]
    texts += [texts[10], texts[10]]
    docs = frame(texts).withColumn("starts", F.lit(0))
    rows = substring_dedup.remove_repeats(docs).orderBy("doc_id").collect()
    assert [" ".join((r.text or "").encode().decode().replace(" ", "~").split()) for r in rows] == [k.replace(" ", "~") for k in _brute_kept(texts, 35)]
    assert rows[0].text is None and rows[0].asDict().keys() == dict.fromkeys(docs.columns).keys()
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_packed_repeats_do_not_grow_with_partitions(frame, spark, monkeypatch):
    rng = random.Random(5)
    passage = _text(rng, 60)
    docs = frame([f"{_text(rng, 50)} {passage} {_text(rng, 50)}" for _ in range(200)]).repartition(8)
    counts, split = [], substring_dedup._repeated
    for partitions in ("8", "61"):
        made = spark.sparkContext.accumulator(0)

        def counted(group, buckets):
            found = split(group, buckets)
            made.add(len(found))
            return found

        monkeypatch.setattr(substring_dedup, "_repeated", counted)
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert substring_dedup.shortened_documents(docs).filter("n_removed >= 60").count() == 200
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        counts.append(made.value)
    assert counts[0] == counts[1] > 0


def test_windows_around_anchors_hold_every_anchor(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SPOTS", 8)  # places are counted anew after 128 words
    for width in (34, 35):
        for anchor in range(0, 700, 13):
            spot = substring_dedup._spots(np.array([anchor])).tobytes()
            near = substring_dedup.around_anchors(spot, 600, width)
            assert all(near[max(0, anchor - width // 2) : anchor + 1])


def test_repeats_in_many_buckets(frame, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 2_000)
    rng = random.Random(7)
    passages = [_text(rng, k) for k in (35, 41, 90)]
    texts = [" ".join([_text(rng, rng.randrange(400)), rng.choice(passages), _text(rng, rng.randrange(40))]) for _ in range(40)]
    rows = substring_dedup.remove_repeats(frame(texts)).orderBy("doc_id").collect()
    assert [" ".join(r.text.split()) for r in rows] == _brute_kept(texts, 35)


def test_rows_equal_in_text_are_judged_by_their_own_source(spark):
    rng = random.Random(4)
    plain = [_text(rng, 80) for _ in range(300)]
    marked = " ".join(f"#{w}|$" for w in _text(rng, 80).split())
    rows = [(i, t, "en", "plain", 1) for i, t in enumerate(plain)]
    rows += [(1000 + i, " ".join(rng.sample(marked.split(), 80)), "en", "marked", 1) for i in range(300)]
    rows += [(5000, marked, "en", "plain", 1), (5000, marked, "en", "marked", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    verdicts = {r.source: r.kept for r in quality.keep_sound(docs).filter("doc_id = 5000").selectExpr("source", "true kept").collect()}
    assert verdicts.get("marked") and {r.text for r in corpus_pipeline.reject_outliers(spark, docs, "").collect()} >= {marked}


def test_pipeline_runs_to_packed_pieces(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001").groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert pieces and max(r[1] for r in pieces) <= 1024


def test_pipeline_stages(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
        assert docs.columns == columns
    assert 0 < docs.count() < before


def test_rejected_rows_go_without_an_id(spark):
    rng = random.Random(6)
    good = [_text(rng, 60) for _ in range(3)]
    docs = spark.createDataFrame([(None, good[0]), (None, "short"), (1, good[1]), (1, "short"), (2, None)], "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "text", "'en' lang", "'web' source", "0L n_chars")
    assert sorted(r.text for r in corpus_pipeline.reject_outliers(spark, docs, "").collect()) == sorted(good[:2])


def test_windows_of_much_text_are_packed_in_little_memory():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(10_000, 20_000, 170_000).tolist())) for _ in range(16)]
    batch = pa.RecordBatch.from_pydict({"row_key": list(range(16)), "text": texts})
    tracemalloc.start()
    try:
        for _ in substring_dedup._pack(18, 2, exact=False)(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 105_000_000
