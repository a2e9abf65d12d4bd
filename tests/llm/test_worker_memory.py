"""Workers stay small, so that an executor has room for several of them beside its heap."""

import tracemalloc

import numpy as np
import pyarrow as pa

from hourcast.llm import near_dedup, toxicity
from hourcast.llm.tables import per_task


def _peak(work):
    """Most bytes that `work` has allocated at a time, and its result."""
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1], result
    finally:
        tracemalloc.stop()


def test_a_batch_is_let_go_before_the_next_is_read():
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.RecordBatch.from_pydict({"text": ["x" * 1000] * 5000})

    assert sum(per_task(lambda: lambda part: part.num_rows)(batches())) == 15_000
    assert max(held) < 1_000_000


def test_fitting_takes_little_more_than_the_words():
    toxic = np.arange(2000) % 4 == 0
    # Each run of four documents, one of them toxic, has the same 500 words and one that tells them apart.
    words = [np.append(i // 4 % 40 * 500 + np.arange(500) + 100, 7 if t else 9) for i, t in enumerate(toxic)]
    peak, (vocabulary, weights, _) = _peak(lambda: toxicity.fit_pu(words, toxic, 0.2))
    assert vocabulary.tolist() == [7, 9] and weights[0] > 0 > weights[1]
    assert peak < 3 * sum(w.nbytes for w in words)


def test_comparing_a_block_takes_few_copies_of_its_sets():
    rng = np.random.default_rng(4)
    bases = [rng.integers(0, 1 << 60, 5000) for _ in range(3)]
    sets = [np.unique(np.append(bases[i % 3], rng.integers(0, 1 << 60, 100))) for i in range(200)]
    peak, first = _peak(lambda: near_dedup.link_sets(sets, np.arange(200), 80))
    assert first.tolist() == [i % 3 for i in range(200)]
    assert peak < 4.5 * sum(s.nbytes for s in sets)
