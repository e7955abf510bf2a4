"""Memory that steps over whole batches of texts need."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from revista.llm import similar


def test_repeated_shingles_are_counted_in_little_memory():
    # Made-up texts of random words; the last one comes three times.
    words = np.random.default_rng(1).integers(0, 1 << 40, (12000, 200))
    texts = pa.array([" ".join(map(str, row)) for row in words.tolist()])
    texts = pa.concat_arrays([texts, texts[-1:], texts[-1:]])
    similar.repeated_shingles(texts[:10])
    tracemalloc.start()
    shingles, counts = similar.repeated_shingles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.tolist() == [3] * 196
    assert shingles.tolist() == similar.shingle_sets(texts[-1:])[0].tolist()
    assert peak < 4 * 8 * 196 * len(texts)
