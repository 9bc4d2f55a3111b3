"""Tests that gradient count compression is compact and lossless."""

import numpy as np

from rollbook.llm.language_model import _compress_counts, _decompress_counts


def test_small_counts_compress_losslessly_to_under_half_a_byte_each():
    counts = np.random.default_rng(0).poisson(1, (1024, 16)).astype(np.uint32)
    compressed = _compress_counts(counts)
    assert np.array_equal(_decompress_counts(compressed, counts.shape), counts)
    assert len(compressed) < counts.size / 2
