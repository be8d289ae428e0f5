"""Tests for the in-memory batch helpers."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from airstrata.llm.batches import (
    WordCache,
    sizes_to_offsets,
    sum_segments,
    slice_by_bytes,
)
from airstrata.llm.training import fit_platt_scaling, minimize, sigmoid
from airstrata.llm.words import Words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\té\x00", max_size=40), min_size=1, max_size=8))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    words = Words(pa.array(texts))
    flat = sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert len(set(flat)) == len(set(words.hashes)) == len(set(zip(flat, words.hashes)))


def test_slice_by_bytes_covers_all_rows_without_splitting_values():
    values = pa.array(["skip", "", "abc", "x" * 50, "", "de", "fgh"])[1:]
    assert [values[rows].to_pylist() for rows in slice_by_bytes(values, 8)] == [
        ["", "abc", "x" * 50],
        ["", "de", "fgh"],
    ]
    assert slice_by_bytes(values[:0]) == []


def test_empty_segments_sum_to_zero():
    assert sum_segments(
        np.arange(1, 5), sizes_to_offsets([0, 3, 0, 1, 0])
    ).tolist() == [0, 6, 0, 4, 0]


def test_word_cache_reuses_results_and_recomputes_evicted_words():
    cache_misses = []

    def upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(upper, max_bytes=200)
    for n in range(40):
        assert cache(pa.array([f"w{n}", "often"])).to_pylist() == [f"W{n}", "OFTEN"]
    assert cache(pa.array(["w0"])).to_pylist() == ["W0"]
    assert (cache_misses.count("often"), cache_misses.count("w0")) == (1, 2)


def test_minimize_converges_and_platt_scaling_recovers_parameters():
    scale = np.array([1.0, 1000.0])
    solution = minimize(
        lambda p: (scale @ (p - 3) ** 2, 2 * scale * (p - 3)), np.zeros(2), 50
    )
    assert np.allclose(solution, 3, atol=1e-4)

    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(2 * scores - 1)).astype(int)
    assert np.allclose(fit_platt_scaling(scores, labels), [2, -1], atol=0.1)
