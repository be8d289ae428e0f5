"""Shingle (word n-gram) sets for each text, range-partitioned by hash into fragments."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from airstrata.functions import ColumnOrName
from airstrata.llm.batches import (
    sizes_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    to_struct_array,
    sanitize_text,
)
from airstrata.llm.words import Words, hash_windows

SHINGLE_SET_SCHEMA = "size bigint, digest binary, segments array<array<bigint>>"


def build_shingle_set(
    text: ColumnOrName, width: int, num_fragments: int, num_segments: int
) -> Column:
    """Return a struct of the set's `size`, 128-bit `digest` and first `num_segments` `segments`.

    A shingle is `width` consecutive ASCII-lowercased words, or all the words of a shorter text.
    Shingles are sorted by their 64-bit hashes, and the hash space is split into `num_fragments`
    equal ranges, which therefore hold equal shares of any corpus. A segment is the subset of a
    text's shingles that falls in one fragment.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, text_ids = _build_sorted_shingle_sets(
            Words(pc.ascii_lower(texts)), width
        )
        fragment_ids = (((shingles >> 32) * num_fragments) >> 32).view(np.int64)
        counts = np.bincount(
            text_ids * num_fragments + fragment_ids,
            minlength=len(texts) * num_fragments,
        )
        counts = counts.reshape(len(texts), num_fragments)
        sizes = counts.sum(axis=1)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]

        prefix_shingles = shingles[fragment_ids < num_segments].view(np.int64)
        segments = pa.ListArray.from_arrays(
            sizes_to_offsets(counts[:, :num_segments].ravel()), prefix_shingles
        )
        segments = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_segments, segments
        )
        return to_struct_array(
            size=sizes, digest=pa.array(digests, pa.binary()), segments=segments
        )

    return map_slices(sanitize_text(text), shingle_batch, SHINGLE_SET_SCHEMA)


def _build_sorted_shingle_sets(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their text indices."""
    window_hashes = hash_windows(words.hashes, width)
    shingles_by_text = [
        (
            np.sort(window_hashes[start : end - width + 1])
            if end - start >= width
            else hash_windows(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
    shingles = np.concatenate(shingles_by_text)
    text_ids = offsets_to_segment_ids(
        sizes_to_offsets(list(map(len, shingles_by_text)))
    )
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_distinct], text_ids[is_distinct]
