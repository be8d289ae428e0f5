"""A subsequence kernel on words, and Nystroem features from a set of landmark words.

Two words are similar if they share a three-letter subsequence (a triple), contiguous or not
(Lodhi et al., "Text classification using string kernels", 2002). Every skipped letter decays an
occurrence's weight, so a word with inserted letters stays close to the original. The kernel is
normalised to 1 for identical words, and cubed to suppress chance similarity.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.batches import (
    sizes_to_offsets,
    flatten,
    offsets_to_segment_ids,
    slice_by_bytes,
)

DECAY, MAX_SKIPPED = 0.7, 3

# Map bytes to 6-bit symbols: 0 for a word boundary, 1 to 26 for a to z. Other bytes share the rest.
SYMBOL_BITS = 6
SYMBOLS = 27 + np.arange(256) % 37
SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
SYMBOLS[ord(" ")] = 0
NUM_TRIPLES = 1 << 3 * SYMBOL_BITS

BLOCK_BYTES = 1 << 13


def encode_symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' letters as symbols with boundary markers, and each symbol's word index."""
    letters = pc.replace_substring_regex(words, r"[^\pL\pM]+", "")
    data, offsets = flatten(pc.binary_join_element_wise("", letters, "", " "))
    return SYMBOLS[data], offsets_to_segment_ids(offsets)


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their triples."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        word_ids, triples, weights = _vectorize_subsequences(words)
        order = np.argsort(triples, kind="stable")
        self._landmark = word_ids[order]
        self._weight = weights[order]
        self._first = np.searchsorted(
            triples[order], np.arange(NUM_TRIPLES + 1)
        ).astype(np.int32)

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in blocks of rows."""
        for rows in slice_by_bytes(words, BLOCK_BYTES) or [slice(0, 0)]:
            word_ids, triples, weights = _vectorize_subsequences(words[rows])
            posting_starts = self._first[triples]
            match_offsets = sizes_to_offsets(self._first[triples + 1] - posting_starts)
            query_idx = offsets_to_segment_ids(match_offsets)
            posting_idx = (
                np.arange(len(query_idx))
                + (posting_starts - match_offsets[:-1])[query_idx]
            )
            shape = rows.stop - rows.start, len(self.words)
            flat_idx = (word_ids * shape[1])[query_idx] + self._landmark[posting_idx]
            cosines = np.bincount(
                flat_idx,
                weights[query_idx] * self._weight[posting_idx],
                shape[0] * shape[1],
            )
            yield (cosines * cosines * cosines).reshape(shape)

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel rows to Nystroem features (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.kernel_blocks(self.words)))
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


def _vectorize_subsequences(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as sparse unit vectors over triples, in COO form: word index, triple, weight."""
    symbols, symbol_word_ids = encode_symbols(words)
    occurrences = []
    for first_gap, second_gap in product(range(MAX_SKIPPED + 1), repeat=2):
        if first_gap + second_gap <= MAX_SKIPPED:
            middle = first_gap + 1
            last = first_gap + second_gap + 2
            key = symbol_word_ids[:-last] << SYMBOL_BITS | symbols[:-last]
            key = (key << SYMBOL_BITS | symbols[middle : middle - last]) << SYMBOL_BITS
            key = (key | symbols[last:]) << 4 | first_gap + second_gap
            occurrences.append(key[symbol_word_ids[:-last] == symbol_word_ids[last:]])
    occurrences = np.sort(np.concatenate(occurrences))
    keys = occurrences >> 4
    num_skipped = occurrences & 15
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[num_skipped], group_starts
    )
    word_ids = keys[group_starts] >> 3 * SYMBOL_BITS
    triples = keys[group_starts] & NUM_TRIPLES - 1
    return (
        word_ids,
        triples,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
