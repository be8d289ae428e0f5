"""Vectorised 64-bit hashing of the words, lines and word n-grams in a batch of texts.

Words are delimited by the space character and the characters U+0009 to U+000D.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.batches import sizes_to_offsets, flatten, offsets_to_segment_ids

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts. Text i spans word indices `bounds[i]:bounds[i + 1]`.

    `data` holds the bytes of the newline-terminated texts, and `text_bounds` their byte offsets.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.data, self.text_bounds = flatten(terminated_texts)
        word_boundaries = np.flatnonzero(np.diff(~is_space(self.data), prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.hashes = hash_spans(self.data, self.starts, self.ends)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that delimit words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte blocks."""
    block_offsets = sizes_to_offsets((ends - starts) // 8 + 1)
    span_ids = offsets_to_segment_ids(block_offsets)
    byte_offsets = (starts - 8 * block_offsets[:-1])[span_ids] + 8 * np.arange(
        len(span_ids)
    )
    remaining_bytes = ends[span_ids] - byte_offsets
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[byte_offsets]
    blocks &= LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN), block_offsets[:-1]
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN + hashes[offset : offset + num_windows]
    return mix64(combined)
