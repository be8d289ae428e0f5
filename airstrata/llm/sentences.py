"""Split texts into sentences of normalised lowercase words, reversing common obfuscations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.batches import sizes_to_offsets, flatten, slice_by_bytes, unflatten
from airstrata.llm.words import is_space

MAX_SENTENCE_LENGTH = 32
IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))


class Sentences:
    """A batch of texts split into sentences, each stored as a set of word IDs.

    Sentence i is `words[bounds[i]:bounds[i + 1]]`, whose entries index into `vocabulary`. Text j
    spans the sentences from `text_bounds[j]` up to `text_bounds[j + 1]`.

    ASCII digits and punctuation are stripped from words, and runs of three or more single letters
    are merged into one word. A sentence ends at a newline or after `.`, `!` or `?`. Sentences
    longer than 32 words are split.
    """

    def __init__(self, texts: pa.Array) -> None:
        words, sizes, counts = zip(
            *(_split_sentences(texts[rows]) for rows in slice_by_bytes(texts))
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        self.vocabulary = encoded.dictionary
        self.text_bounds = sizes_to_offsets(np.concatenate(counts))

        start_keys = np.arange(self.text_bounds[-1] + 1) << 32
        keys = np.repeat(start_keys[:-1], np.concatenate(sizes))
        keys |= encoded.indices.to_numpy()
        keys = sorted_distinct(keys)
        self.words = keys.astype(np.int32)
        self.bounds = np.searchsorted(keys, start_keys)

    def word_counts(self, mask: np.ndarray) -> np.ndarray:
        """Count how many of the sentences selected by `mask` contain each vocabulary word."""
        words = self.words[np.repeat(mask, np.diff(self.bounds))]
        return np.bincount(words, minlength=len(self.vocabulary))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorts the input in place."""
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, the word count per sentence and the sentence count per text."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", "\n"
    )
    data, text_offsets = flatten(terminated)
    edges = np.flatnonzero(np.diff(~is_space(data), prepend=False))
    starts, ends = edges[0::2].copy(), edges[1::2]
    is_letter = IS_LETTER[data]
    n_letters = np.add.reduceat(is_letter, starts, dtype=np.int32)

    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[1:] = IS_SENTENCE_TERMINATOR[data[ends - 1]] & (n_letters > 1)
    is_sentence_start[
        np.searchsorted(starts, np.append(0, np.flatnonzero(data == ord("\n"))))
    ] = True
    is_sentence_start = is_sentence_start[:-1]

    continues_run = (n_letters == 1) & np.roll(n_letters == 1, 1) & ~is_sentence_start
    is_word_start = ~(
        continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
    )
    word_offsets = sizes_to_offsets(n_letters)[np.append(is_word_start, True)]
    starts = starts[is_word_start]
    is_sentence_start = is_sentence_start[is_word_start]

    word_index = np.arange(len(starts))
    index_in_sentence = word_index - np.maximum.accumulate(
        word_index * is_sentence_start
    )
    sentence_starts = np.flatnonzero(index_in_sentence % MAX_SENTENCE_LENGTH == 0)
    return (
        unflatten(data[is_letter], word_offsets, pa.string()),
        np.diff(sentence_starts, append=len(starts)),
        np.diff(np.searchsorted(starts[sentence_starts], text_offsets)),
    )
