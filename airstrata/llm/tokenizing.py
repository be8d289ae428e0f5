"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded only once.

Token ids are packed into a binary value as little-endian unsigned 32-bit integers. This is the
format that training code memory-maps, and `numpy.frombuffer(ids, "<u4")` unpacks it.
"""

import os
from array import array
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airstrata.llm.batches import WordCache, flatten, unflatten
from airstrata.llm.words import is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger slices contain more repeated words, so deduplication saves more work.
TOKENIZER_SLICE_BYTES = 3 << 20

# Lookup table of the bytes that can end a Unicode whitespace character in UTF-8.
IS_WHITESPACE_END = np.zeros(256, bool)
IS_WHITESPACE_END[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


class WordwiseTokenizer:
    """Encodes word by word, matching whole-text tokenization without added special tokens.

    Texts are split where whitespace follows a word and where a full stop or comma follows a letter.
    The tokenizer must also split at those points and add no prefix, as in the GPT-2 family.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids_of = WordCache(partial(_encode_words, self.tokenizer))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = flatten(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = unflatten(data, split_points, pa.string()).dictionary_encode()
        token_ids, word_offsets = flatten(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return unflatten(
            token_ids, word_offsets[np.searchsorted(split_points, text_offsets)]
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    token_ids, offsets = array("I"), [0]
    for batch in batched(words.to_pylist(), 100):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            token_ids.fromlist(encoding.ids)
            offsets.append(len(token_ids))
    return unflatten(
        np.array(token_ids, TOKEN_ID_DTYPE), np.array(offsets) * TOKEN_ID_DTYPE.itemsize
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    previous, current = data[:-1], data[1:]
    follows_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (is_space(current) & ~IS_WHITESPACE_END[previous]) | (
        is_punctuation & follows_letter
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
