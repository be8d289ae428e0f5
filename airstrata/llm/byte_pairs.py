"""Byte-level byte-pair encoding and decoding with the `tokenizers` library, over Arrow batches.

The library merges characters, so each byte is first mapped to a printable character (Radford
et al., "Language models are unsupervised multitask learners", 2019). Decoding inverts that mapping.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from airstrata.functions import ColumnOrName
from airstrata.llm.batches import (
    sizes_to_offsets,
    flatten,
    cache_per_worker,
    map_slices,
    to_struct_array,
    unflatten,
    sanitize_text,
)
from airstrata.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_SLICE_BYTES,
    WordwiseTokenizer,
)
from airstrata.llm.words import is_utf8_start_byte

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED_SCHEMA = "ids binary, starts array<int>, ends array<int>"


class BytePairCodec:
    """Column functions for `tiktoken`-compatible encoding and decoding, based on a ranks file.

    Each line of the file holds a base64-encoded token and its rank, which is also its id. The file
    is only read on the driver. No shuffle is needed, and each result depends only on the row's
    input value, regardless of other columns or duplicate rows.
    """

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        tokenizer_json = build_tokenizer(read_ranks(ranks_file)).to_str()
        self._vocabulary = cache_per_worker(spark, lambda: _Vocabulary(tokenizer_json))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as a struct of packed `ids` and code point offsets `starts` and `ends`.

        If a character is split across tokens, each of them spans that character. No special tokens
        are added. Null or empty text yields no tokens, and long text is not truncated.
        """
        get_vocabulary = self._vocabulary

        def encode_batch(texts: pa.Array) -> pa.Array:
            return to_struct_array(**get_vocabulary().encode(texts))

        return map_slices(
            sanitize_text(text), encode_batch, ENCODED_SCHEMA, TOKENIZER_SLICE_BYTES
        )

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """Decode packed ids to raw bytes. Null yields empty bytes, and an unknown id yields U+FFFD.

        Concatenating the output for consecutive slices of ids restores the text, wherever the ids
        were split.
        """
        get_vocabulary = self._vocabulary
        return map_slices(
            F.coalesce(ids, F.lit(b"")), lambda v: get_vocabulary().decode(v), "binary"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed ids to text.

        Characters split across tokens are reassembled. An incomplete character at either end of a
        slice of ids is replaced with U+FFFD.
        """
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Like `encode`, but also return the bytes `decoded` in the same pass, for verification."""
        get_vocabulary = self._vocabulary

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            encoded = get_vocabulary().encode(texts)
            return to_struct_array(
                **encoded, decoded=get_vocabulary().decode(encoded["ids"])
            )

        schema = f"{ENCODED_SCHEMA}, decoded binary"
        return map_slices(
            sanitize_text(text), round_trip_batch, schema, TOKENIZER_SLICE_BYTES
        )


def build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file into a mapping from token bytes to rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair with the lowest-ranked result."""
    alphabet = build_byte_alphabet()
    vocab = {
        token.decode("latin-1").translate(alphabet): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocab, key=vocab.get)
        for split in range(1, len(token))
        if token[:split] in vocab and token[split:] in vocab
    ]
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class _Vocabulary:
    """Per-worker tokenizer and lookup table from token id to bytes."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoder = WordwiseTokenizer(tokenizer_json)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(build_byte_alphabet())
        }
        vocab = self._encoder.tokenizer.get_vocab()
        tokens = ["\ufffd".encode()] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())

        data, offsets = flatten(self._tokens)
        is_char_start = is_utf8_start_byte(data)
        self._characters_begun = np.diff(
            sizes_to_offsets(is_char_start)[offsets]
        ).astype(np.int32)
        self._characters_touched = self._characters_begun + ~is_char_start[offsets[:-1]]

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        packed_ids = self._encoder.encode(texts)
        ids, row_offsets = _unpack_ids(packed_ids)
        char_offsets = sizes_to_offsets(self._characters_begun[ids]).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        starts = ends - self._characters_touched[ids]
        starts, ends = (
            pa.ListArray.from_arrays(row_offsets, values) for values in (starts, ends)
        )
        return {"ids": packed_ids, "starts": starts, "ends": ends}

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, row_offsets = _unpack_ids(packed_ids)
        data, token_offsets = flatten(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        return unflatten(data, token_offsets[row_offsets])


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(packed_ids)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError(f"Packed ids take {TOKEN_ID_DTYPE.itemsize} bytes each.")
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
