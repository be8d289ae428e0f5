"""Compare byte-pair encoding with tiktoken and the tokenizers library on full texts."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from airstrata.llm import byte_pairs
from airstrata.llm.queries import BPE_RANKS_FILE
from airstrata.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import make_documents, make_edge_case_documents

TEXT_FRAGMENTS = [
    *"ab Z.,'!9é東😀\n\t\r\x1c\x85\xa0\u2003\u3000",
    "'ll",
    "the",
    "  ",
    "ción",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(spark):
    return byte_pairs.BytePairCodec(spark, resolve_tokenizer_path(BPE_RANKS_FILE))


def test_byte_alphabet_matches_tokenizers_library():
    assert set(byte_pairs.build_byte_alphabet()) == set(ByteLevel.alphabet())


def test_round_trip_returns_expected_ids_offsets_and_bytes(spark, codec, ranks):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    docs = (
        make_edge_case_documents(spark)
        .union(make_documents(spark, random_texts))
        .withColumn("ids", F.lit("mine"))
    )
    pattern = byte_pairs.SPLIT_PATTERN
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    reference_tokenizer = byte_pairs.build_tokenizer(ranks)

    results = docs.coalesce(1).select("text", codec.round_trip("text")).collect()
    assert len(results) == 1_512
    for text, tokens in results:
        text = text or ""
        assert np.frombuffer(
            tokens.ids, TOKEN_ID_DTYPE
        ).tolist() == reference_encoding.encode_ordinary(text)
        assert (
            list(zip(tokens.starts, tokens.ends))
            == reference_tokenizer.encode(text).offsets
        )
        assert tokens.decoded == text.encode()


def test_handles_multibyte_character_split_across_tokens(spark, codec):
    single_row_df = spark.range(1, numPartitions=1)
    ((ids, starts, _),) = single_row_df.select(codec.encode(F.lit("a𓀀"))).first()
    assert starts[-2:] == [1, 1]

    sequences = [
        ids,
        ids[:-4],
        ids[-4:],
        np.array([2**31], TOKEN_ID_DTYPE).tobytes(),
        None,
    ]
    sequences = single_row_df.select(
        F.explode(F.array(*map(F.lit, sequences))).alias("ids")
    )
    raw_bytes, texts = zip(
        *sequences.select(codec.decode_bytes("ids"), codec.decode("ids")).collect()
    )
    assert texts == ("a𓀀", "a\ufffd", "\ufffd", "\ufffd", "")
    assert raw_bytes[1] + raw_bytes[2] == "a𓀀".encode()


def test_empty_input_returns_no_rows(spark, codec):
    assert make_documents(spark, []).select(codec.encode("text")).collect() == []
