"""Check that sequence packing emits each token once, respects limits and needs little padding."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstrata.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack_sequences,
    explode_segments,
)
from airstrata.llm.queries import PACKING_TOKENIZER_FILE
from airstrata.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import make_documents, make_edge_case_documents, make_prose
from tests.llm.test_byte_pairs import TEXT_FRAGMENTS

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(PACKING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_complementary_items_share_a_bin():
    demands = np.array([[8, 8, 2, 2, 2], [2, 2, 8, 8, 1]])
    assert list(pack_bins_by_dot_product(demands, np.array([10, 10]))) == [
        [0, 2],
        [1, 3],
        [4],
    ]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, vocabulary, ids_of):
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "Σ", "\u0301"], k=20)) for _ in range(300)
    ]
    docs = (
        make_edge_case_documents(spark)
        .union(make_documents(spark, random_texts))
        .withColumn("prompt", F.lit("mine"))
    )
    segments = explode_segments(
        pack_sequences(docs.coalesce(2), vocabulary, EOS_TOKEN_ID, pool_size=32)
    ).collect()

    expected = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*ids_of(text), EOS_TOKEN_ID], TOKEN_ID_DTYPE)
        for start in range(0, len(ids), 2048):
            expected[doc_id, start, len(ids), ids[start : start + 2048].tobytes()] += 1
    assert (
        Counter((s.doc_id, s.start, s.doc_tokens, bytes(s.ids)) for s in segments)
        == expected
    )

    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda s: s.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == 2048


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 3, 256),
        SequenceLimits(256, 5, 110),
    ],
)
def test_instruction_data_packs_close_to_tightest_limit(
    spark, vocabulary, ids_of, limits
):
    rng = random.Random(7)
    prompts, answers = (
        [make_prose(rng, rng.randint(1, 25)) for _ in range(600)] for _ in range(2)
    )
    prompts[0], answers[1] = None, make_prose(rng, 400)
    examples = make_documents(spark, answers, sources=prompts).coalesce(1)
    sequences = pack_sequences(
        examples, vocabulary, EOS_TOKEN_ID, limits, prompt="source", pool_size=200
    ).collect()

    loss_token_counts = Counter()
    segment_counts = Counter()
    usage = []
    for _, ids, segments in sequences:
        usage.append(
            (len(ids) // 4, len(segments), sum(s.loss_tokens for s in segments))
        )
        for segment in segments:
            loss_token_counts[segment.doc_id] += segment.loss_tokens
            segment_counts[segment.doc_id] += 1
    fill_ratios = np.array(usage) / (limits.tokens, limits.segments, limits.loss_tokens)
    assert fill_ratios.max() <= 1 and fill_ratios.mean(axis=0).max() > 0.9
    assert loss_token_counts == {
        n: len(ids_of(answer)) + 1 for n, answer in enumerate(answers)
    }
    assert [doc_id for doc_id, count in segment_counts.items() if count > 1] == [1]


def test_empty_input_returns_no_sequences_and_invalid_limit_raises(spark, vocabulary):
    assert (
        pack_sequences(make_documents(spark, []), vocabulary, EOS_TOKEN_ID).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)
