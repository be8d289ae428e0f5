"""Tests for the built-in corpus queries, run on the sample tables."""

import zlib
from collections import Counter

import pytest

from airstrata.llm import queries, queries_sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {
        row.doc_id: row.text or ""
        for row in queries.read_corpus(spark, data_dir).collect()
    }


def test_near_duplicate_components(spark, data_dir):
    result = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)


def test_quality_counts(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir).drop("kept", "probability")
    assert_matches_sql(result, queries_sql.QUALITY_COUNTS, data_dir)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy(spark, data_dir, texts, query, label, folds, fold):
    predictions = {row.doc_id: row for row in query(spark, data_dir).collect()}
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % folds == fold}
    assert predictions.keys() == texts.keys()
    assert {n for n, row in predictions.items() if row.held_out} == held_out_ids

    labels = queries.read_corpus(spark, data_dir, "labels").collect()
    is_correct = [
        predictions[row.doc_id].predicted == row[label]
        for row in labels
        if row.doc_id in held_out_ids
    ]
    assert sum(is_correct) / len(is_correct) > 0.93


def test_shards_are_balanced_and_contain_every_document(spark, data_dir, texts):
    rows = queries.mixture_shards(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in sorted(texts.items())
    ]
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_packing_leaves_little_padding(spark, data_dir):
    rows = queries.packed_documents(spark, data_dir).collect()
    assert sum(row.length for row in rows) > 0.99 * 2048 * len(
        {row.sequence_id for row in rows}
    )
