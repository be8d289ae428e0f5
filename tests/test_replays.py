"""Test that replayed batch detection is exact, shuffles row contents once and avoids task skew."""

import re

import pytest
from pyspark.sql import functions as F

from airstrata.analytics import quality
from airstrata.session import materialize
from tests.compare import assert_same_rows
from tests.samples import INF, NAN, silver


@pytest.fixture
def content_shuffles(monkeypatch):
    """Capture the first partitioning key of each shuffle on content columns in the executed plans."""
    shuffle_keys = []

    def materialize_spy(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_keys.extend(
            re.findall(r"Exchange hashpartitioning\((\w+).*weather_desc", plan)
        )
        return materialize(df)

    monkeypatch.setattr(quality, "materialize", materialize_spy)
    return shuffle_keys


def test_contents_are_shuffled_once(spark, content_shuffles):
    replays_df = quality.detect_replayed_batches(silver(spark, {}, {"batch_id": 2}))
    assert_same_rows(replays_df, [(1, None, 1, 0, False), (2, 1, 1, 1, True)])
    assert content_shuffles == ["city"]


def test_hot_content_key_is_preaggregated_to_avoid_skew(spark, content_shuffles):
    record_ids = F.explode(F.sequence(F.lit(1), F.col("batch_id") * 6000))
    hot_key_df = silver(spark, {}, {"batch_id": 2}).withColumn("record_id", record_ids)
    rare_keys_df = silver(
        spark, {"city": "Cima"}, {"city": "Cima", "batch_id": 2}, {"city": "Duna"}
    )
    replays_df = quality.detect_replayed_batches(hot_key_df.union(rare_keys_df))
    assert_same_rows(
        replays_df, [(1, None, 6002, 0, False), (2, 1, 12001, 6001, False)]
    )
    assert content_shuffles == ["city", "batch_id"]


def test_matches_edge_case_values_and_counts_each_duplicate(spark):
    null_row = {"record_id": 1, "city": None, "country": None}
    batches = {
        1: [null_row] * 3
        + [{"co_level": 0.0}, {"co_level": NAN}, {"co_level": INF}, {"city": "A"}],
        5: [null_row] * 2
        + [{"co_level": -0.0}, {"co_level": None}, {"co_level": INF}, {"city": "a"}],
        9: [null_row] * 4 + [null_row | {"city": ""}, {"city": "A"}],
    }
    rows = (
        row | {"batch_id": batch_id}
        for batch_id, batch_rows in batches.items()
        for row in batch_rows
    )
    assert_same_rows(
        quality.detect_replayed_batches(silver(spark, *rows)),
        [(1, None, 7, 0, False), (5, 1, 6, 5, False), (9, 5, 6, 2, False)],
    )


def test_empty_input_returns_no_batches(spark):
    assert quality.detect_replayed_batches(silver(spark)).isEmpty()
