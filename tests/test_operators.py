"""Test the generic operators against brute-force results, above and below their size thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.operators import joins, ordered
from airstrata.operators.components import connected_components
from airstrata.operators.rows import is_clustered, add_row_index
from tests.compare import assert_same_rows, find_connected_components
from tests.samples import make_df


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SLICE", 10)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    return spark.range(900, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_null_safe_join(spark, skewed, how):
    lookup_rows = [(7, "a"), (7, "b"), (None, "c"), (2, "d"), (-1, "e")]
    lookup_df = make_df(spark, lookup_rows, "key int, v string")
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(renamed_df, F.expr("key <=> other"), how).drop("other")
    salted_df = joins.salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df, expected_df)
    assert_same_rows(joins.lookup_join(skewed, lookup_df, ["key"], how), expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(9000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    lookup_df = session.range(9000).toDF("key")
    joined_df = joins.salted_join(df, lookup_df, ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 2 * 9000 / len(partition_sizes)


@pytest.mark.parametrize(
    ("threshold", "fits"), [("1KB", True), ("400", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(spark, capsys, threshold, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = make_df(session, [(7, "x" * 500)], "id long, v string")
    joins.lookup_join(session.range(9), lookup_df, ["id"]).explain()
    assert ("Broadcast" in capsys.readouterr().out) == fits


@pytest.mark.parametrize("max_keys", [0, 10])
def test_filter_and_exclude_by_ids_are_complementary(spark, max_keys):
    df = spark.range(6)
    ids_df = make_df(spark, [(1,), (1,), (4,), (9,)], "id long")
    assert_same_rows(joins.filter_by_ids(df, ids_df, max_keys), [(1,), (4,)])
    assert_same_rows(
        joins.exclude_by_ids(df, ids_df, max_keys), [(0,), (2,), (3,), (5,)]
    )


def test_is_clustered_requires_colocated_keys(spark):
    df = spark.range(20_000, numPartitions=spark.sparkContext.defaultParallelism * 8)
    assert is_clustered(df.selectExpr("id div 200 AS key"), "key")
    assert not is_clustered(df.selectExpr("id % 100 AS key"), "key")


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "one": [3.5],
        "tied": [2.0] * 50 + [1.0, -0.0, 0.0],
        "narrow": 1000 + rng.random(400) * 1e-6,
        None: rng.normal(size=501) * 10.0 ** rng.integers(-200, 200, 501),
    }
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "median": 0.5,
        "high": 0.98,
        "greatest": 1.0,
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, pairs, "k string, v double")
    result_df = ordered.quantiles(
        ordered.value_counts(df, ["k"], F.col("v")), ["k"], probabilities
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_connected_components_of_chains_stars_and_loops(spark):
    chain = np.random.default_rng(2).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 140)),
        (-2, -1),
        (-1, -2),
    ]
    result_df = connected_components(
        make_df(spark, [*edges, (999, 999)], "a long, b long")
    )
    assert_same_rows(result_df, find_connected_components(edges).items())


def test_row_index_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id * 7919 % 500 AS value")
    assert_same_rows(
        add_row_index(df, "number", F.desc("value")), [(v, 499 - v) for v in range(500)]
    )
