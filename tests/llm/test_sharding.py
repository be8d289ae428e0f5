"""Check that shards are balanced, match the source mixture and do not depend on partitioning."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airstrata.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_documents, make_edge_case_documents

SOURCE_SIZES = {"web": 600, "books": 250, None: 100, "code": 33} | {
    f"tiny{n}": 1 for n in range(20)
}


@pytest.fixture
def mixed(spark):
    sources = list(Counter(SOURCE_SIZES).elements())
    return make_documents(spark, ["same text"] * len(sources), sources=sources)


def test_each_shard_and_its_prefix_match_source_mixture(mixed):
    assignments = collect_sorted_rows(
        assign_shards(mixed, 7).select("shard", "slot", "source")
    )
    for shard in range(7):
        slots, sources = zip(*(row[1:] for row in assignments if row[0] == shard))
        assert len(slots) in (143, 144) and slots == tuple(range(len(slots)))
        for sample in sources, sources[:40]:
            for source, size in SOURCE_SIZES.items():
                assert (
                    abs(sample.count(source) - size * len(sample) / len(assignments))
                    < 3
                )


def test_assignment_depends_on_seed_but_not_partitioning(spark, mixed):
    def collect_assignments(docs, seed):
        return collect_sorted_rows(
            assign_shards(docs, 7, seed).select("doc_id", "shard", "slot")
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    baseline = collect_assignments(mixed, 1)
    assert baseline == collect_assignments(
        other_session.createDataFrame(mixed.toArrow()).repartition(5), 1
    )
    assert baseline != collect_assignments(mixed, 2)


def test_rows_are_shuffled_once(mixed):
    """Expect two exchanges: one for the rows and one for the row counts per `stretch`."""
    plan = assign_shards(mixed, 7)._jdf.queryExecution().executedPlan().toString()
    assert (
        len(
            re.findall(r"Exchange \w+\((?:direct_shuffle_partition_id\()?stretch", plan)
        )
        == 2
    )
    assert "SortMergeJoin" not in plan


def test_slots_are_contiguous_with_many_duplicate_rows(spark):
    docs = make_documents(
        spark, ["a"] * 60 + list("bcdefghijklmnopqrstu"), ids=[1] * 80
    )
    assignments = assign_shards(docs, 4).select("shard", "slot")
    assert_same_rows(
        assignments, [(shard, slot) for shard in range(4) for slot in range(20)]
    )


def test_files_are_in_slot_order(mixed, tmp_path):
    write_shards(assign_shards(mixed, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(501))


def test_round_trip_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    conflicting_columns = dict.fromkeys(
        ("cell", "draw", "document", "position"), F.lit("mine")
    )
    docs = make_edge_case_documents(spark).withColumns(conflicting_columns)
    stored_df = write_shards(
        assign_shards(docs.withColumn("slot", F.lit("old")), 16), f"{tmp_path}/s"
    )
    assert_same_rows(stored_df.select(docs.columns), docs)
    assert (
        len(set(collect_sorted_rows(stored_df.filter("slot = 0").select("shard"))))
        == 12
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(make_documents(spark, []), 4), f"{tmp_path}/s"
        ).collect()
        == []
    )
