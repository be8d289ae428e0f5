"""Query results must be unchanged when broadcast joins are disabled and hot keys are salted."""

import pytest
from pyspark.sql import functions as F

from airstrata.operators import joins
from tests.awkward import make_edge_case_tables
from tests.samples import write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write skewed edge-case tables: a third of the observations duplicate one row, and many cities tie."""
    tables = make_edge_case_tables()
    for name in ("flat_observations", "silver_observations"):
        rows = tables[name]
        rows += [rows[-1] | {"record_id": 10_000 + i} for i in range(len(rows) // 2)]
    silver_rows = tables["silver_observations"]
    silver_rows += [
        silver_rows[-1] | {"record_id": 20_000 + i, "city": f"Tied {i}"}
        for i in range(20)
    ]
    tables["weather_history"] += tables["weather_history"][:1] * 100
    tables["locations"] += [(100 + i, "Alba", 10.0, 10.0) for i in range(8)]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


def test_every_hot_key_gets_salt_buckets(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SLICE", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(0, 30_000, numPartitions=2).selectExpr("id % 300 AS key")
    salt_buckets = joins.compute_salt_buckets(df, F.xxhash64("key"))
    assert len(salt_buckets) == 300 and set(salt_buckets.values()) == {27}
