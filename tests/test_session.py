from unittest.mock import Mock

import pytest

from airstrata.queries.history import jdbc_append_sink
from airstrata.session import materialize, get_checkpoint_dir, run_concurrently


def session(master, checkpoint_dir=None):
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    assert get_checkpoint_dir(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master))


def test_local_mode_uses_temporary_checkpoint_dir():
    spark = session("local[*]")
    checkpoint_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_append_sink_requires_jdbc_url_on_cluster():
    with pytest.raises(RuntimeError, match="JDBC URL"):
        jdbc_append_sink(session("yarn"), "unused")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
