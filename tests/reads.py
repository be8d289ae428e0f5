"""Inspect executed Spark plans to find which directories a block of code scans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def capture_file_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, filled on exit, describing each file scan that produced rows in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_execution_ids = get_execution_ids()
    scans = []
    scans_by_metric_id = {}
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        yield scans
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in get_execution_ids() - previous_execution_ids:
        updated_metric_ids = set(as_java(status_store.executionMetrics(execution_id)))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.desc().startswith("FileScan"):
                for metric in as_java(node.metrics()):
                    if metric.name() == "number of output rows":
                        if metric.accumulatorId() in updated_metric_ids:
                            scans_by_metric_id[metric.accumulatorId()] = node.desc()
    scans += scans_by_metric_id.values()
