"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# JSON objects may contain duplicate keys; the last value is used.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Without this setting, Spark keeps a query's shuffle files until garbage collection triggers cleanup.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("airstrata").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ("", *"kmgtp").index(unit)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which all executors must share.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airstrata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/airstrata-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` with `materialize` and immediately delete its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection triggers cleanup, so disk usage
    would grow with each step of a long job.
    """
    projected_df = rows.select("*")
    checkpointed_df = materialize(projected_df)
    projected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize_and_clean_shuffles`, but write Parquet to allow column pruning downstream."""
    spark = rows.sparkSession
    output_path = new_scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(output_path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(output_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across sinks and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, since each is too small to saturate a cluster.

    Wait for all steps to finish, then raise the first failure in submission order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
