import os

import pytest

from airstrata.schemas import POLLUTANTS
from airstrata.session import ALLOW_DUPLICATE_KEYS_CONF, build_session
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_silver
from tests.samples import INF, NAN, silver, make_pollution_series, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    # Many small queries run faster with only the JVM's C1 JIT compiler enabled.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    os.environ["SPARK_SUBMIT_OPTS"] = (
        f"{jvm_options} -Dderby.stream.error.file={derby_log}"
    )
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def plain_session(spark):
    """Create a session without the library's recommended setting for duplicate JSON keys."""
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module", params=["built", "sample"])
def odd_silver(request, spark, tmp_path_factory):
    """Return generated or sample silver data plus a few earlier rows with null or invalid values."""
    if request.param == "built":
        folder = write_tables(
            tmp_path_factory.mktemp("built"),
            silver_observations=make_pollution_series(),
        )
    else:
        folder = request.getfixturevalue("data_dir")
    values = (None, NAN, INF, -INF, -1.0, 0.0)
    measure_cols = ("humidity_pct", "wind_speed_ms", *POLLUTANTS)
    edge_case_rows = (
        {"city": "", "record_id": -i} | dict.fromkeys(measure_cols, v)
        for i, v in enumerate(values)
    )
    return read_silver(spark, folder).union(silver(spark, *edge_case_rows).coalesce(1))


@pytest.fixture(scope="module")
def odd_rows(odd_silver):
    """Return `odd_silver` as a pandas DataFrame."""
    return odd_silver.toArrow().to_pandas()
