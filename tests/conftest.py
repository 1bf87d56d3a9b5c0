import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tripflow import Warehouse, build_session
from tripflow.operators.box_counts import MAX_DIRECT_BOXES
from tripflow.operators.tiles import MAX_UNTILED_ROWS
from tripflow.session import BROADCAST_ROWS, ROWS_PER_TASK


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # The tests run thousands of tiny jobs, so startup overhead dominates the runtime.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        # Use a time zone with DST transitions, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Prague",
    }
    return build_session("tripflow-tests", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).setup()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def cluster_methods(configure: Callable[[str, object], None]) -> None:
    """Force the large-scale code paths on small inputs: salted joins, tiling, sweeps and many partitions."""
    configure(BROADCAST_ROWS.key, 0)
    configure(ROWS_PER_TASK.key, 40)
    configure(MAX_DIRECT_BOXES.key, 3)
    configure(MAX_UNTILED_ROWS.key, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["small", "cluster"])
def either_method(request: pytest.FixtureRequest) -> None:
    """Run a test with the default settings, and again with `cluster_methods`."""
    if request.param == "cluster":
        request.getfixturevalue("cluster_methods")


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def archive(tmp_path: Path) -> Path:
    return tmp_path / "archive"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables, and again on the edge-case tables."""
    return request.getfixturevalue(request.param)
