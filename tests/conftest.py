import os
from collections.abc import Callable, Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from portal_lake.session import build_session
from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import LARGE_SCALE_CONF, FakeObjectStoreFolder, configured

# Keep max_examples low: each example is a full batch of values and triggers a Spark job.
hypothesis.settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Allow a failed task to be retried, as it would be on a cluster.
        "local[4, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(params=[Folder, FakeObjectStoreFolder])
def any_lake(request: pytest.FixtureRequest, lake: Lake) -> Lake:
    """Return a lake for each storage backend: a file system and a fake object store."""
    lake.folder = request.param(lake.folder.root)
    return lake


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes input tables from keyword arguments (others empty) and returns their directory."""
    return lambda **rows_by_table: str(write_tables(tmp_path / "inputs", rows_by_table))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
