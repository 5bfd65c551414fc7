from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedtide.session import STARTUP_CONFIG
from feedtide.sources.message_log import FolderLog
from feedtide.storage.database import get_embedded_database
from feedtide.storage.folders import Folder
from feedtide.storage.parquet import ParquetWarehouse
from feedtide.streaming.runner import StreamRunner
from tests.awkward_dataset import write_edge_case_dataset, write_empty_dataset
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_CONFIG)
        # The suite runs thousands of tiny jobs, which finish faster without the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": get_dataset_path("sf0.01"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder) -> ParquetWarehouse:
    return ParquetWarehouse(folder / "tables")


@pytest.fixture
def database(folder):
    return get_embedded_database(folder / "database")


@pytest.fixture(params=["warehouse", "database"])
def any_warehouse(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(folder) -> FolderLog:
    return FolderLog(folder / "log")


@pytest.fixture
def runner(folder) -> StreamRunner:
    return StreamRunner(folder / "checkpoints")
