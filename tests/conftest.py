import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from arqueo.operators.slicing import ROWS_PER_TASK_CONF
from arqueo.session import get_session
from arqueo.sources.warehouse import Warehouse
from tests.odd_bank import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with DST transitions exposes local timestamps that are wrongly treated as instants.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    """Return the path to a small banking dataset with nulls, ties, duplicates and one skewed account."""
    dataset_dir = tmp_path_factory.mktemp("odd_bank")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_tasks(spark: SparkSession) -> Iterator[int]:
    """Lower the rows-per-task setting so that small inputs exercise the code paths for very large ones."""
    spark.conf.set(ROWS_PER_TASK_CONF, "150")
    yield 150
    spark.conf.unset(ROWS_PER_TASK_CONF)
