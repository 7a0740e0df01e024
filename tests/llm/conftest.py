import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from arqueo.llm.frames import BROADCAST_BYTES_CONF


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small tables use the same join strategies as large ones."""
    settings = {
        BROADCAST_BYTES_CONF: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def no_python(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if the physical plan of any staged or collected DataFrame uses Python workers or a cross join."""

    def with_plan_check(action, get_df):
        def wrapper(self, *args):
            plan = get_df(self)._jdf.queryExecution().executedPlan().toString()
            assert not re.search(
                "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
            )
            return action(self, *args)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "collect", with_plan_check(DataFrame.collect, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
    )
