"""Fault injection helpers that crash a job at a chosen write or fail its tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from arqueo.sources.files import Folder
from arqueo.sources.tables import Table
from arqueo.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_writing(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Within this context, raise ``SimulatedCrash`` after a batch of ``table`` is computed but before it is committed."""
    original_move_to = Folder.move_to

    def move_or_crash(source: Folder, target: Folder) -> None:
        if target.path.startswith(f"{warehouse.root.path}/{table.name}/"):
            raise SimulatedCrash(table.name)
        original_move_to(source, target)

    with patch.object(Folder, "move_to", move_or_crash):
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of every task that reads them, after it emits its rows."""

    def fail_first_attempt(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
