"""Run history, stored as one small JSON record each time a step starts or ends."""

import json
import re
import time
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from arqueo.operators.ranking import first_per_key
from arqueo.sources.warehouse import Warehouse

STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"

_RECORD_SCHEMA = """run_id string, job string, step string, attempts int, status string, seconds double, error string,
    rows_read bigint, malformed bigint, rejected bigint, superseded bigint, written bigint"""


class StepCounts(NamedTuple):
    """A step's row counts by outcome. ``superseded`` counts valid rows dropped by deduplication."""

    rows_read: int
    written: int
    malformed: int = 0
    rejected: int = 0
    superseded: int = 0


Step = Callable[[], StepCounts]


class RunHistory:
    """The step history of a single run. Another process can resume the run by using the same ``run_id``."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.run_id = run_id or uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"a run id may hold only letters, digits, dots, hyphens and underscores: {run_id!r}"
            )
        self._folder = warehouse.root / f"historial/{self.run_id}"

    def run_once(self, job: str, step_name: str, step: Step) -> None:
        """Run the step and record its outcome, skipping it if it has already completed in this run."""
        filenames = [
            filename
            for filename in self._folder.names()
            if filename.startswith(f"{job}.{step_name}.")
        ]
        if any(filename.endswith(f"{COMPLETED}.json") for filename in filenames):
            return
        attempt = 1 + sum(
            filename.endswith(f"{STARTED}.json") for filename in filenames
        )
        start_time = time.monotonic()

        def write_record(status: str, **details: object) -> None:
            entry = {
                "run_id": self.run_id,
                "job": job,
                "step": step_name,
                "attempts": attempt,
                "status": status,
            }
            payload = json.dumps(
                {**entry, "seconds": round(time.monotonic() - start_time, 3), **details}
            )
            self._folder.write_text(
                f"{job}.{step_name}.{attempt}.{status}.json", payload
            )

        write_record(STARTED)
        try:
            counts = step()
        except Exception as error:
            write_record(FAILED, error=f"{type(error).__name__}: {error}")
            raise
        write_record(COMPLETED, **counts._asdict())

    def steps(self) -> DataFrame:
        """Return the status, row counts and duration of each step's latest attempt."""
        records = self._folder.spark.read.schema(_RECORD_SCHEMA).json(
            self._folder.create().path
        )
        return first_per_key(
            records, ["job", "step"], [desc("attempts"), col("status") == STARTED]
        )
