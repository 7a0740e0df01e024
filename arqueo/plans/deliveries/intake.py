"""Ingestion of delivered files.

Each file's status is written first, as a write-ahead log; its rows and quarantined lines follow under
the same batch ID. After an interruption, the next call completes that batch, and fails if its files
are missing. Files recorded in the log are never loaded again.
"""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arqueo.operators.parallel import run_concurrently
from arqueo.plans.deliveries.lines import (
    LOADED,
    compute_file_statuses,
    layout_name,
    parse_lines,
)
from arqueo.plans.deliveries.tables import (
    STAGING_TABLES,
    RECEIVED_FILES,
    LINEAGE_COLUMNS,
    QUARANTINE,
)
from arqueo.plans.migration.layouts import JOBS, layouts
from arqueo.plans.migration.rejects import invalid_rows
from arqueo.settings import MigrationSettings
from arqueo.sources.scratch import scratch_scope, stage
from arqueo.sources.tables import DELIVERED_LINES
from arqueo.sources.text_files import list_new_files, read_lines
from arqueo.sources.warehouse import Warehouse


class DeliveryMissingError(Exception):
    """A file from an interrupted batch is missing or no longer matches its logged line counts."""


class DeliveryLoader:
    """Loads files of the given layouts into a warehouse, and ignores all others."""

    def __init__(
        self,
        warehouse: Warehouse,
        layout_names: Collection[str] = JOBS,
        settings: MigrationSettings = MigrationSettings(),
    ):
        self.warehouse = warehouse
        self.layouts = {
            name: layout
            for name, layout in layouts(settings.annual_rates).items()
            if name in layout_names
        }
        self.caps = settings.caps

    def ingest_folder(self, path: str, line_separator: str | None = None) -> None:
        """Load the new UTF-8 files under ``path``. Previously processed files are not read again."""
        warehouse, pending_paths = self.warehouse, [path]
        if warehouse.last_batch(RECEIVED_FILES) is not None:
            pending_paths = list_new_files(
                warehouse.read(RECEIVED_FILES, before=self._unfinished_batch()), path
            )
        with scratch_scope():
            spark = warehouse.spark
            self.ingest(
                read_lines(spark, path, line_separator, pending_paths)
                if pending_paths
                else DELIVERED_LINES.empty(spark)
            )

    def ingest(self, lines: DataFrame) -> None:
        """Load the new files in ``lines``. Expects complete files with ``archivo``, ``numero`` and ``texto`` columns."""
        warehouse = self.warehouse
        supported_lines = lines.filter(layout_name().isin(*self.layouts)).select(
            *LINEAGE_COLUMNS, "texto"
        )
        with scratch_scope():
            unfinished_batch_id = self._unfinished_batch()
            if unfinished_batch_id is not None:
                self._complete(supported_lines, unfinished_batch_id)
            new_lines = supported_lines.join(
                warehouse.read(RECEIVED_FILES), "archivo", "left_anti"
            )
            parsed_by_layout = self._parsed(new_lines)
            batch_id = warehouse.new_batch()
            warehouse.add(
                RECEIVED_FILES,
                compute_file_statuses(
                    new_lines.select("archivo").distinct(),
                    parsed_by_layout.values(),
                    self.caps,
                ),
                batch_id,
            )
            self._store(parsed_by_layout, batch_id)

    def _unfinished_batch(self) -> int | None:
        return self.warehouse.unfinished_batch(RECEIVED_FILES, QUARANTINE)

    def _complete(self, lines: DataFrame, batch_id: int) -> None:
        """Complete an interrupted batch after verifying that its files match the logged line counts."""
        expected_counts = self.warehouse.read_batch(RECEIVED_FILES, batch_id).select(
            "archivo", "data_lines", "malformed", "invalid"
        )
        pending_lines = lines.join(expected_counts, "archivo", "left_semi")
        parsed_by_layout = self._parsed(pending_lines)
        actual_counts = compute_file_statuses(
            expected_counts.select("archivo"), parsed_by_layout.values(), self.caps
        )
        mismatch = expected_counts.join(
            actual_counts, expected_counts.columns, "left_anti"
        ).first()
        if mismatch:
            raise DeliveryMissingError(
                f"loading {mismatch.archivo} was interrupted: deliver it again, unchanged"
            )
        self._store(parsed_by_layout, batch_id)

    def _parsed(self, lines: DataFrame) -> dict[str, DataFrame]:
        staging_tasks = (
            partial(stage, parse_lines(lines, layout))
            for layout in self.layouts.values()
        )
        return dict(
            zip(self.layouts, run_concurrently(self.warehouse.spark, *staging_tasks))
        )

    def _store(self, parsed_by_layout: Mapping[str, DataFrame], batch_id: int) -> None:
        """Write valid rows from accepted files, then quarantine bad lines from all files, which completes the batch."""
        accepted_files = self.warehouse.read_batch(RECEIVED_FILES, batch_id).filter(
            col("status") == LOADED
        )
        valid_rows_by_table = {
            STAGING_TABLES[name]: layout.clean(
                parsed_by_layout[name].join(accepted_files, "archivo", "left_semi"),
                *LINEAGE_COLUMNS,
            )
            for name, layout in self.layouts.items()
        }
        invalid_dfs = (
            invalid_rows(parsed_by_layout[name], layout, *LINEAGE_COLUMNS)
            for name, layout in self.layouts.items()
        )
        self.warehouse.add_all(
            {**valid_rows_by_table, QUARANTINE: reduce(DataFrame.union, invalid_dfs)},
            batch_id,
        )
