"""Table storage with atomic, idempotent writes, so jobs can be stopped and restarted safely.

A table is a folder of numbered Parquet batches. Each batch is written to a staging folder and renamed
into place, and writing an existing batch number is a no-op. Retries therefore never duplicate rows, and
a failed write leaves the table unchanged. Published batches are never modified or deleted.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import count, desc, rank, substring_index

from arqueo.operators.joins import (
    null_safe_join,
    deduplicate_against,
    find_duplicate_candidates,
    shuffle_if_large,
)
from arqueo.operators.parallel import run_concurrently
from arqueo.operators.slicing import get_rows_per_task
from arqueo.sources.files import Folder, ManagedFolder
from arqueo.sources.scratch import new_scratch_folder, scratch_scope
from arqueo.sources.tables import Table

# At this batch interval, a keyed table is compacted if its deltas have reached this fraction of its snapshot size.
# This bounds the merge-on-read cost and keeps rewrites proportional to the data added.
_COMPACT_EVERY, _COMPACT_SHARE = 16, 0.5

# Validates a staged batch before it is visible to readers (write-audit-publish). Raises to reject the batch.
Audit = Callable[[DataFrame], None]


class UniqueConstraintError(Exception):
    """Raised when a write would store a duplicate value in a unique column."""


def require_unique(new_df: DataFrame, existing_df: DataFrame, column: str) -> None:
    """Raise ``UniqueConstraintError`` if a new row duplicates the ``column`` value of a new or existing row."""
    with scratch_scope():
        if new_df.count() > get_rows_per_task(new_df.sparkSession):
            new_df, existing_df = find_duplicate_candidates(column, new_df, existing_df)
        keys_df = new_df.select(column)
        conflicts_df = existing_df.select(column).join(keys_df, column, "left_semi")
        for (duplicate,) in (
            keys_df.union(conflicts_df)
            .groupBy(column)
            .count()
            .filter("count > 1")
            .select(column)
            .take(1)
        ):
            raise UniqueConstraintError(f"{column} {duplicate} would be stored twice")


class _Batch(NamedTuple):
    number: int
    is_full: bool
    path: str


class StagedBatch(NamedTuple):
    """A batch in a staging folder (``aside``), invisible to readers until moved to the table folder (``home``)."""

    table: Table
    aside: Folder
    home: Folder

    def write(self, df: DataFrame, audit: Audit | None = None) -> int:
        """Write ``df`` with the table's schema, run the optional audit and return the row count."""
        observation = Observation()
        schema = self.table.schema
        conformed_df = df.selectExpr(*schema.names).to(schema)
        if self.table.sorted_by:
            conformed_df = conformed_df.sortWithinPartitions(*self.table.sorted_by)
        conformed_df.observe(observation, count("*").alias("rows")).write.parquet(
            self.aside.path
        )
        if audit:
            audit(self.rows())
        return observation.get["rows"]

    def rows(self) -> DataFrame:
        """Read the staged rows. Only valid until the batch is published."""
        return self.aside.spark.read.schema(self.table.ddl).parquet(self.aside.path)

    def publish(self, batch_number: int, in_full: bool) -> None:
        """Publish the staged rows as ``batch_number``: a full snapshot if ``in_full``, otherwise a delta."""
        self.aside.move_to(
            self.home / f"{batch_number:010d}-{'full' if in_full else 'more'}"
        )


class Warehouse:
    """A collection of tables under one root folder. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self._reserving = Lock()

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """An empty warehouse under ``spark.checkpoint.dir``."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)

    def new_batch(self) -> int:
        """Reserve and return the next batch number."""
        reservations = self.root / "_batches"
        with self._reserving:
            batch_number = 1 + max(map(int, reservations.names()), default=0)
            (reservations / str(batch_number)).create()
        return batch_number

    def last_batch(self, table: Table) -> int | None:
        """Return the table's latest batch number, or ``None`` if it has never been written."""
        return max((batch.number for batch in self._batches(table)), default=None)

    def unfinished_batch(self, journal: Table, *derived_tables: Table) -> int | None:
        """Return the journal's latest batch number if an interrupted run left it missing from a derived table."""
        batch_number = self.last_batch(journal)
        return (
            None
            if all(self._has(table, batch_number) for table in derived_tables)
            else batch_number
        )

    def is_ahead(self, source: Table, target: Table) -> bool:
        """Return whether ``source`` has a batch newer than the latest batch of ``target``."""
        source_batch = self.last_batch(source)
        target_batch = self.last_batch(target)
        return source_batch is not None and (
            target_batch is None or source_batch > target_batch
        )

    def replaced_since(self, table: Table, batch_number: int) -> bool:
        """Return whether a full snapshot was written after ``batch_number``, which may have deleted rows."""
        return any(
            batch.is_full and batch.number > batch_number
            for batch in self._batches(table)
        )

    def read(
        self, table: Table, since: int = 0, before: int | None = None
    ) -> DataFrame:
        """Read the table using only the batches from ``since`` (inclusive) to ``before`` (exclusive)."""
        batches = [
            batch
            for batch in self._batches(table)
            if before is None or batch.number < before
        ]
        paths = [
            batch.path
            for batch in _batches_from_last_snapshot(batches)
            if batch.number >= since
        ]
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl)
        if not table.key or len(paths) == 1:
            return reader.parquet(*paths)
        changes_df = reader.parquet(*paths[1:])
        latest_df = (
            _get_latest_changes(changes_df, table) if len(paths) > 2 else changes_df
        )
        return _upsert_changes(
            reader.parquet(paths[0]), latest_df, table, changes_df.count()
        )

    def read_batch(self, table: Table, batch_number: int) -> DataFrame:
        """Read a single batch."""
        return self.read(table, since=batch_number, before=batch_number + 1)

    def with_later_batches(
        self, table: Table, snapshot_df: DataFrame, batch_number: int
    ) -> DataFrame:
        """Apply all later batches to ``snapshot_df``, the table's contents as of ``batch_number``."""
        changes_df = self.read(table, since=batch_number + 1)
        return (
            _upsert_changes(snapshot_df, changes_df, table, changes_df.count())
            if table.key
            else snapshot_df.union(changes_df)
        )

    def read_stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream. Batches appear atomically and in order."""
        return table.read_stream((self.root / table.name).create())

    def backlog(self, source: Table, target: Table) -> DataFrame | None:
        """Return the ``source`` rows added since the last delta of ``target``, or ``None`` if there is no such batch.

        If the last write to ``target`` was a full snapshot, all ``source`` rows are returned.
        """
        delta_numbers = [
            batch.number
            for batch in _batches_from_last_snapshot(self._batches(target))
            if not batch.is_full
        ]
        since = max(delta_numbers, default=0)
        source_batch = self.last_batch(source)
        return (
            None
            if source_batch is None or source_batch < since
            else self.read(source, since)
        )

    def unrecorded(self, journal: Table, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate ``df`` by ``key`` and drop keys that are already in the journal."""
        return deduplicate_against(df, self.read(journal), key)

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it has never been written. Missing columns are set to null."""
        if self.last_batch(table) is None:
            self.replace(table, df.to(table.schema), 0)

    def replace(self, table: Table, df: DataFrame, batch_number: int) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        return self._publish({table: df}, batch_number, {table}, {})[table]

    def add(
        self, table: Table, df: DataFrame, batch_number: int, audit: Audit | None = None
    ) -> int:
        """Append ``df``, or upsert it if the table has a key, and return the number of rows written."""
        return self.add_all(
            {table: df}, batch_number, {table: audit} if audit else None
        )[table]

    def add_all(
        self,
        batches: Mapping[Table, DataFrame],
        batch_number: int,
        audits: Mapping[Table, Audit] | None = None,
        journal: StagedBatch | None = None,
    ) -> dict[Table, int]:
        """Append or upsert to several tables. All are written and audited concurrently, then published in order.

        If given, the staged ``journal`` batch they were derived from is published immediately before them.
        """
        compacted = {
            table: _upsert_changes(
                self.read(table), df.to(table.schema), table, df.count()
            )
            for table, df in batches.items()
            if table.key and self._is_due_for_compaction(table)
        }
        return self._publish(
            {**batches, **compacted},
            batch_number,
            set(compacted),
            audits or {},
            journal,
        )

    @contextmanager
    def draft(self, table: Table) -> Iterator[StagedBatch]:
        """Yield a staged batch that is discarded unless it is published inside the block."""
        staging_folder = ManagedFolder(self.root / "_drafts", "batch")
        try:
            yield StagedBatch(table, staging_folder, self.root / table.name)
        finally:
            staging_folder.remove()

    def _publish(
        self,
        batches: Mapping[Table, DataFrame],
        batch_number: int,
        in_full: set[Table],
        audits: Mapping[Table, Audit],
        journal: StagedBatch | None = None,
    ) -> dict[Table, int]:
        row_counts = {
            table: self.read_batch(table, batch_number).count()
            for table in batches
            if self._has(table, batch_number)
        }
        with ExitStack() as stack:
            staged = {
                table: stack.enter_context(self.draft(table))
                for table in batches
                if table not in row_counts
            }
            writes = (
                partial(batch.write, batches[table], audits.get(table))
                for table, batch in staged.items()
            )
            row_counts.update(zip(staged, run_concurrently(self.spark, *writes)))
            if journal:
                journal.publish(batch_number, in_full=False)
            for table, batch in staged.items():
                batch.publish(batch_number, table in in_full)
        return row_counts

    def _is_due_for_compaction(self, table: Table) -> bool:
        batches = _batches_from_last_snapshot(self._batches(table))
        if not batches or len(batches) % _COMPACT_EVERY:
            return False
        base_size, *delta_sizes = (
            Folder(self.spark, batch.path).size() for batch in batches
        )
        return sum(delta_sizes) >= _COMPACT_SHARE * base_size

    def _has(self, table: Table, batch_number: int | None) -> bool:
        return any(batch.number == batch_number for batch in self._batches(table))

    def _batches(self, table: Table) -> list[_Batch]:
        folder = self.root / table.name
        return [
            _Batch(
                int(name.split("-")[0]), name.endswith("full"), f"{folder.path}/{name}"
            )
            for name in folder.names()
        ]


def _batches_from_last_snapshot(batches: list[_Batch]) -> list[_Batch]:
    snapshot_index = max(
        (index for index, batch in enumerate(batches) if batch.is_full), default=0
    )
    return batches[snapshot_index:]


def _get_latest_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return each key's rows from the latest scanned batch that contains the key."""
    key_window = Window.partitionBy(*table.key).orderBy(desc("_batch"))
    batch_number = substring_index(
        substring_index("_metadata.file_path", "/", -2), "-", 1
    ).cast("bigint")
    ranked_df = changes_df.withColumn("_batch", batch_number).withColumn(
        "_batch", rank().over(key_window)
    )
    return ranked_df.filter("_batch = 1").drop("_batch")


def _upsert_changes(
    base_df: DataFrame, changes_df: DataFrame, table: Table, max_changes: int
) -> DataFrame:
    """Upsert ``changes_df`` into ``base_df`` by key. The large base is only filtered, using an anti join."""
    changed_keys_df = shuffle_if_large(changes_df.select(*table.key), max_changes)
    return null_safe_join(base_df, changed_keys_df, table.key, "left_anti").union(
        changes_df
    )
