"""Bucketed snapshots of warehouse tables, so that a key lookup scans a single partition.

A snapshot is plain Parquet, partitioned by a hash of the first key column and sorted by the full key.
It covers its table up to a given batch. Later batches are read from the table itself, so results are
up to date regardless of the snapshot's age.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode_outer,
    lit,
    pmod,
    xxhash64,
)

from arqueo.operators.slicing import estimate_slice_count
from arqueo.sources.files import Folder
from arqueo.sources.tables import Table
from arqueo.sources.warehouse import Warehouse

# Rebuild a snapshot once more than this fraction of rows is newer, keeping total rebuild cost linear in the row count.
_MAX_STALE_FRACTION = 0.1


class _IndexSnapshot(NamedTuple):
    batch: int
    buckets: int
    folder: Folder


@dataclass(frozen=True)
class Index:
    """A lookup index on the ``key`` columns of ``table``.

    ``row_id`` uniquely identifies rows, so a hot key can be split across tasks. If ``any_of`` is set, the
    first key column is derived from those columns, and a row is indexed once under each distinct value.
    """

    name: str
    table: Table
    key: tuple[str, ...]
    row_id: str
    any_of: tuple[str, ...] = ()

    def entries(self, df: DataFrame) -> DataFrame:
        """Return one index entry per row and distinct key. Rows without a key are kept, with a null key."""
        if not self.any_of:
            return df
        distinct_values = array_except(array(*self.any_of), array(lit(None)))
        return df.withColumn(self.key[0], explode_outer(distinct_values))

    def arrange(self, warehouse: Warehouse) -> bool:
        """Write a full snapshot of the table unless a recent one exists. Return whether one was written."""
        latest_batch = warehouse.last_batch(self.table)
        snapshot = self._copy(warehouse)
        if latest_batch is None or (snapshot and snapshot.batch == latest_batch):
            return False
        df = warehouse.read(self.table, before=latest_batch + 1)
        row_count = df.count()
        if (
            snapshot
            and warehouse.read(self.table, since=snapshot.batch + 1).count()
            <= _MAX_STALE_FRACTION * row_count
        ):
            return False
        num_buckets = estimate_slice_count(warehouse.spark, row_count)
        sort_cols = ("bucket", *self.key, self.row_id)
        bucketed = self.entries(df).withColumn(
            "bucket", _hash_bucket(col(self.key[0]), num_buckets)
        )
        sorted_entries = bucketed.repartitionByRange(
            num_buckets, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        with warehouse.draft(self.table) as staged_write:
            sorted_entries.write.partitionBy("bucket").parquet(staged_write.aside.path)
            staged_write.aside.move_to(
                self._home(warehouse) / f"{latest_batch:010d}-{num_buckets}"
            )
        return True

    def find(self, warehouse: Warehouse, *values: object) -> DataFrame:
        """Return all rows whose key prefix matches ``values``, which may be given as strings. Nulls never match."""
        spark = warehouse.spark
        snapshot = self._copy(warehouse)
        schema = self.entries(self.table.empty(spark)).schema
        first_value, *other_values = (
            lit(None if value is None else str(value)).cast(schema[name].dataType)
            for name, value in zip(self.key, values)
        )
        first_key_filter = reduce(
            or_, (col(name) == first_value for name in self.any_of or self.key[:1])
        )
        key_filter = reduce(
            and_,
            (col(name) == value for name, value in zip(self.key[1:], other_values)),
            first_key_filter,
        )
        if snapshot is None:
            return warehouse.read(self.table).filter(key_filter)
        (bucket,) = (
            spark.sql("VALUES (0)")
            .select(_hash_bucket(first_value, snapshot.buckets))
            .first()
        )
        bucket_folder = snapshot.folder / f"bucket={bucket}"
        snapshot_rows = self.table.empty(spark)
        if bucket_folder.exists():
            bucket_rows = spark.read.schema(schema).parquet(bucket_folder.path)
            snapshot_rows = bucket_rows.filter(col(self.key[0]) == first_value).select(
                *self.table.schema.names
            )
        return warehouse.with_later_batches(
            self.table, snapshot_rows, snapshot.batch
        ).filter(key_filter)

    def _home(self, warehouse: Warehouse) -> Folder:
        return warehouse.root / f"indices/{self.name}"

    def _copy(self, warehouse: Warehouse) -> _IndexSnapshot | None:
        """Return the latest snapshot, or ``None`` if there is none or the table has since been overwritten."""
        index_root = self._home(warehouse)
        names = index_root.names()
        if not names:
            return None
        snapshot = _IndexSnapshot(
            *map(int, names[-1].split("-")), index_root / names[-1]
        )
        return (
            None if warehouse.replaced_since(self.table, snapshot.batch) else snapshot
        )


def _hash_bucket(value: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(value), lit(num_buckets))
