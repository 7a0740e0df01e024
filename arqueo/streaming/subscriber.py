"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arqueo.operators.joins import null_safe_join
from arqueo.sources.scratch import scratch_scope, stage
from arqueo.sources.tables import Table
from arqueo.sources.warehouse import Warehouse


class Subscriber(ABC):
    """A streaming job that writes to a warehouse. Each subscriber name has its own checkpoint."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with its sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if given, otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = self.warehouse.root / f"_progress/{self.name}"
        return (
            self.writer(stream_df)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()


class BatchSubscriber(Subscriber):
    """A subscriber that writes each micro-batch with the batch DataFrame API, using ``foreachBatch``.

    Spark retries uncommitted batches. Writes are idempotent because ``store`` receives the same batch
    number on a retry, and the warehouse ignores batch numbers it has already written.
    """

    output_mode = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        """Write one prepared micro-batch. Batch numbers start at 1."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )

    def materialise(self, batch_df: DataFrame) -> DataFrame:
        """Evaluate the batch exactly once, as stateful operators require, and detach it from the stream's session."""
        return stage(batch_df, self.warehouse.spark)

    def accumulate(
        self,
        table: Table,
        partials_df: DataFrame,
        batch_number: int,
        *agg_exprs: Column,
    ) -> None:
        """Upsert the keys in ``partials_df``, merging existing and new rows with ``agg_exprs``.

        The new rows are pre-aggregated so that a hot key enters the join as a single row.
        """
        partials_df = partials_df.groupBy(*table.key).agg(*agg_exprs)
        existing_df = null_safe_join(
            self.warehouse.read(table, before=batch_number),
            partials_df,
            table.key,
            "left_semi",
        )
        self.warehouse.add(
            table,
            existing_df.unionByName(partials_df).groupBy(*table.key).agg(*agg_exprs),
            batch_number,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(plain=True):
            self.store(self.materialise(batch_df), batch_id + 1)
