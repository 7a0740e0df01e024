"""Replay a stored table as a file stream to backfill or test a subscriber."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from arqueo.operators.slicing import range_slice_id
from arqueo.sources.files import Folder
from arqueo.sources.scratch import new_scratch_folder
from arqueo.sources.tables import Table
from arqueo.sources.text_files import scan_lines, write_deliveries
from arqueo.streaming.subscriber import Subscriber

_BATCH_COLUMN = "lote"
_MIN_ROWS_PER_FILE = 5000


@dataclass(frozen=True)
class ReplayFeed:
    """Moves staged batches from ``waiting`` to ``watched``, the source directory of ``stream``."""

    waiting: Folder
    watched: Folder
    stream: DataFrame

    def releases(self) -> Iterator[int]:
        """Move one complete batch into the watched directory per iteration and yield its zero-based index."""
        batch_numbers = sorted(
            int(name.removeprefix(f"{_BATCH_COLUMN}=")) for name in self.waiting.names()
        )
        for batch_index, batch_number in enumerate(batch_numbers):
            (self.waiting / f"{_BATCH_COLUMN}={batch_number}").move_to(
                self.watched / f"{_BATCH_COLUMN}-{batch_number}"
            )
            yield batch_index

    def deliver_to(self, subscriber: Subscriber) -> None:
        """Deliver all batches, restarting the subscriber for each one and stopping it afterwards."""
        for _ in self.releases():
            subscriber.catch_up(self.stream)


def replay(
    table: Table, df: DataFrame, order_by: Sequence[str], batches: int = 3
) -> AbstractContextManager[ReplayFeed]:
    """Create a feed of batches range-partitioned by ``order_by``, each with enough files for all cores to read."""
    spark, row_count = df.sparkSession, df.count()
    rows_per_file = max(
        _MIN_ROWS_PER_FILE,
        row_count // (batches * spark.sparkContext.defaultParallelism),
    )
    writer = df.withColumn(
        _BATCH_COLUMN, range_slice_id(df, order_by, batches, row_count)
    ).write.partitionBy(_BATCH_COLUMN)
    return _open_feed(
        spark,
        writer.option("maxRecordsPerFile", rows_per_file).parquet,
        table.read_stream,
    )


def replay_files(
    lines_df: DataFrame, batches: int = 3
) -> AbstractContextManager[ReplayFeed]:
    """Create a feed of delivered lines as complete text files, batched by file name hash to randomize arrival order."""
    hashed_df = lines_df.withColumn("turn", xxhash64("archivo"))
    batched_df = hashed_df.withColumn(
        _BATCH_COLUMN, range_slice_id(hashed_df, ["turn"], batches)
    )
    return _open_feed(
        lines_df.sparkSession,
        lambda path: write_deliveries(batched_df, path, _BATCH_COLUMN),
        lambda folder: scan_lines(folder.spark.readStream, folder.path, "\n"),
    )


@contextmanager
def _open_feed(
    spark: SparkSession,
    write: Callable[[str], None],
    watch: Callable[[Folder], DataFrame],
) -> Iterator[ReplayFeed]:
    scratch_dir = new_scratch_folder(spark, "replay")
    try:
        staging_dir = scratch_dir / "waiting"
        watched_dir = (scratch_dir / "watched").create()
        write(staging_dir.path)
        yield ReplayFeed(staging_dir, watched_dir, watch(watched_dir))
    finally:
        scratch_dir.remove()
