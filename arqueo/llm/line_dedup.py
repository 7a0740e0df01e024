"""Incremental line-level deduplication: remove lines that already appear in an earlier document.

A line's deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. Keys
are stored as 128-bit hashes in sorted runs that are compacted level by level, as in an LSM tree.
"""

from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    length,
    lit,
    percentile_approx,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from arqueo.llm.frames import ascii_lower, stage_lookup_table, null_to_empty, row_key
from arqueo.operators.projection import evaluate_once
from arqueo.sources.files import Folder, ManagedFolder
from arqueo.sources.scratch import new_scratch_folder, stage, stage_with_metrics

_HASH_COLUMNS = ("high", "low")
_RUN_SCHEMA = "high bigint, low bigint, owner bigint"
_WHITE_SPACE = " \t\n\v\f\r"
_MAX_DOC_ID = (1 << 63) - 1


class Run(NamedTuple):
    """Metadata for a sorted run of the hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:09}-{self.last:09}-level-{self.level}-buckets-{self.buckets}"

    @classmethod
    def named(cls, name: str) -> "Run":
        return cls(*(int(part) for part in name.split("-") if part.isdigit()))


class LineIndex:
    """A persistent index of previously seen lines on shared storage. Supports one writer at a time.

    All runs use the same hash bucketing, with one sorted file per bucket, so a batch can be sort-merge
    joined against them without shuffling the runs. Compaction merges ``fan_in`` runs of one level into
    a single run at the next, keeping the run count logarithmic. Runs are immutable and are committed
    by a rename once fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fan_in = fan_in
        stored_runs = self._stored()
        self._buckets = (
            stored_runs[0].buckets
            if stored_runs
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Runs superseded by compaction are only read when a batch is replayed."""
        active_runs: list[Run] = []
        for run in sorted(self._stored(), key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def dedup(
        self, batch_id: int, documents: DataFrame, min_length: int = 10
    ) -> DataFrame:
        """Deduplicate the next batch like ``dedup_lines``. Earlier batches take precedence regardless of document ID.

        Batch IDs must be increasing. Replaying a batch with the same documents is idempotent.
        """
        line_hashes = stage(_hash_lines(documents, min_length))
        return _select_report_columns(
            _drop_unowned_lines(documents, line_hashes, self.add(batch_id, line_hashes))
        )

    def add(self, batch_id: int, line_hashes: DataFrame) -> DataFrame:
        """Write previously unseen hashes to a new run, each with its minimum ``owner``, and return them."""
        run = Run(batch_id, batch_id, 0, self._buckets)
        if run not in self._stored():
            if batch_id <= max(
                (stored_run.last for stored_run in self._stored()), default=-1
            ):
                raise ValueError(f"batch {batch_id} is out of order")
            self._compact()
            new_hashes = (
                line_hashes.groupBy(*_HASH_COLUMNS)
                .agg(F.min("owner").alias("owner"))
                .repartition(self._buckets, *_HASH_COLUMNS)
            )
            for existing_run in self.runs():
                new_hashes = new_hashes.join(
                    self._bucketed(existing_run).hint("merge"),
                    list(_HASH_COLUMNS),
                    "left_anti",
                )
            self._write(run, new_hashes)
        return self._read(run)

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in
            and latest_runs[0].level == latest_runs[-1].level
        ):
            merged_run = Run(
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
                self._buckets,
            )
            self._write(
                merged_run,
                self._read(*latest_runs).repartition(self._buckets, *_HASH_COLUMNS),
            )

    def _stored(self) -> list[Run]:
        return [Run.named(name) for name in self._folder.names()]

    def _read(self, *runs: Run) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *((self._folder / run.name).path for run in runs)
        )

    def _bucketed(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table. It is registered temporarily because Spark only gets bucketing metadata from the catalog."""
        table_name = f"line_run_{uuid4().hex}"
        bucket_cols = ", ".join(_HASH_COLUMNS)
        location = (
            (self._folder / run.name).uri.replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _write(self, run: Run, hashes: DataFrame) -> None:
        table_name = f"line_run_{uuid4().hex}"
        staging_folder = ManagedFolder(self._folder, "_draft")
        try:
            hashes.write.bucketBy(run.buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            ).saveAsTable(table_name, "parquet", path=staging_folder.uri)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        staging_folder.move_to(self._folder / run.name)


def dedup_lines(
    documents: DataFrame, min_length: int = 10, batches: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_length`` code points is kept only in the document with the
    smallest ``doc_id`` containing that key; repeats within that document are kept. Documents are split
    into ``batches`` ID ranges and added to a new ``LineIndex``. The batch count does not affect the result.

    Null or empty text counts as one empty line and is returned unchanged. Rows with the same ID count
    as one document, so duplicate rows get identical results. Null IDs sort last.
    Empty input returns no rows.
    """
    return _select_report_columns(_dedup_in_batches(documents, min_length, batches))


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 10, batches: int = 4
) -> DataFrame:
    """Deduplicate ``text`` like ``dedup_lines``, preserving all input rows and columns."""
    deduped_df = _dedup_in_batches(documents, min_length, batches)
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _dedup_in_batches(documents: DataFrame, min_length: int, batches: int) -> DataFrame:
    spark = documents.sparkSession
    quantiles = percentile_approx("owner", [i / batches for i in range(batches)], 100)
    line_hashes, metrics = stage_with_metrics(
        _hash_lines(documents, min_length), quantiles=quantiles
    )
    boundaries = sorted(set((metrics["quantiles"] or [])[1:]))
    index_folder = new_scratch_folder(spark, "lines")
    index = LineIndex(spark, index_folder.path)
    run_dfs = []
    for batch_id, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *boundaries, None])
    ):
        run_dfs.append(
            index.add(
                batch_id,
                line_hashes.filter(_in_range(col("owner"), lower_bound, upper_bound)),
            )
        )
    deduped_df = _drop_unowned_lines(documents, line_hashes, *run_dfs)
    index_folder.remove()
    return deduped_df


def _in_range(
    value: Column, lower_bound: int | None, upper_bound: int | None
) -> Column:
    return lit(lower_bound is None or value >= lower_bound) & lit(
        upper_bound is None or value < upper_bound
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines = documents.select(row_key("text").alias("key"), "text").select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    eligible_lines = evaluate_once(lines, line=btrim("line", lit(_WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    return eligible_lines.withColumn("line", ascii_lower(col("line"))).select(
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        coalesce("key.doc_id", lit(_MAX_DOC_ID)).alias("owner"),
        "key",
        "number",
    )


def _drop_unowned_lines(
    documents: DataFrame,
    line_hashes: DataFrame,
    run_df: DataFrame,
    *other_run_dfs: DataFrame,
) -> DataFrame:
    """Drop lines first seen in another document. Including ``owner`` in the join key avoids skew from frequent lines."""
    for other_df in other_run_dfs:
        run_df = run_df.union(other_df)
    duplicate_lines = line_hashes.join(run_df, [*_HASH_COLUMNS, "owner"], "left_anti")
    duplicates_lookup = stage_lookup_table(
        duplicate_lines.groupBy("key").agg(collect_set("number").alias("dropped")),
        4 * size("dropped"),
    )
    df = documents.select(struct("*").alias("row"), row_key("text").alias("key")).join(
        duplicates_lookup, "key", "left"
    )
    df = df.select(
        "row", "dropped", split(null_to_empty("row.text"), "\n").alias("lines")
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    )
    return df.select(
        "row",
        when(isnull("dropped"), col("row.text"))
        .otherwise(array_join(remaining_lines, "\n"))
        .alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
    )


def _select_report_columns(df: DataFrame) -> DataFrame:
    return df.select("row.doc_id", "text", "n_lines", "n_dropped")
