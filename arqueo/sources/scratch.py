"""Stage intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from arqueo.sources.files import Folder, ManagedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)
_staged_plain: ContextVar[bool] = ContextVar("staged_plain", default=False)


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A fresh folder under ``spark.checkpoint.dir``."""
    return ManagedFolder(Folder(spark, _get_checkpoint_root(spark)), label)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back, using the ``spark`` session if given.

    This truncates lineage like a checkpoint, and also gives downstream queries column pruning and
    accurate size statistics for join planning.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark, "stage")
    scoped_folders = _staged_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    writer = (
        rows.write.option("parquet.enable.dictionary", "false")
        if _staged_plain.get()
        else rows.write
    )
    writer.parquet(folder.path)
    if scoped_folders is None:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


@contextmanager
def scratch_scope(plain: bool = False) -> Iterator[None]:
    """Delete the tables staged inside the block when it exits, rather than at application exit.

    Setting ``plain`` disables Parquet dictionary encoding, trading disk space for speed.
    """
    scoped_folders: list[ManagedFolder] = []
    scope_token = _staged_in_scope.set(scoped_folders)
    encoding_token = _staged_plain.set(plain)
    try:
        yield
    finally:
        _staged_in_scope.reset(scope_token)
        _staged_plain.reset(encoding_token)
        for folder in scoped_folders:
            folder.remove()


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of a multi-step computation and clean up its intermediate files.

    Intermediate staged tables are deleted at the end. Shuffle files are deleted after each action,
    as they would otherwise accumulate until the next garbage collection.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            return outer_context.run(stage, compute())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_root = tempfile.mkdtemp(prefix="arqueo-")
    atexit.register(shutil.rmtree, local_root, ignore_errors=True)
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir()
