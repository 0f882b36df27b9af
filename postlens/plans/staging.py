"""Truncate lineage and persist intermediate results to storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postlens.errors import InputError
from postlens.functions.shapes import alias_columns
from postlens.sources.filesystem import SharedPath

# Spark does not create scan splits below its 4 MiB file open cost, although much less text can keep a core busy.
_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = Lock()
_SCRATCH: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may go without one, and gets a temporary folder instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="postlens-"))
    return SharedPath(spark, configured_dir or sc.getCheckpointDir())


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return (get_checkpoint_dir(spark) / f"{prefix}-{uuid.uuid4().hex}").uri


def materialize(table: DataFrame) -> DataFrame:
    """Compute ``table`` once into a reliable checkpoint and clean up the resulting shuffle files."""
    get_checkpoint_dir(table.sparkSession)
    scratch = _SCRATCH.get()
    return (
        scratch.checkpoint(table)
        if scratch
        else with_shuffle_cleanup(table).checkpoint()
    )


def with_shuffle_cleanup(table: DataFrame) -> DataFrame:
    """Return ``table`` with shuffle file cleanup enabled, unless the session sets that option explicitly.

    Use the result for a single action, after which Spark deletes its shuffle files.
    """
    conf = table.sparkSession.conf
    with _SETTING_LOCK:
        if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
            return table
        # A DataFrame captures the value of this setting when it is created.
        conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            return table.select("*")
        finally:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)


class Scratch:
    """Context manager that tracks the checkpoints created by the current thread and cleans up their shuffle files.

    Spark otherwise removes checkpoints and shuffle files only on garbage collection, so a loop can fill the disk first.
    """

    def __init__(self) -> None:
        self._made: list[SharedPath] = []

    def __enter__(self) -> "Scratch":
        self._token = _SCRATCH.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _SCRATCH.reset(self._token)

    def checkpoint(self, table: DataFrame) -> DataFrame:
        """Checkpoint ``table`` and record the checkpoint path for later cleanup."""
        checkpointed_df = with_shuffle_cleanup(table).checkpoint()
        checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile()
        if checkpoint_path.isDefined():
            self._made.append(SharedPath(table.sparkSession, checkpoint_path.get()))
        return checkpointed_df

    def release(self) -> None:
        """Delete only the checkpoints tracked by this instance. They cannot be read afterwards."""
        while self._made:
            filesystem, path = self._made.pop()._resolve()
            filesystem.delete(path, True)


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn``, then delete its intermediate checkpoints."""
    with Scratch() as scratch:
        table = build_fn()
    result = materialize(table)
    scratch.release()
    return result


def materialize_measured(
    table: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``table`` and compute the ``measures`` aggregates in the same pass.

    The aggregates are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    return (
        materialize(table.observe(observation, *alias_columns(**measures))),
        observation.get,
    )


def stage_as_parquet(table: DataFrame, prefix: str) -> DataFrame:
    """Write ``table`` to a scratch Parquet path and read it back. Unlike a checkpoint, this allows column pruning."""
    path = scratch_folder(table.sparkSession, prefix)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan that is too small for Spark to split, to parallelize expensive text processing.

    Inputs large enough to use every core are returned unchanged, without a shuffle.
    """
    spark = scan.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = scan.inputFiles()
    if len(files) >= n_cores:
        return scan
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    n_partitions = min(n_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        scan.repartition(n_partitions)
        if n_partitions > max(1, total_bytes // _MIN_SCAN_SPLIT_BYTES)
        else scan
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE will not resize: as configured, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
