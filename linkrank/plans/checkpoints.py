"""Reliable checkpoints that truncate lineage and survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
Iterative jobs discard each state once the next is saved; the rest is deleted on application exit.
Between reliable checkpoints, a loop that can retry its steps may use :func:`hold` to checkpoint
its state locally in memory.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.sessions import bind_to_session, with_fixed_partitions
from linkrank.sources.filesystem import OwnedFolder

# A checkpoint inherits its plan's size estimate, and joins multiply estimates. Self-joining state
# therefore doubles the digits of its estimate on every iteration, until query planning spends
# minutes on the arithmetic. Above this many bits, write the state to Parquet to reset the estimate.
MAX_ESTIMATE_BITS = 4_000

MAX_BROADCAST_ROWS = 500_000

_CHECKPOINT_DIR_LOCK = threading.Lock()


@dataclass(frozen=True)
class Saved:
    """A DataFrame saved to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the stored files. ``rows`` must not be read afterwards."""
        self.folder.remove()

    def replacing(self, *previous: "Saved | None") -> "Saved":
        """Discard any previous states that this one supersedes, and return self."""
        for state in filter(None, previous):
            state.discard()
        return self


@dataclass(frozen=True)
class LocalCheckpoint:
    """A DataFrame stored only on the executors, with its observed metrics."""

    rows: DataFrame
    metrics: dict[str, Any]
    rdd: Any

    def discard(self) -> None:
        """Unpersist the underlying RDD. ``rows`` must not be read afterwards."""
        self.rdd.unpersist(False)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="linkrank-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> OwnedFolder:
    """Create an empty directory on shared storage that lasts until the application exits."""
    return OwnedFolder(
        spark, f"{get_checkpoint_dir(spark)}/linkrank-{uuid.uuid4().hex}"
    )


def checkpoint(
    rows: DataFrame, partitions: int | None = None, /, **metrics: Column
) -> Saved:
    """Checkpoint a DataFrame and compute the named aggregate metrics in the same pass.

    Cheaper than :func:`materialize`, and suited to state that is read in full. Callers that know
    the data size can pass the number of shuffle ``partitions``; see :func:`with_fixed_partitions`.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    input_df = with_fixed_partitions(rows, partitions) if partitions else rows
    observed_df, observation = _observe(input_df, metrics)
    checkpoint_df = observed_df.checkpoint()
    path, size_estimate = _get_path_and_size_estimate(checkpoint_df)
    metric_values = observation.get if metrics else {}
    # Spark cannot join a checkpoint with its source unless its columns get new expression IDs.
    aliased_df = (
        bind_to_session(checkpoint_df, spark)
        if partitions
        else checkpoint_df.toDF(*checkpoint_df.columns)
    )
    saved = Saved(aliased_df, metric_values, OwnedFolder(spark, path))
    if size_estimate.bit_length() > MAX_ESTIMATE_BITS:
        return replace(materialize(saved.rows).replacing(saved), metrics=metric_values)
    return saved


def hold(rows: DataFrame, /, **metrics: Column) -> LocalCheckpoint:
    """Like :func:`checkpoint`, but local. Data is replicated on two executors and lost if both fail."""
    observed_df, observation = _observe(rows, metrics)
    checkpoint_df = observed_df.localCheckpoint(
        storageLevel=StorageLevel.MEMORY_AND_DISK_2
    )
    return LocalCheckpoint(
        checkpoint_df.toDF(*checkpoint_df.columns),
        observation.get if metrics else {},
        _get_analyzed_plan(checkpoint_df).rdd(),
    )


def is_local_checkpoint_lost(error: Exception) -> bool:
    """Return whether a job failed because a local checkpoint from :func:`hold` was lost."""
    return "CHECKPOINT_RDD_BLOCK_ID_NOT_FOUND" in str(error)


def materialize(
    rows: DataFrame, partitions: int | None = None, /, **metrics: Column
) -> Saved:
    """Write a DataFrame to Parquet and compute the named aggregate metrics in the same pass.

    Downstream plans get column pruning, predicate pushdown and accurate size statistics, so Spark
    broadcasts the table exactly when it is below ``spark.sql.autoBroadcastJoinThreshold``. It uses
    a fraction of a checkpoint's storage. For ``partitions``, see :func:`checkpoint`.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    input_df = with_fixed_partitions(rows, partitions) if partitions else rows
    observed_df, observation = _observe(input_df, metrics)
    observed_df.write.mode("append").parquet(scratch_dir.path)
    saved_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    return Saved(saved_df, observation.get if metrics else {}, scratch_dir)


def checkpoint_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if its row count is small enough."""
    saved = checkpoint(rows, n_rows=F.count("*"))
    return (
        F.broadcast(saved.rows)
        if saved.metrics["n_rows"] <= MAX_BROADCAST_ROWS
        else saved.rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block, unless it is already cached.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    if not metrics:
        return rows.select("*"), observation
    metric_cols = (expr.alias(name) for name, expr in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def _get_path_and_size_estimate(checkpoint_df: DataFrame) -> tuple[str, int]:
    """Return a checkpoint's path and estimated size in bytes. PySpark has no API for either."""
    relation = _get_analyzed_plan(checkpoint_df)
    return relation.rdd().getCheckpointFile().get(), relation.stats().sizeInBytes()


def _get_analyzed_plan(checkpoint_df: DataFrame) -> Any:
    return checkpoint_df._jdf.queryExecution().analyzed()
