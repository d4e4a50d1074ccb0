"""Shared test data and helpers for inspecting results, query plans and shuffle metrics."""

import random
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from unittest import mock

import pytest
from pyspark.sql import DataFrame

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# A five-node graph in which node 4 is dangling (it has no outgoing edges).
TOY_EDGES = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]

BASE_TIME = datetime(2024, 3, 4, tzinfo=timezone.utc)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    records = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique.

    Values are scalars if there is exactly one other column, and tuples otherwise.
    """
    records = rows(df)
    mapping = {row[0]: row[1] if len(row) == 2 else row[1:] for row in records}
    assert len(mapping) == len(records)
    return mapping


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_scans(df: DataFrame) -> int:
    """Count the file scans below an Exchange node in the physical plan."""
    count, exchange_depth = 0, None
    for line in get_executed_plan(df).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if exchange_depth is None or depth <= exchange_depth:
            exchange_depth = depth if node.startswith("Exchange") else None
        else:
            count += node.startswith("FileScan")
    return count


@contextmanager
def stopping_before_commit():
    """Inject a failure between write and commit, and assert that the block raises it."""
    error = InterruptedError("stopped for the test")
    with (
        mock.patch("linkrank.sources.filesystem.publish_text", side_effect=error),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield


def at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_event(event_id, src, dst, minutes, kind="follow", logged=None) -> tuple:
    """Build a change log row with an event time ``minutes`` after ``BASE_TIME``."""
    event_time = None if minutes is None else at_minute(minutes)
    return (
        event_id,
        src,
        dst,
        kind,
        event_time,
        at_minute((minutes or 0) if logged is None else logged),
    )


def make_irregular_graph(
    seed: int, n_nodes: int = 40, n_edges: int = 90
) -> list[tuple[int, int]]:
    """Return the distinct edges of a random graph that covers edge cases.

    Includes a high in-degree sink, a hub, self-loops, a chain, disconnected components and
    extreme ids.
    """
    rng = random.Random(seed)
    edges = {
        (rng.randrange(1, n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)
    }
    edges |= {(node, 0) for node in range(2, n_nodes, 2)}
    edges |= {(1, node) for node in range(0, n_nodes, 3)} | {
        (node, 1) for node in range(5, 20)
    }
    edges |= {(-4, -3), (-3, -2), (-2, -1), (-1, 7)}
    edges |= {
        (LONG_MIN, LONG_MAX),
        (LONG_MAX, LONG_MIN),
        (-50, -50),
        (-60, -61),
        (9, 9),
    }
    return sorted(edges)


@contextmanager
def shuffles_of(spark):
    """Yield a list that is filled on exit with each stage's shuffle write ``(rows, bytes)``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_writes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_writes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    # A full status store evicts skipped stages first. All completed stages must still be present.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = list(map(store.lastStageAttempt, retained_stage_ids))
    n_complete = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert n_complete >= sum(store.job(job.jobId).numCompletedStages() for job in jobs)
    for stage in stages:
        if stage.shuffleWriteRecords():
            shuffle_writes.append(
                (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
            )


def make_random_graph(spark, n_nodes: int, degree: int) -> DataFrame:
    """Return distinct pseudorandom edges, with an out-degree of about ``degree`` per node."""
    edge_exprs = f"id DIV {degree} AS src", f"pmod(xxhash64(id), {n_nodes}) AS dst"
    return spark.range(n_nodes * degree).selectExpr(*edge_exprs).distinct()
