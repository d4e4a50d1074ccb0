"""Exactly-once updates of a table store from a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkrank.sources.filesystem import temporary_folders
from linkrank.sources.store import Commit, TableStore


def start_updates(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the store by calling ``process_batch`` on each micro-batch.

    The batch ID is committed atomically with the batch's changes. An interrupted batch commits
    nothing and is rerun; a batch that Spark replays after its commit is skipped. The streaming
    checkpoint is kept inside the store, since neither is usable without the other.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available input and terminates.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.latest().notes.get("batch", -1):
            with temporary_folders(), store.commit(batch=batch_id) as commit:
                process_batch(commit, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.path}/_stream").start()
