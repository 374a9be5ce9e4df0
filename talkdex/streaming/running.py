"""Helpers for running and resuming streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    ``every`` is an interval such as ``"1 hour"``. If unset, the query stops after processing all
    available data, and the next run with the same ``checkpoint`` resumes from there.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer with this schedule's trigger, checkpointed under ``name``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        location = f"{self.checkpoint.rstrip('/')}/{name}"
        return stream.writeStream.option("checkpointLocation", location).trigger(
            **trigger
        )

    def for_each_batch(
        self, stream: DataFrame, name: str, write_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows to ``write_batch``.

        ``write_batch`` must be idempotent because batches can be replayed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df)

        return (
            self.writer(stream, name)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
