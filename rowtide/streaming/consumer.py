"""Streaming consumer configuration: name, checkpoint location and trigger interval."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.session import STREAM_SETTINGS, unless_set
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.storage import SharedPath, cached


@dataclass(frozen=True)
class Consumer:
    """A named stream consumer with its own checkpoint under ``checkpoint_root``.

    Without an ``interval``, a job processes all available data and blocks until it is written. With an
    interval such as ``"2 seconds"``, it returns the running query immediately.
    """

    name: str
    checkpoint_root: str
    interval: str | None = None

    def state_path(self, name: str) -> str:
        """Return a path for state stored alongside this consumer's checkpoint."""
        return f"{self.checkpoint_root.rstrip('/')}/{self.name}/{name}"

    def has_started(self, spark: SparkSession) -> bool:
        return SharedPath(spark, self.state_path("checkpoint")).exists()

    def remember(
        self, spark: SparkSession, name: str, compute_value: Callable[[], object]
    ) -> str:
        """Return the string persisted under ``name``, initializing it with ``compute_value`` on the first run."""
        state_file = SharedPath(spark, self.state_path(f"notes/{name}"))
        if state_file.exists():
            return state_file.read_text()
        text = str(compute_value())
        state_file.create_text(text)
        return text

    def writer_id(self, spark: SparkSession) -> str:
        """Return the writer ID for this consumer's loads. A new checkpoint gets a new ID, as batch IDs restart at 0."""
        return self.remember(spark, "writer", lambda: uuid.uuid4().hex)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session configuration at startup.
        with unless_set(spark, STREAM_SETTINGS):
            query = (
                writer.option("checkpointLocation", self.state_path("checkpoint"))
                .trigger(**trigger)
                .start()
            )
        if not self.interval:
            query.awaitTermination()
        return query

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, LoadId], None],
        mode: str = "append",
        reused: bool = False,
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch, caching the batch if ``reused`` is set.

        Offsets are committed after the handler returns. A retried batch gets the same ``LoadId``.
        """
        writer_id = self.writer_id(stream.sparkSession)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch) if reused else nullcontext():
                handler(batch, LoadId(writer_id, batch_id))

        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def keep_merged(
        self, aggregate: DataFrame, table: VersionedTable, delete: Column | None = None
    ) -> StreamingQuery:
        """Merge the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

        def merge_batch(updates: DataFrame, load_id: LoadId) -> None:
            if table.has_taken(load_id):
                # The load is already committed, but the state store only advances if the batch is evaluated.
                updates.write.format("noop").mode("append").save()
            else:
                table.merge(updates, load_id, delete)

        return self.each_batch(aggregate, merge_batch, "update")
