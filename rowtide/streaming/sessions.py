"""Incremental sessionization of each row's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.columns import floor_to, is_delete
from rowtide.model import LSN, MINUTE_MS, OP, SOURCE_TS
from rowtide.operators.volume import filter_timestamped_writes
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.storage import cached
from rowtide.streaming.consumer import Consumer


def maintain_sessions(
    changelog: DataFrame,
    key: str,
    path: str,
    consumer: Consumer,
    gap_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Maintain each key's sessions: sequences of writes with no gap longer than ``gap_ms``.

    Late rows are never dropped and may merge two sessions. Without a watermark, ``session_window`` would emit
    every session in every batch, so the table holds the state and each batch rewrites only nearby sessions.
    """
    writes = (
        filter_timestamped_writes(changelog)
        .where(isnotnull(key))
        .select(key, OP, SOURCE_TS, LSN)
    )
    schema = _preaggregate_writes(writes, key, gap_ms).schema
    sessions = VersionedTable(
        changelog.sparkSession, path, schema, [key, "start_ms"], cluster_by=key
    )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        intervals = _preaggregate_writes(batch, key, gap_ms)
        if not sessions.version:
            sessions.merge(_merge_intervals(intervals, key, gap_ms), load)
            return
        with cached(intervals):
            lower_bounds = intervals.groupBy(key).agg(
                (F.min("start_ms") - gap_ms).alias("since")
            )
            min_end_ms = lit(lower_bounds.agg(F.min("since")).first()[0])
            affected = sessions.read_for(intervals, [key]).where(
                col("end_ms") >= min_end_ms
            )
            affected = (
                affected.join(lower_bounds, key).where("end_ms >= since").drop("since")
            )
            sessions.merge(
                _merge_intervals(intervals.unionByName(affected), key, gap_ms),
                load,
                superseded=affected,
            )

    return consumer.each_batch(writes, process_batch)


def _preaggregate_writes(writes: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Aggregate writes per key and ``gap_ms`` bucket to reduce skew. Writes in one bucket always share a session."""
    buckets = writes.groupBy(key, floor_to(SOURCE_TS, gap_ms).alias("slot")).agg(
        F.min(SOURCE_TS).alias("start_ms"),
        F.max(SOURCE_TS).alias("end_ms"),
        count("*").alias("row_count"),
        count_if(is_delete()).alias("deletes"),
        F.max(LSN).alias("last_lsn"),
    )
    return buckets.drop("slot")


def _merge_intervals(intervals: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Merge each key's time intervals that are at most ``gap_ms`` apart."""
    window = Window.partitionBy(key).orderBy("start_ms")
    idle_ms = col("start_ms") - F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("opens", coalesce(idle_ms > gap_ms, lit(True)))
    sessions = (
        flagged.withColumn("session", count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("row_count").alias("row_count"),
            F.sum("deletes").alias("deletes"),
            F.max("last_lsn").alias("last_lsn"),
        )
    )
    return sessions.drop("session")
