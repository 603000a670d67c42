"""Windowed counts over unbounded streams, with an allowed lateness and a side output for late messages."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    expr,
    isnull,
    lag,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.columns import floor_to
from rowtide.functions.frames import union_by_name
from rowtide.model import (
    BIGINT,
    DAY_MS,
    STRING,
    TOPIC_WINDOW_KEY,
    TRANSPORT_WINDOW_MS,
    struct_of,
)
from rowtide.operators.skew import broadcast_if_small
from rowtide.operators.topics import assign_windows
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.storage import SharedPath, cached
from rowtide.streaming.consumer import Consumer


def count_with_cutoff(
    messages: DataFrame,
    consumer: Consumer,
    *,
    closed_path: str,
    open_path: str,
    late_path: str,
    lateness_ms: int,
    window_ms: int = TRANSPORT_WINDOW_MS,
    max_gap_ms: int = DAY_MS,
) -> StreamingQuery:
    """Count messages per topic and window over an unbounded stream, with bounded state and no data loss.

    A window is finalized and appended to ``closed_path`` once its topic has a message at least ``lateness_ms``
    past the window's end. Messages for that window in later batch groups go to ``late_path``, as do those without
    a timestamp. Spark's built-in watermark would drop them silently, so one is derived from the open windows instead.

    A batch group is all the input of one run, or of one trigger if the consumer has an interval. Its files are not
    ordered by event time, so its batches are staged in the consumer's ``lots`` directory and processed together.
    Messages known to be on time are pre-aggregated. A processed group is never read again and may be expired.

    To keep clock skew from closing every window, a minority of messages that follow an empty period of
    ``max_gap_ms`` also go to ``late_path``, unless their event time is within ``max_gap_ms`` of processing time.
    """
    spark = messages.sparkSession
    windowed = assign_windows(messages, length_ms=window_ms)
    schema = struct_of(
        topic=STRING, window_start_ms=BIGINT, messages=BIGINT, newest_ms=BIGINT
    )
    open_table = VersionedTable(spark, open_path, schema, TOPIC_WINDOW_KEY)
    closed_table = AppendTable(spark, closed_path, schema)
    late_table = AppendTable(spark, late_path, windowed.schema)
    is_closed = expr(
        f"coalesce(window_start_ms + {window_ms + lateness_ms:d} <= clock_ms, false)"
    )
    is_future_outlier = expr(
        f"coalesce(window_start_ms >= ahead_ms AND abs(newest_ms - read_ms) > {max_gap_ms:d}, false)"
    )
    is_late = isnull("newest_ms") | is_closed | is_future_outlier
    may_be_late = (
        isnull("newest_ms")
        | is_closed
        | (F.abs(col("newest_ms") - col("read_ms")) > max_gap_ms)
    )
    aggregates = [
        F.sum("messages").alias("messages"),
        F.max("newest_ms").alias("newest_ms"),
    ]
    time_columns = {
        "newest_ms": unix_millis("msg_ts"),
        "read_ms": unix_millis(current_timestamp()),
    }
    timestamped = windowed.withColumns(time_columns).withColumn(
        "messages", lit(1).cast(BIGINT)
    )

    def staging_path(name: str) -> SharedPath:
        return SharedPath(
            spark,
            consumer.state_path(
                f"lots/{open_table.identity}-{open_table.version}/{name}"
            ),
        )

    def stage_batch(batch: DataFrame, load: LoadId) -> None:
        if open_table.has_taken(load):
            return
        max_event_times = (
            open_table.read().groupBy("topic").agg(F.max("newest_ms").alias("clock_ms"))
        )
        with_max_time = batch.join(broadcast_if_small(max_event_times), "topic", "left")
        counts = (
            with_max_time.where(~may_be_late)
            .groupBy(*TOPIC_WINDOW_KEY)
            .agg(*aggregates)
        )
        rows = union_by_name(
            with_max_time.where(may_be_late).select(timestamped.columns), counts
        )
        AppendTable(
            spark, staging_path("rows").path, timestamped.schema.toNullable()
        ).append(rows, load)
        if consumer.interval:
            finalize_batch_group(load)

    def finalize_batch_group(load: LoadId) -> None:
        staging_path("end").create_text(json.dumps(asdict(load)))
        process_batch_group()

    def process_batch_group() -> None:
        # Write the open windows last so that a retry of the earlier writes sees the same state.
        load = LoadId(**json.loads(staging_path("end").read_text()))
        staged = AppendTable(spark, staging_path("rows").path).read()
        open_windows = open_table.read()
        with cached(
            _compute_event_time_bounds(staged, open_windows, max_gap_ms)
        ) as bounds:
            with_bounds = staged.join(broadcast_if_small(bounds), "topic", "left")
            late_table.append(with_bounds.where(is_late).select(windowed.columns), load)
            on_time = with_bounds.where(~is_late).select(schema.names)
            windows = (
                on_time.unionByName(open_windows)
                .groupBy(*TOPIC_WINDOW_KEY)
                .agg(*aggregates)
            )
            with cached(
                windows.withColumn(
                    "clock_ms", F.max("newest_ms").over(Window.partitionBy("topic"))
                )
            ) as with_max_time:
                closed_table.append(
                    with_max_time.where(is_closed).select(schema.names), load
                )
                open_table.replace(with_max_time.where(~is_closed), load)

    # Finish an interrupted batch group first: once partly written, it must not accept more messages.
    if staging_path("end").exists():
        process_batch_group()
    query = consumer.each_batch(timestamped, stage_batch)
    if not consumer.interval and staging_path("rows").exists():
        finalize_batch_group(LoadId(open_table.identity, open_table.version))
    return query


def _compute_event_time_bounds(
    staged: DataFrame, open_windows: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Return each topic's max event time before ``staged`` (``clock_ms``) and future-outlier cutoff (``ahead_ms``)."""
    combined = union_by_name(staged.select(*TOPIC_WINDOW_KEY, "messages"), open_windows)
    periods = combined.groupBy(
        "topic", floor_to("window_start_ms", max_gap_ms).alias("period")
    )
    periods = periods.agg(
        F.sum("messages").alias("messages"), F.max("newest_ms").alias("newest_ms")
    )
    by_topic = Window.partitionBy("topic")
    after_gap = (
        col("period") - lag("period").over(by_topic.orderBy("period")) > max_gap_ms
    )
    in_minority = 2 * F.sum("messages").over(by_topic.orderBy(desc("period"))) <= F.sum(
        "messages"
    ).over(by_topic)
    flagged = periods.where("period IS NOT NULL").withColumn(
        "ahead", when(after_gap & in_minority, col("period"))
    )
    return flagged.groupBy("topic").agg(
        F.max("newest_ms").alias("clock_ms"), F.min("ahead").alias("ahead_ms")
    )


def cutoff_report(
    spark: SparkSession, *, closed_path: str, open_path: str, late_path: str
) -> DataFrame:
    """Summarize ``count_with_cutoff`` output per topic and window: on-time count, late count and closed status."""
    closed = AppendTable(spark, closed_path).read().withColumn("closed", lit(True))
    late = (
        AppendTable(spark, late_path)
        .read()
        .selectExpr(*TOPIC_WINDOW_KEY, "1 AS late", "true AS closed")
    )
    return (
        union_by_name(closed, VersionedTable(spark, open_path).read(), late)
        .groupBy(*TOPIC_WINDOW_KEY)
        .agg(
            coalesce(F.sum("messages"), lit(0)).alias("messages"),
            count("late").alias("late_messages"),
            (count("closed") > 0).alias("closed"),
        )
    )
