"""Streaming topic metrics: decoding outcomes, change rates and hot keys."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.columns import window_start_ms
from rowtide.functions.wire import ReaderSchema
from rowtide.functions.wire_batches import ERRORS
from rowtide.model import (
    BIGINT,
    BINARY,
    DELETE,
    INSERT,
    METADATA_SCHEMA,
    MINUTE_MS,
    OP,
    SECOND_MS,
    STRING,
    TOPIC_WINDOW_KEY,
    TRANSPORT_WINDOW_MS,
    UPDATE,
    struct_of,
)
from rowtide.operators import codec
from rowtide.operators.skew import broadcast_if_small
from rowtide.operators.topics import assign_windows, hot_keys_per_window
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.registry import SchemaRegistry
from rowtide.storage import cached
from rowtide.streaming.consumer import Consumer

log = logging.getLogger(__name__)

DECODE_METRICS = "decoding"


def observe_decoding(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return each message's ``topic`` and ``outcome``. Query progress reports read, decoded and failed counts per batch.

    The query only uses schemas registered when it starts; ``count_decoding`` also picks up later ones.
    """
    return _decode_outcomes(messages, registry).observe(
        DECODE_METRICS, *_decode_metric_columns(lit(1))
    )


def _decode_outcomes(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    return codec.decode(messages, registry, ReaderSchema()).select(
        "topic", codec.outcome().alias("outcome")
    )


def _decode_metric_columns(weight: Column) -> list[Column]:
    conditions = {
        "read": lit(True),
        "decoded": col("outcome") == "decoded",
        "failed": col("outcome").isin(*ERRORS),
    }
    return [
        coalesce(F.sum(when(cond, weight)), lit(0)).alias(name)
        for name, cond in conditions.items()
    ]


def log_metrics(load: LoadId, metrics: Mapping[str, int]) -> None:
    log.log(
        logging.WARNING if metrics["failed"] else logging.INFO,
        "batch %d: %s",
        load.sequence,
        dict(metrics),
    )


def count_decoding(
    messages: DataFrame,
    registry: SchemaRegistry,
    path: str,
    consumer: Consumer,
    report: Callable[[LoadId, Mapping[str, int]], None] = log_metrics,
) -> StreamingQuery:
    """Append each batch's message counts per topic and outcome. Use ``decoding_totals`` to aggregate them.

    ``report`` is called with each batch's read, decoded and failed counts.
    """
    schema = struct_of(batch_no=BIGINT, topic=STRING, outcome=STRING, messages=BIGINT)
    table = AppendTable(messages.sparkSession, path, schema)

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        counts = (
            _decode_outcomes(batch, registry.refreshed())
            .groupBy("topic", "outcome")
            .agg(count("*").alias("messages"))
        )
        table.append(counts.withColumn("batch_no", lit(load.sequence)), load)
        report(
            load,
            table.read_load(load)
            .agg(*_decode_metric_columns(col("messages")))
            .first()
            .asDict(),
        )

    return consumer.each_batch(messages.select("topic", "msg_value"), process_batch)


def decoding_totals(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_decoding`` output into total and per-outcome message counts for each topic."""
    outcomes = {
        "tombstones": "null",
        "decoded": "decoded",
        **{error: error for error in ERRORS},
    }
    totals = [
        expr(f"sum(IF(outcome = '{outcome}', messages, 0)) AS {name}")
        for name, outcome in outcomes.items()
    ]
    return counts.groupBy("topic").agg(F.sum("messages").alias("messages"), *totals)


def count_operations(
    deliveries: DataFrame,
    registry: SchemaRegistry,
    path: str,
    consumer: Consumer,
    window_ms: int = TRANSPORT_WINDOW_MS,
) -> StreamingQuery:
    """Maintain insert, update and delete counts per topic and publish-time window. Late data is never dropped."""
    op_codes = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    op = col("decoded.record")[OP]
    is_decoded = isnotnull("decoded.record")
    conditions = {
        "deliveries": lit(True),
        **{name: op == code for name, code in op_codes.items()},
        "others": is_decoded & (op.isNull() | ~op.isin(*op_codes.values())),
        "undecoded": ~is_decoded,
    }
    schema = struct_of(
        topic=STRING, window_start_ms=BIGINT, **dict.fromkeys(conditions, BIGINT)
    )
    table = VersionedTable(
        deliveries.sparkSession,
        path,
        schema,
        TOPIC_WINDOW_KEY,
        cluster_by="window_start_ms",
    )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        decoded = codec.decode(
            batch,
            registry.refreshed(),
            ReaderSchema.for_table(METADATA_SCHEMA, OP),
            "payload",
        )
        counts = decoded.groupBy(*TOPIC_WINDOW_KEY).agg(
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        )
        with cached(counts):
            stored = table.read_for(counts)
            stored = stored.join(
                counts,
                [stored[name].eqNullSafe(counts[name]) for name in TOPIC_WINDOW_KEY],
                "left_semi",
            )
            totals = [F.sum(name).alias(name) for name in conditions]
            table.merge(
                counts.unionByName(stored).groupBy(*TOPIC_WINDOW_KEY).agg(*totals), load
            )

    windowed = assign_windows(deliveries, "publish_ts", window_ms)
    return consumer.each_batch(
        windowed.select(*TOPIC_WINDOW_KEY, "payload"), process_batch
    )


def monitor_hot_keys(
    messages: DataFrame,
    path: str,
    consumer: Consumer,
    window_ms: int = MINUTE_MS,
    slide_ms: int = 10 * SECOND_MS,
    share_denominator: int = 20,
    min_messages: int = 3,
) -> StreamingQuery:
    """Maintain a table of ``hot_keys_per_window`` alerts. Late messages can raise or retract an alert."""
    if window_ms % slide_ms:
        raise ValueError("the window must be a whole number of slides")
    spark = messages.sparkSession
    pane_schema = struct_of(
        topic=STRING, pane_ms=BIGINT, msg_key=BINARY, messages=BIGINT, lot=BIGINT
    )
    panes = AppendTable(spark, consumer.state_path("panes"), pane_schema)
    alert_schema = struct_of(
        topic=STRING,
        window_start_ms=BIGINT,
        msg_key=BINARY,
        key_messages=BIGINT,
        window_messages=BIGINT,
    )
    alerts = VersionedTable(spark, path, alert_schema, [*TOPIC_WINDOW_KEY, "msg_key"])
    overlap_ms = window_ms - slide_ms

    def expand_panes(
        new_panes: DataFrame, lookahead_ms: int, output_column: str
    ) -> DataFrame:
        """Return slide starts per topic, from each new pane's first window to ``lookahead_ms`` after the pane."""
        slides = explode(
            sequence(
                col("pane_ms") - overlap_ms,
                col("pane_ms") + lookahead_ms,
                lit(slide_ms),
            )
        )
        distinct_panes = new_panes.select("topic", "pane_ms").distinct()
        return broadcast_if_small(
            distinct_panes.select("topic", slides.alias(output_column)).distinct()
        )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        if alerts.has_taken(load):
            return
        counts = batch.groupBy(batch.columns).agg(count("*").alias("messages"))
        panes.append(counts.withColumn("lot", lit(load.sequence)), load)
        new_panes = panes.read_load(load)
        if not alerts.version:
            alerts.merge(
                hot_keys_per_window(
                    new_panes, window_ms, slide_ms, share_denominator, min_messages
                ),
                load,
            )
            return
        min_ms, max_ms = (
            lit(ms).cast("bigint")
            for ms in new_panes.agg(F.min("pane_ms"), F.max("pane_ms")).first()
        )
        nearby_panes = panes.read().where(
            col("pane_ms").between(min_ms - overlap_ms, max_ms + overlap_ms)
        )
        nearby_panes = nearby_panes.join(
            expand_panes(new_panes, overlap_ms, "pane_ms"),
            ["topic", "pane_ms"],
            "left_semi",
        )
        affected_windows = expand_panes(new_panes, 0, "window_start_ms")
        current_alerts, previous_alerts = (
            rows.join(affected_windows, TOPIC_WINDOW_KEY, "left_semi")
            for rows in (
                hot_keys_per_window(
                    nearby_panes, window_ms, slide_ms, share_denominator, min_messages
                ),
                alerts.read(),
            )
        )
        alerts.merge(current_alerts, load, superseded=previous_alerts)

    keyed = messages.dropna(subset=["msg_key", "msg_ts"])
    pane = window_start_ms("msg_ts", slide_ms).alias("pane_ms")
    return consumer.each_batch(keyed.select("topic", pane, "msg_key"), process_batch)
