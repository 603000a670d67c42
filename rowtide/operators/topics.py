"""Maintenance operations and audits for keyed topics that do not require decoding messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from rowtide.functions.columns import byte_count, to_hex, utc_date, window_start_ms
from rowtide.functions.frames import union_by_name
from rowtide.model import (
    MINUTE_MS,
    PARTITION_KEY,
    TOPIC_WINDOW_KEY,
    TRANSPORT_WINDOW_MS,
)
from rowtide.operators.skew import (
    KeyOrder,
    broadcast_if_small,
    greatest_per_key,
    previous,
    sum_before,
)
from rowtide.storage import materialize


def select_key_and_value(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the message key and value, dropping other metadata such as offset and timestamp."""
    return messages.select(*extra_cols, "msg_key", "msg_value")


def to_payloads(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert messages to payloads for a value-only bus, dropping tombstones because it cannot represent them."""
    non_tombstones = messages.where("msg_value IS NOT NULL")
    return non_tombstones.selectExpr(
        *extra_cols, "topic", "msg_value AS payload", "msg_ts AS publish_ts"
    )


def to_deliveries(messages: DataFrame) -> DataFrame:
    """Apply ``to_payloads`` with a deterministic ``message_id`` that is stable across redeliveries.

    The offset fills the id from its lowest bit and the partition number from its highest, so ids are unique in
    a topic as long as the two fit into 64 bits together.
    """
    reversed_partition_bits = " | ".join(
        f"shiftleft(bigint(getbit(partition_no, {bit})), {63 - bit})"
        for bit in range(24)
    )
    return to_payloads(
        messages.withColumn(
            "message_id", expr(f"msg_offset ^ ({reversed_partition_bits})")
        ),
        "message_id",
    )


def require_message_id(deliveries: DataFrame) -> DataFrame:
    """Return ``deliveries``, failing the job on a null ``message_id``. For jobs that identify messages by id."""
    return deliveries.where(
        "IF(message_id IS NULL, raise_error(concat('no message_id on topic ', topic)), true)"
    )


def assign_windows(
    df: DataFrame,
    time_col: Column | str = "msg_ts",
    length_ms: int = TRANSPORT_WINDOW_MS,
) -> DataFrame:
    """Add ``window_start_ms``, the tumbling window of ``time_col``. Rows with a null timestamp get a null window."""
    return df.withColumn("window_start_ms", window_start_ms(time_col, length_ms))


def message_day() -> Column:
    """Return the message's UTC date as a string, or "none" if it has no timestamp."""
    return coalesce(utc_date(unix_millis("msg_ts")).cast("string"), lit("none"))


def archive_manifest(archived: DataFrame) -> DataFrame:
    """Summarize archived messages per topic, partition and ``msg_day``."""
    # A partition directory cannot represent an empty string, so Spark reads it back as null.
    return (
        archived.fillna({"topic": ""})
        .groupBy(*PARTITION_KEY, "msg_day")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_value")).alias("tombstones"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(byte_count("msg_key")).alias("key_bytes"),
            F.sum(byte_count("msg_value")).alias("value_bytes"),
        )
    )


def compact(messages: DataFrame) -> DataFrame:
    """Keep the latest message per key in each partition, unless it is a tombstone. Null keys are dropped."""
    latest = greatest_per_key(
        messages.where("msg_key IS NOT NULL"),
        [*PARTITION_KEY, "msg_key"],
        ["msg_offset"],
    )
    return latest.where("msg_value IS NOT NULL")


def repartition(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``new_partition`` and a gapless ``new_offset``, co-locating keys and preserving source partition order."""
    partition_hash = when(isnotnull("msg_key"), xxhash64("msg_key")).otherwise(
        xxhash64("partition_no", "msg_offset")
    )
    assigned = messages.withColumn(
        "new_partition", pmod(partition_hash, lit(num_partitions)).cast("int")
    )
    window = KeyOrder.fit(
        assigned, ["new_partition", "topic"], ["msg_offset", "partition_no"]
    )
    return window.scan(assigned, new_offset=sum_before(lit(1))).select(
        *assigned.columns, "new_offset"
    )


def offset_gaps(messages: DataFrame, block_bits: int = 6) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition.

    Offsets are first counted in blocks, so only messages in or adjacent to an incomplete block need sorting.
    """
    offsets = messages.select(
        *PARTITION_KEY,
        "msg_offset",
        "msg_ts",
        shiftright("msg_offset", block_bits).alias("block"),
    )
    blocks = offsets.groupBy(*PARTITION_KEY, "block").agg(
        (count("*") == 2**block_bits).alias("full")
    )
    neighbors = blocks.withColumn("side", explode(lit([-1, 0, 1]))).withColumn(
        "block", expr("block - side")
    )
    block_flags = neighbors.groupBy(*PARTITION_KEY, "block").agg(
        expr("count_if(full) = 3 AS is_inside_run"),
        expr("count_if(full AND side >= 0) = 2 AS runs_on"),
    )
    boundary_blocks = materialize(
        block_flags.where("NOT is_inside_run").drop("is_inside_run")
    )
    boundary_offsets = materialize(
        offsets.join(broadcast_if_small(boundary_blocks), [*PARTITION_KEY, "block"])
    )
    window = KeyOrder.fit(boundary_offsets, PARTITION_KEY, ["msg_offset"])
    with_previous = window.scan(
        boundary_offsets, last=previous(struct("msg_offset", "msg_ts", "runs_on"))
    )
    return with_previous.where(
        "msg_offset > last.msg_offset + 1 AND NOT last.runs_on"
    ).selectExpr(
        *PARTITION_KEY,
        "last.msg_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - last.msg_offset - 1 AS missing",
        "last.msg_ts AS ts_before",
        "msg_ts AS ts_after",
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Report each partition's load relative to the topic mean, along with its most frequent key."""
    per_key = messages.groupBy(*PARTITION_KEY, "msg_key").agg(
        count("*").alias("messages"),
        F.sum(byte_count("msg_key") + byte_count("msg_value")).alias("bytes"),
    )
    sort_key = when(
        isnotnull("msg_key"), struct((-col("messages")).alias("negated"), "msg_key")
    )
    per_partition = per_key.groupBy(*PARTITION_KEY).agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        count("msg_key").alias("distinct_keys"),
        F.min(sort_key).alias("top"),
    )
    return per_partition.select(
        *PARTITION_KEY,
        "messages",
        "total_bytes",
        (col("messages") / avg("messages").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        "distinct_keys",
        to_hex("top.msg_key").alias("top_key_hex"),
        coalesce(-col("top.negated"), lit(0)).alias("top_key_messages"),
    )


def hot_keys_per_window(
    panes: DataFrame,
    window_ms: int,
    slide_ms: int,
    share_divisor: int,
    min_messages: int,
) -> DataFrame:
    """Find keys with at least ``min_messages`` and ``1 / share_divisor`` of their topic's messages in a sliding window.

    ``panes`` holds ``messages`` counts per topic, key and slide (``pane_ms``), in one or more batches (``lot``).
    A key that reaches the share in a window must also reach it in one of the window's (pane, batch) groups, each
    of which has at most ``share_divisor`` such keys. Only these candidates are exploded into overlapping windows.
    """

    def sum_per_window(counts: DataFrame, output_col: str, *keys: str) -> DataFrame:
        window_starts = sequence(
            col("pane_ms") - (window_ms - slide_ms), "pane_ms", lit(slide_ms)
        )
        windows = counts.withColumn("window_start_ms", explode(window_starts)).groupBy(
            *TOPIC_WINDOW_KEY, *keys
        )
        return windows.agg(F.sum("messages").alias(output_col))

    group_cols = ["topic", "pane_ms", "lot"]
    key_hash = xxhash64("topic", "msg_key")
    totals = panes.groupBy(*group_cols).agg(F.sum("messages").alias("total"))
    pane_hot_keys = panes.join(broadcast_if_small(totals), group_cols).where(
        col("messages") * share_divisor >= col("total")
    )
    candidates = broadcast_if_small(pane_hot_keys.select(key_hash.alias("suspect")))
    per_key = sum_per_window(
        panes.join(candidates, key_hash == col("suspect"), "left_semi"),
        "key_messages",
        "msg_key",
    )
    per_window = sum_per_window(
        totals.withColumnRenamed("total", "messages"), "window_messages"
    )
    frequent_keys = per_key.where(col("key_messages") >= min_messages).join(
        per_window, TOPIC_WINDOW_KEY
    )
    return frequent_keys.where(
        col("key_messages") * share_divisor >= col("window_messages")
    )


def reconcile_relay(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count distinct payloads per topic and minute, classified by how their topic and bus counts compare.

    A payload is assigned to the minute it was first sent, falling back to the minute it was first published, then -1.
    """
    sent = to_payloads(messages).selectExpr(
        "topic", "payload", "1 AS in_topic", "publish_ts AS sent_ts"
    )
    published = require_message_id(deliveries).where("payload IS NOT NULL").distinct()
    published = published.selectExpr("topic", "payload", "1 AS on_bus", "publish_ts")
    per_payload = (
        union_by_name(sent, published)
        .groupBy("topic", "payload")
        .agg(
            count("in_topic").alias("in_topic"),
            count("on_bus").alias("on_bus"),
            coalesce(F.min("sent_ts"), F.min("publish_ts")).alias("first_ts"),
        )
    )
    categories = {
        "matched": "on_bus = in_topic",
        "topic_only": "on_bus = 0",
        "bus_only": "in_topic = 0",
        "fewer_on_bus": "on_bus > 0 AND on_bus < in_topic",
        "more_on_bus": "in_topic > 0 AND on_bus > in_topic",
    }
    minute = coalesce(window_start_ms("first_ts", MINUTE_MS), lit(-1)).alias(
        "minute_start_ms"
    )
    return per_payload.groupBy("topic", minute).agg(
        *(
            count_if(expr(predicate)).alias(name)
            for name, predicate in categories.items()
        )
    )
