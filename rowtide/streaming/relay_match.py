"""Match messages from keyed topics to their deliveries on the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.frames import union_by_name
from rowtide.model import BIGINT, MESSAGE_ID, MINUTE_MS, STRING, struct_of
from rowtide.operators.skew import KeyOrder, following, lookup_join, sum_before
from rowtide.operators.topics import require_message_id
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.storage import cached
from rowtide.streaming.consumer import Consumer

MATCH_SCHEMA = struct_of(
    topic=STRING,
    partition_no=BIGINT,
    msg_offset=BIGINT,
    publishes=BIGINT,
    delay_ms=BIGINT,
)
VALUE_KEY_COLUMNS = ["digest", "topic"]


def sightings(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union topic messages and bus deliveries into timestamped events, identifying each value by its SHA-256."""
    sent = messages.dropna(subset=["msg_value", "msg_ts"]).selectExpr(
        "unhex(sha2(msg_value, 256)) AS digest",
        "unix_micros(msg_ts) AS at_us",
        *MESSAGE_ID,
    )
    published = (
        require_message_id(deliveries)
        .dropna(subset=["payload", "publish_ts"])
        .selectExpr(
            "unhex(sha2(payload, 256)) AS digest",
            "unix_micros(publish_ts) AS at_us",
            "topic",
            "message_id",
        )
    )
    return union_by_name(
        sent.withColumn("on_bus", lit(False)), published.withColumn("on_bus", lit(True))
    )


def match_messages_to_deliveries(events: DataFrame, within_us: int) -> DataFrame:
    """For each message, count bus messages with the same value up to ``within_us`` later and report the first's delay.

    A range join would emit every pair for a frequently repeated value. Instead, each message adds the start and end
    of its match interval to its value's timeline. Its match count is the difference between the running counts of
    bus messages at those two points.
    """
    # Break timestamp ties in this order: interval starts (0), bus messages (1), interval ends (2).
    steps = explode(expr("IF(on_bus, array(1), array(0, 2))")).alias("step")
    point_us = expr(f"at_us + IF(step = 2, {within_us:d}, 0)")
    order_by = ["point_us", "step", "msg_offset", "message_id"]
    window = KeyOrder.fit(
        events.select("*", steps).withColumn("point_us", point_us),
        VALUE_KEY_COLUMNS,
        order_by,
    )
    scanned = window.scan(
        events.distinct().select("*", steps).withColumn("point_us", point_us),
        published=sum_before(expr("int(step = 1)")),
        next_us=following(expr("IF(step = 1, at_us, NULL)")),
    )
    intervals = (
        scanned.where("step <> 1")
        .groupBy(*MESSAGE_ID)
        .agg(
            expr("sum(published * (step - 1)) AS publishes"),
            expr("min(next_us - at_us) AS delay_us"),
        )
    )
    return intervals.selectExpr(
        *MESSAGE_ID,
        "publishes",
        "IF(publishes > 0, delay_us div 1000, NULL) AS delay_ms",
    )


def match_relay(
    messages: DataFrame,
    deliveries: DataFrame,
    path: str,
    consumer: Consumer,
    within_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Maintain ``match_messages_to_deliveries`` over two streams. ``publishes`` is 0 until a matching delivery arrives.

    Either side may be arbitrarily late. Each batch only rematches messages whose match interval it can affect.
    """
    spark = messages.sparkSession
    within_us = 1000 * within_ms
    stream = sightings(messages, deliveries)
    events_table = AppendTable(spark, consumer.state_path("sightings"), stream.schema)
    matches = VersionedTable(spark, path, MATCH_SCHEMA, MESSAGE_ID)

    def read_affected_events(batch: DataFrame) -> DataFrame:
        """Return the messages ``batch`` can affect, including its own, and the bus messages in their intervals."""
        bounds = [
            (F.min("at_us") - within_us).alias("low"),
            F.max("at_us").alias("high"),
        ]
        low, high = (lit(bound).cast("bigint") for bound in batch.agg(*bounds).first())
        candidates = events_table.read().where(
            col("at_us").between(low, high + within_us)
        )
        same_value = lookup_join(
            candidates,
            batch.groupBy(*VALUE_KEY_COLUMNS).agg(*bounds),
            VALUE_KEY_COLUMNS,
            "inner",
        )
        in_range = f"at_us BETWEEN low AND high + IF(on_bus, {within_us:d}, 0)"
        return same_value.where(in_range).select(batch.columns)

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        events_table.append(batch, load)
        new_events = events_table.read_load(load)
        if not matches.version:
            matches.merge(match_messages_to_deliveries(new_events, within_us), load)
        elif not matches.has_taken(load):
            with cached(read_affected_events(new_events)) as affected_events:
                matches.merge(
                    match_messages_to_deliveries(affected_events, within_us), load
                )

    return consumer.each_batch(stream, process_batch)
