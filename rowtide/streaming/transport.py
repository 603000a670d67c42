"""Jobs that move messages without decoding them. All data stays in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rowtide.model import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    PARTITION_KEY,
    STRING,
    struct_of,
)
from rowtide.operators.positions import end_offsets, committed_offsets
from rowtide.operators.topics import to_deliveries, message_day
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import Destination, LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.topics import OFFSETS_SCHEMA, FileTopic, KeyedTopic
from rowtide.streaming.consumer import Consumer


def relay(
    topic: KeyedTopic,
    destination: Destination | str,
    consumer: Consumer,
    start: str = "latest",
) -> StreamingQuery:
    """Republish each value, byte for byte, under the same topic name. A path ``destination`` is a file-backed bus."""
    return _republish(topic.stream(consumer, start), destination, consumer)


def resume_relay(
    topic: FileTopic,
    commits: DataFrame,
    destination: Destination | str,
    consumer: Consumer,
    start: str = "latest",
) -> StreamingQuery:
    """Resume ``relay`` from a consumer group's latest ``commits``, falling back to ``start`` for out-of-range offsets."""
    return _republish(
        topic.stream(consumer, start, committed_offsets(commits)), destination, consumer
    )


def _republish(
    messages: DataFrame, destination: Destination | str, consumer: Consumer
) -> StreamingQuery:
    payloads = to_deliveries(messages)
    if isinstance(destination, str):
        destination = AppendTable(payloads.sparkSession, destination, DELIVERY_SCHEMA)
    return consumer.each_batch(payloads, destination.append)


def open_archive(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark, path, struct_of(MESSAGE_SCHEMA, msg_day=STRING), ["topic", "msg_day"]
    )


def archive(topics: KeyedTopic, path: str, consumer: Consumer) -> StreamingQuery:
    """Archive every message, partitioned by topic and day. Use ``FileTopic`` to replay the archive."""
    messages = topics.stream(consumer).withColumn("msg_day", message_day())
    return consumer.each_batch(
        messages, open_archive(messages.sparkSession, path).append
    )


def resume_group(
    topic: FileTopic, commits: DataFrame, output_path: str, consumer: Consumer
) -> StreamingQuery:
    """Resume the consumer group named ``consumer.name`` from its ``commits`` and copy messages to ``output_path``.

    New offsets are stored in the table at ``consumer.state_path("offsets")``.
    """
    start_offsets = committed_offsets(
        commits.where(col("consumer_group") == consumer.name)
    ).drop("consumer_group")
    output = AppendTable(topic.spark, output_path, MESSAGE_SCHEMA)
    offsets = VersionedTable(
        topic.spark, consumer.state_path("offsets"), OFFSETS_SCHEMA, PARTITION_KEY
    )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        output.append(batch, load)
        all_offsets = end_offsets(output.read_load(load)).unionByName(
            offsets.read() if offsets.version else start_offsets
        )
        offsets.replace(
            all_offsets.groupBy(*PARTITION_KEY).agg(
                F.max("next_offset").alias("next_offset")
            ),
            load,
        )

    return consumer.each_batch(
        topic.stream_from(consumer, lambda: start_offsets), process_batch
    )
