"""Topic sources backed by Parquet files or a Kafka cluster."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from rowtide.model import (
    BIGINT,
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    PARTITION_KEY,
    STRING,
    struct_of,
)
from rowtide.operators.positions import offset_ranges, filter_from_offsets, is_resumable
from rowtide.sinks.load import LoadId
from rowtide.sources.files import read_parquet, stream_parquet
from rowtide.storage import SharedPath
from rowtide.streaming.consumer import Consumer

# Offset reset policies for consumers with no saved offset, named as in Kafka's ``auto.offset.reset``.
START_POLICIES = {
    "earliest": "earliest",
    "smallest": "earliest",
    "latest": "latest",
    "largest": "latest",
    "error": "error",
}

# Default Kafka micro-batch size, in messages per cluster core. Topic options can override it.
BATCH_MESSAGES_PER_CORE = 1_000_000

OFFSETS_SCHEMA = struct_of(topic=STRING, partition_no=BIGINT, next_offset=BIGINT)


class NoSavedPosition(RuntimeError):
    """Raised when a consumer has no valid saved offset and its reset policy is ``error``."""


class KeyedTopic(Protocol):
    """Storage-independent topic interface used by the jobs."""

    def stream(self, consumer: Consumer, start: str = "earliest") -> DataFrame:
        """Stream the messages ``consumer`` has not yet read, conforming to ``MESSAGE_SCHEMA``."""


def _policy(start: str) -> str:
    if start not in START_POLICIES:
        raise ValueError(
            f"start must be one of {', '.join(START_POLICIES)}, not {start!r}"
        )
    return START_POLICIES[start]


def _filter_by_topic(df: DataFrame, topic_name: str | None) -> DataFrame:
    return df if topic_name is None else df.where(col("topic") == topic_name)


def _stream_topic(topic: FileTopic | BusTopic, schema: StructType) -> DataFrame:
    # A stream's layout is fixed at startup, possibly before any file shows whether the data is partitioned by topic.
    # Creating the root and ordering ``topic`` last, where Spark puts partition columns, supports both layouts.
    root = SharedPath(topic.spark, topic.path)
    if not root.exists():
        root.make_folder()
    read_schema = StructType(sorted(schema, key=lambda column: column.name == "topic"))
    return _filter_by_topic(
        stream_parquet(topic.spark, topic.path, read_schema, **topic.options).to(
            schema
        ),
        topic.name,
    )


@dataclass(frozen=True)
class FileTopic:
    """A keyed topic stored as Parquet messages at ``path``. Reads all topics if ``name`` is None."""

    spark: SparkSession
    path: str
    name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all currently stored messages as a batch."""
        return _filter_by_topic(
            read_parquet(self.spark, self.path, MESSAGE_SCHEMA), self.name
        )

    def stream(
        self,
        consumer: Consumer,
        start: str = "earliest",
        saved_offsets: DataFrame | None = None,
    ) -> DataFrame:
        """Stream the messages ``consumer`` has not yet read.

        The first run resumes from ``saved_offsets``. The ``start`` policy applies to partitions whose saved
        offset is missing or out of range.
        """
        policy = _policy(start)
        return self.stream_from(
            consumer, lambda: self._first_offsets(consumer, policy, saved_offsets)
        )

    def stream_from(
        self, consumer: Consumer, get_start_offsets: Callable[[], DataFrame | None]
    ) -> DataFrame:
        """Stream messages at or above the starting offsets, even if those offsets are out of range.

        Partitions with no starting offset are read in full. The offsets are persisted on the first run, because
        recomputing them on restart would skip messages that arrived while the job was stopped.
        """

        def persist_start_offsets() -> str:
            if (offsets := get_start_offsets()) is None:
                return ""
            name = f"start-offsets-{uuid.uuid4().hex}"
            offsets.to(OFFSETS_SCHEMA).write.parquet(consumer.state_path(name))
            return name

        offsets_dir = consumer.remember(
            self.spark, f"start-{self.name or 'all'}", persist_start_offsets
        )
        messages = _stream_topic(self, MESSAGE_SCHEMA)
        if not offsets_dir:
            return messages
        return filter_from_offsets(
            messages,
            self.spark.read.schema(OFFSETS_SCHEMA).parquet(
                consumer.state_path(offsets_dir)
            ),
        )

    def _first_offsets(
        self, consumer: Consumer, policy: str, saved_offsets: DataFrame | None
    ) -> DataFrame | None:
        error_prefix = f"consumer {consumer.name} lacks a usable saved position in"
        if saved_offsets is None:
            if policy == "error":
                raise NoSavedPosition(f"{error_prefix} {self.name or self.path}")
            return (
                offset_ranges(self.read()).withColumnRenamed("end", "next_offset")
                if policy == "latest"
                else None
            )
        offsets = offset_ranges(self.read()).join(
            saved_offsets.select(OFFSETS_SCHEMA.names), PARTITION_KEY, "left"
        )
        can_resume = is_resumable("next_offset")
        if policy == "error" and (
            invalid_row := offsets.where(~can_resume).orderBy(*PARTITION_KEY).first()
        ):
            raise NoSavedPosition(
                f"{error_prefix} {invalid_row.topic}, partition {invalid_row.partition_no}"
            )
        reset_offset = col("end") if policy == "latest" else lit(None)
        return offsets.withColumn(
            "next_offset", when(can_resume, col("next_offset")).otherwise(reset_offset)
        )


@dataclass(frozen=True)
class BusTopic:
    """A value-only topic stored as Parquet deliveries at ``path``. Reads all topics if ``name`` is None."""

    spark: SparkSession
    path: str
    name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return _filter_by_topic(
            read_parquet(self.spark, self.path, DELIVERY_SCHEMA), self.name
        )

    def stream(self) -> DataFrame:
        return _stream_topic(self, DELIVERY_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` connector, to which ``options`` are passed."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, consumer: Consumer, start: str) -> dict[str, str]:
        policy = _policy(start)
        if policy == "error" and not consumer.has_started(self.spark):
            raise NoSavedPosition(
                f"consumer {consumer.name} lacks a saved position in {self.name}"
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if policy == "latest" else "earliest",
            "failOnDataLoss": str(policy == "error").lower(),
            "maxOffsetsPerTrigger": str(
                BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
            ),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages currently retained by the brokers as a batch."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **self.options,
        }
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def stream(self, consumer: Consumer, start: str = "earliest") -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(consumer, start))
            .load()
        )

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Publish messages or raw payloads. Kafka cannot deduplicate by ``load_id``, so delivery is at-least-once."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka(df).write.format("kafka").options(**options).save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    projected = records.select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )
    return projected.toDF(*MESSAGE_SCHEMA.names).to(MESSAGE_SCHEMA)


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert messages or raw payloads to records for Spark's Kafka sink, routed by the ``topic`` column.

    Kafka preserves send order within a task, so messages are repartitioned by key and sorted by offset.
    """
    if "payload" in df.columns:
        return df.selectExpr("topic", "payload AS value")
    partitioned = df.repartition(
        "topic", "msg_key", when(isnull("msg_key"), col("msg_offset"))
    )
    return partitioned.sortWithinPartitions("msg_offset").selectExpr(
        "topic", "msg_key AS key", "msg_value AS value"
    )
