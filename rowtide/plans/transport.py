"""Plans that read, relay, archive and audit topics without decoding their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.functions.columns import to_hex
from rowtide.functions.frames import union_by_name
from rowtide.jobs.publish import topic_store
from rowtide.jobs.topics import repartition_topic
from rowtide.model import MESSAGE_ID
from rowtide.operators import positions, topics
from rowtide.plans.dataset import (
    CUSTOMER_TOPICS,
    CUSTOMERS,
    OUTLET_CUSTOMERS,
    Dataset,
    PlanRun,
)
from rowtide.sinks.append_table import AppendTable
from rowtide.sources.topics import NoSavedPosition
from rowtide.streaming.transport import archive, relay, resume_group, resume_relay

HEX_NAMES = {"msg_key": "key_hex", "msg_value": "value_hex", "payload": "payload_hex"}

# The (consumer group, offset reset policy) pairs used to restart the relays.
STOPPED_RELAYS = (
    ("audit_reader", "latest"),
    ("bus_relay", "earliest"),
    ("bus_relay", "error"),
    ("warehouse_loader", "error"),
)


def hex_encode_columns(df: DataFrame) -> DataFrame:
    """Encode the key, value and payload columns as hex strings."""
    return df.select(
        *(
            to_hex(name).alias(HEX_NAMES[name]) if name in HEX_NAMES else name
            for name in df.columns
        )
    )


def relayed_payloads(bus: DataFrame) -> DataFrame:
    return hex_encode_columns(
        bus.selectExpr("topic", "payload", "publish_ts AS msg_ts")
    )


def _materialize_stream(run: PlanRun, stream_df: DataFrame) -> DataFrame:
    table = AppendTable(run.spark, run.path("received"), stream_df.schema)
    run.consumer().each_batch(stream_df, table.append)
    return hex_encode_columns(table.read())


def topic_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw messages from a keyed topic."""
    run = PlanRun(spark, "read")
    return _materialize_stream(
        run, Dataset(spark, data_dir).topic(CUSTOMERS.topic).stream(run.consumer())
    )


def topic_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message ids the search indexer reads from its committed offsets, falling back to the latest offset."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "start")
    offsets = positions.committed_offsets(
        dataset.read("consumer_commits").where("consumer_group = 'search_indexer'")
    )
    return _materialize_stream(
        run,
        dataset.topic().stream(run.consumer(), "latest", offsets).select(MESSAGE_ID),
    )


def payload_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw deliveries from a value-only topic."""
    return _materialize_stream(
        PlanRun(spark, "read"), Dataset(spark, data_dir).bus(CUSTOMERS.topic).stream()
    )


def drop_transport_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the key and value of each message."""
    return hex_encode_columns(
        topics.select_key_and_value(Dataset(spark, data_dir).messages())
    )


def project_value_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert message values to payloads for a value-only bus."""
    return hex_encode_columns(topics.to_payloads(Dataset(spark, data_dir).messages()))


def tumbling_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a two-second tumbling window by its transport timestamp."""
    return topics.assign_windows(Dataset(spark, data_dir).messages()).select(
        *MESSAGE_ID, "window_start_ms"
    )


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay a keyed topic from its earliest offset to a value-only topic and return the published payloads."""
    run = PlanRun(spark, "relay")
    relay(
        Dataset(spark, data_dir).topic(OUTLET_CUSTOMERS.topic),
        run.path("bus"),
        run.consumer(),
        "earliest",
    )
    return relayed_payloads(run.appended("bus"))


def relay_offset_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart each relay in ``STOPPED_RELAYS`` and return its payloads, or one failure row if it cannot start."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "recovery")
    results = []
    for group, policy in STOPPED_RELAYS:
        name = f"{group}-{policy}"
        commits = dataset.read("consumer_commits").where(col("consumer_group") == group)
        try:
            resume_relay(
                dataset.topic(CUSTOMERS.topic),
                commits,
                run.path(name),
                run.consumer(name),
                policy,
            )
            result_df = relayed_payloads(run.appended(name)).withColumn(
                "failed", lit(False)
            )
        except NoSavedPosition:
            result_df = spark.range(1).select(lit(True).alias("failed"))
        results.append(
            result_df.withColumns({"consumer_group": lit(group), "policy": lit(policy)})
        )
    return union_by_name(*results).select(
        "consumer_group", "policy", "failed", "payload_hex", "msg_ts"
    )


def consumers_resume_independently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume two consumer groups on one topic from their own committed offsets and return the messages each reads."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "groups")
    results = []
    for group in ("warehouse_loader", "search_indexer"):
        resume_group(
            dataset.topic(CUSTOMERS.topic),
            dataset.read("consumer_commits"),
            run.path(group),
            run.consumer(group),
        )
        results.append(run.appended(group).withColumn("consumer_group", lit(group)))
    return hex_encode_columns(
        union_by_name(*results).select(
            "consumer_group", "partition_no", "msg_offset", "msg_value"
        )
    )


def topic_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's starting offsets and backlog size under each offset reset policy."""
    dataset = Dataset(spark, data_dir)
    return positions.start_positions(
        dataset.messages(), dataset.read("consumer_commits")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag at each commit and whether the commit rewound the group's offset."""
    dataset = Dataset(spark, data_dir)
    return positions.consumer_lag(dataset.messages(), dataset.read("consumer_commits"))


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into an archive partitioned by topic and day, and return its manifest."""
    run = PlanRun(spark, "archive")
    archive(Dataset(spark, data_dir).topic(), run.path("archive"), run.consumer())
    return topics.archive_manifest(run.appended("archive"))


def topic_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all topics compacted to the latest message per key, dropping tombstoned keys."""
    compacted = topic_store(spark, PlanRun(spark, "compaction").path("topics"))
    compacted.append(topics.compact(Dataset(spark, data_dir).messages()))
    return hex_encode_columns(compacted.read().drop("ts_type"))


def topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a topic into 32 partitions and return each message's old and new partition and offset."""
    messages = Dataset(spark, data_dir).messages(CUSTOMERS.topic)
    repartitioned = repartition_topic(
        messages, 32, PlanRun(spark, "repartition").path("topic")
    )
    offset_mapping = repartitioned.read().selectExpr(
        "old_partition AS partition_no",
        "old_offset AS msg_offset",
        "msg_key",
        "int(partition_no) AS new_partition",
        "msg_offset AS new_offset",
    )
    return hex_encode_columns(offset_mapping)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the stored topics."""
    return topics.offset_gaps(Dataset(spark, data_dir).messages())


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for each topic, including the hottest key in each partition."""
    return topics.partition_skew(Dataset(spark, data_dir).messages())


def relay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the relay delivered, lost or duplicated in each minute."""
    dataset = Dataset(spark, data_dir)
    deliveries = dataset.read("bus_messages").where(col("topic").isin(CUSTOMER_TOPICS))
    return topics.reconcile_relay(dataset.messages(*CUSTOMER_TOPICS), deliveries)
