"""Tables maintained incrementally from streams. Each plan processes all available input and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.columns import email_domain, to_hex
from rowtide.operators.envelopes import well_formed_changes
from rowtide.plans.dataset import CUSTOMER_TOPICS, CUSTOMERS, Dataset, PlanRun
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.streaming import monitors, replicas
from rowtide.streaming.relay_match import match_relay
from rowtide.streaming.sessions import maintain_sessions


def stream_upsert_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the source table by applying streamed upserts and deletes to its snapshot."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "replica")
    changes = well_formed_changes(dataset.stream("change_envelopes"))
    replicas.maintain_replica(
        dataset.read("source_customers"),
        changes,
        CUSTOMERS,
        run.path("table"),
        run.consumer(),
    )
    return run.current("table")


def stream_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history table and return every row version with its LSN validity range."""
    run = PlanRun(spark, "history")
    changes = well_formed_changes(Dataset(spark, data_dir).stream("change_envelopes"))
    replicas.maintain_history(
        changes, CUSTOMERS.values, run.path("table"), run.consumer()
    )
    versions = replicas.get_row_versions(VersionedTable(spark, run.path("table")))
    return versions.select(
        "topic", "id", "from_lsn", *CUSTOMERS.values, "to_lsn", "closed_by"
    )


def stream_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active (non-deleted) customers per email domain."""
    run = PlanRun(spark, "domains")
    changes = Dataset(spark, data_dir).stream("customer_changelog")
    email_table = CUSTOMERS.with_only("email")
    replicas.maintain_group_counts(
        changes, email_table, email_domain("email"), run.path("table"), run.consumer()
    )
    return run.current("table").toDF("email_domain", "customers")


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's changes, starting a new session after a gap of more than 30 minutes."""
    run = PlanRun(spark, "sessions")
    changes = Dataset(spark, data_dir).stream("customer_changelog")
    maintain_sessions(changes, CUSTOMERS.key, run.path("table"), run.consumer())
    return run.current("table")


def stream_decode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded messages and decode failures by reason for each keyed topic."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "decoding")
    monitors.count_decoding(
        dataset.stream("topic_messages"),
        dataset.registry(),
        run.path("counts"),
        run.consumer(),
    )
    return monitors.decoding_totals(run.appended("counts"))


def stream_observe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded payloads and decode failures by reason for each value-only topic."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "decoding")
    payloads = dataset.stream("bus_messages").withColumnRenamed("payload", "msg_value")
    monitors.count_decoding(
        payloads, dataset.registry(), run.path("counts"), run.consumer()
    )
    return monitors.decoding_totals(run.appended("counts"))


def stream_window_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change operations on the bus per topic and two-second window."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "rates")
    monitors.count_operations(
        dataset.stream("bus_messages"),
        dataset.registry(),
        run.path("table"),
        run.consumer(),
    )
    return run.current("table")


def stream_hot_keys_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 5% of a topic's messages in a one-minute sliding window."""
    run = PlanRun(spark, "hot-keys")
    monitors.monitor_hot_keys(
        Dataset(spark, data_dir).stream("topic_messages"),
        run.path("table"),
        run.consumer(),
    )
    return (
        run.current("table")
        .withColumn("msg_key", to_hex("msg_key"))
        .withColumnRenamed("msg_key", "key_hex")
    )


def stream_relay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each keyed message's value to bus deliveries within one minute and return the publish count and latency."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "relay-match")
    is_relayed_topic = col("topic").isin(CUSTOMER_TOPICS)
    messages, deliveries = (
        dataset.stream(name).where(is_relayed_topic)
        for name in ("topic_messages", "bus_messages")
    )
    match_relay(messages, deliveries, run.path("table"), run.consumer())
    return run.current("table")
