"""Plans that ingest topics into warehouse tables and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, timestamp_micros, try_multiply

from rowtide.functions.columns import to_hex, to_json_with_nulls
from rowtide.model import DAY_MS, DELIVERY_ID, SOURCE_TS, envelope_record_schema
from rowtide.operators.topics import to_payloads
from rowtide.plans.dataset import (
    CUSTOMERS,
    OUTLET_CUSTOMERS,
    Dataset,
    PlanRun,
    read_customer_changelog,
)
from rowtide.sinks.append_table import open_table
from rowtide.sinks.window_files import WindowFiles
from rowtide.sources.topics import BusTopic
from rowtide.streaming import ingest
from rowtide.streaming.transport import relay

CONTACTS_TOPIC = "kiosk.crm.contacts"


def table_create_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a table. Reopening it with a narrower schema leaves it unchanged."""
    path = PlanRun(spark, "create").path("table")
    open_table(spark, path, CUSTOMERS.changelog_schema).append(
        read_customer_changelog(spark, data_dir)
    )
    return open_table(spark, path, CUSTOMERS.row).read()


def table_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flattened changes into a table. Deletes and duplicates are appended as ordinary rows."""
    run = PlanRun(spark, "append")
    table = open_table(spark, run.path("table"), CUSTOMERS.changelog_schema)
    run.consumer().each_batch(
        Dataset(spark, data_dir).stream("customer_changelog"), table.append
    )
    return table.read()


def row_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each changelog row as a JSON line for text output."""
    return read_customer_changelog(spark, data_dir).select(
        to_json_with_nulls(struct("*")).alias("line")
    )


def windowed_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flattened changes into text files in daily windows by source timestamp, then read them back."""
    run = PlanRun(spark, "days")
    sink = WindowFiles(spark, run.path("files"), DAY_MS)
    event_time = timestamp_micros(try_multiply(SOURCE_TS, lit(1000)))
    changes = (
        Dataset(spark, data_dir)
        .stream("customer_changelog")
        .withColumn("changed_at", event_time)
    )
    run.consumer().start(
        spark, sink.stream_writer(sink.lines_of(changes, "changed_at"))
    )
    return sink.read(CUSTOMERS.changelog_schema)


def direct_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream a keyed topic into an append-only table with strict decoding, and return the table."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "ingest")
    topic = dataset.topic(CUSTOMERS.topic)
    ingest.ingest_topic(
        topic, dataset.registry(), CUSTOMERS, run.consumer(), table=run.path("table")
    )
    return run.appended("table")


def direct_ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a text sink, writing one file per two-second window, then read the files back."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "ingest-text")
    sink = WindowFiles(spark, run.path("files"))
    ingest.ingest_topic(
        dataset.topic(CUSTOMERS.topic),
        dataset.registry(),
        CUSTOMERS,
        run.consumer(),
        output=sink,
    )
    return sink.read(CUSTOMERS.changelog_schema)


def stream_wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write strictly decoded changes to text files windowed by processing time, then read them back."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "arrival")
    sink = WindowFiles(spark, run.path("files"))
    topic = dataset.topic(CUSTOMERS.topic)
    ingest.ingest_by_processing_time(
        topic, dataset.registry(), CUSTOMERS, run.consumer(), files=sink
    )
    return sink.read(CUSTOMERS.changelog_schema)


def _ingest_bus(data: Dataset, run: PlanRun, bus: BusTopic) -> None:
    paths = {"table": run.path("table"), "failed_rows_path": run.path("failed")}
    ingest.ingest_bus(
        bus.stream(), data.registry(), CUSTOMERS, run.consumer("loader"), **paths
    )


def relayed_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a value-only topic into an append-only table, skipping undecodable records, and return the table."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "ingest-bus")
    _ingest_bus(dataset, run, dataset.bus(CUSTOMERS.topic))
    return run.appended("table")


def relay_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay a keyed topic to the bus in one streaming query, ingest it in another, and return the table."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "relayed")
    relay(
        dataset.topic(OUTLET_CUSTOMERS.topic),
        run.path("bus"),
        run.consumer("relay"),
        "earliest",
    )
    _ingest_bus(dataset, run, BusTopic(spark, run.path("bus"), OUTLET_CUSTOMERS.topic))
    return run.appended("table")


def failed_rows_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all bus topics into the warehouse table and return the rejected records with their failure reasons."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "failed-rows")
    _ingest_bus(dataset, run, dataset.bus())
    payload_hex = to_hex("payload").alias("payload_hex")
    return run.appended("failed").select(
        *DELIVERY_ID, "schema_id", "reason", "field_name", payload_hex
    )


def envelope_avro_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a topic of full Avro envelopes into a table and return each change with its before and after images."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "envelopes")
    envelope_schema = envelope_record_schema(CUSTOMERS.with_only().row, CUSTOMERS.row)[
        "envelope"
    ].dataType
    paths = {"table": run.path("table"), "quarantine_path": run.path("quarantine")}
    topic = dataset.topic(CONTACTS_TOPIC)
    subject = f"{CONTACTS_TOPIC}-value"
    ingest.ingest_subject(
        topic, dataset.registry(), subject, envelope_schema, run.consumer(), **paths
    )
    return run.appended("table").selectExpr(
        "partition_no",
        "msg_offset",
        "op",
        "source.ts_ms AS source_ts_ms",
        "source.lsn",
        "source.tx_id",
        "ts_ms AS capture_ts_ms",
        *(
            f"{image}.{name} AS {image}_{name}"
            for image in ("before", "after")
            for name in CUSTOMERS.row.names
        ),
    )


def ingest_evolving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic with schema evolution and return the original columns plus ``points`` and ``verified``."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "evolving")
    paths = {"table": run.path("table"), "quarantine_path": run.path("quarantine")}
    topic = dataset.topic(OUTLET_CUSTOMERS.topic)
    ingest.ingest_evolving(
        topic, dataset.registry(), OUTLET_CUSTOMERS, run.consumer(), **paths
    )
    df = run.appended("table")
    added_columns = [
        (col(name) if name in df.columns else lit(None)).try_cast(data_type).alias(name)
        for name, data_type in (("points", "bigint"), ("verified", "boolean"))
    ]
    return df.select(*CUSTOMERS.changelog_schema.names, *added_columns)


def stream_dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest changes from both the keyed topic and the bus, deduplicating redeliveries, and return the table."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "distinct")
    streams = [
        to_payloads(dataset.topic(CUSTOMERS.topic).stream(run.consumer())),
        dataset.bus(CUSTOMERS.topic).stream(),
    ]
    ingest.ingest_deduplicated(
        streams, dataset.registry(), CUSTOMERS, run.consumer(), table=run.path("table")
    )
    return run.appended("table")
