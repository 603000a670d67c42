"""Command-line interface for the main jobs. Run ``python -m rowtide --help`` to list them."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowtide.jobs.publish import Publisher, topic_store
from rowtide.model import BIGINT, INT, SourceTable, envelope_record_schema, struct_of
from rowtide.operators.topics import to_deliveries
from rowtide.plans.catalog import all_plans
from rowtide.session import build_session
from rowtide.sinks.window_files import WindowFiles
from rowtide.sources.files import stream_parquet
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import (
    START_POLICIES,
    BusTopic,
    FileTopic,
    KafkaTopic,
    KeyedTopic,
)
from rowtide.streaming.capture import capture_changes, capture_table
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.ingest import ingest_bus, ingest_topic
from rowtide.streaming.transport import archive, relay


def _build_consumer(args: argparse.Namespace) -> Consumer:
    return Consumer(args.consumer, args.checkpoints, args.every)


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> KeyedTopic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic)
    return FileTopic(spark, args.messages, args.topic)


def _source(args: argparse.Namespace) -> SourceTable:
    """Build the source table definition from ``--columns``, widening INT to BIGINT for the warehouse."""
    source_schema = StructType.fromDDL(args.columns)
    int_cols = tuple(field.name for field in source_schema if field.dataType == INT)
    schema = struct_of(
        **{
            field.name: BIGINT if field.name in int_cols else field.dataType
            for field in source_schema
        }
    )
    return SourceTable(args.topic, schema, args.key, int_cols)


def _run_capture(spark: SparkSession, args: argparse.Namespace) -> None:
    table = SourceTable(args.topic, StructType.fromDDL(args.columns), args.key)
    records = stream_parquet(
        spark, args.records, envelope_record_schema(table.with_only().row, table.row)
    )
    topics = (
        KafkaTopic(spark, args.to_brokers, args.topic)
        if args.to_brokers
        else topic_store(spark, args.to)
    )
    publisher = Publisher(
        SchemaRegistry.at(spark, args.registry), topics, args.set_aside
    )
    if not args.snapshot:
        capture_changes(records, publisher, _build_consumer(args)).awaitTermination()
        return
    if not args.topic:
        raise SystemExit("--snapshot needs --topic")
    snapshot = spark.read.parquet(args.snapshot)
    now_ms = time.time_ns() // 1_000_000
    capture_table(
        snapshot,
        records,
        table,
        publisher,
        _build_consumer(args),
        now_ms,
        args.snapshot_lsn,
    ).awaitTermination()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    registry = SchemaRegistry.at(spark, args.registry)
    source = _source(args)
    if args.pretty and not args.output:
        raise SystemExit("--pretty needs --output")
    file_sink = (
        WindowFiles(spark, args.output, pretty=args.pretty) if args.output else None
    )
    options = {
        "table": args.table,
        "output": file_sink,
        "start": args.start,
        "strict": not args.lenient,
    }
    ingest_topic(
        _open_topic(spark, args), registry, source, _build_consumer(args), **options
    ).awaitTermination()


def _run_relay(spark: SparkSession, args: argparse.Namespace) -> None:
    destination = (
        KafkaTopic(spark, args.to_brokers, args.topic) if args.to_brokers else args.to
    )
    relay(
        _open_topic(spark, args), destination, _build_consumer(args), args.start
    ).awaitTermination()


def _run_ingest_bus(spark: SparkSession, args: argparse.Namespace) -> None:
    consumer = _build_consumer(args)
    registry = SchemaRegistry.at(spark, args.registry)
    if args.brokers:
        deliveries = to_deliveries(_open_topic(spark, args).stream(consumer))
    else:
        deliveries = BusTopic(spark, args.bus, args.topic).stream()
    outputs = {"table": args.table, "failed_rows_path": args.failed_rows}
    ingest_bus(
        deliveries, registry, _source(args), consumer, **outputs
    ).awaitTermination()


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    archive(_open_topic(spark, args), args.to, _build_consumer(args)).awaitTermination()


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_plans()[args.name](spark, args.data)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=40)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


def _build_parser() -> argparse.ArgumentParser:
    stream_args, topic_args, schema_args, publish_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stream_args.add_argument(
        "--consumer", required=True, help="the name under which the position is kept"
    )
    stream_args.add_argument(
        "--checkpoints",
        required=True,
        help="shared folder for the positions of consumers",
    )
    stream_args.add_argument(
        "--every", help="keep running at this interval, such as '2 seconds'"
    )
    topic_args.add_argument("--topic", required=True)
    source_group = topic_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--messages", help="Parquet folder that holds the topic")
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    schema_args.add_argument(
        "--registry", required=True, help="Parquet table of the registered schemas"
    )
    schema_args.add_argument(
        "--columns",
        required=True,
        help="the source table's columns, such as 'id INT, name STRING'",
    )
    schema_args.add_argument(
        "--key",
        default="id",
        type=_parse_names,
        help="its key columns, separated by commas (default: id)",
    )
    target_group = publish_args.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--to", help="Parquet folder to publish in")
    target_group.add_argument(
        "--to-brokers", help="Kafka bootstrap servers to publish on"
    )

    parser = argparse.ArgumentParser(
        prog="rowtide", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command(
        "capture",
        _run_capture,
        "publish envelopes to one topic per table",
        stream_args,
        schema_args,
        publish_args,
    )
    command.add_argument(
        "--records", required=True, help="Parquet folder of captured records"
    )
    command.add_argument(
        "--snapshot",
        help="Parquet rows of one table, to publish once before only its changes",
    )
    command.add_argument(
        "--snapshot-lsn",
        type=int,
        default=0,
        help="the log position at which they were read",
    )
    command.add_argument("--topic", help="that table's topic")
    command.add_argument(
        "--set-aside", required=True, help="folder for records that cannot be published"
    )

    command = add_command(
        "ingest",
        _run_ingest,
        "land a keyed topic in a table or in text files",
        stream_args,
        topic_args,
        schema_args,
    )
    sink_group = command.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--table", help="a path, or a name in the catalog")
    sink_group.add_argument(
        "--output", help="folder for one text file per two-second window"
    )
    command.add_argument(
        "--pretty", action="store_true", help="write the text with one field per line"
    )
    command.add_argument("--start", choices=START_POLICIES, default="earliest")
    command.add_argument(
        "--lenient",
        action="store_true",
        help="skip undecodable messages instead of failing",
    )

    command = add_command(
        "relay",
        _run_relay,
        "republish a keyed topic's values on a bus",
        stream_args,
        topic_args,
        publish_args,
    )
    command.add_argument("--start", choices=START_POLICIES, default="latest")

    command = add_command(
        "ingest-bus",
        _run_ingest_bus,
        "land a value-only topic in a table",
        stream_args,
        schema_args,
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--bus", help="folder of the bus")
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    command.add_argument("--topic", required=True)
    command.add_argument(
        "--table", required=True, help="a path, or a name in the catalog"
    )
    command.add_argument(
        "--failed-rows", required=True, help="folder for records that the table rejects"
    )

    command = add_command(
        "archive",
        _run_archive,
        "keep a topic's messages in folders by day",
        stream_args,
        topic_args,
    )
    command.add_argument("--to", required=True, help="folder of the archive")

    command = add_command("plan", _run_plan, "run a ready-made plan on a data folder")
    command.add_argument(
        "name", choices=sorted(all_plans()), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--data", required=True, help="the data folder")
    command.add_argument(
        "--to",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
