"""Tests for starting offsets, strict ingestion and windowed file output, using synthetic messages."""

from __future__ import annotations

import json
import time
from collections import Counter
from datetime import timedelta

import pytest

from rowtide.cli import main
from rowtide.jobs.dead_letters import DeadLetterQueue
from rowtide.jobs.maintenance import compact_window_files
from rowtide.jobs.topics import load_subject
from rowtide.model import (
    BIGINT,
    COMMIT_SCHEMA,
    DAY_MS,
    MESSAGE_SCHEMA,
    REGISTRY_SCHEMA,
    struct_of,
)
from rowtide.operators.codec import decode_lenient
from rowtide.operators.positions import start_positions
from rowtide.operators.topics import to_deliveries
from rowtide.operators.volume import control_totals_per_minute
from rowtide.plans import ingest
from rowtide.plans.dataset import CHANGELOG_COLUMNS, CUSTOMERS, Dataset
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sinks.window_files import WindowFiles
from rowtide.sources.registry import SchemaRegistry
from rowtide.sources.topics import (
    FileTopic,
    KafkaTopic,
    NoSavedPosition,
    from_kafka,
    to_kafka,
)
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.ingest import (
    ingest_by_processing_time,
    ingest_evolving,
    ingest_topic,
)
from rowtide.streaming.late_data import count_with_cutoff, cutoff_report
from rowtide.streaming.monitors import (
    DECODE_METRICS,
    count_decoding,
    count_operations,
    observe_decoding,
)
from rowtide.streaming.relay_match import match_messages_to_deliveries, sightings
from rowtide.streaming.transport import archive, relay, resume_group, resume_relay
from tests.support.brute_force import BruteForce
from tests.support.faults import CRASH_MESSAGE, crash_after_each_write, run_with_crashes
from tests.support.frames import add_parquet_file, bag, make_df
from tests.support.plain_avro import EPOCH, encode_message

CHANGE = {
    "id": 1,
    "first_name": 'A\n"b"',
    "last_name": "",
    "email": "é",
    "__op": "u",
    "__source_ts_ms": 5,
    "__lsn": 8,
}


def make_kafka_message(offset, value=b"v", at_ms=0, partition=0):
    timestamp = None if at_ms is None else EPOCH + timedelta(milliseconds=at_ms)
    return CUSTOMERS.topic, partition, offset, b"k", value, timestamp, 0


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"), CUSTOMERS.topic)


@pytest.fixture
def send(topic):
    return lambda *messages: add_parquet_file(topic.path, messages, MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def schemas(odd_dir):
    return BruteForce(odd_dir).schemas


@pytest.fixture
def change(schemas):
    return lambda schema_id=4, **fields: encode_message(
        {**CHANGE, **fields}, schema_id, schemas
    )


def test_latest_offsets_are_resolved_only_on_first_start(
    spark, topic, send, consumer, tmp_path
):
    bus_path = str(tmp_path / "bus")
    send(make_kafka_message(5, b"before"))
    relay(topic, bus_path, consumer)
    send(
        make_kafka_message(6, b"while stopped"),
        make_kafka_message(7, None),
        make_kafka_message(8, b""),
        make_kafka_message(0, b"new partition", partition=1),
    )
    for _ in range(2):
        relay(topic, bus_path, consumer)
    relayed = [row.payload for row in AppendTable(spark, bus_path).read().collect()]
    assert sorted(relayed) == [b"", b"new partition", b"while stopped"]


def test_missing_topic_is_treated_as_empty(spark, topic, send, consumer, tmp_path):
    bus_path = str(tmp_path / "bus")
    relay(topic, bus_path, consumer, "largest")
    assert AppendTable(spark, bus_path).read().count() == 0
    send(make_kafka_message(0))
    relay(topic, bus_path, consumer, "largest")
    assert AppendTable(spark, bus_path).read().count() == 1


def test_error_policy_requires_saved_offsets(topic, send, consumer, tmp_path):
    send(make_kafka_message(0))
    with pytest.raises(NoSavedPosition):
        topic.stream(consumer, "error")
    with pytest.raises(ValueError, match="start must be"):
        topic.stream(consumer, "sometime")
    relay(topic, str(tmp_path / "bus"), consumer, "smallest")
    relay(topic, str(tmp_path / "bus"), consumer, "error")


@pytest.mark.parametrize("partition_by", [[], ["topic"]])
def test_consumer_can_start_before_producer(spark, topic, tmp_path, partition_by):
    query = relay(
        topic,
        str(tmp_path / "bus"),
        Consumer("live", str(tmp_path), "100 milliseconds"),
    )
    try:
        topic_table = AppendTable(spark, topic.path, MESSAGE_SCHEMA, partition_by)
        for offset in range(2):
            topic_table.append(
                make_df(spark, [make_kafka_message(offset)], MESSAGE_SCHEMA)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert bag(AppendTable(spark, str(tmp_path / "bus")).read()) == bag(
        (n, topic.name, b"v", EPOCH) for n in range(2)
    )


def test_relay_does_not_deduplicate_identical_payloads(
    spark, topic, send, change, registry, consumer
):
    send(
        *(
            make_kafka_message(offset, change(), partition=partition)
            for offset in (-1, 0, 1, 2**53)
            for partition in range(3)
        )
    )
    bus_path, dlq_path, table_path = map(
        consumer.state_path, ("bus", "parked", "table")
    )
    run_with_crashes(lambda: relay(topic, bus_path, consumer, "earliest"))
    deliveries = AppendTable(spark, bus_path).read()
    assert bag(deliveries) == bag(to_deliveries(topic.read()))

    dlq = DeadLetterQueue(spark, dlq_path, table_path, CUSTOMERS.changelog_schema)
    dlq.load(deliveries, SchemaRegistry(lambda: registry.table.limit(0)))
    dlq.replay(registry)
    assert bag(dlq.table.read()) == bag([CHANGE] * 12)
    assert bag(
        match_messages_to_deliveries(sightings(topic.read(), deliveries), 1).select(
            "publishes"
        )
    ) == bag([(12,)] * 12)
    with pytest.raises(Exception, match="no message_id"):
        dlq.load(deliveries.replace(0, None, "message_id"), registry)


def test_consumer_group_commits_offsets_and_resumes_without_duplicates(
    spark, topic, send, consumer, tmp_path
):
    commit_rows = [
        (1, "test", 0, 9),
        (2, "test", 0, 2),
        (3, "other", 0, 0),
        (4, "test", 5, 70),
    ]
    commits = make_df(
        spark,
        [
            (commit_no, group, topic.name, *position, EPOCH)
            for commit_no, group, *position in commit_rows
        ],
        COMMIT_SCHEMA,
    )
    send(
        make_kafka_message(1),
        make_kafka_message(2),
        make_kafka_message(4),
        make_kafka_message(0, partition=1),
    )
    for _ in range(2):
        resume_group(topic, commits, str(tmp_path / "received"), consumer)
    assert bag(
        spark.read.parquet(str(tmp_path / "received")).select("msg_offset")
    ) == bag([(2,), (4,), (0,)])
    offsets = VersionedTable(spark, consumer.state_path("offsets")).read()
    assert bag(offsets.drop("topic")) == bag([(0, 5), (1, 1), (5, 70)])


@pytest.mark.parametrize("policy", ["earliest", "latest", "error"])
def test_out_of_range_offset_handling_matches_start_positions_report(
    spark, topic, send, consumer, policy
):
    committed_offsets = [4, 5, 6, 8, 9]
    send(
        *(
            make_kafka_message(offset, bytes([partition]), partition=partition)
            for partition in range(6)
            for offset in (5, 6, 7)
        )
    )
    commits = make_df(
        spark,
        [
            (n, "g", topic.name, n, offset, EPOCH)
            for n, offset in enumerate(committed_offsets)
        ],
        COMMIT_SCHEMA,
    )
    bus_path = consumer.state_path("bus")
    if policy == "error":
        with pytest.raises(NoSavedPosition, match="partition 0"):
            resume_relay(topic, commits, bus_path, consumer, policy)
        return
    for _ in range(2):
        resume_relay(topic, commits, bus_path, consumer, policy)
    received_counts = Counter(
        row.payload[0] for row in AppendTable(spark, bus_path).read().collect()
    )
    report = (
        start_positions(topic.read(), commits)
        .where(f"policy = '{policy}'")
        .orderBy("partition_no")
        .collect()
    )
    expected = {"earliest": [3, 3, 2, 0, 3, 3], "latest": [0, 3, 2, 0, 0, 0]}[policy]
    assert (
        [received_counts[partition] for partition in range(6)]
        == [row.messages_to_read for row in report]
        == expected
    )


def test_archive_can_be_replayed_as_topic(spark, topic, send, tmp_path):
    messages = [
        make_kafka_message(0, at_ms=-1),
        make_kafka_message(1, None),
        make_kafka_message(2, at_ms=None),
    ]
    send(*messages)
    archive(
        topic, str(tmp_path / "first"), Consumer("first", str(tmp_path / "consumers"))
    )
    archived_topic = FileTopic(spark, str(tmp_path / "first"), topic.name)
    archive(
        archived_topic,
        str(tmp_path / "second"),
        Consumer("second", str(tmp_path / "consumers")),
    )
    assert bag(FileTopic(spark, str(tmp_path / "second")).read()) == bag(messages)
    day_partitions = {
        path.name for path in (tmp_path / "first" / f"topic={topic.name}").iterdir()
    }
    assert day_partitions == {
        "msg_day=1969-12-31",
        "msg_day=1970-01-01",
        "msg_day=none",
    }


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        (None, "null_value"),
        ({"schema_id": 8}, "missing_field last_name"),
        ({"email": None}, "null_field email"),
        ({"schema_id": 7}, "wrong_type id"),
    ],
)
def test_strict_ingest_reports_invalid_message_and_writes_no_rows(
    spark, topic, send, change, registry, consumer, fields, complaint
):
    table_path = consumer.state_path("table")
    send(
        make_kafka_message(0, change()),
        make_kafka_message(41, fields and change(**fields), partition=3),
    )
    with pytest.raises(Exception, match=f"partition 3, offset 41: {complaint}"):
        ingest_topic(topic, registry, CUSTOMERS, consumer, table=table_path)
    assert AppendTable(spark, table_path).read().count() == 0


def test_writes_one_file_per_window_despite_late_messages_and_crashes(
    spark, topic, send, change, registry, consumer, tmp_path
):
    files = WindowFiles(spark, str(tmp_path / "files"))
    for timestamps_ms in ([-1, 0, 2000, None], [1999, None, 60_000]):
        send(
            *(
                make_kafka_message(offset, change(), at_ms)
                for offset, at_ms in enumerate(timestamps_ms)
            )
        )
        run_with_crashes(
            lambda: ingest_topic(
                topic, registry, CUSTOMERS, consumer, table="unused", output=files
            )
        )
    window_starts = [-2000, 0, 0, 2000, 60_000, None, None]
    assert bag(files.read(CUSTOMERS.changelog_schema)) == bag(
        (window_start, *CHANGE.values()) for window_start in window_starts
    )
    assert [
        len(list(window_dir.glob("part-*")))
        for window_dir in (tmp_path / "files").glob("window*")
    ] == [1] * 5
    assert not spark.catalog.tableExists("unused")

    for minutes in (None, [0]):
        compacted = compact_window_files(
            files, CUSTOMERS.changelog_schema, str(tmp_path / "minutes"), minutes
        )
        totals = control_totals_per_minute(compacted, CUSTOMERS).select(
            "minute_start_ms", "windows", "row_count", "text_bytes"
        )
        assert bag(totals) == bag(
            [(-60_000, 1, 1, 7), (0, 2, 3, 21), (60_000, 1, 1, 7), (None, 0, 2, 14)]
        )


def test_processing_time_windows_use_wall_clock(
    spark, topic, send, change, registry, consumer, tmp_path
):
    files = WindowFiles(spark, str(tmp_path / "files"))
    send(make_kafka_message(0, change()), make_kafka_message(1, b"damaged"))
    started_at_ms = time.time() * 1000
    for _ in range(2):
        ingest_by_processing_time(
            topic, registry, CUSTOMERS, consumer, files=files, strict=False
        )
    ((window_start, *row),) = files.read(CUSTOMERS.changelog_schema).collect()
    assert (
        window_start % 2000 == 0
        and started_at_ms - 2000 < window_start <= time.time() * 1000
    )
    assert row == list(CHANGE.values())
    skipped = AppendTable(spark, consumer.state_path("skipped")).read()
    assert bag(skipped) == bag([(*make_kafka_message(1, b"damaged"), "bad_marker")])


@pytest.mark.parametrize("plan", [ingest.stream_wall_clock_windows])
def test_strict_plan_fails_on_single_null_value(
    spark, change, registry, tmp_path, plan
):
    add_parquet_file(
        tmp_path / "topic_messages.parquet",
        [make_kafka_message(0, change()), make_kafka_message(7, None)],
        MESSAGE_SCHEMA,
    )
    add_parquet_file(
        tmp_path / "schema_versions.parquet", registry.table.collect(), REGISTRY_SCHEMA
    )
    with pytest.raises(Exception, match="partition 0, offset 7: null_value"):
        plan(spark, str(tmp_path)).count()


def test_schema_evolution_adds_new_columns(
    spark, topic, send, change, schemas, consumer, tmp_path
):
    registry = SchemaRegistry.at(spark, str(tmp_path / "registry"))
    outputs = {
        "table": str(tmp_path / "table"),
        "quarantine_path": str(tmp_path / "quarantine"),
    }
    for version_no, schema_id in enumerate([4, 9], start=1):
        registry_row = (
            schema_id,
            CUSTOMERS.value_subject,
            version_no,
            json.dumps(schemas[schema_id]),
        )
        add_parquet_file(tmp_path / "registry", [registry_row], REGISTRY_SCHEMA)
        send(make_kafka_message(version_no, change(schema_id, id=version_no, points=7)))
        ingest_evolving(topic, registry, CUSTOMERS, consumer, **outputs)
    ingested = AppendTable(spark, outputs["table"]).read()
    assert ingested.dtypes[-2:] == [("points", "bigint"), ("verified", "boolean")]
    assert bag(ingested.select("id", "points", "verified")) == bag(
        [(1, None, None), (2, 7, False)]
    )


def test_query_progress_reports_decode_metrics_per_batch(
    topic, send, change, registry, consumer, one_file_per_batch, tmp_path
):
    send(
        make_kafka_message(0, change()),
        make_kafka_message(1, None),
        make_kafka_message(2, b""),
    )
    send(make_kafka_message(3, change()))
    query = consumer.start(
        topic.spark,
        observe_decoding(topic.stream(consumer), registry).writeStream.format("noop"),
    )
    observed_counts = [
        progress.observedMetrics[DECODE_METRICS] for progress in query.recentProgress
    ]
    assert bag(observed_counts) == bag([(3, 1, 1), (1, 1, 0)])

    metrics_consumer = Consumer("counter", str(tmp_path))
    reported_counts = []
    count_decoding(
        topic.stream(metrics_consumer),
        registry,
        str(tmp_path / "counts"),
        metrics_consumer,
        lambda _, counts: reported_counts.append(counts),
    )
    assert bag(reported_counts) == bag(observed_counts)


def test_running_streams_pick_up_newly_registered_schema(
    spark, topic, change, schemas, tmp_path
):
    def register_schema(schema_id):
        registry_row = (
            schema_id,
            CUSTOMERS.value_subject,
            schema_id,
            json.dumps(schemas[schema_id]),
        )
        add_parquet_file(tmp_path / "registry", [registry_row], REGISTRY_SCHEMA)

    register_schema(4)
    registry = SchemaRegistry.at(spark, str(tmp_path / "registry"))
    files = WindowFiles(spark, str(tmp_path / "files"))
    ingest_consumer, decode_consumer, operations_consumer = (
        Consumer(name, str(tmp_path), "100 milliseconds") for name in "abc"
    )
    queries = [
        ingest_by_processing_time(
            topic, registry, CUSTOMERS, ingest_consumer, files=files, strict=False
        ),
        count_decoding(
            topic.stream(decode_consumer),
            registry,
            str(tmp_path / "outcomes"),
            decode_consumer,
        ),
        count_operations(
            to_deliveries(topic.stream(operations_consumer)),
            registry,
            str(tmp_path / "operations"),
            operations_consumer,
        ),
    ]
    try:
        register_schema(9)
        AppendTable(spark, topic.path, MESSAGE_SCHEMA).append(
            make_df(spark, [make_kafka_message(0, change(9))], MESSAGE_SCHEMA)
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert files.read(CUSTOMERS.changelog_schema).count() == 1
    assert (
        AppendTable(spark, str(tmp_path / "outcomes")).read().first().outcome
        == "decoded"
    )
    assert (
        VersionedTable(spark, str(tmp_path / "operations")).read().first().updates == 1
    )


def test_evicts_closed_windows_from_state_and_retains_late_messages(
    spark, topic, send, consumer, tmp_path
):
    paths = {
        f"{name}_path": str(tmp_path / name) for name in ("closed", "open", "late")
    }
    for timestamps_ms in ([0, 1999, 2000, 7000], [1999, 2001, None, 9000]):
        send(
            *(
                make_kafka_message(offset, at_ms=at_ms)
                for offset, at_ms in enumerate(timestamps_ms)
            )
        )
        run_with_crashes(
            lambda: count_with_cutoff(
                topic.stream(consumer), consumer, lateness_ms=5000, **paths
            )
        )
    count_columns = ["window_start_ms", "messages"]
    assert bag(
        AppendTable(spark, paths["closed_path"]).read().select(count_columns)
    ) == bag([(0, 2), (2000, 2)])
    assert bag(
        VersionedTable(spark, paths["open_path"]).read().select(count_columns)
    ) == bag([(6000, 1), (8000, 1)])
    assert bag(FileTopic(spark, paths["late_path"]).read()) == bag(
        [make_kafka_message(0, at_ms=1999), make_kafka_message(2, at_ms=None)]
    )
    expected = [
        (0, 2, 1, True),
        (2000, 2, 0, True),
        (6000, 1, 0, False),
        (8000, 1, 0, False),
        (None, 0, 1, True),
    ]
    assert bag(cutoff_report(spark, **paths).drop("topic")) == bag(expected)


def test_future_timestamps_and_other_topics_do_not_close_windows(
    spark, topic, send, consumer, tmp_path
):
    paths = {
        f"{name}_path": str(tmp_path / name) for name in ("closed", "open", "late")
    }
    future_message = make_kafka_message(1, at_ms=400 * DAY_MS)
    other_topic_message = ("other", *make_kafka_message(0, at_ms=3_600_000)[1:])
    for messages in (
        [make_kafka_message(0), future_message, other_topic_message],
        [future_message],
        [make_kafka_message(2, at_ms=1000)],
    ):
        send(*messages)
        count_with_cutoff(
            FileTopic(spark, topic.path).stream(consumer),
            consumer,
            lateness_ms=5000,
            **paths,
        )
    expected = [(0, 2, 0, False), (3_600_000, 1, 0, False), (400 * DAY_MS, 0, 2, True)]
    assert bag(cutoff_report(spark, **paths).drop("topic")) == bag(expected)


def test_cutoff_does_not_advance_between_micro_batches_of_same_run(
    spark, topic, send, consumer, tmp_path, one_file_per_batch
):
    paths = {
        f"{name}_path": str(tmp_path / name) for name in ("closed", "open", "late")
    }
    send(make_kafka_message(0, at_ms=60_000))
    send(make_kafka_message(1), make_kafka_message(2, at_ms=None))
    # Crash after each of the two micro-batches, then after the run writes its first result.
    for _ in range(3):
        with crash_after_each_write(), pytest.raises(Exception, match=CRASH_MESSAGE):
            count_with_cutoff(
                topic.stream(consumer), consumer, lateness_ms=5000, **paths
            )
    send(make_kafka_message(3))
    count_with_cutoff(topic.stream(consumer), consumer, lateness_ms=5000, **paths)
    expected = [(0, 1, 1, True), (60_000, 1, 0, False), (None, 0, 1, True)]
    assert bag(cutoff_report(spark, **paths).drop("topic")) == bag(expected)


def test_registry_loads_from_schemas_topic(spark):
    def make_schema_message(offset, subject, version, **fields):
        key = {"keytype": "SCHEMA", "subject": subject, "version": version}
        value = (
            json.dumps({**key, "schema": '"int"', **fields}).encode()
            if fields
            else None
        )
        return "_schemas", 0, offset, json.dumps(key).encode(), value, None, -1

    messages = [
        ("_schemas", 0, 0, b'{"keytype": "NOOP"}', None, None, -1),
        make_schema_message(1, "a-value", 1, id=1),
        make_schema_message(2, "a-value", 2, id=2),
        make_schema_message(3, "a-value", 2),
        make_schema_message(4, "b-value", 1, id=1),
        make_schema_message(5, "c-value", 1, id=3, schemaType="PROTOBUF"),
    ]
    registry = SchemaRegistry.from_log(lambda: make_df(spark, messages, MESSAGE_SCHEMA))
    assert bag(registry.table) == bag(
        [(1, "a-value", 1, '"int"'), (1, "b-value", 1, '"int"')]
    )


def test_kafka_reader_options_and_column_mapping(spark, consumer):
    kafka_topic = KafkaTopic(
        spark, "broker.example:9092", "a.b.c", {"minPartitions": "64"}
    )
    options = kafka_topic.reader_options(consumer, "largest")
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["minPartitions"],
    ) == ("a.b.c", "latest", "64")
    with pytest.raises(NoSavedPosition):
        kafka_topic.reader_options(consumer, "error")
    records = spark.sql(
        f"""SELECT x'6b' AS key, x'76' AS value, '{CUSTOMERS.topic}' AS topic, 0 AS partition, 3L AS offset,
                   timestamp_millis(0) AS timestamp, 0 AS timestampType"""
    )
    assert bag(from_kafka(records)) == bag([make_kafka_message(3)])
    assert bag(to_kafka(from_kafka(records))) == bag(
        records.select("topic", "key", "value")
    )
    shuffled = make_df(
        spark,
        [make_kafka_message(offset, bytes([offset])) for offset in range(20)],
        MESSAGE_SCHEMA,
    ).repartition(5)
    assert [row.value[0] for row in to_kafka(shuffled).collect()] == list(range(20))


def test_cli_direct_and_relayed_ingest_produce_same_rows(spark, sample_dir, tmp_path):
    def run_cli(command, **options):
        options = {
            "consumer": command,
            "checkpoints": tmp_path / "consumers",
            **options,
        }
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    columns = "id INT, first_name STRING, last_name STRING, email STRING"
    schema_options = {
        "registry": f"{sample_dir}/schema_versions.parquet",
        "columns": columns,
    }
    topic_options = {"topic": "shop.sales.leads", "messages": tmp_path / "topics"}
    records_path = f"{sample_dir}/change_envelopes.parquet"
    run_cli(
        "capture",
        records=records_path,
        to=topic_options["messages"],
        set_aside=tmp_path / "aside",
        **schema_options,
    )
    run_cli("ingest", table=tmp_path / "direct", **topic_options, **schema_options)
    run_cli("relay", to=tmp_path / "bus", start="earliest", **topic_options)
    outputs = {"table": tmp_path / "relayed", "failed_rows": tmp_path / "failed"}
    run_cli(
        "ingest-bus",
        bus=tmp_path / "bus",
        topic=topic_options["topic"],
        **outputs,
        **schema_options,
    )
    direct_rows = bag(spark.read.parquet(str(tmp_path / "direct")))
    assert direct_rows and direct_rows == bag(
        spark.read.parquet(str(tmp_path / "relayed"))
    )


def test_load_subject_reports_value_incompatible_with_column_type(
    spark, change, registry, tmp_path
):
    messages = make_df(spark, [make_kafka_message(0, change())], MESSAGE_SCHEMA)
    subject = registry.table.where("schema_id = 4").first().subject
    load_subject(
        messages,
        registry,
        subject,
        struct_of(email=BIGINT),
        str(tmp_path / "table"),
        str(tmp_path / "bad"),
    )
    assert bag(spark.read.parquet(str(tmp_path / "table"))) == bag(
        [(0, 0, None, "email")]
    )


def test_capture_command_publishes_initial_snapshot(spark, sample_dir, tmp_path):
    tables = {
        "records": "change_envelopes",
        "registry": "schema_versions",
        "snapshot": "source_customers",
    }
    options = [
        f"--{name}={sample_dir}/{table}.parquet" for name, table in tables.items()
    ]
    options += [
        f"--{name}={tmp_path / name}" for name in ("checkpoints", "to", "set-aside")
    ]
    columns = "id INT, first_name STRING, last_name STRING, email STRING"
    for _ in range(2):
        main(
            [
                "capture",
                "--consumer=capture",
                f"--topic={CUSTOMERS.topic}",
                f"--columns={columns}",
                *options,
            ]
        )
    dataset = Dataset(spark, sample_dir)
    decoded = decode_lenient(
        FileTopic(spark, str(tmp_path / "to")).read(),
        dataset.registry(),
        CHANGELOG_COLUMNS,
    )
    assert (
        decoded.count()
        > decoded.where("__lsn = 0").count()
        == decoded.where("__lsn = 0").distinct().count()
        > 0
    )
