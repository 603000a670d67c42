"""Tests for job input/output invariants and idempotency."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from rowtide.functions.wire import ReaderSchema
from rowtide.jobs import maintenance
from rowtide.jobs.dead_letters import DeadLetterQueue
from rowtide.model import DELIVERY_ID, LINE_SCHEMA, MESSAGE_ID, REGISTRY_SCHEMA
from rowtide.operators import changelog, codec, envelopes, reconcile, topics
from rowtide.plans import transport, transport_sql
from rowtide.plans.dataset import (
    CHANGELOG_COLUMNS,
    CUSTOMERS,
    OUTLET_CUSTOMERS,
    Dataset,
)
from rowtide.plans.warehouse import RETAIN_FROM_MS
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.registry import SchemaRegistry
from rowtide.streaming.ingest import ingest_bus
from tests.support.brute_force import group_by_key
from tests.support.faults import CRASH_MESSAGE, crash_at_step
from tests.support.frames import (
    assert_matches_sql,
    bag,
    make_change_line,
    make_df,
    physical_plan,
)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


def test_every_delivery_is_accepted_rejected_or_dropped(
    spark, data, registry, consumer, at, one_file_per_batch
):
    totals = Counter()
    outputs = {"table": at("table"), "failed_rows_path": at("failed")}
    deliveries_df = data.bus().stream()
    ingest_bus(
        deliveries_df,
        registry,
        CUSTOMERS,
        consumer,
        **outputs,
        report=lambda _, counts: totals.update(counts),
    )
    assert totals.total() == data.read("bus_messages").count()
    assert [totals["accepted"], totals["rejected"]] == [
        spark.read.parquet(path).count() for path in outputs.values()
    ]


def test_unknown_subject_or_version_raises(data, registry):
    with pytest.raises(LookupError, match="no version 9"):
        codec.reencode(data.messages(), registry, CUSTOMERS.value_subject, 9)
    with pytest.raises(LookupError, match="no subject"):
        registry.versions("nothing-value")


def test_large_registry_does_not_affect_results_or_physical_plan(spark, data, registry):
    def run_codecs(schema_registry):
        yield codec.decode_report(
            data.read("bus_messages"),
            schema_registry,
            CHANGELOG_COLUMNS,
            "payload",
            DELIVERY_ID,
        )
        yield codec.encode_records(
            envelopes.flatten(data.read("change_envelopes")), schema_registry, 4
        )
        yield codec.reencode(
            data.messages(), schema_registry, OUTLET_CUSTOMERS.value_subject, 4
        )

    schema_expr = "concat('\"int\"', repeat(' ', IF(id = 10000, 1000000, 0)))"
    unrelated_df = spark.range(10_000, 15_000).selectExpr(
        "id", "concat('other-', id)", "1", schema_expr
    )
    large_registry = SchemaRegistry(
        lambda: data.read("schema_versions").union(unrelated_df)
    )
    assert list(map(bag, run_codecs(large_registry))) == list(
        map(bag, run_codecs(registry))
    )
    plan = physical_plan(next(run_codecs(large_registry)))
    assert "Exchange" not in plan and "schema_json" not in plan


def test_long_unrelated_schema_does_not_fail_stream(
    spark, data, registry, consumer, tmp_path
):
    def decode(deliveries_df, schema_registry):
        return codec.decode_report(
            deliveries_df, schema_registry, CHANGELOG_COLUMNS, "payload", DELIVERY_ID
        )

    unrelated_df = spark.range(10_000, 10_001).selectExpr(
        "id", "'other'", "1", "rpad('\"int\"', 33000)"
    )
    stream_df = decode(
        data.stream("bus_messages"),
        SchemaRegistry(lambda: registry.table.union(unrelated_df)),
    )
    consumer.start(
        spark,
        stream_df.writeStream.format("parquet").option(
            "path", str(tmp_path / "report")
        ),
    )
    assert bag(spark.read.parquet(str(tmp_path / "report"))) == bag(
        decode(data.read("bus_messages"), registry)
    )


def test_reencoding_and_compaction_are_idempotent(data, registry):
    def convert(messages_df):
        converted_df = codec.reencode(
            messages_df, registry, OUTLET_CUSTOMERS.value_subject, 4
        ).where("status = 'converted'")
        return converted_df.select(*MESSAGE_ID, col("converted").alias("msg_value"))

    for transform in (convert, topics.compact):
        first_pass_df = transform(data.messages())
        assert bag(transform(first_pass_df)) == bag(first_pass_df) != bag([])


def test_repartitioning_colocates_keys_and_preserves_order(spark, data_dir):
    rows = sorted(transport.topic_repartition(spark, data_dir).collect())
    original_df = Dataset(spark, data_dir).messages(CUSTOMERS.topic)
    assert bag(row[:2] for row in rows) == bag(
        original_df.select("partition_no", "msg_offset")
    )
    assignments = {
        (row.key_hex, row.new_partition) for row in rows if row.key_hex is not None
    }
    assert len(assignments) == len(dict(assignments))
    assert (
        max(Counter(partition for _, partition in assignments).values())
        <= 2 * len(assignments) / 32 + 10
    )
    for partition, group in group_by_key(rows, lambda row: row.new_partition).items():
        assert 0 <= partition < 32 and sorted(row.new_offset for row in group) == list(
            range(len(group))
        )
    for group in group_by_key(
        rows, lambda row: (row.partition_no, row.new_partition)
    ).values():
        assert group == sorted(group, key=lambda row: row.new_offset)


@pytest.mark.parametrize("block_bits", [0, 1, 2])
def test_offset_gaps_are_independent_of_block_size(data, odd_dir, block_bits):
    assert_matches_sql(
        topics.offset_gaps(data.messages(), block_bits),
        odd_dir,
        transport_sql.TOPIC_OFFSET_GAPS,
    )


def test_dead_letter_replay_is_exactly_once_despite_crashes(spark, data, registry, at):
    deliveries_df = data.read("bus_messages")
    queue = DeadLetterQueue(spark, at("queue"), at("table"), CUSTOMERS.changelog_schema)
    with crash_at_step(1), pytest.raises(OSError, match=CRASH_MESSAGE):
        queue.load(
            deliveries_df,
            SchemaRegistry(lambda: registry.table.where("version_no = 1")),
            LoadId("bus", 0),
        )
    queue.load(deliveries_df, registry, LoadId("bus", 0))
    with crash_at_step(1), pytest.raises(OSError, match=CRASH_MESSAGE):
        queue.replay(SchemaRegistry(lambda: registry.table.where("version_no <= 2")))
    for _ in range(2):
        queue.replay(registry)
    report_df = codec.decode_report(
        deliveries_df.distinct(), registry, CHANGELOG_COLUMNS, "payload"
    )
    assert bag(queue.table.read()) == bag(
        report_df.where("error IS NULL").drop("error", "failed_bytes")
    )
    assert bag(queue.parked().select("final_error", "payload")) == bag(
        report_df.select("error", "failed_bytes").dropna()
    )


def test_backfill_and_merge_are_idempotent(spark, data, registry, at):
    changelog_df = data.read("customer_changelog")
    messages_df = data.messages(CUSTOMERS.topic)
    changelog_table = AppendTable(spark, at("changelog"), CUSTOMERS.changelog_schema)
    changelog_table.append(changelog_df)
    appended_df = maintenance.backfill(
        messages_df, registry, changelog_table, CUSTOMERS
    )
    assert maintenance.backfill(
        messages_df, registry, changelog_table, CUSTOMERS
    ).isEmpty()
    assert bag(changelog_table.read()) == bag(changelog_df) + bag(appended_df)

    replica = maintenance.store_replica(changelog_df, CUSTOMERS, at("replica"))
    assert not maintenance.merge_changes(appended_df, replica, CUSTOMERS).isEmpty()
    assert maintenance.merge_changes(appended_df, replica, CUSTOMERS).isEmpty()
    assert replica.version == 2


def test_in_place_maintenance_preserves_current_state(spark, data, at):
    changelog_df = data.read("customer_changelog")
    table = VersionedTable.holding(changelog_df, at("changelog"))
    maintenance.apply_retention(
        table.read(), CUSTOMERS, RETAIN_FROM_MS, at("changelog")
    )
    assert table.read().count() < changelog_df.count()
    assert bag(changelog.current_state(table.read(), CUSTOMERS)) == bag(
        changelog.current_state(changelog_df, CUSTOMERS)
    )

    erased_df = maintenance.erase_deleted(
        changelog_df, CUSTOMERS, at("erased"), at("record")
    ).read()
    assert bag(
        maintenance.erase_deleted(
            erased_df, CUSTOMERS, at("erased"), at("record")
        ).read()
    ) == bag(erased_df)
    assert bag(VersionedTable(spark, at("record")).read()) == bag(
        erased_df.where("erased").groupBy("id").count()
    )

    deduplicated_df = maintenance.deduplicate_changelog(
        changelog_df, CUSTOMERS, at("cleaned"), at("unplaced")
    ).read()
    invalid_df = VersionedTable(spark, at("unplaced")).read()
    assert (
        deduplicated_df.agg(F.sum("copies")).first()[0] + invalid_df.count()
        == changelog_df.count()
    )


def test_repaired_replica_digests_match_source(data):
    source_df = data.read("source_customers")
    replica_df = changelog.current_state(
        data.read("customer_changelog"), CUSTOMERS
    ).select(source_df.columns)
    repairs_df = reconcile.compute_repairs(replica_df, source_df, CUSTOMERS)
    repaired_df = replica_df.join(repairs_df, "id", "left_anti").union(
        repairs_df.where("repair_op <> 'd'").select(source_df.columns)
    )
    digests = [
        bag(reconcile.range_digests(df, CUSTOMERS, 100))
        for df in (source_df, repaired_df, source_df.fillna(""))
    ]
    assert digests[0] == digests[1] != digests[2]


def test_replica_is_empty_when_all_rows_are_deleted(spark, at):
    lines = [
        make_change_line(1, "items", "c", id=1, label="a"),
        make_change_line(2, "items", "d", id=1, label="a"),
    ]
    for num_lines, expected in ((1, [(1, "a", 1, None)]), (2, [])):
        replicas = maintenance.write_replicas(
            make_df(spark, lines[:num_lines], LINE_SCHEMA), at("replicas")
        )
        assert bag(replicas["db.app.items"].read()) == bag(expected)
