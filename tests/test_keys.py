"""Tests for tables whose primary keys differ in name, type and column count, using a synthetic change feed."""

from __future__ import annotations

import pytest

from rowtide.model import BIGINT, LINE_SCHEMA, STRING, SourceTable, struct_of
from rowtide.operators.changelog import current_state
from rowtide.operators.skew import greatest_per_key
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.files import stream_parquet
from rowtide.sources.json_envelopes import parse_lines
from rowtide.storage import ScratchDir
from rowtide.streaming import replicas
from rowtide.streaming.json_ingest import ingest_tables
from rowtide.streaming.replicas import maintain_replicas
from tests.support.faults import run_with_crashes
from tests.support.frames import add_parquet_file, bag, make_change_line

STOCK = SourceTable(
    "db.app.stock", struct_of(shop=BIGINT, item=BIGINT, units=BIGINT), ("shop", "item")
)
CODES = SourceTable("db.app.codes", struct_of(code=STRING, label=STRING), "code")

FIRST_BATCH = [
    make_change_line(1, "stock", "c", shop=1, item=1, units=5),
    make_change_line(2, "stock", "c", shop=1, item=2, units=6),
    make_change_line(4, "stock", "d", shop=1, item=1),
    make_change_line(5, "codes", "c", code="a", label="old"),
]
SECOND_BATCH = [
    make_change_line(3, "stock", "u", shop=1, item=1, units=9),
    make_change_line(6, "codes", "u", code="a", label="new"),
    make_change_line(7, "stock", "c", shop=1, units=7),
]
EXPECTED_CURRENT_ROWS = [bag([(1, 2, 6)]), bag([("a", "new")])]


@pytest.fixture
def tables(tmp_path):
    return {str(tmp_path / table.topic): table for table in (STOCK, CODES)}


def test_ingests_tables_with_different_keys_from_one_stream(
    spark, tables, consumer, tmp_path
):
    add_parquet_file(tmp_path / "feed", FIRST_BATCH + SECOND_BATCH, LINE_SCHEMA)
    lines_df = stream_parquet(spark, str(tmp_path / "feed"), LINE_SCHEMA)
    ingest_tables(lines_df, tables, consumer, set_aside_path=str(tmp_path / "aside"))
    states = [
        current_state(spark.read.parquet(path), table).select(table.row.names)
        for path, table in tables.items()
    ]
    assert list(map(bag, states)) == EXPECTED_CURRENT_ROWS
    assert bag(
        spark.read.parquet(str(tmp_path / "aside")).select("line_no", "reason")
    ) == bag([(7, "bad_line")])


def test_replicas_recover_from_crashes_and_ignore_stale_changes(
    spark, tables, consumer, tmp_path
):
    def run():
        changes_df = parse_lines(
            stream_parquet(spark, str(tmp_path / "feed"), LINE_SCHEMA), key=None
        )
        maintain_replicas(
            changes_df, tables, consumer, set_aside_path=str(tmp_path / "aside")
        )

    for batch in (FIRST_BATCH, SECOND_BATCH):
        add_parquet_file(tmp_path / "feed", batch, LINE_SCHEMA)
        run_with_crashes(run)
    assert [
        bag(VersionedTable(spark, path).read().select(table.row.names))
        for path, table in tables.items()
    ] == EXPECTED_CURRENT_ROWS
    assert bag(
        spark.read.parquet(str(tmp_path / "aside")).select("lsn", "reason")
    ) == bag([(7, "null_key")])


@pytest.fixture
def replicate(spark, tables, consumer, tmp_path):
    def run(batch):
        add_parquet_file(tmp_path / "feed", batch, LINE_SCHEMA)
        changes_df = parse_lines(
            stream_parquet(spark, str(tmp_path / "feed"), LINE_SCHEMA), key=None
        )
        return maintain_replicas(
            changes_df, tables, consumer, set_aside_path=str(tmp_path / "aside")
        )

    return run


def test_batch_is_read_once_for_all_replicas(replicate):
    assert sum(
        progress.numInputRows for progress in replicate(FIRST_BATCH).recentProgress
    ) == len(FIRST_BATCH)


def test_typed_batch_is_scanned_only_for_key_ranges_and_ranking(
    spark, replicate, monkeypatch
):
    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_scanned.add(record_batch.num_rows)
            yield record_batch

    def count_scans(batch):
        rows_scanned.value = 0
        replicate(batch)
        return rows_scanned.value / len(batch)

    rows_scanned = spark.sparkContext.accumulator(0)
    original_store = ScratchDir.store
    monkeypatch.setattr(
        ScratchDir,
        "store",
        lambda scratch, df: original_store(scratch, df).mapInArrow(
            count_rows, df.schema
        ),
    )
    monkeypatch.setattr("rowtide.operators.skew.MAX_BROADCAST_ROWS", 0)
    snapshot = [
        make_change_line(1, "stock", "r", shop=shop, item=1, units=5)
        for shop in range(20)
    ]
    assert [count_scans(snapshot[:10]), count_scans(snapshot[10:])] == [1, 2]


def test_handles_batches_with_no_changes_no_deletes_or_missing_tables(
    spark, tables, replicate, tmp_path
):
    def replicate_and_read(batch):
        replicate(batch)
        return [
            bag(VersionedTable(spark, path).read().select(table.row.names))
            for path, table in tables.items()
        ]

    def read_rejection_reasons():
        return sorted(
            row.reason for row in spark.read.parquet(str(tmp_path / "aside")).collect()
        )

    insert_event = FIRST_BATCH[0]
    delete_event = FIRST_BATCH[2]
    invalid_events = [
        make_change_line(8, "stock", "d", shop=1),
        make_change_line(9, "other", "c", shop=1, item=1),
    ]
    assert (
        replicate_and_read([]) == [bag([]), bag([])] and read_rejection_reasons() == []
    )
    assert replicate_and_read([delete_event, delete_event]) == [bag([]), bag([])]
    assert replicate_and_read([insert_event, FIRST_BATCH[1], FIRST_BATCH[1]]) == [
        EXPECTED_CURRENT_ROWS[0],
        bag([]),
    ]
    assert replicate_and_read(invalid_events) == [EXPECTED_CURRENT_ROWS[0], bag([])]
    assert replicate_and_read(
        [SECOND_BATCH[1]]
    ) == EXPECTED_CURRENT_ROWS and read_rejection_reasons() == [
        "null_key",
        "unknown_table",
    ]


def test_large_batch_is_ranked_only_against_stored_changes_that_could_supersede_it(
    spark, replicate, tmp_path, monkeypatch
):
    def make_change(lsn, op, shop, units=None):
        return make_change_line(lsn, "stock", op, shop=shop, item=1, units=units)

    def spy_greatest_per_key(df, keys, order):
        if keys == STOCK.keys:
            stored_candidates.append(bag(df.where("_stored").select("shop", "units")))
        return greatest_per_key(df, keys, order)

    stored_candidates = []
    monkeypatch.setattr(replicas, "greatest_per_key", spy_greatest_per_key)
    monkeypatch.setattr("rowtide.operators.skew.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("rowtide.functions.frames.MAX_FETCHED_VALUES", 2)
    replicate([make_change(1, "r", shop, 5) for shop in range(10)])
    replicate(
        [make_change(3, "u", 0, 6), make_change(3, "u", 1, 6), make_change(3, "d", 2)]
    )
    replicate(
        [
            make_change(2, "u", 0, 9),
            make_change(3, "u", 1, 7),
            make_change(2, "u", 2, 9),
            make_change(1, "r", 3, 4),
        ]
    )
    assert not stored_candidates[1]
    assert stored_candidates[2] == bag([(0, 6), (1, 6), (2, None), (3, 5)])
    current_df = (
        VersionedTable(spark, str(tmp_path / STOCK.topic))
        .read()
        .select("shop", "units")
    )
    assert bag(current_df) == bag(
        [(0, 6), (1, 7), *((shop, 5) for shop in range(3, 10))]
    )
