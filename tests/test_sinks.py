from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit, timestamp_seconds

from rowtide.model import BIGINT, STRING, struct_of
from rowtide.sinks.append_table import AppendTable, open_table
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sinks.window_files import SingleWindowWriter, WindowFiles, WindowWriter
from rowtide.storage import NumberedFiles, SharedPath, new_work_dir
from tests.support.faults import CRASH_MESSAGE, crash_at_step
from tests.support.frames import bag, make_df, session_settings

SCHEMA = struct_of(id=BIGINT, name=STRING)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_append_is_idempotent_per_writer_and_batch(spark, path, rows):
    table = AppendTable(spark, path, SCHEMA)
    assert table.read().count() == 0
    for load_id in (LoadId("a", 0), LoadId("a", 0), LoadId("b", 0)):
        table.append(rows((1, load_id.writer)), load_id)
    assert bag(spark.read.parquet(path)) == bag([(1, "a"), (1, "b")])


@pytest.mark.parametrize("step", [0, 1, 2])
def test_retry_completes_interrupted_append(spark, path, rows, step):
    table = AppendTable(spark, path, SCHEMA, partition_by=["name"])
    batch = [(1, "a/b"), (2, None), (3, "007")]
    with crash_at_step(step), pytest.raises(OSError, match=CRASH_MESSAGE):
        table.append(rows(*batch), LoadId("job", 0))
    table.append(rows(*batch), LoadId("job", 0))
    assert bag(table.read()) == bag(batch)


def test_multi_table_append_commits_rows_from_single_attempt(spark, tmp_path, rows):
    target, quarantine = (
        AppendTable(spark, str(tmp_path / name), SCHEMA) for name in ("landed", "aside")
    )
    with crash_at_step(1), pytest.raises(OSError, match=CRASH_MESSAGE):
        AppendTable.append_together(
            {target: rows((1, "a")), quarantine: rows((2, "b"))}, LoadId("job", 0)
        )
    AppendTable.append_together(
        {target: rows((1, "a"), (2, "b")), quarantine: rows()}, LoadId("job", 0)
    )
    assert (bag(target.read()), bag(quarantine.read())) == (
        bag([(1, "a")]),
        bag([(2, "b")]),
    )


def test_multi_file_append_publishes_all_files(spark, path):
    table = AppendTable(spark, path, SCHEMA)
    table.append(spark.range(0, 100, 1, 100))
    assert len(table.read().inputFiles()) == table.read().count() == 100


def test_latest_numbered_file_is_visible_to_all_readers(spark, path):
    writer, early_reader = (NumberedFiles(SharedPath(spark, path)) for _ in range(2))
    for number in range(12):
        writer.create(number, f"text {number}")
        assert NumberedFiles(SharedPath(spark, path)).latest() == (
            number,
            f"text {number}",
        )
    assert early_reader.latest() == (11, "text 11")
    with pytest.raises(FileExistsError):
        early_reader.create(11, "too late")


@pytest.mark.parametrize("partition_by", [[], ["note"]])
def test_append_preserves_existing_schema_partitioning_and_rows(
    spark, path, rows, partition_by
):
    rows((1, "old")).withColumn("note", lit("kept")).write.partitionBy(
        *partition_by
    ).parquet(path)
    table = AppendTable(spark, path, SCHEMA)
    table.append(rows((2, "new")).select("name", "id"))
    assert bag(table.read()) == bag([(1, "old", "kept"), (2, "new", None)])
    with pytest.raises(ValueError, match="no columns"):
        table.append(rows((3, "wide")).withColumn("other", lit(1)))


def test_catalog_table_is_created_once_and_supports_adding_columns(spark, rows):
    open_table(spark, "landed", SCHEMA).append(rows((1, "a")))
    table = open_table(spark, "landed", struct_of(id=BIGINT))
    table.add_columns(struct_of(ID=STRING, points=BIGINT).fields)
    table.append(rows((2, "b")).withColumn("points", lit(5)))
    assert bag(spark.sql("SELECT * FROM landed")) == bag([(1, "a", None), (2, "b", 5)])


@pytest.mark.parametrize("base_rows", [3, 100_000])
def test_merge_results_are_unaffected_by_compaction(spark, path, rows, base_rows):
    table = VersionedTable(spark, path, SCHEMA, ["id"], max_patches=2)
    table.replace(spark.range(base_rows).withColumn("name", lit("base")))
    initial_df = table.read()
    table.merge(rows((0, "new"), (1, None), (None, "no key")), delete=isnull("name"))
    table.merge(rows((0, "newer")), superseded=rows((0, None), (2, None)))
    is_affected = "id < 3 OR id IS NULL"
    assert bag(table.read().where(is_affected)) == bag([(0, "newer"), (None, "no key")])
    table.merge(rows((1, "back"), (None, "still none")))
    reopened = VersionedTable(spark, path)
    assert bag(reopened.read().where(is_affected)) == bag(
        [(0, "newer"), (1, "back"), (None, "still none")]
    )
    assert (
        reopened.read().count()
        == initial_df.where("name = 'base'").count()
        == base_rows
    )
    # Compaction does not rewrite a large base while the patches are small.
    assert len(reopened.obsolete_folders()) == (4 if base_rows == 3 else 3)


def test_merge_is_atomic_and_idempotent(spark, path, rows):
    table = VersionedTable.holding(rows((1, "old"), (2, "old")), path, ["id"])
    with crash_at_step(0), pytest.raises(OSError, match=CRASH_MESSAGE):
        table.merge(rows((1, "new"), (2, "new")), LoadId("job", 0))
    assert bag(VersionedTable(spark, path).read()) == bag([(1, "old"), (2, "old")])
    table.merge(rows((1, "new"), (2, "new")), LoadId("job", 0))
    table.merge(rows((1, "again")), LoadId("job", 0))
    assert bag(table.read()) == bag([(1, "new"), (2, "new")])


def test_replace_allows_schema_change_but_merge_rejects_it(spark, path, rows):
    VersionedTable.holding(rows((1, "a")), path, ["id"])
    table = VersionedTable.holding(
        rows((2, "b")).withColumn("points", lit(5)), path, ["id"]
    )
    assert bag(VersionedTable(spark, path).read()) == bag([(2, "b", 5)])
    with pytest.raises(ValueError, match="lack the columns"):
        table.merge(rows((3, "c")))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(SimpleNamespace(sparkContext=context, conf={}), "step")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert (
        os.path.dirname(new_work_dir(configured_session, "step"))
        == "hdfs:///shared/rowtide"
    )


def test_window_writer_reads_and_writes_only_current_batch_minute(
    spark, tmp_path, monkeypatch
):
    write_calls = []
    monkeypatch.setattr(
        WindowFiles,
        "write_windows",
        lambda _, df: write_calls.append((df.inputFiles(), df.count())),
    )
    writer = WindowWriter(
        WindowFiles(spark, str(tmp_path / "files")), str(tmp_path / "journal")
    )
    for minute in range(20):
        batch_df = spark.range(10).selectExpr(
            "id", f"timestamp_seconds({60 * minute} + id) AS msg_ts"
        )
        writer.append(batch_df, LoadId("job", minute))
    assert [(len(files), num_lines) for files, num_lines in write_calls] == [
        (1, 10)
    ] * 20


@pytest.mark.parametrize("route", ["by window", "by moment", "as a stream"])
def test_pretty_printed_files_have_one_field_per_line_and_round_trip(
    spark, tmp_path, path, rows, consumer, route
):
    files = WindowFiles(spark, path, pretty=True)
    values = [(1, "blank\n\nline"), (2, None)]
    timestamped_df = rows(*values).withColumn("msg_ts", timestamp_seconds(lit(3)))
    if route == "by window":
        WindowWriter(files, str(tmp_path / "journal")).append(
            timestamped_df, LoadId("job", 0)
        )
    elif route == "by moment":
        SingleWindowWriter(files, 3000).append(rows(*values))
    else:
        timestamped_df.write.parquet(str(tmp_path / "feed"))
        stream_df = spark.readStream.schema(timestamped_df.schema).parquet(
            str(tmp_path / "feed")
        )
        consumer.start(spark, files.stream_writer(files.lines_of(stream_df, "msg_ts")))
    text = "".join(file.read_text() for file in Path(path).rglob("part-*.txt"))
    assert '{\n  "id" : 2,\n  "name" : null\n}\n\n' in text
    assert bag(files.read(SCHEMA)) == bag((2000, *row) for row in values)


def test_small_batch_lookup_skips_most_of_clustered_table(spark, path, rows):
    table = VersionedTable(spark, path, SCHEMA, ["id"], cluster_by="id")
    table.replace(
        spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS id", "'base' AS name")
    )
    table.merge(rows((0, "patched"), (None, "no key")))
    batch_df = rows((None, None), *((key, None) for key in range(0, 1_000_000, 10_000)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read_for(batch_df)
        assert bag((row.name,) for row in matched_df.collect()) == bag(
            [("patched",), ("no key",), *[("base",)] * 99]
        )
    scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    ]
    assert (
        100
        < sum(metric.get().value() for metric in metrics if metric.isDefined())
        < 110_000
    )


def test_updated_row_is_found_only_under_new_clustering_key(spark, path):
    table = VersionedTable(
        spark, path, struct_of(id=BIGINT, parent=BIGINT), ["id"], cluster_by="parent"
    )
    table.replace(spark.range(4).withColumn("parent", lit(1)))
    table.merge(spark.range(1).withColumn("parent", lit(2)))
    batches = (spark.range(parent, parent + 1).toDF("parent") for parent in (1, 2))
    assert [table.read_for(batch_df, ["parent"]).count() for batch_df in batches] == [
        3,
        1,
    ]


def test_append_fails_when_staged_file_is_missing(spark, path, rows, monkeypatch):
    table = AppendTable(spark, path, SCHEMA)
    with crash_at_step(1), pytest.raises(OSError, match=CRASH_MESSAGE):
        table.append(rows((1, "a")), LoadId("job", 0))
    original_exists = SharedPath.exists
    monkeypatch.setattr(
        SharedPath,
        "exists",
        lambda file: "/_staged/" not in file.path and original_exists(file),
    )
    with pytest.raises(FileNotFoundError, match="lost before it was published"):
        table.append(rows((1, "a")), LoadId("job", 0))
