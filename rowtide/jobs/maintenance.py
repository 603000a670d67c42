"""Maintenance jobs for ingested tables: deduplication, retention, erasure, backfill, merge and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import StructType

from rowtide.functions.columns import floor_to, is_delete
from rowtide.functions.wire import ReaderSchema
from rowtide.model import LSN, MINUTE_MS, OP, SOURCE_TS, SourceTable
from rowtide.operators import changelog as changelogs
from rowtide.operators.codec import decode_lenient
from rowtide.operators.discovery import discover_columns, infer_field_types
from rowtide.operators.reconcile import find_missing_changes, filter_newer_than_stored
from rowtide.operators.relations import latest_changes_per_row
from rowtide.session import unless_set
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sinks.window_files import WINDOW_COLUMN, WindowFiles
from rowtide.sources.json_envelopes import parse_changes
from rowtide.sources.registry import SchemaRegistry
from rowtide.storage import ScratchDir, materialize

# Most tables are small, so write several concurrently to keep the cluster utilized.
TABLES_AT_ONCE = 8


def deduplicate_changelog(
    changelog_df: DataFrame, table: SourceTable, path: str, quarantine_path: str
) -> VersionedTable:
    """Write deduplicated changes to ``path``, and rows missing a key or LSN to ``quarantine_path``."""
    VersionedTable.holding(
        changelog_df.where(~changelogs.has_key_and_lsn(table)), quarantine_path
    )
    return VersionedTable.holding(
        changelogs.count_change_duplicates(changelog_df, table),
        path,
        [*table.keys, LSN],
    )


def apply_retention(
    changelog_df: DataFrame, table: SourceTable, cutoff_ms: int, path: str
) -> VersionedTable:
    """Write the changelog with history before ``cutoff_ms`` compacted. The input may be read from ``path`` itself."""
    horizon = changelogs.retention_horizon(changelog_df, table, cutoff_ms)
    return VersionedTable.holding(
        changelogs.compact_history(changelog_df, table, horizon),
        path,
        [*table.keys, LSN],
    )


def erase_deleted(
    changelog_df: DataFrame, table: SourceTable, path: str, audit_path: str
) -> VersionedTable:
    """Write the changelog with the values of deleted rows erased, and record their keys at ``audit_path``."""
    audit_table = VersionedTable.holding(
        changelogs.deleted_keys(changelog_df, table), audit_path, table.keys
    )
    return VersionedTable.holding(
        changelogs.erase_keys(changelog_df, table, audit_table.read()), path
    )


def backfill(
    messages_df: DataFrame,
    registry: SchemaRegistry,
    changelog: AppendTable,
    table: SourceTable,
) -> DataFrame:
    """Append the changes in ``messages_df`` that are missing from ``changelog``, and return them."""
    reader = ReaderSchema.for_table(table.changelog_schema)
    replayed_df = materialize(
        decode_lenient(
            messages_df, registry, reader, keep=["partition_no", "msg_offset"]
        )
    )
    # The replay covers a narrow LSN range, so Parquet statistics let the scan skip most of the changelog.
    min_lsn, max_lsn = replayed_df.agg(F.min(LSN), F.max(LSN)).first()
    existing_df = changelog.read().where(col(LSN).between(lit(min_lsn), lit(max_lsn)))
    load_id = LoadId()
    changelog.append(find_missing_changes(replayed_df, existing_df, table), load_id)
    return changelog.read_load(load_id)


def store_replica(
    changelog_df: DataFrame, table: SourceTable, path: str
) -> VersionedTable:
    """Store the latest change per key. Deletes are kept as tombstones so stale changes cannot restore their rows."""
    return VersionedTable.holding(
        changelogs.latest_changes(changelog_df, table), path, table.keys
    )


def merge_changes(
    changes_df: DataFrame, replica: VersionedTable, table: SourceTable
) -> DataFrame:
    """Upsert the changes that are newer than the replica's, and return them with ``action``: updated or inserted."""
    incoming_df = materialize(changelogs.latest_changes(changes_df, table))
    newer_df = filter_newer_than_stored(
        incoming_df, replica.read_for(incoming_df), table.keys, [LSN], [OP]
    )
    row_existed = isnotnull("replaced") & ~is_delete(col("replaced")[OP])
    applied_df = materialize(
        newer_df.withColumn(
            "action", when(row_existed, "updated").otherwise("inserted")
        )
    )
    if not applied_df.isEmpty():
        replica.merge(applied_df)
    return applied_df.drop("replaced")


def write_replicas(
    lines_df: DataFrame, root: str, key: str = "id"
) -> dict[str, VersionedTable]:
    """Write the current rows of each table in a JSON change feed to ``<root>/table-<topic>``, inferring its schema.

    A table whose rows are all deleted is written as an empty table.
    """
    spark = lines_df.sparkSession
    changes_df = parse_changes(lines_df, key).select(
        "topic", key, "lsn", "line_no", "op", "source_ts_ms", "image"
    )
    latest_df = latest_changes_per_row(changes_df, key)
    latest_df = latest_df.selectExpr(
        "image", "op", f"lsn AS {LSN}", f"source_ts_ms AS {SOURCE_TS}", "topic"
    )

    def write_replica(topic: str) -> tuple[str, VersionedTable]:
        columns = discover_columns(field_types_df, topic, reserved=[LSN, SOURCE_TS])
        current_df = staged_df.where((col("topic") == topic) & ~is_delete("op")).select(
            *columns, LSN, SOURCE_TS
        )
        return topic, VersionedTable.holding(
            current_df, f"{root}/table-{quote(topic, safe='')}", [key]
        )

    # Variant shredding would give all numbers in a field one type, making 1 and 1.0 indistinguishable.
    shredding_disabled = unless_set(
        spark, {"spark.sql.variant.writeShredding.enabled": "false"}
    )
    with shredding_disabled, ScratchDir(
        spark, "replicas"
    ) as scratch, ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        staged_df = scratch.store(latest_df.hint("rebalance", "topic"), "topic")
        field_types_df = scratch.store(infer_field_types(staged_df).orderBy("topic"))
        return dict(
            pool.map(
                write_replica,
                (
                    row.topic
                    for row in field_types_df.select("topic").distinct().collect()
                ),
            )
        )


def compact_window_files(
    files: WindowFiles,
    columns: StructType,
    path: str,
    minute_starts_ms: Sequence[int] | None = None,
) -> DataFrame:
    """Compact window files into a Parquet table partitioned by minute, and return that table.

    Only the partitions in ``minute_starts_ms`` are compacted (default: all). Recompacting a partition overwrites it.
    """
    partition_column = "minute_start_ms"
    df = files.read(columns).withColumn(
        partition_column, floor_to(WINDOW_COLUMN, MINUTE_MS)
    )
    if minute_starts_ms is not None:
        df = df.where(col(partition_column).isin(list(minute_starts_ms)))
    # Rebalancing keeps the file count per partition low, while splitting partitions too large for one task.
    writer = (
        df.hint("rebalance", partition_column)
        .write.partitionBy(partition_column)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(path)
    return files.spark.read.schema(df.schema).parquet(path)
