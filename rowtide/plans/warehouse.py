"""Warehouse plans built on the append-only changelog: snapshots, history tables, exports and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from rowtide.functions.columns import is_delete
from rowtide.jobs import maintenance
from rowtide.jobs.undo import undo_transaction
from rowtide.operators import changelog, history
from rowtide.operators.codec import decode_lenient
from rowtide.operators.envelopes import well_formed_changes
from rowtide.plans.dataset import (
    CHANGELOG_COLUMNS,
    CUSTOMERS,
    Dataset,
    PlanRun,
    read_customer_changelog,
    epoch_ms,
)
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.versioned_table import VersionedTable

AUDIT_MS = epoch_ms("2024-01-20")
EXPORT_WEEK_MS = (epoch_ms("2024-01-16"), epoch_ms("2024-01-23"))
RETAIN_FROM_MS = epoch_ms("2024-01-21")


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the source table's current rows from the changelog."""
    return changelog.current_state(read_customer_changelog(spark, data_dir), CUSTOMERS)


def soft_delete_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per id in the changelog. Deleted rows are flagged and keep their last known values."""
    return changelog.soft_delete_state(
        read_customer_changelog(spark, data_dir), CUSTOMERS
    )


def state_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the source table as of ``AUDIT_MS``."""
    return changelog.state_as_of(
        read_customer_changelog(spark, data_dir), CUSTOMERS, AUDIT_MS
    )


def net_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week's net changes for a downstream system that syncs periodically."""
    return changelog.net_changes(
        read_customer_changelog(spark, data_dir), CUSTOMERS, *EXPORT_WEEK_MS
    )


def row_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of row versions and their validity intervals."""
    versions = history.row_versions(read_customer_changelog(spark, data_dir), CUSTOMERS)
    return VersionedTable.holding(
        versions, PlanRun(spark, "history").path("table"), ["id", "from_lsn"]
    ).read()


def rebuild_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of every change, including key-only deletes."""
    return history.with_before_and_after_images(
        read_customer_changelog(spark, data_dir), CUSTOMERS
    )


def changelog_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 5% of the ids with their full history, for testing a replay."""
    return changelog.sample_keys(
        read_customer_changelog(spark, data_dir), CUSTOMERS, one_in=20
    )


def changelog_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the changelog without the duplicates appended by retries."""
    run = PlanRun(spark, "dedupe")
    df = read_customer_changelog(spark, data_dir)
    return maintenance.deduplicate_changelog(
        df, CUSTOMERS, run.path("table"), run.path("quarantine")
    ).read()


def changelog_retention_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the changelog with expired history compacted to one row per non-deleted id."""
    path = PlanRun(spark, "retention").path("table")
    return maintenance.apply_retention(
        read_customer_changelog(spark, data_dir), CUSTOMERS, RETAIN_FROM_MS, path
    ).read()


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the changelog with the PII of deleted customers erased."""
    run = PlanRun(spark, "erasure")
    df = read_customer_changelog(spark, data_dir)
    return maintenance.erase_deleted(
        df, CUSTOMERS, run.path("table"), run.path("erased_ids")
    ).read()


def merge_topic_into_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a replica, merge a topic into it, and return the non-deleted rows with their merge actions."""
    dataset = Dataset(spark, data_dir)
    path = PlanRun(spark, "merge").path("replica")
    replica = maintenance.store_replica(
        dataset.read("customer_changelog"), CUSTOMERS, path
    )
    changes = decode_lenient(
        dataset.messages(CUSTOMERS.topic), dataset.registry(), CHANGELOG_COLUMNS
    )
    actions = maintenance.merge_changes(changes, replica, CUSTOMERS).select(
        "id", "action"
    )
    active_df = replica.read().where(~is_delete()).join(actions, "id", "left")
    return active_df.withColumn("action", coalesce("action", lit("kept")))


def backfill_missing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the changelog from a topic and return the changes that were missing."""
    dataset = Dataset(spark, data_dir)
    target = AppendTable(
        spark, PlanRun(spark, "backfill").path("changelog"), CUSTOMERS.changelog_schema
    )
    target.append(dataset.read("customer_changelog"))
    return maintenance.backfill(
        dataset.messages(CUSTOMERS.topic), dataset.registry(), target, CUSTOMERS
    )


def undo_bulk_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rollback action, or a conflict to review, for each customer in the largest captured transaction."""
    dataset = Dataset(spark, data_dir)
    run = PlanRun(spark, "undo")
    changes = well_formed_changes(dataset.read("change_envelopes"))
    undo_transaction(
        changes,
        dataset.read("source_customers"),
        CUSTOMERS,
        run.path("undo"),
        run.path("review"),
    )
    return run.current("undo").unionByName(run.current("review"))
