"""Audits of landed data and captured envelopes for missing, stale and corrupt changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.model import LSN
from rowtide.operators import change_audits, changelog, history, lineage, reconcile
from rowtide.operators.envelopes import well_formed_changes
from rowtide.plans.dataset import CUSTOMERS, Dataset, read_customer_changelog


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("source_customers")


def _read_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.current_state(read_customer_changelog(spark, data_dir), CUSTOMERS)


def _read_captured_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed_changes(Dataset(spark, data_dir).read("change_envelopes"))


def replica_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes needed to bring the warehouse replica in sync with the source table."""
    return reconcile.compute_repairs(
        _read_replica(spark, data_dir), _source(spark, data_dir), CUSTOMERS
    )


def replica_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica using independently computed checksums for each range of 100 ids."""
    tables = (_source(spark, data_dir), _read_replica(spark, data_dir))
    return reconcile.compare_digests(
        *(reconcile.range_digests(df, CUSTOMERS, 100) for df in tables)
    )


def resnapshot_missed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are missing from the latest snapshot without a corresponding delete in the changelog."""
    missed_deletes = reconcile.find_missed_deletes(
        read_customer_changelog(spark, data_dir), CUSTOMERS
    )
    return missed_deletes.selectExpr(
        "id", "snapshot_lsn", f"{LSN} AS last_lsn", "email AS last_email", "seen_later"
    )


def changelog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile landed string columns by operation to detect key-only deletes, missing fields and oversized values."""
    return changelog.profile_columns(
        read_customer_changelog(spark, data_dir), CUSTOMERS
    )


def op_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation sequences, such as an update after a delete."""
    return history.find_sequence_violations(
        read_customer_changelog(spark, data_dir), CUSTOMERS
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of every column changed by an update."""
    return change_audits.column_changes(
        _read_captured_changes(spark, data_dir), CUSTOMERS.values
    )


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose before image differs from the previous row version, indicating a lost change."""
    return change_audits.find_before_image_mismatches(
        _read_captured_changes(spark, data_dir), CUSTOMERS.values
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row changes by source transaction to identify bulk statements."""
    return change_audits.summarize_transactions(_read_captured_changes(spark, data_dir))


def capture_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from source change to first capture, per table and hour."""
    return change_audits.compute_capture_latency(
        _read_captured_changes(spark, data_dir)
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each primary key change to the row's final id."""
    return lineage.key_lineage(read_customer_changelog(spark, data_dir), CUSTOMERS)


def shared_email_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ids that have ever shared an email address to a single customer identity."""
    return lineage.resolve_identities(
        read_customer_changelog(spark, data_dir), CUSTOMERS, "email"
    )


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ``shop`` server's transactions into groups that share no rows and can be replayed in parallel."""
    return lineage.build_replay_groups(
        _read_captured_changes(spark, data_dir).where("server = 'shop'")
    )
