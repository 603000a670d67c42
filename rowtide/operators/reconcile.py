"""Detect drift between a replica or changelog and its source, and compute the changes that repair it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    substring,
    when,
)

from rowtide.functions.columns import differing_field_names, floor_to
from rowtide.model import DELETE, INSERT, LSN, OP, SNAPSHOT, UPDATE, SourceTable
from rowtide.operators.changelog import (
    current_state,
    distinct_changes,
    has_key_and_lsn,
    latest_changes,
)
from rowtide.operators.skew import first_row_per_key


def compute_repairs(
    replica: DataFrame, source: DataFrame, table: SourceTable
) -> DataFrame:
    """Return the inserts, updates and deletes that sync ``replica`` with ``source``, plus the ``differing`` columns."""
    values = struct(*table.values)
    replica_values = replica.select(table.key, values.alias("held"))
    joined = source.select(table.key, values.alias("wanted")).join(
        replica_values, table.key, "full"
    )
    repair_op = (
        when(isnull("held"), INSERT).when(isnull("wanted"), DELETE).otherwise(UPDATE)
    )
    output_values = coalesce("wanted", "held")
    return joined.where("NOT (wanted <=> held)").select(
        table.key,
        repair_op.alias("repair_op"),
        *(output_values[name].alias(name) for name in table.values),
        when(
            repair_op == UPDATE, differing_field_names("wanted", "held", table.values)
        ).alias("differing"),
    )


def range_digests(df: DataFrame, table: SourceTable, range_width: int) -> DataFrame:
    """Compute the ``rows`` count and an order-independent ``digest`` for each range of ``range_width`` keys.

    Each row is hashed with SHA-256 over its columns, encoded as ``<byte length>:<text>`` or "-" for null.
    The digest is the MD5 of the row count and the sums of three 40-bit slices of those hashes, so any SQL
    database can compute it independently.
    """
    string_cols = [F.col(name).cast("string") for name in table.row.names]
    encoded_cols = [
        coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
        for col in string_cols
    ]
    hashed = df.select(
        floor_to(table.key, range_width).alias("range_start"),
        sha2(concat(*encoded_cols), 256).alias("hash"),
    )
    sum_type = "bigint" if range_width <= 2**23 else "decimal(28)"
    hash_sums = [
        F.sum(conv(substring("hash", start, 10), 16, 10).cast(sum_type))
        for start in (1, 11, 21)
    ]
    digest = md5(concat_ws(":", count("*"), *hash_sums))
    return hashed.groupBy("range_start").agg(
        count("*").alias("rows"), digest.alias("digest")
    )


def compare_digests(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare the source and replica ``range_digests`` for each key range."""
    source = source.toDF("range_start", "source_rows", "source_digest")
    joined = source.join(
        replica.toDF("range_start", "replica_rows", "replica_digest"),
        "range_start",
        "full",
    )
    return joined.fillna(0, ["source_rows", "replica_rows"]).selectExpr(
        "range_start",
        "source_rows",
        "replica_rows",
        "source_digest <=> replica_digest AS matches",
        "source_digest",
        "replica_digest",
    )


def latest_snapshot_lsn(changelog: DataFrame, table: SourceTable) -> int | None:
    """Return the highest LSN of any snapshot change, or None if there is none."""

    def get_max_snapshot_lsn(df: DataFrame) -> int | None:
        return (
            df.where(has_key_and_lsn(table) & (F.col(OP) == SNAPSHOT))
            .agg(F.max(LSN))
            .first()[0]
        )

    # Deduplicate the full changelog only if every snapshot row at the highest LSN is superseded by a duplicate.
    confirmed_lsn = get_max_snapshot_lsn(
        latest_changes(
            changelog.where(F.col(LSN) == lit(get_max_snapshot_lsn(changelog))),
            table.with_only(),
        )
    )
    return (
        get_max_snapshot_lsn(distinct_changes(changelog, table.with_only()))
        if confirmed_lsn is None
        else confirmed_lsn
    )


def find_missed_deletes(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return the last pre-snapshot change of each row that existed before the latest snapshot but is missing from it.

    Their deletes were lost during the outage that required the snapshot. ``seen_later`` flags keys that reappeared.
    """
    lsn = F.col(LSN)
    snapshot_lsn = lit(latest_snapshot_lsn(changelog, table)).cast("bigint")
    next_lsns = (
        changelog.where(has_key_and_lsn(table) & (lsn >= snapshot_lsn))
        .groupBy(table.key)
        .agg(F.min(LSN).alias("next"))
    )
    missing = current_state(changelog.where(lsn < snapshot_lsn), table).join(
        next_lsns, table.key, "left"
    )
    missing = missing.where(~F.col("next").eqNullSafe(snapshot_lsn))
    return missing.withColumns(
        {"snapshot_lsn": snapshot_lsn, "seen_later": isnotnull("next")}
    ).drop("next")


def find_missing_changes(
    replayed: DataFrame, changelog: DataFrame, table: SourceTable
) -> DataFrame:
    """Return the ``replayed`` changes missing from ``changelog``, deduplicated to the first message per change."""
    change_key = [table.key, LSN]
    deduplicated = first_row_per_key(
        replayed.where(has_key_and_lsn(table)),
        change_key,
        ["partition_no", "msg_offset"],
    )
    existing_keys = (
        changelog.where(has_key_and_lsn(table)).select(change_key).distinct()
    )
    return deduplicated.join(existing_keys, change_key, "left_anti").select(
        table.changelog_schema.names
    )


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep ``incoming`` rows that are new or newer than ``stored`` by ``order_cols``. Both must have one row per key.

    Adds ``replaced``: a struct of the stored row's ``order_cols`` and ``extra_cols``, or null for a new key.
    """
    stored_cols = list(dict.fromkeys([*order_cols, *extra_cols]))
    joined = incoming.join(
        stored.select(*keys, struct(*stored_cols).alias("replaced")), list(keys), "left"
    )
    stored_sort_key = struct(
        *(F.col("replaced")[name].alias(name) for name in order_cols)
    )
    return joined.where(isnull("replaced") | (struct(*order_cols) > stored_sort_key))
