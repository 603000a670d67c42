"""Reconstruct the state of a source table from its append-only changelog.

A changelog may contain duplicates of a change, even with conflicting values. Rows with the same key and LSN
are deduplicated to the greatest by ``SourceTable.copy_order``. Changes are ordered by LSN alone, because
clocks can move backwards. Results do not depend on the order or duplication of the input rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    when,
)

from rowtide.functions.columns import is_delete
from rowtide.model import LSN, OP, OPS, SOURCE_TS, SourceTable
from rowtide.operators.skew import KeyOrder, greatest_per_key, lookup_join


def has_key(table: SourceTable) -> Column:
    return reduce(and_, map(isnotnull, table.keys))


def has_key_and_lsn(table: SourceTable) -> Column:
    """Check that a row has the non-null key and LSN needed to order it in a change history."""
    return has_key(table) & isnotnull(LSN)


def changes_in_order(
    changelog: DataFrame, table: SourceTable
) -> tuple[DataFrame, KeyOrder]:
    """Return deduplicated changes with the columns of ``table``, and a per-key window ordered by LSN."""
    window = KeyOrder.fit(changelog, table.keys, [LSN])
    valid_changes = changelog.where(has_key_and_lsn(table)).select(
        table.changelog_schema.names
    )
    return window.greatest_per_place(valid_changes, table.copy_order), window


def distinct_changes(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Deduplicate changes. Like ``changes_in_order``, this runs hot key detection eagerly."""
    return changes_in_order(changelog, table)[0].select(table.changelog_schema.names)


def latest_changes(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return greatest_per_key(
        changelog.where(has_key_and_lsn(table)), table.keys, [LSN, *table.copy_order]
    )


def current_state(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest version of each row, excluding deleted rows."""
    return latest_changes(changelog, table).where(~is_delete())


def state_as_of(changelog: DataFrame, table: SourceTable, as_of_ms: int) -> DataFrame:
    """Return the active rows after applying all changes with a source timestamp at or before ``as_of_ms``."""
    changes = distinct_changes(changelog, table).where(col(SOURCE_TS) <= as_of_ms)
    latest = changes.groupBy(*table.keys).agg(max_by(struct("*"), LSN).alias("change"))
    return latest.select("change.*").where(~is_delete())


def soft_delete_state(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per key ever seen. Deleted rows keep their pre-delete values, since a delete may have none."""
    is_deleted = is_delete()
    per_key = (
        distinct_changes(changelog, table)
        .groupBy(*table.keys)
        .agg(
            F.max(struct(~is_deleted, LSN, *table.values)).alias("known"),
            F.max(struct(LSN, SOURCE_TS, is_deleted.alias("deleted"))).alias("last"),
            count_if(is_deleted).alias("times_deleted"),
        )
    )
    return per_key.select(
        *table.keys,
        *(f"known.{name}" for name in table.values),
        "last.deleted",
        col("last")[LSN].alias("last_lsn"),
        col("last")[SOURCE_TS].alias("last_ts_ms"),
        "times_deleted",
    )


def count_change_duplicates(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Deduplicate changes, adding the total (``copies``) and distinct (``variants``) row counts of each."""
    variants = (
        changelog.where(has_key_and_lsn(table))
        .groupBy(*table.changelog_schema.names)
        .count()
    )
    changes = variants.groupBy(*table.keys, LSN).agg(
        F.max(struct(*table.copy_order)).alias("kept"),
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
    )
    return changes.select("*", "kept.*").select(
        *table.changelog_schema.names, "copies", "variants"
    )


def net_changes(
    changelog: DataFrame, table: SourceTable, from_ms: int, to_ms: int
) -> DataFrame:
    """Diff the states just before ``from_ms`` and ``to_ms`` into one insert, update or delete per changed key."""
    state = struct(LSN, when(~is_delete(), struct(*table.values)).alias("row"))
    cutoffs = {"old": from_ms, "new": to_ms}
    states = (
        distinct_changes(changelog, table)
        .where(col(SOURCE_TS) < max(from_ms, to_ms))
        .groupBy(*table.keys)
        .agg(
            *(
                F.max(when(col(SOURCE_TS) < ms, state))["row"].alias(side)
                for side, ms in cutoffs.items()
            )
        )
    )
    return states.where("NOT (old <=> new)").select(
        *table.keys,
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .otherwise("update")
        .alias("net_op"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in cutoffs
            for name in table.values
        ),
    )


def retention_horizon(
    changelog: DataFrame, table: SourceTable, cutoff_ms: int
) -> int | None:
    """Return the highest LSN among changes older than ``cutoff_ms``."""
    timestamps = (
        changelog.where(has_key_and_lsn(table))
        .groupBy(*table.keys, LSN)
        .agg(F.max(SOURCE_TS).alias(SOURCE_TS))
    )
    return timestamps.where(col(SOURCE_TS) < cutoff_ms).agg(F.max(LSN)).first()[0]


def compact_history(
    changelog: DataFrame, table: SourceTable, horizon_lsn: int | None
) -> DataFrame:
    """Compact the changelog to the state at ``horizon_lsn`` plus all later changes."""
    if horizon_lsn is None:
        return distinct_changes(changelog, table)
    is_old = col(LSN) <= horizon_lsn
    return current_state(changelog.where(is_old), table).unionByName(
        distinct_changes(changelog.where(~is_old), table)
    )


def deleted_keys(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return the keys with a delete at their latest LSN, and the ``row_count`` of their full history."""
    per_key = (
        changelog.where(has_key(table))
        .groupBy(*table.keys)
        .agg(
            (F.max(when(is_delete(), col(LSN))) == F.max(LSN)).alias("deleted"),
            count("*").alias("row_count"),
        )
    )
    return per_key.where("deleted").drop("deleted")


def erase_keys(changelog: DataFrame, table: SourceTable, keys: DataFrame) -> DataFrame:
    """Null out the values of rows matching ``keys``, which must be distinct, and flag those rows as ``erased``."""
    flagged = lookup_join(
        changelog, keys.select(*table.keys, lit(True).alias("_listed")), table.keys
    )
    is_retained = isnull("_listed")
    redacted = flagged.withColumns(
        {name: when(is_retained, col(name)) for name in table.values}
    )
    return redacted.select(
        *table.changelog_schema.names, (~is_retained).alias("erased")
    )


def sample_keys(changelog: DataFrame, table: SourceTable, one_in: int) -> DataFrame:
    """Sample the full histories of about one in ``one_in`` keys, using SHA-256 for reproducibility across systems."""
    key_hash = conv(
        substring(sha2(concat_ws("/", *table.keys), 256), 1, 8), 16, 10
    ).cast("bigint")
    return changelog.where(key_hash % one_in == 0)


def profile_columns(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Count null, empty, space-padded and distinct values (cast to string) per operation and column."""
    op_class = when(col(OP).isin(*OPS), col(OP)).otherwise("other").alias("op_class")
    stringified = changelog.select(
        op_class, *(col(name).cast("string") for name in table.values)
    )
    unpivoted = stringified.unpivot("op_class", table.values, "column_name", "text")
    text = col("text")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("op_class", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(text.isNull()).alias("null_count"),
            count_rows_where(text == "").alias("empty_count"),
            count_rows_where(text.startswith(" ") | text.endswith(" ")).alias(
                "padded_count"
            ),
            count(text).alias("distinct_count"),
            F.max(octet_length(text)).cast("bigint").alias("max_bytes"),
        )
    )
