"""Roll back an erroneous transaction using the changelog, skipping rows that later transactions modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rowtide.functions.columns import is_delete
from rowtide.model import INSERT, UPDATE, SourceTable
from rowtide.operators.change_audits import deduplicate_resends
from rowtide.operators.skew import lookup_join, prefilter_by_batch_keys
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.storage import ScratchDir

CONFLICT = "conflict"


def undo_transaction(
    changes_df: DataFrame,
    snapshot_df: DataFrame,
    table: SourceTable,
    path: str,
    review_path: str,
    tx_id: int | None = None,
) -> None:
    """Write a rollback plan: each affected row's pre-transaction values and the ``action`` that restores them.

    ``changes_df`` comes from ``well_formed_changes``, and ``snapshot_df`` is the table state before the first change.
    ``tx_id`` defaults to the transaction with the most changes. Insert, update, delete and none actions are written
    to ``path``; rows modified by a later transaction are written to ``review_path`` as conflicts.
    """
    key = table.key

    def select_values(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in table.values))

    with ScratchDir(changes_df.sparkSession, "undo") as scratch:
        table_changes_df = deduplicate_resends(
            changes_df.where(col("topic") == table.topic), key
        )
        after_image = when(~is_delete("op"), select_values(col("after"))).alias("left")
        changelog_df = scratch.store(
            table_changes_df.select(key, "lsn", "tx_id", "op", "before", after_image)
        )
        target_tx_id = lit(
            _find_largest_transaction(changelog_df) if tx_id is None else tx_id
        ).cast("bigint")
        first_change = min_by(struct("lsn", "op", "before"), "lsn").alias("first")
        first_changes_df = scratch.store(
            changelog_df.where(col("tx_id") == target_tx_id)
            .groupBy(key)
            .agg(first_change)
        )
        history_df = lookup_join(
            prefilter_by_batch_keys(changelog_df, first_changes_df, [key]),
            first_changes_df.select(key, "first"),
            [key],
            "inner",
        )
        row_states_df = history_df.groupBy(key, "first").agg(
            max_by(struct("tx_id", "left"), "lsn").alias("latest"),
            max_by(
                struct("left"), when(col("lsn") < col("first.lsn"), col("lsn"))
            ).alias("previous"),
        )
        snapshot_values_df = prefilter_by_batch_keys(
            snapshot_df, first_changes_df, [key]
        ).select(key, struct(*table.values).alias("original"))
        before_image = (
            when(col("first.op") == INSERT, None)
            .when(
                (col("first.op") == UPDATE) & isnotnull("first.before"),
                select_values(col("first.before")),
            )
            .when(isnotnull("previous"), col("previous.left"))
            .otherwise(col("original"))
        )
        action = (
            when(~col("latest.tx_id").eqNullSafe(target_tx_id), CONFLICT)
            .when(col("latest.left").eqNullSafe(col("old")), "none")
            .when(isnull("latest.left"), "insert")
            .when(isnull("old"), "delete")
            .otherwise("update")
        )
        before_images_df = row_states_df.join(
            snapshot_values_df, key, "left"
        ).withColumn("old", before_image)
        plan_df = scratch.store(
            before_images_df.select(
                target_tx_id.alias("tx_id"), key, "old.*", action.alias("action")
            )
        )
        VersionedTable.holding(plan_df.where(col("action") != CONFLICT), path, [key])
        VersionedTable.holding(
            plan_df.where(col("action") == CONFLICT), review_path, [key]
        )


def _find_largest_transaction(changes_df: DataFrame) -> int | None:
    largest_tx = (
        changes_df.where("tx_id IS NOT NULL")
        .groupBy("tx_id")
        .count()
        .orderBy(desc("count"), "tx_id")
        .first()
    )
    return largest_tx and largest_tx.tx_id
