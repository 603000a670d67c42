"""Compare consecutive changes per key to derive row versions, before images and sequence violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from rowtide.functions.columns import is_delete
from rowtide.model import DELETE, INSERT, LSN, OP, OPS, SOURCE_TS, UPDATE, SourceTable
from rowtide.operators.changelog import changes_in_order
from rowtide.operators.skew import following, previous, sum_before


def _with_after_image(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Add ``after``, a struct of the row's values after the change, or null for a delete."""
    return changes.withColumn("after", when(~is_delete(), struct(*table.values)))


def row_versions(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Build SCD Type 2 history: one record per row version, with its validity interval.

    A no-op change, such as a repeated snapshot, does not start a new version.
    """
    changes, window = changes_in_order(changelog, table)
    with_previous = window.scan(
        _with_after_image(changes, table), last=previous(struct("after"))
    )
    transitions = with_previous.where("NOT (after <=> last.after)")
    opens_version = isnotnull("after")
    versions = window.scan(
        transitions,
        closing=following(struct(LSN, SOURCE_TS)),
        opened=sum_before(opens_version.cast("int")),
    )
    return versions.where(opens_version).select(
        *table.keys,
        col(LSN).alias("from_lsn"),
        (col("opened") + 1).alias("version_no"),
        "after.*",
        col(SOURCE_TS).alias("from_ts_ms"),
        col("closing")[LSN].alias("to_lsn"),
        col("closing")[SOURCE_TS].alias("to_ts_ms"),
        isnull("closing").alias("is_current"),
    )


def with_before_and_after_images(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return each change's before and after images. Before images come from the previous change, even for deletes."""
    changes, window = changes_in_order(changelog, table)
    changes = window.scan(
        _with_after_image(changes, table), last=previous(struct(LSN, "after"))
    )
    images = {"before": col("last.after"), "after": col("after")}
    return changes.select(
        *table.keys,
        LSN,
        OP,
        col("last")[LSN].alias("previous_lsn"),
        *(
            image[name].alias(f"{prefix}_{name}")
            for prefix, image in images.items()
            for name in table.values
        ),
    )


def find_sequence_violations(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Find operations that are unknown or cannot follow the key's previous one, which indicates a missing change."""
    changes, window = changes_in_order(changelog, table.with_only())
    changes = window.scan(changes, last=previous(struct(LSN, OP)))
    op, previous_change = col(OP), col("last")
    row_exists = previous_change.isNotNull() & ~is_delete(previous_change[OP])
    violation = (
        when(op.isNull() | ~op.isin(*OPS), "unknown_op")
        .when(row_exists & (op == INSERT), "insert_while_alive")
        .when(~row_exists & (op == UPDATE), "update_while_absent")
        .when(~row_exists & (op == DELETE), "delete_while_absent")
    )
    previous_cols = [
        previous_change[LSN].alias("previous_lsn"),
        previous_change[OP].alias("previous_op"),
    ]
    return changes.select(
        *table.keys, LSN, OP, *previous_cols, violation.alias("violation")
    ).where("violation IS NOT NULL")
