"""Joins between tables in the same change feed. Inputs must have ``topic``, key, ``lsn`` and ``op`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from rowtide.functions.columns import is_delete
from rowtide.functions.frames import union_by_name
from rowtide.operators.skew import KeyOrder, greatest_per_key, lookup_join, previous


def latest_changes_per_row(
    changes: DataFrame, key: str = "id", tiebreaker_col: str = "line_no"
) -> DataFrame:
    """Return the latest change per table and key. The row still exists unless that change is a delete."""
    return greatest_per_key(changes, [key, "topic"], ["lsn", tiebreaker_col])


def join_as_of(
    children: DataFrame,
    parents: DataFrame,
    foreign_key: str,
    parent_cols: Sequence[str],
    key: str = "id",
) -> DataFrame:
    """Add ``parent``: ``lsn``, ``op`` and ``parent_cols`` of the latest parent change at or before each child's LSN.

    Both sides are unioned and scanned once in LSN order, so frequently updated parents cause no join fan-out.
    ``parents`` must be deduplicated. Both inputs are read more than once.
    """
    parent_struct = struct("lsn", "op", *parent_cols).alias("_offered")
    parent_changes = parents.select(
        col(key).alias(foreign_key), "lsn", parent_struct, lit(False).alias("_is_child")
    )
    combined = union_by_name(
        children.withColumn("_is_child", lit(True)), parent_changes
    )
    window = KeyOrder.fit(combined, [foreign_key], ["lsn", "_is_child", key])
    return (
        window.scan(combined, parent=previous("_offered"))
        .where("_is_child")
        .select(*children.columns, "parent")
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, foreign_key: str, key: str = "id"
) -> DataFrame:
    """Find active children whose parent is deleted or missing. Both inputs come from ``latest_changes_per_row``."""
    active_children = children.where(~is_delete("op") & isnotnull(foreign_key)).select(
        "topic", key, foreign_key, "lsn"
    )
    parent_states = parents.select(
        col(key).alias(foreign_key), struct("op", "lsn").alias("parent")
    )
    parent_missing = isnull("parent")
    return (
        lookup_join(active_children, parent_states, [foreign_key])
        .where(parent_missing | is_delete("parent.op"))
        .select(
            *active_children.columns,
            when(parent_missing, "never_seen").otherwise("deleted").alias("reason"),
            col("parent.lsn").alias("deleted_lsn"),
        )
    )
