"""Primary key lineage, identity resolution by email address, and transaction grouping by write conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from rowtide.functions.columns import normalize_email
from rowtide.functions.frames import union_by_name
from rowtide.model import DELETE, INSERT, LSN, OP, SourceTable
from rowtide.operators.changelog import has_key_and_lsn
from rowtide.operators.graph import connected_components, resolve_chains
from rowtide.operators.skew import KeyOrder, following, lookup_join
from rowtide.storage import materialize


def find_primary_key_changes(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Find primary key changes, which are logged as one delete and one insert at the same LSN."""

    def get_key_if_unique(op: str) -> Column:
        key = when(col(OP) == op, col(table.key))
        return when(F.min(key) == F.max(key), F.min(key))

    candidates = changelog.where(has_key_and_lsn(table) & col(OP).isin(DELETE, INSERT))
    by_lsn = candidates.groupBy(col(LSN).alias("move_lsn"))
    return by_lsn.agg(
        get_key_if_unique(DELETE).alias("old_id"),
        get_key_if_unique(INSERT).alias("new_id"),
    ).where("old_id <> new_id")


def key_lineage(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return each primary key change with the row's ``final_id`` and whether it was eventually ``deleted``."""
    deletes = (
        changelog.where(has_key_and_lsn(table) & (col(OP) == DELETE))
        .select(table.key, LSN)
        .distinct()
    )
    deletes = deletes.toDF("new_id", "move_lsn").withColumn("is_move", lit(False))
    events = materialize(
        union_by_name(
            find_primary_key_changes(changelog, table).withColumn("is_move", lit(True)),
            deletes,
        )
    )
    next_delete_lsn = following(when(~col("is_move"), col("move_lsn")))
    with_successor = KeyOrder.fit(events, ["new_id"], ["move_lsn", "is_move"]).scan(
        events, successor=next_delete_lsn
    )
    links = with_successor.where("is_move").selectExpr(
        "move_lsn AS node", "old_id", "new_id", "successor", "new_id AS label"
    )
    return resolve_chains(links).selectExpr(
        "node AS move_lsn",
        "old_id",
        "new_id",
        "label AS final_id",
        "hops",
        "dangling AS deleted",
    )


def _with_component_totals(
    nodes: DataFrame, node: str, edges: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return each ``node`` with its ``component`` and its ``aggregations``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    members = materialize(
        nodes.join(labels, node, "left").withColumn(
            "component", coalesce("component", node)
        )
    )
    totals = members.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return lookup_join(members, totals, ["component"], "inner").select(
        node, "component", *aggregations
    )


def resolve_identities(
    changelog: DataFrame,
    table: SourceTable,
    email_col: str,
    max_keys_per_email: int = 20,
) -> DataFrame:
    """Group keys that have ever shared an email address, directly or transitively.

    An address used by more than ``max_keys_per_email`` keys is treated as a placeholder and ignored.
    """
    key = table.key
    changes = changelog.where(isnotnull(key))
    key_emails = changes.where(col(email_col).contains("@")).select(
        key, normalize_email(email_col).alias("address")
    )
    key_emails = materialize(key_emails.distinct())
    email_stats = key_emails.groupBy("address").agg(
        F.min(key).alias("first_holder"), count("*").alias("holders")
    )
    joined = lookup_join(
        key_emails,
        email_stats.where(col("holders").between(2, max_keys_per_email)),
        ["address"],
        "inner",
    )
    edges = joined.where(col(key) != col("first_holder")).select(key, "first_holder")
    identities = _with_component_totals(
        changes.select(key).distinct(), key, edges, identity_size=count("*")
    )
    return identities.withColumnRenamed("component", "identity_id")


def build_replay_groups(changes: DataFrame, key: str = "id") -> DataFrame:
    """Group one server's transactions for parallel replay, so that no two groups write to the same row."""
    row_key = ["topic", key]
    writes = materialize(
        changes.where("tx_id IS NOT NULL").select(*row_key, "tx_id").distinct()
    )
    first_writers = writes.groupBy(*row_key).agg(F.min("tx_id").alias("first_writer"))
    # Linking each writer of a row to its first writer yields the same components as linking all pairs.
    edges = materialize(
        lookup_join(writes, first_writers, row_key, "inner").select(
            "tx_id", "first_writer"
        )
    )
    is_first_writer = col("tx_id") == col("first_writer")
    transactions = edges.groupBy("tx_id").agg(
        count_if(is_first_writer).alias("own_rows")
    )
    aggregations = {"group_transactions": count("*"), "group_rows": F.sum("own_rows")}
    return _with_component_totals(
        transactions, "tx_id", edges.where(~is_first_writer), **aggregations
    ).withColumnRenamed("component", "group_id")
