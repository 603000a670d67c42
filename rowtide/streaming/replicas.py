"""Tables maintained incrementally from a change stream: a replica, a history, an aggregate and a joined view.

Changes may be out of order or duplicated. Each batch writes only the rows it affects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.columns import is_delete
from rowtide.functions.frames import build_range_predicate, union_by_name
from rowtide.model import BIGINT, BOOLEAN, LSN, OP, STRING, SourceTable, struct_of
from rowtide.operators.changelog import latest_changes
from rowtide.operators.reconcile import filter_newer_than_stored
from rowtide.operators.relations import latest_changes_per_row
from rowtide.operators.skew import (
    KeyOrder,
    broadcast_if_small,
    following,
    greatest_per_key,
    lookup_join,
    prefilter_by_batch_keys,
)
from rowtide.session import unless_set
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.sources.json_envelopes import image_columns
from rowtide.storage import ScratchDir, cached, empty_dataframe
from rowtide.streaming.consumer import Consumer

# Casting cost per byte varies by table, so one task per core would leave cores idle.
TYPING_TASKS_PER_CORE = 4


def maintain_replica(
    snapshot: DataFrame,
    changes: DataFrame,
    table: SourceTable,
    path: str,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain the current rows of ``table`` at ``path``: load ``snapshot`` once, then apply ``well_formed_changes``.

    The state store holds the latest change for each changed key, so stale changes never reach the table.
    """
    replica = VersionedTable(
        snapshot.sparkSession, path, struct_of(table.row, lsn=BIGINT), [table.key]
    )
    if not replica.version:
        replica.replace(snapshot.withColumn("lsn", lit(None)))
    change = struct(
        "lsn",
        "record_no",
        "op",
        *(col("after")[name].alias(name) for name in table.values),
    )
    latest = (
        changes.where(col("topic") == table.topic)
        .groupBy(table.key)
        .agg(F.max(change).alias("newest"))
    )
    return consumer.keep_merged(
        latest.select(table.key, "newest.*"), replica, delete=is_delete("op")
    )


def maintain_replicas(
    changes: DataFrame,
    tables: Mapping[str, SourceTable],
    consumer: Consumer,
    *,
    set_aside_path: str,
) -> StreamingQuery:
    """Maintain replicas of several tables, each with its own key. ``tables`` maps replica paths to source tables.

    ``changes`` has ``topic``, ``op``, ``lsn`` and the row as a variant ``image``; a delete's image needs only the key.
    The latest change per key is chosen by LSN, with ties broken by value. Deletes are stored in the consumer's state
    so that a stale change cannot restore a deleted row. Changes with an unknown table, a null key or no LSN are
    quarantined at ``set_aside_path``.
    """
    spark = changes.sparkSession
    quarantine_schema = struct_of(
        topic=STRING, op=STRING, lsn=BIGINT, image=STRING, reason=STRING
    )
    quarantine = AppendTable(spark, set_aside_path, quarantine_schema)
    tables_by_column = {
        f"row_{index}": table for index, table in enumerate(tables.values())
    }

    def merge_changes(
        rows: DataFrame, stats: Row, path: str, table: SourceTable, load: LoadId
    ) -> None:
        schema = struct_of(table.row, **{OP: STRING, LSN: BIGINT})
        order_by = [LSN, *table.precedence, *table.values, OP]
        replica, deleted = (
            VersionedTable(
                spark, table_path, schema, table.keys, cluster_by=table.keys[0]
            )
            for table_path in (path, consumer.state_path(f"deleted-{table.topic}"))
        )
        if not stats.changes:
            return
        candidates = rows.withColumn("_stored", lit(False))
        if replica.version or deleted.version:
            # A superseded row still ranks below the change that replaced it, so patches need not be applied first.
            stored = union_by_name(replica.read_unmerged(), deleted.read_unmerged())
            stored = _prefilter_by_key_and_lsn(stored, rows, table.keys, stats)
            candidates = union_by_name(
                candidates, stored.withColumn("_stored", lit(True))
            )
        with cached(
            greatest_per_key(candidates, table.keys, [*order_by, "_stored"]).where(
                "NOT _stored"
            )
        ) as newer:
            replica.merge(newer, load, delete=is_delete())
            deleted.merge(
                (
                    newer.where(is_delete())
                    if stats.deletes
                    else empty_dataframe(spark, schema)
                ),
                load,
            )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        # Casting the images is the most expensive step, so materialize the result once in columnar form for reuse.
        with ScratchDir(spark, "replicas") as scratch:
            observation = Observation()
            metrics = (
                _accepted_change_stats(table).alias(column)
                for column, table in tables_by_column.items()
            )
            typed = scratch.store(
                batch.observe(observation, count("reason").alias("refused"), *metrics)
            )
            rejected = typed.where("reason IS NOT NULL").select(quarantine_schema.names)
            quarantine.append(
                (
                    rejected
                    if observation.get["refused"]
                    else empty_dataframe(spark, quarantine_schema)
                ),
                load,
            )
            for path, (column, table) in zip(
                tables, tables_by_column.items(), strict=True
            ):
                table_changes = typed.where(_is_accepted(table)).selectExpr(
                    f"{column}.*", f"op AS {OP}", f"lsn AS {LSN}"
                )
                merge_changes(table_changes, observation.get[column], path, table, load)

    num_tasks = TYPING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with unless_set(spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}):
        return consumer.each_batch(
            _typed_changes(changes, tables_by_column), process_batch
        )


def _typed_changes(
    changes: DataFrame, tables_by_column: Mapping[str, SourceTable]
) -> DataFrame:
    """Cast each image into its table's struct column. Rejected changes get a ``reason`` and keep the image as JSON."""
    matches_topic = {
        column: col("topic") == table.topic
        for column, table in tables_by_column.items()
    }
    row_columns = (
        when(matches_topic[column], col("image").try_cast(table.row)).alias(column)
        for column, table in tables_by_column.items()
    )
    has_key = coalesce(
        *(
            when(matches_topic[column], _has_complete_key(col(column), table))
            for column, table in tables_by_column.items()
        )
    )
    reason = (
        when(has_key.isNull(), "unknown_table")
        .when(~has_key, "null_key")
        .when(isnull("lsn"), "no_lsn")
    )
    validated = changes.select("topic", "op", "lsn", "image", *row_columns).withColumn(
        "reason", reason
    )
    return validated.withColumn("image", when(isnotnull("reason"), to_json("image")))


def _has_complete_key(row: Column, table: SourceTable) -> Column:
    return reduce(and_, (row[name].isNotNull() for name in table.keys))


def _is_accepted(table: SourceTable) -> Column:
    return (col("topic") == table.topic) & isnull("reason")


def _accepted_change_stats(table: SourceTable) -> Column:
    """Build statistics for a table's accepted changes. Observing them during the batch write avoids an extra scan."""
    is_accepted = _is_accepted(table)
    return struct(
        count_if(is_accepted).alias("changes"),
        count_if(is_accepted & is_delete("op")).alias("deletes"),
        F.min(when(is_accepted, col("lsn"))).alias("lowest_lsn"),
        F.max(when(is_accepted, col("lsn"))).alias("highest_lsn"),
    )


def _prefilter_by_key_and_lsn(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], stats: Row
) -> DataFrame:
    """Return a superset of the ``stored`` changes that match a ``batch`` change's key with an equal or higher LSN."""
    lsn, min_lsn = col(LSN), stats.lowest_lsn
    in_range = (lsn >= min_lsn) & expr(
        build_range_predicate(batch.where(lsn == min_lsn), keys[0])
    )
    # Snapshot rows share one LSN. In the batch where a snapshot ends, later changes can skip its stored rows.
    if stats.highest_lsn > min_lsn:
        in_range |= (lsn > min_lsn) & expr(
            build_range_predicate(batch.where(lsn > min_lsn), keys[0])
        )
    return prefilter_by_batch_keys(stored.where(in_range), batch, keys, stats.changes)


def maintain_history(
    changes: DataFrame,
    columns: Sequence[str],
    path: str,
    consumer: Consumer,
    key: str = "id",
) -> StreamingQuery:
    """Maintain an SCD Type 2 history of ``well_formed_changes``, each with its row's next LSN and operation.

    A late change is inserted in LSN order and shortens the previous version. Read the result with ``get_row_versions``.
    """
    row_key = [key, "topic"]
    changes = changes.select(
        *row_key,
        "lsn",
        "record_no",
        "op",
        *(col("after")[name].alias(name) for name in columns),
    )
    schema = struct_of(changes.schema, to_lsn=BIGINT, closed_by=STRING)
    history = VersionedTable(
        changes.sparkSession, path, schema, [*row_key, "lsn"], cluster_by=key
    )

    def read_affected_versions(batch: DataFrame) -> DataFrame:
        """Return stored versions that are still open or end at or after their key's lowest LSN in the batch."""
        min_lsn_per_key = batch.groupBy(*row_key).agg(F.min("lsn").alias("earliest"))
        min_lsn = lit(batch.agg(F.min("lsn")).first()[0])
        candidates = history.read_for(batch, row_key).where(
            isnull("to_lsn") | (col("to_lsn") >= min_lsn)
        )
        overlapping = candidates.join(
            broadcast_if_small(min_lsn_per_key), row_key
        ).where("to_lsn IS NULL OR to_lsn >= earliest")
        return overlapping.select(batch.columns)

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        with cached(
            batch.unionByName(read_affected_versions(batch))
            if history.version
            else batch
        ) as affected:
            window = KeyOrder.fit(affected, row_key, ["lsn"])
            deduplicated = window.greatest_per_place(affected, ["record_no"])
            history.merge(
                window.scan(
                    deduplicated, to_lsn=following("lsn"), closed_by=following("op")
                ),
                load,
            )

    return consumer.each_batch(changes, process_batch, reused=True)


def get_row_versions(history: VersionedTable) -> DataFrame:
    """Return the row versions in a ``maintain_history`` table. Stored deletes only close versions and are omitted."""
    return (
        history.read()
        .where(~is_delete("op"))
        .drop("record_no", "op")
        .withColumnRenamed("lsn", "from_lsn")
    )


def maintain_group_counts(
    changelog: DataFrame,
    table: SourceTable,
    group_by: Column,
    path: str,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain the ``row_count`` of current rows per ``group_key``, the non-null value of ``group_by``.

    A change decrements its row's old group and increments the new one. Empty groups are deleted.
    ``table`` only needs the columns that ``group_by`` uses.
    """
    spark = changelog.sparkSession
    changes = changelog.select(
        *table.changelog_schema.names, when(~is_delete(), group_by).alias("group_key")
    )
    row_state = VersionedTable(
        spark,
        consumer.state_path("rows"),
        changes.schema,
        [table.key],
        cluster_by=table.key,
    )
    counts = VersionedTable(
        spark,
        path,
        struct_of(changes.select("group_key").schema, row_count=BIGINT),
        ["group_key"],
    )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        order_by = [LSN, *table.copy_order]
        newer = filter_newer_than_stored(
            latest_changes(batch, table),
            row_state.read_for(batch),
            [table.key],
            order_by,
            ["group_key"],
        )
        with cached(newer):
            row_deltas = newer.selectExpr(
                "stack(2, group_key, 1, replaced.group_key, -1) AS (group_key, step)"
            ).dropna()
            group_deltas = (
                row_deltas.groupBy("group_key")
                .agg(F.sum("step").alias("shift"))
                .where("shift <> 0")
            )
            with_counts = group_deltas.join(
                counts.read_for(group_deltas), "group_key", "left"
            )
            totals = with_counts.selectExpr(
                "group_key", "coalesce(row_count, 0) + shift AS row_count"
            )
            # Merge the counts first: once the row state is merged, the deltas can no longer be derived.
            counts.merge(totals, load, delete=col("row_count") == 0)
            row_state.merge(newer, load)

    return consumer.each_batch(changes, process_batch)


def maintain_joined_view(
    changes: DataFrame,
    child: SourceTable,
    parent: SourceTable,
    foreign_key: str,
    path: str,
    consumer: Consumer,
) -> StreamingQuery:
    """Maintain a left join of current ``child`` rows to their ``parent`` values from a ``parse_changes`` stream.

    ``parent_found`` is false before the parent arrives and after it is deleted. Both tables must use the
    same key column name.
    """
    spark, key = changes.sparkSession, child.key
    metadata_schema = struct_of(op=STRING, lsn=BIGINT, line_no=BIGINT)
    children, parents = (
        VersionedTable(
            spark,
            consumer.state_path(source.topic),
            struct_of(source.row, metadata_schema),
            [key],
            cluster_by=key,
        )
        for source in (child, parent)
    )
    parent_columns = {name: parent.row[name].dataType for name in parent.values}
    # Clustering by the foreign key lets the view double as an index from a changed parent to its children.
    view_schema = struct_of(child.row, parent_found=BOOLEAN, **parent_columns)
    view = VersionedTable(spark, path, view_schema, [key], cluster_by=foreign_key)

    def merge_changes(
        incoming: DataFrame, source: SourceTable, target: VersionedTable, load: LoadId
    ) -> DataFrame:
        """Merge one table's changes and return their keys."""
        table_changes = incoming.where(col("topic") == source.topic)
        if not target.has_taken(load):
            rows = table_changes.select(
                *image_columns(source.row), *metadata_schema.names
            )
            target.merge(
                filter_newer_than_stored(
                    rows, target.read_for(table_changes), [key], ["lsn", "line_no"]
                ),
                load,
            )
        return table_changes.select(key)

    def refresh_view(
        child_rows: DataFrame, parent_rows: DataFrame, load: LoadId
    ) -> None:
        current_parents = parent_rows.where(~is_delete("op"))
        lookup = current_parents.select(
            col(key).alias(foreign_key), lit(True).alias("parent_found"), *parent.values
        )
        joined = lookup_join(child_rows, lookup, [foreign_key]).fillna(
            {"parent_found": False}
        )
        view.merge(joined, load, delete=is_delete("op"))

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        if view.has_taken(load):
            return
        with cached(latest_changes_per_row(batch, key)) as incoming:
            child_keys = merge_changes(incoming, child, children, load)
            parent_keys = merge_changes(incoming, parent, parents, load)
            if not view.version:
                refresh_view(children.read(), parents.read(), load)
                return
            changed = children.read_for(child_keys).join(child_keys, key, "left_semi")
            parent_refs = broadcast_if_small(parent_keys.toDF(foreign_key))
            dependents = view.read_for(parent_refs, [foreign_key]).join(
                parent_refs, foreign_key, "left_semi"
            )
            with cached(
                union_by_name(
                    changed,
                    dependents.select(child.row.names).join(
                        child_keys, key, "left_anti"
                    ),
                )
            ) as rows:
                refresh_view(
                    rows,
                    parents.read_for(rows.select(col(foreign_key).alias(key))),
                    load,
                )

    relevant = changes.where(col("topic").isin(child.topic, parent.topic))
    return consumer.each_batch(
        relevant.select("topic", key, "image", *metadata_schema.names), process_batch
    )
