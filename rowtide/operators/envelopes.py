"""Transform CDC envelopes into flat change rows.

Records follow ``envelope_record_schema``. All transformations are shuffle-free and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from rowtide.functions.columns import is_delete
from rowtide.model import DELETED, OPS, SNAPSHOT, SourceTable, envelope_record_schema

# Default envelope fields to add to a flattened row, and default fields to drop from it.
METADATA_FIELDS = ("source.ts_ms", "op", "lsn")
REMOVED_FIELDS = (DELETED,)

IMAGE_FIELDS = ("before", "after")


def image(field: str | None = None) -> Column:
    """Return the before image for a delete and the after image otherwise.

    Pass ``field`` instead of selecting it from the result so that Spark can prune the other nested fields on read.
    """
    before, after = (
        col(f"envelope.{side}.`{field}`" if field else f"envelope.{side}")
        for side in IMAGE_FIELDS
    )
    return when(is_delete("envelope.op"), before).otherwise(after)


def topic_name() -> Column:
    """Return the topic name as ``<server>.<schema>.<table>``, or null if any part is missing."""
    return expr(
        "concat(envelope.source.name, '.', envelope.source.schema, '.', envelope.source.table)"
    )


def snapshot_records(
    source_df: DataFrame, table: SourceTable, snapshot_ts_ms: int, lsn: int
) -> DataFrame:
    """Convert source table rows to snapshot records so that they use the same pipeline as later changes."""
    server, schema_name, table_name = table.topic.rsplit(".", 2)
    record_schema = envelope_record_schema(table.with_only().row, table.row)
    source = struct(
        *(
            lit(value)
            for value in (server, schema_name, table_name, snapshot_ts_ms, lsn, None)
        )
    )
    envelope = struct(
        lit(None), struct(*table.row.names), source, lit(SNAPSHOT), lit(snapshot_ts_ms)
    )
    return source_df.select(
        monotonically_increasing_id().alias("record_no"),
        struct(*table.keys)
        .cast(record_schema["record_key"].dataType)
        .alias("record_key"),
        envelope.cast(record_schema["envelope"].dataType).alias("envelope"),
    )


def drop_tombstones(records: DataFrame, value: str = "envelope") -> DataFrame:
    """Drop tombstones, the null-valued records that follow deletes. The delete events are kept."""
    return records.where(col(value).isNotNull())


def route_to_topic(records: DataFrame) -> DataFrame:
    """Add a ``topic`` column derived from each record's source table."""
    return records.withColumn("topic", topic_name())


def _row_fields(records: DataFrame) -> list[str]:
    return records.schema["envelope"].dataType["after"].dataType.names


def unwrap(records: DataFrame) -> DataFrame:
    """Add a ``row`` column containing the after image. Its fields are null for a delete."""
    return records.withColumn("row", struct("envelope.after.*"))


def unwrap_rewriting_deletes(records: DataFrame) -> DataFrame:
    """Like ``unwrap``, but use the before image for deletes and add a ``__deleted`` flag ("true" or "false")."""
    deleted_flag = is_delete("envelope.op").cast("string").alias(DELETED)
    return records.withColumn(
        "row",
        struct(
            *(image(name).alias(name) for name in _row_fields(records)), deleted_flag
        ),
    )


def add_metadata(
    records: DataFrame, fields: Sequence[str] = METADATA_FIELDS
) -> DataFrame:
    """Copy envelope fields into ``row``: ``source.ts_ms`` becomes ``__source_ts_ms``.

    A name that is not a top-level envelope field, such as ``lsn``, is resolved against ``source``.
    """
    envelope_fields = records.schema["envelope"].dataType.names
    row = col("row")
    for path in fields:
        resolved_path = (
            path if path.partition(".")[0] in envelope_fields else f"source.{path}"
        )
        row = row.withField(
            "__" + path.replace(".", "_"), col(f"envelope.{resolved_path}")
        )
    return records.withColumn("row", row)


def drop_fields(records: DataFrame, names: Sequence[str] = REMOVED_FIELDS) -> DataFrame:
    """Drop the named fields from ``row``, ignoring any that do not exist."""
    return (
        records.withColumn("row", col("row").dropFields(*names)) if names else records
    )


def flatten(
    records: DataFrame,
    metadata_fields: Sequence[str] = METADATA_FIELDS,
    fields_to_drop: Sequence[str] = REMOVED_FIELDS,
) -> DataFrame:
    """Drop tombstones and add the ``topic`` and flattened ``row`` to each remaining record."""
    return (
        records.transform(drop_tombstones)
        .transform(route_to_topic)
        .transform(unwrap_rewriting_deletes)
        .transform(add_metadata, metadata_fields)
        .transform(drop_fields, fields_to_drop)
    )


def well_formed_changes(records: DataFrame, key: str = "id") -> DataFrame:
    """Extract envelope fields into columns, keeping changes with a known operation, a topic, a key and an LSN."""
    changes = records.select(
        "record_no",
        col("envelope.source.name").alias("server"),
        topic_name().alias("topic"),
        image(key).cast("bigint").alias(key),
        "envelope.source.lsn",
        "envelope.op",
        col("envelope.source.ts_ms").alias("source_ts_ms"),
        col("envelope.ts_ms").alias("capture_ts_ms"),
        "envelope.source.tx_id",
        "envelope.before",
        "envelope.after",
    )
    return changes.where(col("op").isin(*OPS)).dropna(subset=["topic", key, "lsn"])


def with_rule_violations(records: DataFrame, key: str = "id") -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules each record fails. Tombstones only require a key."""
    record_key = col("record_key")[key]
    image_key = image(key)
    envelope_rules = {
        "bad_op": ~coalesce(col("envelope.op").isin(*OPS), lit(False)),
        "no_image": image_key.isNull(),
        "key_mismatch": record_key != image_key,
        "no_topic": topic_name().isNull(),
        "no_lsn": isnull("envelope.source.lsn"),
        "no_time": isnull("envelope.source.ts_ms"),
    }
    has_envelope = isnotnull("envelope")
    violations = [
        when(has_envelope & is_violated, name)
        for name, is_violated in envelope_rules.items()
    ]
    return records.withColumn(
        "broken_rules",
        array_compact(array(when(record_key.isNull(), "no_key"), *violations)),
    )
