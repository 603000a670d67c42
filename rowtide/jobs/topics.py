"""Jobs that migrate or repartition stored topics, and load the records of one subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from rowtide.functions.wire import ReaderSchema
from rowtide.model import (
    BIGINT,
    MESSAGE_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    STRING,
    struct_of,
)
from rowtide.operators import codec, topics
from rowtide.sinks.append_table import AppendTable, append_or_quarantine, open_table
from rowtide.sinks.load import Destination, LoadId
from rowtide.sources.registry import SchemaRegistry


def migrate_topic(
    messages_df: DataFrame,
    registry: SchemaRegistry,
    subject: str,
    version_no: int,
    destination: Destination,
    quarantine_path: str,
    load_id: LoadId | None = None,
) -> None:
    """Copy a topic, re-encoding its values to one schema version. Messages that fail to convert are quarantined."""
    reencoded_df = codec.reencode(
        messages_df, registry, subject, version_no
    ).withColumns(
        {
            "reason": when(
                ~col("status").isin("converted", "tombstone"), col("status")
            ),
            "msg_value": coalesce("converted", "msg_value"),
        }
    )
    quarantine = AppendTable(
        messages_df.sparkSession, quarantine_path, QUARANTINED_MESSAGE_SCHEMA
    )
    append_or_quarantine(
        reencoded_df, MESSAGE_SCHEMA.names, destination, quarantine, load_id
    )


def repartition_topic(
    messages_df: DataFrame,
    num_partitions: int,
    path: str,
    load_id: LoadId | None = None,
) -> AppendTable:
    """Copy a topic into one with ``num_partitions``, recording old partitions and offsets for consumer migration."""
    repartitioned_df = topics.repartition(messages_df, num_partitions)
    repartitioned_df = repartitioned_df.withColumnsRenamed(
        {"partition_no": "old_partition", "msg_offset": "old_offset"}
    )
    repartitioned_df = repartitioned_df.withColumnsRenamed(
        {"new_partition": "partition_no", "new_offset": "msg_offset"}
    )
    target_table = AppendTable(
        messages_df.sparkSession,
        path,
        struct_of(MESSAGE_SCHEMA, old_partition=BIGINT, old_offset=BIGINT),
    )
    target_table.append(repartitioned_df, load_id)
    return target_table


def subject_table_schema(columns: StructType) -> StructType:
    return struct_of(
        struct_of(partition_no=BIGINT, msg_offset=BIGINT),
        columns,
        _mistyped_field=STRING,
    )


def load_subject(
    messages_df: DataFrame,
    registry: SchemaRegistry,
    subject: str,
    columns: StructType,
    table: str,
    quarantine_path: str,
    load_id: LoadId | None = None,
) -> None:
    """Append the partition, offset and ``columns`` of each ``subject`` record. Other non-null values are quarantined.

    A value incompatible with its column type becomes null, and ``_mistyped_field`` names the row's first such field.
    """
    spark = messages_df.sparkSession
    append_or_quarantine(
        codec.decode_subject(messages_df, registry, subject, ReaderSchema(columns)),
        [
            "partition_no",
            "msg_offset",
            "decoded.record.*",
            col("decoded.mistyped_field").alias("_mistyped_field"),
        ],
        open_table(spark, table, subject_table_schema(columns)),
        AppendTable(spark, quarantine_path, QUARANTINED_MESSAGE_SCHEMA),
        load_id,
    )
