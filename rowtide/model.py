"""Schemas and constants for change data capture (CDC) records, from source table to warehouse."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Metadata columns of a flattened change.
OP = "__op"
SOURCE_TS = "__source_ts_ms"
LSN = "__lsn"
DELETED = "__deleted"

# CDC envelope operation codes.
SNAPSHOT, INSERT, UPDATE, DELETE = OPS = ("r", "c", "u", "d")
WRITE_OPS = (INSERT, UPDATE, DELETE)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Duration of the tumbling windows used to bucket and count messages.
TRANSPORT_WINDOW_MS = 2 * SECOND_MS

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


METADATA_SCHEMA = struct_of(**{OP: STRING, SOURCE_TS: BIGINT, LSN: BIGINT})

# A message in a keyed topic. A null value is a tombstone.
MESSAGE_SCHEMA = struct_of(
    topic=STRING,
    partition_no=BIGINT,
    msg_offset=BIGINT,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_ts=TIMESTAMP,
    ts_type=INT,
)
PARTITION_KEY = ["topic", "partition_no"]
MESSAGE_ID = [*PARTITION_KEY, "msg_offset"]
TOPIC_WINDOW_KEY = ["topic", "window_start_ms"]
QUARANTINED_MESSAGE_SCHEMA = struct_of(MESSAGE_SCHEMA, reason=STRING)

# A delivery from a value-only message bus, which may redeliver a message.
DELIVERY_SCHEMA = struct_of(
    message_id=BIGINT, topic=STRING, payload=BINARY, publish_ts=TIMESTAMP
)
DELIVERY_ID = ["message_id", "topic"]

# A consumer group's committed offset: the next offset to read.
COMMIT_SCHEMA = struct_of(
    commit_no=BIGINT,
    consumer_group=STRING,
    topic=STRING,
    partition_no=BIGINT,
    next_offset=BIGINT,
    commit_ts=TIMESTAMP,
)

REGISTRY_SCHEMA = struct_of(
    schema_id=BIGINT, subject=STRING, version_no=INT, schema_json=STRING
)

LINE_SCHEMA = struct_of(line_no=BIGINT, line_text=STRING)

ORIGIN_SCHEMA = struct_of(
    name=STRING, schema=STRING, table=STRING, ts_ms=BIGINT, lsn=BIGINT, tx_id=BIGINT
)


def envelope_record_schema(
    key_schema: StructType, row_schema: StructType
) -> StructType:
    """Build the schema of a CDC record: send sequence number, key and envelope (null for a tombstone)."""
    envelope_schema = struct_of(
        before=row_schema,
        after=row_schema,
        source=ORIGIN_SCHEMA,
        op=STRING,
        ts_ms=BIGINT,
    )
    return struct_of(record_no=BIGINT, record_key=key_schema, envelope=envelope_schema)


@dataclass(frozen=True)
class SourceTable:
    """The definition of a CDC source table.

    ``topic`` is ``<server>.<schema>.<table>``. ``row`` is the row schema in warehouse types, and ``key`` names
    the primary key. Capture, landing, states, histories and ``maintain_replicas`` also support composite keys.
    ``ints`` lists the BIGINT columns that are 32-bit at the source, which a strict load validates. When
    duplicates of a change conflict, the greatest is kept; ``precedence`` lists the value columns that are
    compared first.
    """

    topic: str
    row: StructType
    key: str | tuple[str, ...] = "id"
    ints: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    @property
    def values(self) -> list[str]:
        return [name for name in self.row.names if name not in self.keys]

    @property
    def changelog_schema(self) -> StructType:
        return struct_of(self.row, METADATA_SCHEMA)

    @property
    def copy_order(self) -> list[str]:
        """The tie-breaker columns for rows with the same key and LSN."""
        return [
            SOURCE_TS,
            OP,
            *self.precedence,
            *(name for name in self.values if name not in self.precedence),
        ]

    def with_only(self, *value_cols: str) -> SourceTable:
        """Return a copy pruned to the key and the given columns, for jobs that need only those."""
        row_schema = StructType([self.row[name] for name in (*self.keys, *value_cols)])
        return replace(
            self,
            row=row_schema,
            precedence=tuple(name for name in self.precedence if name in value_cols),
        )

    @property
    def key_subject(self) -> str:
        return f"{self.topic}-key"

    @property
    def value_subject(self) -> str:
        return f"{self.topic}-value"
