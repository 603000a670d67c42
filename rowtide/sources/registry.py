"""Schema registry backed by a table of ``(schema_id, subject, version_no, schema_json)``."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    max_by,
    octet_length,
    try_element_at,
)

from rowtide.functions.frames import with_computed_once
from rowtide.functions.wire import WriterSchemas
from rowtide.model import REGISTRY_SCHEMA
from rowtide.operators.skew import broadcast_if_small

# Schemas are always shipped with the tasks. A registry within both limits (64 MiB total) is inlined in full,
# which avoids an extra scan of the messages. For larger registries, only the referenced schemas are shipped.
# Streams need every schema, since future messages may reference any of them.
MAX_INLINE_SCHEMAS = 2048
MAX_INLINE_SCHEMA_BYTES = 32 * 1024
MAX_STREAM_SCHEMA_BYTES = MAX_INLINE_SCHEMAS * MAX_INLINE_SCHEMA_BYTES

# Spark map lookups are linear scans, so a join is faster above this many subjects.
MAX_SEARCHED_SUBJECTS = 64

# A per-row schema ID expression and a function that builds the output column from the resolved schemas.
Coding = tuple[Column, Callable[[WriterSchemas], Column]]


class SchemaRegistry:
    """Looks up schemas by ID or by subject and version. The registry table is loaded lazily."""

    def __init__(
        self, loader: Callable[[], DataFrame], max_inline: int = MAX_INLINE_SCHEMAS
    ):
        self._load, self._max_inline = loader, max_inline

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SchemaRegistry:
        return cls(lambda: spark.read.schema(REGISTRY_SCHEMA).parquet(path))

    @classmethod
    def from_log(cls, read_messages: Callable[[], DataFrame]) -> SchemaRegistry:
        """Build a registry from the Avro schemas in a registry server's backing topic, usually ``_schemas``."""

        def load_schemas() -> DataFrame:
            entries = read_messages().selectExpr(
                "msg_offset",
                "from_json(string(msg_key), 'keytype STRING, subject STRING, version INT') AS key",
                "from_json(string(msg_value), 'id BIGINT, schema STRING, schemaType STRING') AS value",
            )
            latest = entries.where("key.keytype = 'SCHEMA'").groupBy("key")
            latest = latest.agg(max_by("value", "msg_offset").alias("value"))
            avro_df = latest.where(
                "value IS NOT NULL AND coalesce(value.schemaType, 'AVRO') = 'AVRO'"
            )
            return avro_df.select(
                "value.id", "key.subject", "key.version", "value.schema"
            ).toDF(*REGISTRY_SCHEMA.names)

        return cls(load_schemas)

    def refreshed(self) -> SchemaRegistry:
        """Return a new instance that reloads the table. Streams call this per batch to pick up new schemas."""
        return SchemaRegistry(self._load, self._max_inline)

    @cached_property
    def table(self) -> DataFrame:
        return self._load()

    @cached_property
    def _inline(self) -> list[Row] | None:
        schema_expr = f"IF(octet_length(schema_json) <= {MAX_INLINE_SCHEMA_BYTES}, schema_json, NULL) AS schema_json"
        rows = self.table.selectExpr(
            "schema_id", "subject", "version_no", schema_expr
        ).take(self._max_inline + 1)
        return (
            rows
            if len(rows) <= self._max_inline and all(row.schema_json for row in rows)
            else None
        )

    def versions(self, subject: str) -> list[Row]:
        """Return all versions of ``subject``, oldest first. Raises ``LookupError`` if the subject is unknown."""
        rows = (
            self._inline
            if self._inline is not None
            else self.table.where(col("subject") == subject).collect()
        )
        matches = sorted(
            (row for row in rows if row.subject == subject),
            key=lambda row: row.version_no,
        )
        if not matches:
            raise LookupError(f"the registry has no subject {subject}")
        return matches

    def version(self, subject: str, version_no: int | None = None) -> Row:
        """Return the requested version of ``subject``, defaulting to the latest."""
        for row in reversed(self.versions(subject)):
            if version_no in (None, row.version_no):
                return row
        raise LookupError(
            f"the registry has no version {version_no} of subject {subject}"
        )

    def texts(self) -> DataFrame:
        """Return ``(schema_id, schema_json)`` pairs, deduplicated across subjects."""
        return self.table.select("schema_id", "schema_json").distinct()

    def catalog(self) -> DataFrame:
        """Return each schema's ID, subject and version, with a flag for the latest version of each subject."""
        latest_version = F.max("version_no").over(Window.partitionBy("subject"))
        is_latest = (col("version_no") == latest_version).alias("is_latest")
        return self.table.select("schema_id", "subject", "version_no", is_latest)

    def with_latest_id(
        self, df: DataFrame, subject: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the latest schema ID for each row's subject, or null if the subject is unknown."""
        latest_ids = {
            row.subject: row.schema_id
            for row in sorted(self._inline or [], key=lambda row: row.version_no)
        }
        if 0 < len(latest_ids) <= MAX_SEARCHED_SUBJECTS:
            lookup = from_json(lit(json.dumps(latest_ids)), "map<string, bigint>")
            return df.withColumn(output_col, try_element_at(lookup, subject))
        latest = self.table.groupBy(col("subject").alias("_subject"))
        latest = broadcast_if_small(
            latest.agg(max_by("schema_id", "version_no").alias(output_col))
        )
        return df.join(latest, subject == col("_subject"), "left").drop("_subject")

    def with_coded(self, df: DataFrame, **columns: Coding) -> DataFrame:
        """Add columns that require writer schemas in one pass, without shuffling rows or attaching schemas to them."""
        if (schema_rows := self._inline) is None:
            schema_rows = self._named_by(
                df, [schema_id for schema_id, _ in columns.values()]
            )
        schemas = {row.schema_id: row.schema_json for row in schema_rows}
        return with_computed_once(
            df, **{name: build(schemas) for name, (_, build) in columns.items()}
        )

    def _named_by(self, df: DataFrame, schema_ids: list[Column]) -> list[Row]:
        if df.isStreaming:
            if (
                self.texts().agg(F.sum(octet_length("schema_json"))).first()[0]
                > MAX_STREAM_SCHEMA_BYTES
            ):
                raise ValueError(
                    "with a registry this large, code a stream batch by batch"
                )
            return self.texts().collect()
        referenced_ids = df.select(
            explode(array(*schema_ids)).alias("schema_id")
        ).distinct()
        return self.texts().join(referenced_ids, "schema_id", "left_semi").collect()
