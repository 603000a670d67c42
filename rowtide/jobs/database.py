"""Initial load of a database: derive and register schemas, then snapshot every table."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.jobs.maintenance import TABLES_AT_ONCE
from rowtide.jobs.publish import Publisher
from rowtide.model import (
    BIGINT,
    LSN,
    OP,
    REGISTRY_SCHEMA,
    SOURCE_TS,
    STRING,
    SourceTable,
    struct_of,
)
from rowtide.operators.skew import greatest_per_key
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import Destination, LoadId
from rowtide.sources.registry import SchemaRegistry
from rowtide.streaming.consumer import Consumer

_AVRO_TYPES = {
    BooleanType(): "boolean",
    IntegerType(): "int",
    LongType(): "long",
    FloatType(): "float",
    DoubleType(): "double",
    StringType(): "string",
    BinaryType(): "bytes",
    DateType(): {"type": "int", "logicalType": "date"},
    TimestampType(): {"type": "long", "logicalType": "timestamp-micros"},
    TimestampNTZType(): {"type": "long", "logicalType": "local-timestamp-micros"},
}

# CDC metadata columns, in the order that flattening appends them.
_METADATA = struct_of(**{SOURCE_TS: BIGINT, OP: STRING, LSN: BIGINT})


def capture_database(
    tables: Sequence[tuple[SourceTable, DataFrame]],
    registry_table: AppendTable,
    destination: Destination,
    consumer: Consumer,
    *,
    set_aside_path: str,
    taken_at_ms: int,
    lsn: int,
) -> None:
    """Register each table's key and value schemas in ``registry_table``, and publish its snapshot to its topic.

    Rerunning with the same consumer resumes with the remaining tables, and is a no-op once all are published.
    """
    spark = registry_table.spark
    register_schemas(
        registry_table,
        {
            subject: schema_json
            for table, _ in tables
            for subject, schema_json in derive_schemas(table).items()
        },
    )
    publisher = Publisher(
        SchemaRegistry(registry_table.read), destination, set_aside_path
    )
    writer_id = consumer.writer_id(spark)

    def publish_once(table: SourceTable, snapshot_df: DataFrame) -> None:
        load_id = LoadId(f"{writer_id}-{table.topic}")
        consumer.remember(
            spark,
            str(load_id),
            lambda: publisher.publish_snapshot(
                snapshot_df, table, taken_at_ms, lsn, load_id
            ),
        )

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        for future in [
            pool.submit(publish_once, table, snapshot_df)
            for table, snapshot_df in tables
        ]:
            future.result()


def derive_schemas(table: SourceTable) -> dict[str, str]:
    """Return the Avro schemas for a table's keys and flattened changes, by subject. All fields are nullable."""

    def build_record_schema(name: str, columns: StructType) -> str:
        fields = [
            {"name": field.name, "type": ["null", _avro_type(field)], "default": None}
            for field in columns
        ]
        namespace = re.sub(r"[^A-Za-z0-9.]", "_", table.topic)
        return json.dumps(
            {"type": "record", "name": name, "namespace": namespace, "fields": fields}
        )

    return {
        table.key_subject: build_record_schema("Key", table.with_only().row),
        table.value_subject: build_record_schema(
            "Value", struct_of(table.row, _METADATA)
        ),
    }


def _avro_type(field: StructField) -> str | dict:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        return {
            "type": "bytes",
            "logicalType": "decimal",
            "precision": data_type.precision,
            "scale": data_type.scale,
        }
    if data_type not in _AVRO_TYPES:
        raise TypeError(
            f"cast column {field.name} before capturing it: no schema is derived for {data_type.simpleString()}"
        )
    return _AVRO_TYPES[data_type]


def register_schemas(
    registry_table: AppendTable, schemas_by_subject: Mapping[str, str]
) -> None:
    """Register each schema as its subject's next version under an unused id, unless it matches the latest version."""
    spark = registry_table.spark
    registry_df = registry_table.read()
    latest_rows = greatest_per_key(
        registry_df.where(col("subject").isin(list(schemas_by_subject))),
        ["subject"],
        ["version_no"],
    ).collect()
    latest_versions = {row.subject: row.version_no for row in latest_rows}
    new_schemas = sorted(
        schemas_by_subject.items()
        - {(row.subject, row.schema_json) for row in latest_rows}
    )
    if new_schemas:
        unused_ids_df = spark.range(
            1, registry_df.count() + len(new_schemas) + 1
        ).subtract(registry_df.select("schema_id"))
        new_ids = [row.id for row in unused_ids_df.orderBy("id").take(len(new_schemas))]
        rows = [
            (schema_id, subject, latest_versions.get(subject, 0) + 1, schema_json)
            for schema_id, (subject, schema_json) in zip(new_ids, new_schemas)
        ]
        load_id = LoadId(hashlib.sha256(repr(rows).encode()).hexdigest())
        registry_table.append(
            spark.createDataFrame(rows, REGISTRY_SCHEMA).repartition(1), load_id
        )
