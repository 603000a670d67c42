"""Avro wire format: a zero magic byte, a 4-byte big-endian schema id, then one Avro record of that schema.

``from_avro`` supports one writer schema per call and needs a package that is not bundled with PySpark. A topic
can mix schema versions, so payloads are processed by Arrow UDFs that group each batch by schema id.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, conv, lit, octet_length, substring, when
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.functions import (
    avro_read,
    avro_schema,
    avro_walk,
    avro_write,
    wire_batches,
)
from rowtide.functions.avro_read import is_compatible_type
from rowtide.functions.avro_schema import AvroType, parse_schema, to_spark_type
from rowtide.functions.wire_batches import (
    FINDINGS,
    HEADER_BYTES,
    BatchDecoder,
    WriterSchemas,
    encode_batch,
)
from rowtide.model import BIGINT, BINARY, BOOLEAN, INT, STRING, struct_of

# Pickle the kernel modules by value so that the library does not have to be installed on executors.
for _module in (avro_schema, avro_walk, avro_read, avro_write, wire_batches):
    cloudpickle.register_pickle_by_value(_module)


def has_header(payload: Column) -> Column:
    return (octet_length(payload) >= HEADER_BYTES) & (
        substring(payload, 1, 1) == lit(b"\0")
    )


def header(payload: Column | str) -> Column:
    return substring(payload, 1, HEADER_BYTES)


def schema_id(payload: Column) -> Column:
    """Return the schema id from the header, or null if there is no valid header."""
    return when(
        has_header(payload), conv(F.hex(header(payload)), 16, 10).cast("bigint")
    )


@dataclass(frozen=True)
class ReaderSchema:
    """The columns to read from records of any writer schema, resolved by name.

    ``accepts`` overrides the accepted Avro types per column. ``defaults`` is an Avro record type
    that supplies default values for fields missing from the writer schema.
    """

    columns: StructType = field(default_factory=StructType)
    accepts: Mapping[str, Collection[str]] = field(default_factory=dict)
    defaults: AvroType | None = None

    @classmethod
    def for_table(cls, columns: StructType, *selected_names: str) -> ReaderSchema:
        """Build a reader for a warehouse table: BIGINT accepts int or long, and STRING accepts only string."""
        columns = (
            StructType([columns[name] for name in selected_names])
            if selected_names
            else columns
        )
        return cls(
            columns,
            {
                column.name: ("string",)
                for column in columns
                if column.dataType == STRING
            },
        )

    @classmethod
    def exact(
        cls, columns: StructType, int_columns: Collection[str] = ()
    ) -> ReaderSchema:
        """Like ``for_table``, but a BIGINT must be written as a long, or as an int if it is in ``int_columns``."""
        bigint_columns = [
            column.name for column in columns if column.dataType == BIGINT
        ]
        accepted_types = {
            name: ("int",) if name in int_columns else ("long",)
            for name in bigint_columns
        }
        return cls(columns, {**cls.for_table(columns).accepts, **accepted_types})

    @classmethod
    def from_avro(cls, schema_json: str) -> ReaderSchema:
        """Build a reader from an Avro record's fields and defaults. Numbers widen; strings and enums stay distinct."""
        record = parse_schema(schema_json)
        columns = to_spark_type(record)
        string_columns = [
            column.name for column in columns if column.dataType == STRING
        ]
        accepted_types = {
            name: {option.kind for option in record.fields[name].options}
            & {"string", "enum"}
            for name in string_columns
        }
        return cls(columns, accepted_types, record)


def decode(
    payload: Column, schemas: WriterSchemas, reader: ReaderSchema, filled: bool = False
) -> Column:
    """Decode a payload into a struct of ``schema_id``, ``error``, the ``FINDINGS`` fields and ``record``.

    A null payload yields a null error and record. A reader without columns only validates. If ``filled`` is set,
    an extra boolean array of that name flags the non-null fields, in writer schema order.
    """
    result_schema = struct_of(schema_id=BIGINT, error=STRING)
    if reader.columns.fields:
        result_schema = struct_of(
            result_schema,
            **dict.fromkeys(FINDINGS, STRING),
            record=reader.columns.toNullable(),
        )
    if filled:
        result_schema = struct_of(result_schema, filled=ArrayType(BOOLEAN))
    kernel = BatchDecoder(to_arrow_type(result_schema), reader.accepts, reader.defaults)
    return _apply_arrow_udf(kernel, result_schema, schemas, payload)


def encode(record: Column, writer_schema_id: Column, schemas: WriterSchemas) -> Column:
    """Encode a record into a struct of ``payload`` and ``misfit``, the first field that cannot be encoded.

    Both are null if the record is null or ``writer_schema_id`` is null or unknown.
    """
    return _apply_arrow_udf(
        encode_batch,
        struct_of(payload=BINARY, misfit=STRING),
        schemas,
        record,
        writer_schema_id.cast("bigint"),
    )


def detect_schema_drift(schema_json: Column, reader: ReaderSchema) -> Column:
    """Return the fields that differ from the reader schema: ``field_name``, ``place`` (position) and ``drift``."""
    expected_types = {
        column.name: to_arrow_type(column.dataType) for column in reader.columns
    }
    accepted_types = reader.accepts

    def diff_schema(schema_text: str) -> list[tuple[str, int | None, str]]:
        fields = parse_schema(schema_text).fields
        diffs = [
            (name, None, "missing") for name in expected_types if name not in fields
        ]
        for position, (name, avro_type) in enumerate(fields.items()):
            if name not in expected_types:
                diffs.append((name, position, "extra"))
            elif not all(
                is_compatible_type(
                    expected_types[name], option, accepted_types.get(name, ())
                )
                for option in avro_type.options
            ):
                diffs.append((name, position, "retyped"))
        return diffs

    result_schema = ArrayType(struct_of(field_name=STRING, place=INT, drift=STRING))

    def diff_schemas(schema_texts: pa.Array) -> pa.Array:
        return pa.array(
            [diff_schema(schema_text) for schema_text in schema_texts.to_pylist()],
            to_arrow_type(result_schema),
        )

    return arrow_udf(diff_schemas, result_schema)(schema_json)


def _apply_arrow_udf(
    kernel: Callable[..., pa.Array],
    result_schema: StructType,
    schemas: WriterSchemas,
    *inputs: Column,
) -> Column:
    def run_kernel(*arrays: pa.Array) -> pa.Array:
        return kernel(schemas, *arrays)

    return arrow_udf(run_kernel, result_schema)(*inputs)
