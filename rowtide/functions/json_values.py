"""Strict, typed JSON parsing based on Spark's variant type.

``from_json`` would coerce the number 17 to the string "17" and accept truncated or trailing input, which hides
exactly the data errors that a change feed has to surface.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)


def parse_json_with_checksum(text: Column) -> Column:
    """Parse ``[<text>, <checksum of text>]`` into a variant array with the document at index 0.

    Spark's parser stops after the first value and ignores the rest of a line. The checksum is parsed as the
    second element only if the text is exactly one JSON value.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_valid_json(parsed: Column, text: Column) -> Column:
    """Check that ``parsed``, the result of ``parse_json_with_checksum(text)``, came from one strict JSON value."""
    return try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)


def extract_fields(value: Column, names: Sequence[str], path: str = "$") -> Column:
    """Extract fields by exact name from the object at ``path`` as a struct of variants, in a single lookup."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in names)
    return try_variant_get(value, path, f"struct<{fields_ddl}>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    types_by_prefix = expr(
        "map('STR', 'string', 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object', 'VOI', 'null')"
    )
    type_name = try_element_at(
        types_by_prefix, substring(schema_of_variant(value), 1, 3)
    )
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def cast_if_type_matches(
    value: Column, data_type: DataType, integers_as_text: bool = False
) -> Column:
    """Cast ``value`` to ``data_type`` if its JSON type matches, otherwise return null."""
    if isinstance(data_type, StructType):
        extracted = extract_fields(value, data_type.names)
        fields = [
            cast_if_type_matches(extracted[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return when(extracted.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda item: cast_if_type_matches(item, data_type.elementType),
        )
    if isinstance(data_type, FractionalType):
        type_matches = json_type(value) == "number"
    elif isinstance(data_type, IntegralType):
        type_matches = schema_of_variant(value) == "BIGINT"
    elif isinstance(data_type, BooleanType):
        type_matches = schema_of_variant(value) == "BOOLEAN"
    else:
        type_matches = schema_of_variant(value).isin(
            ["STRING", "BIGINT"] if integers_as_text else ["STRING"]
        )
    return when(type_matches, value.try_cast(data_type))
