"""Parse Avro schemas into type trees and map them to Spark types."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SPARK_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "fixed": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "date": DateType(),
    "timestamp-millis": TimestampType(),
    "timestamp-micros": TimestampType(),
    "local-timestamp-millis": TimestampNTZType(),
    "local-timestamp-micros": TimestampNTZType(),
}


@dataclass(eq=False)
class AvroType:
    """A node in a parsed Avro schema. Recursive schemas produce cycles."""

    kind: str
    attributes: dict[str, Any] = field(default_factory=dict, repr=False)
    fields: dict[str, AvroType] = field(default_factory=dict, repr=False)
    branches: list[AvroType] = field(default_factory=list, repr=False)
    item: AvroType | None = field(default=None, repr=False)

    @property
    def logical(self) -> str:
        """The logical type, or an empty string if it is missing, unsupported or invalid for the underlying type."""
        name = str(self.attributes.get("logicalType"))
        if name == "decimal":
            valid = (
                self.kind in ("bytes", "fixed")
                and 0 < self.attributes.get("precision", 0) <= 38
            )
        else:
            valid = name in _SPARK_TYPES and self.kind == (
                "int" if name == "date" else "long"
            )
        return name if valid else ""

    @property
    def options(self) -> list[AvroType]:
        """The possible types of a non-null value."""
        return [
            branch
            for branch in self.branches or [self]
            if branch.kind not in ("null", "union")
        ]

    @cached_property
    def is_endless(self) -> bool:
        """Whether this record is infinitely recursive: it contains itself with no union or collection in between."""
        visited, stack = set(), list(self.fields.values())
        while stack:
            if (child := stack.pop()) not in visited:
                visited.add(child)
                stack += child.fields.values()
        return self in visited

    @property
    def defaults(self) -> dict[str, Any]:
        return {
            spec["name"]: spec["default"]
            for spec in self.attributes["fields"]
            if "default" in spec
        }


def parse_schema(schema_json: str) -> AvroType:
    return _parse_node(json.loads(schema_json), "", {})


def _parse_node(
    spec: Any, namespace: str, named_types: dict[tuple[str, str], AvroType]
) -> AvroType:
    if isinstance(spec, list):
        return AvroType(
            "union",
            branches=[_parse_node(branch, namespace, named_types) for branch in spec],
        )
    if isinstance(spec, str):
        qualifier, _, name = spec.rpartition(".")
        return (
            named_types.get((qualifier or namespace, name))
            or named_types.get(("", spec))
            or AvroType(spec)
        )
    kind = spec["type"]
    if kind not in ("record", "array", "map", *_SPARK_TYPES):
        return _parse_node(kind, namespace, named_types)
    node = AvroType(kind, spec)
    if kind in ("record", "enum", "fixed"):
        qualifier, _, name = spec["name"].rpartition(".")
        namespace = qualifier or spec.get("namespace", namespace) or ""
        named_types[namespace, name] = node
    if kind == "record":
        node.fields = {
            child["name"]: _parse_node(child["type"], namespace, named_types)
            for child in spec["fields"]
        }
    elif kind in ("array", "map"):
        node.item = _parse_node(
            spec["items" if kind == "array" else "values"], namespace, named_types
        )
    return node


def to_spark_type(avro: AvroType, ancestors: tuple[AvroType, ...] = ()) -> DataType:
    """Convert an Avro type to a Spark type. Unions use their first non-null branch.

    Types that no column can represent (null-only types and recursive references) map to an always-null string.
    """
    if not avro.options or avro.options[0] in ancestors:
        return StringType()
    avro = avro.options[0]
    if avro.kind == "record":
        path = (*ancestors, avro)
        return StructType(
            [
                StructField(name, to_spark_type(child, path))
                for name, child in avro.fields.items()
            ]
        )
    if avro.kind == "array":
        return ArrayType(to_spark_type(avro.item, ancestors))
    if avro.kind == "map":
        return MapType(StringType(), to_spark_type(avro.item, ancestors))
    if avro.logical == "decimal":
        return DecimalType(
            avro.attributes["precision"], avro.attributes.get("scale", 0)
        )
    return _SPARK_TYPES[avro.logical or avro.kind]
