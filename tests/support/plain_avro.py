"""Scalar reference Avro codec that follows the specification directly, used to verify the vectorized kernels."""

from __future__ import annotations

import io
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from typing import Any, NamedTuple

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
PYTHON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "int": int,
    "long": int,
    "float": float,
    "double": float,
    "bytes": bytes,
    "fixed": bytes,
    "string": str,
    "enum": str,
    "array": list,
    "map": dict,
    "record": dict,
}


class DecodedField(NamedTuple):
    kind: str
    value: Any


class DecodedMessage(NamedTuple):
    error: str | None = None
    schema_id: int | None = None
    fields: dict[str, DecodedField] | None = None


def _require(condition):
    if not condition:
        raise ValueError("not valid Avro")


class ReferenceAvroCodec:
    def __init__(self, schema):
        self.schema, self.named = schema, {}
        self._collect_names(schema)

    def _collect_names(self, node):
        if isinstance(node, dict) and node.get("type") in ("record", "enum", "fixed"):
            self.named[node["name"].rpartition(".")[2]] = node
        if isinstance(node, (dict, list)):
            for child in node.values() if isinstance(node, dict) else node:
                self._collect_names(child)

    def resolve(self, avro_type):
        return (
            self.named.get(avro_type.rpartition(".")[2], {"type": avro_type})
            if isinstance(avro_type, str)
            else avro_type
        )

    def read_fields(self, stream, record_schema=None):
        return {
            field["name"]: self.read(stream, field["type"])
            for field in (record_schema or self.schema)["fields"]
        }

    def read(self, stream, avro_type) -> DecodedField:
        if isinstance(avro_type, list):
            return self.read(
                stream, avro_type[_read_bounded_long(stream, len(avro_type))]
            )
        avro_type = self.resolve(avro_type)
        return DecodedField(
            avro_type["type"],
            _convert_logical_type(avro_type, self._read_plain(stream, avro_type)),
        )

    def _read_plain(self, stream, avro_type):
        match avro_type["type"]:
            case "null":
                return None
            case "boolean":
                return bool(b"\0\1".index(_read_exact(stream, 1)))
            case "int" | "long":
                value = _read_long(stream)
                _require(avro_type["type"] == "long" or -(2**31) <= value < 2**31)
                return value
            case "float":
                return struct.unpack("<f", _read_exact(stream, 4))[0]
            case "double":
                return struct.unpack("<d", _read_exact(stream, 8))[0]
            case "bytes":
                return _read_exact(stream, _read_bounded_long(stream, 2**31))
            case "string":
                return _read_exact(stream, _read_bounded_long(stream, 2**31)).decode()
            case "fixed":
                return _read_exact(stream, avro_type["size"])
            case "enum":
                return avro_type["symbols"][
                    _read_bounded_long(stream, len(avro_type["symbols"]))
                ]
            case "record":
                return {
                    name: field.value
                    for name, field in self.read_fields(stream, avro_type).items()
                }
            case "array":
                return [
                    self.read(stream, avro_type["items"]).value
                    for _ in _iter_block_items(stream)
                ]
            case "map":
                return {
                    self.read(stream, "string")[1]: self.read(
                        stream, avro_type["values"]
                    )[1]
                    for _ in _iter_block_items(stream)
                }

    def write(self, value, avro_type=None) -> bytes:
        """Encode ``value``, raising ValueError on a schema mismatch. Pass logical types as their underlying values."""
        avro_type = self.schema if avro_type is None else avro_type
        if isinstance(avro_type, list):
            for branch_index, branch in enumerate(avro_type):
                try:
                    return encode_long(branch_index) + self.write(value, branch)
                except ValueError:
                    continue
            raise ValueError("no branch fits")
        avro_type = self.resolve(avro_type)
        _require(type(value) is PYTHON_TYPES[avro_type["type"]])
        match avro_type["type"]:
            case "null":
                return b""
            case "boolean":
                return bytes([value])
            case "int" | "long":
                _require(avro_type["type"] == "long" or -(2**31) <= value < 2**31)
                return encode_long(value)
            case "float" | "double":
                return struct.pack("<" + avro_type["type"][0], value)
            case "bytes":
                return encode_long(len(value)) + value
            case "string":
                return self.write(value.encode(), "bytes")
            case "fixed":
                _require(len(value) == avro_type["size"])
                return value
            case "enum":
                return encode_long(avro_type["symbols"].index(value))
            case "record":
                _require(
                    all(
                        field["name"] in value or "default" in field
                        for field in avro_type["fields"]
                    )
                )
                return b"".join(
                    self.write(value.get(f["name"], f.get("default")), f["type"])
                    for f in avro_type["fields"]
                )
            case "array":
                items = [self.write(item, avro_type["items"]) for item in value]
            case _:
                items = [
                    self.write(key, "string") + self.write(item, avro_type["values"])
                    for key, item in value.items()
                ]
        return (encode_long(len(items)) + b"".join(items) if items else b"") + b"\0"


def _convert_logical_type(avro_type, value):
    match avro_type.get("logicalType"):
        case "decimal":
            return Decimal(
                f"{int.from_bytes(value, 'big', signed=True)}e-{avro_type.get('scale', 0)}"
            )
        case "date":
            return date(1970, 1, 1) + timedelta(days=value)
        case "timestamp-micros":
            return EPOCH + timedelta(microseconds=value)
        case "timestamp-millis":
            return EPOCH + timedelta(milliseconds=value)
    return value


def _read_exact(stream, size):
    data = stream.read(size)
    _require(len(data) == size)
    return data


def _read_long(stream):
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            _require(zigzag < 2**64)
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("endless number")


def _read_bounded_long(stream, limit):
    value = _read_long(stream)
    _require(0 <= value < limit)
    return value


def _iter_block_items(stream):
    while count := _read_long(stream):
        if count < 0:
            _read_long(stream)
        yield from range(abs(count))


def encode_long(value):
    value = 2 * value if value >= 0 else -2 * value - 1
    data = bytearray()
    while value > 0x7F:
        data.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*data, value])


def header(schema_id):
    return b"\0" + schema_id.to_bytes(4, "big")


def encode_message(record, schema_id, schemas):
    return header(schema_id) + ReferenceAvroCodec(schemas[schema_id]).write(record)


def decode_message(data, schemas) -> DecodedMessage:
    if data is None:
        return DecodedMessage()
    if len(data) < 5 or data[0]:
        return DecodedMessage("too_short" if len(data) < 5 else "bad_marker")
    schema_id = int.from_bytes(data[1:5], "big")
    if schema_id not in schemas:
        return DecodedMessage("unknown_schema", schema_id)
    try:
        return DecodedMessage(
            None,
            schema_id,
            ReferenceAvroCodec(schemas[schema_id]).read_fields(io.BytesIO(data[5:])),
        )
    except ValueError:
        return DecodedMessage("bad_body", schema_id)
