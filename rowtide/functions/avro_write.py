"""Encode Arrow columns as Avro binary. Values that their Avro type cannot represent produce null."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.functions.avro_read import is_compatible_type
from rowtide.functions.avro_schema import AvroType


def concat(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def write_fields(avro: AvroType, records: pa.StructArray) -> dict[str, pa.Array]:
    """Encode each record field from the column of the same name. Missing fields use their schema default."""
    columns = dict(zip(records.type.names, records.flatten(), strict=True))
    encoded_fields = {}
    for name, child in avro.fields.items():
        if name in columns:
            encoded_fields[name] = write(child, columns[name])
        else:
            default = (
                write_default(child, avro.defaults[name])
                if name in avro.defaults
                else None
            )
            encoded_fields[name] = pa.repeat(
                pa.scalar(default, pa.binary()), len(records)
            )
    return encoded_fields


def write(avro: AvroType, values: pa.Array) -> pa.Array:
    if avro.kind == "union" and avro.branches:
        tags = _encode_varints(np.arange(len(avro.branches)))
        candidates = [
            (tag, write(branch, values))
            for tag, branch in zip(tags, avro.branches, strict=True)
        ]
        matches = [
            concat(tag, data) for tag, data in candidates if data.null_count < len(data)
        ]
        return pc.coalesce(*matches, pa.nulls(len(values), pa.binary()))
    if avro.kind == "null" and values.null_count:
        return _null_unless(values.is_null(), b"")
    if not is_compatible_type(values.type, avro) or values.null_count == len(values):
        return pa.nulls(len(values), pa.binary())
    encoded = _write_value(avro, values)
    return _null_unless(values.is_valid(), encoded) if values.null_count else encoded


def write_default(avro: AvroType, default: object) -> bytes:
    """Encode a default value from its JSON representation in the schema."""
    if avro.kind == "union":
        tag = next(
            i
            for i, branch in enumerate(avro.branches)
            if (branch.kind == "null") == (default is None)
        )
        return _encode_varint(tag) + write_default(avro.branches[tag], default)
    if avro.kind == "record":
        field_values = {**avro.defaults, **default}
        return b"".join(
            write_default(child, field_values[name])
            for name, child in avro.fields.items()
        )
    if avro.kind == "array":
        items = [write_default(avro.item, item) for item in default]
    elif avro.kind == "map":
        items = [
            write_default(AvroType("string"), key)
            + write_default(avro.item, default[key])
            for key in default
        ]
    else:
        if avro.kind in ("bytes", "fixed"):
            default = default.encode("latin-1")
        return write(
            avro,
            pa.array([float(default) if avro.kind in ("float", "double") else default]),
        )[0].as_py()
    return _encode_varint(len(items)) + b"".join(items) + (b"\0" if items else b"")


def _write_value(avro: AvroType, values: pa.Array) -> pa.Array:
    if avro.kind == "record":
        return concat(pa.repeat(b"", len(values)), *write_fields(avro, values).values())
    if avro.kind in ("array", "map"):
        return _write_collections(avro, values)
    if avro.kind == "boolean":
        return pc.if_else(values, b"\1", b"\0")
    if avro.kind in ("float", "double"):
        numbers = (
            values.fill_null(0)
            .to_numpy()
            .astype("<f4" if avro.kind == "float" else "<f8")
        )
        byte_matrix = numbers.view(np.uint8).reshape(len(values), -1)
        return _pack_bytes(byte_matrix, np.ones(byte_matrix.shape, bool))
    if avro.kind == "enum":
        numbers = pc.index_in(values, pa.array(avro.attributes["symbols"], pa.string()))
        return _null_unless(
            numbers.is_valid(), _encode_varints(numbers.fill_null(0).to_numpy())
        )
    if avro.kind in ("int", "long"):
        numbers = (
            values.view(pa.int32() if values.type.bit_width == 32 else pa.int64())
            .fill_null(0)
            .to_numpy()
        )
        if pa.types.is_timestamp(values.type) and avro.logical.endswith("millis"):
            return _null_unless(numbers % 1000 == 0, _encode_varints(numbers // 1000))
        encoded = _encode_varints(numbers)
        return (
            _null_unless(numbers == numbers.astype(np.int32), encoded)
            if avro.kind == "int"
            else encoded
        )
    data = (
        _encode_decimals(avro, values)
        if pa.types.is_decimal(values.type)
        else values.cast(pa.binary())
    )
    sizes = pc.binary_length(data).fill_null(0).to_numpy()
    return (
        _null_unless(sizes == avro.attributes["size"], data)
        if avro.kind == "fixed"
        else concat(_encode_varints(sizes), data)
    )


def _write_collections(avro: AvroType, values: pa.Array) -> pa.Array:
    if avro.kind == "map":
        items = concat(
            write(AvroType("string"), values.keys), write(avro.item, values.items)
        )
    else:
        items = write(avro.item, values.values)
    sizes = np.diff(values.offsets.to_numpy())
    block_data = pc.binary_join(pa.ListArray.from_arrays(values.offsets, items), b"")
    return concat(_encode_varints(sizes), block_data, pc.if_else(sizes > 0, b"\0", b""))


def _encode_decimals(avro: AvroType, values: pa.Array) -> pa.Array:
    """Encode decimals as big-endian two's complement at the schema's scale, or null if digits would be lost."""
    scale = avro.attributes.get("scale", 0)
    size = avro.attributes.get("size", 0)
    digits = min(
        avro.attributes["precision"] - scale, values.type.precision - values.type.scale
    )
    widened = values.cast(pa.decimal256(40, values.type.scale))
    limit = pa.scalar(10**digits, pa.decimal256(digits + 1))
    fits = pc.and_(
        pc.less(pc.abs(widened), limit), pc.equal(pc.round(widened, scale), widened)
    ).fill_null(False)
    scaled = pc.if_else(fits, widened, pa.scalar(0, widened.type)).cast(
        pa.decimal128(38, scale)
    )
    byte_matrix = np.frombuffer(
        scaled.buffers()[1], np.uint8, 16 * len(scaled)
    ).reshape(-1, 16)[:, ::-1]
    byte_matrix = np.hstack(
        [
            np.repeat((byte_matrix[:, :1] >> 7) * 0xFF, max(size - 16, 0), axis=1),
            byte_matrix,
        ]
    )
    # Strip leading bytes that only sign-extend the next byte.
    keep_mask = byte_matrix != (np.roll(byte_matrix, -1, axis=1) >> 7) * 0xFF
    keep_mask[:, -max(size, 1)] = True
    return _null_unless(
        fits, _pack_bytes(byte_matrix, np.logical_or.accumulate(keep_mask, axis=1))
    )


def _null_unless(condition: pa.Array | np.ndarray, data: pa.Array | bytes) -> pa.Array:
    return pc.if_else(condition, data, pa.scalar(None, pa.binary()))


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    numbers = numbers.astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_matrix = shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).view(np.uint8) << 7
    return _pack_bytes(byte_matrix, (shifted > 0) | (shifts == 0))


def _encode_varint(number: int) -> bytes:
    return _encode_varints(np.array([number]))[0].as_py()


def _pack_bytes(byte_matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Pack the bytes selected by ``mask`` into one binary value per row of ``byte_matrix``."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(byte_matrix[mask])],
    )
