"""Arrow kernels for the ``wire`` UDFs: group a batch by schema id and encode or decode each group in bulk."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa

from rowtide.functions.avro_read import PADDING, SKIP, AvroBatchReader, scatter
from rowtide.functions.avro_schema import AvroType, parse_schema
from rowtide.functions.avro_write import concat, write_default, write_fields

HEADER_BYTES = 5

# Decode error codes; the first that applies is reported.
ERRORS = ("too_short", "bad_marker", "unknown_schema", "bad_body")

# Mismatches between a decoded record and the reader schema. Each reports the first affected field, sorted by name.
FINDINGS = ("unknown_field", "missing_field", "null_field", "mistyped_field")

# Maps schema id to schema JSON.
WriterSchemas = Mapping[int, str]


def _group_by_schema(
    ids: np.ndarray, valid_mask: np.ndarray, schemas: WriterSchemas
) -> Iterator[tuple[int, AvroType, np.ndarray]]:
    """Yield the id, parsed schema and ascending row indices for each known schema in a batch."""
    indices = np.flatnonzero(valid_mask)
    indices = indices[np.argsort(ids[indices], kind="stable")]
    for group in np.split(indices, np.flatnonzero(np.diff(ids[indices])) + 1):
        if len(group) and (schema_json := schemas.get(int(ids[group[0]]))):
            yield int(ids[group[0]]), parse_schema(schema_json), group


def _null_mask(values: pa.Array) -> np.ndarray:
    return (
        values.is_null().to_numpy(zero_copy_only=False)
        if values.null_count
        else np.zeros(len(values), bool)
    )


def _first_flagged_name(flags: list[tuple[str, np.ndarray]], size: int) -> pa.Array:
    """Return the first name whose flag is set for each row, or null if none is set."""
    flags = [(name, flag) for name, flag in flags if flag.any()]
    if not flags:
        return pa.nulls(size, pa.string())
    first_indices = np.select([flag for _, flag in flags], range(len(flags)), -1)
    return pa.array([name for name, _ in flags]).take(
        pa.array(first_indices, mask=first_indices < 0)
    )


def encode_batch(
    schemas: WriterSchemas, records: pa.StructArray, ids: pa.Array
) -> pa.Array:
    """Encode a batch of records. See ``wire.encode`` for the output format."""
    result_type = pa.struct({"payload": pa.binary(), "misfit": pa.string()})
    valid_mask = ~(_null_mask(records) | _null_mask(ids))
    chunks = []
    for schema_id, writer_schema, indices in _group_by_schema(
        ids.fill_null(0).to_numpy(), valid_mask, schemas
    ):
        encoded_fields = write_fields(writer_schema, records.take(indices))
        payload = concat(
            pa.repeat(b"\0" + schema_id.to_bytes(4, "big"), len(indices)),
            *encoded_fields.values(),
        )
        invalid_field = _first_flagged_name(
            [(name, _null_mask(encoded)) for name, encoded in encoded_fields.items()],
            len(indices),
        )
        chunks.append(
            (
                indices,
                pa.StructArray.from_arrays([payload, invalid_field], type=result_type),
            )
        )
    return scatter(chunks, len(records), result_type)


class BatchDecoder:
    """Decodes a batch of payloads into structs of ``result_type``. See ``wire.decode`` for the output format."""

    def __init__(
        self,
        result_type: pa.StructType,
        accepted_types: Mapping[str, Collection[str]],
        defaults: AvroType | None,
    ):
        self.result = result_type
        self.accepts = accepted_types
        self.defaults = defaults
        self.details = [
            column
            for column in result_type
            if column.name not in ("schema_id", "error")
        ]
        record_type = (
            result_type.field("record").type if "record" in result_type.names else []
        )
        self.wanted = {column.name: column.type for column in record_type}

    def __call__(self, schemas: WriterSchemas, payloads: pa.Array) -> pa.Array:
        size = len(payloads)
        not_null = ~_null_mask(payloads)
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data_buffer = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[payloads.offset :][: size + 1]
        starts, ends = offsets[:-1], offsets[1:]
        data = np.concatenate(
            [np.frombuffer(data_buffer or b"", np.uint8), np.zeros(PADDING, np.uint8)]
        )

        too_short = ends - starts < HEADER_BYTES
        bad_marker = data[starts] != 0
        has_header = not_null & ~too_short & ~bad_marker
        ids = (
            data[starts[:, None] + np.arange(1, HEADER_BYTES)]
            .view(">u4")
            .ravel()
            .astype(np.int64)
        )
        unknown_schema = np.ones(size, bool)
        bad_body = np.zeros(size, bool)
        chunks = {column.name: [] for column in self.details}
        for _, writer_schema, indices in _group_by_schema(ids, has_header, schemas):
            reader = AvroBatchReader(
                data, starts[indices] + HEADER_BYTES, ends[indices]
            )
            for name, values in self._read(writer_schema, reader).items():
                chunks[name].append((indices, values))
            unknown_schema[indices], bad_body[indices] = False, reader.broken

        error_masks = [
            not_null & flag
            for flag in (too_short, bad_marker, unknown_schema, bad_body)
        ]
        columns = [
            pa.array(ids, mask=~has_header),
            _first_flagged_name(list(zip(ERRORS, error_masks, strict=True)), size),
        ]
        columns += [
            scatter(chunks[column.name], size, column.type) for column in self.details
        ]
        return pa.StructArray.from_arrays(columns, type=self.result)

    def _read(
        self, writer_schema: AvroType, reader: AvroBatchReader
    ) -> dict[str, pa.Array]:
        """Decode records that share a writer schema and return the result columns by name."""
        size = len(reader.ends)
        values, mistyped_masks, null_masks = {}, {}, {}
        for name, avro_type in writer_schema.fields.items():
            reader.refused = mistyped_masks[name] = np.zeros(size, bool)
            values[name] = reader.read(
                avro_type,
                np.arange(size),
                self.wanted.get(name, SKIP),
                self.accepts.get(name, ()),
            )
            null_masks[name] = _null_mask(values[name]) & ~mistyped_masks[name]

        details = {}
        if "filled" in self.result.names:
            not_null_flags = ~np.array(list(null_masks.values()), bool).T.ravel()
            details["filled"] = pa.ListArray.from_arrays(
                np.arange(size + 1) * len(null_masks), not_null_flags
            )
        if self.wanted:
            valid_mask = ~reader.broken
            common_fields = sorted(self.wanted.keys() & values.keys())
            fields_with_defaults = (
                self.defaults.defaults.keys() if self.defaults else set()
            )
            findings = (
                [
                    (name, valid_mask)
                    for name in sorted(values.keys() - self.wanted.keys())
                ],
                [
                    (name, valid_mask)
                    for name in sorted(
                        self.wanted.keys() - values.keys() - fields_with_defaults
                    )
                ],
                [(name, valid_mask & null_masks[name]) for name in common_fields],
                [(name, valid_mask & mistyped_masks[name]) for name in common_fields],
            )
            details |= {
                finding: _first_flagged_name(flags, size)
                for finding, flags in zip(FINDINGS, findings, strict=True)
            }
            columns = [
                values[name] if name in values else self._default(name, size)
                for name in self.wanted
            ]
            details["record"] = pa.StructArray.from_arrays(
                columns, list(self.wanted), mask=pa.array(reader.broken)
            )
        return details

    def _default(self, name: str, size: int) -> pa.Array:
        if not self.defaults or name not in self.defaults.defaults:
            return pa.nulls(size, self.wanted[name])
        avro_type = self.defaults.fields[name]
        encoded = write_default(avro_type, self.defaults.defaults[name])
        reader = AvroBatchReader(
            np.frombuffer(encoded + bytes(PADDING), np.uint8),
            np.array([0]),
            np.array([len(encoded)]),
        )
        return reader.read(avro_type, np.array([0]), self.wanted[name]).take(
            np.zeros(size, int)
        )
