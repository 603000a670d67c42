"""Vectorised Avro decoder that reads one field at a time across all messages in a batch."""

from __future__ import annotations

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.functions.avro_schema import AvroType
from rowtide.functions.avro_walk import MAP_KEY, MAX_BLOCK_ITEMS, AvroCursor

# Reads can run up to this many bytes past a truncated message before the overrun is detected.
PADDING = 16

SKIP = pa.null()

# Minimum number of payloads needed to justify the fixed overhead of a vectorised step.
MIN_BODIES_IN_STEP = 32
_DECIMAL_BYTES = 16

# Avro types compatible with each primitive Arrow type.
_TAKES = {
    pa.bool_(): ("boolean",),
    pa.int32(): ("int",),
    pa.int64(): ("int", "long"),
    pa.float32(): ("float",),
    pa.float64(): ("float", "double"),
    pa.string(): ("string", "enum"),
    pa.binary(): ("bytes", "fixed"),
}


def is_compatible_type(
    target: pa.DataType, avro: AvroType, kinds: Collection[str] = ()
) -> bool:
    """Return whether the non-union type ``avro`` is compatible with ``target``, or is one of ``kinds`` if given."""
    if kinds:
        return avro.kind in kinds
    if pa.types.is_timestamp(target):
        return avro.logical.startswith("timestamp" if target.tz else "local-timestamp")
    if pa.types.is_decimal(target) or pa.types.is_date(target):
        return avro.logical == ("date" if pa.types.is_date(target) else "decimal")
    if pa.types.is_nested(target):
        return avro.kind == (
            "record"
            if pa.types.is_struct(target)
            else "map" if pa.types.is_map(target) else "array"
        )
    return avro.kind in _TAKES.get(target, ())


def scatter(
    pieces: list[tuple[np.ndarray, pa.Array]], size: int, target: pa.DataType
) -> pa.Array:
    """Build an array of length ``size`` from (sorted indices, values) pairs, with nulls at all other indices."""
    if len(pieces) == 1 and len(pieces[0][0]) == size:
        return pieces[0][1]
    if not pieces:
        return pa.nulls(size, target)
    indices = np.concatenate([indices for indices, _ in pieces])
    take_indices = np.full(size, -1)
    take_indices[indices] = np.arange(len(indices))
    return pa.concat_arrays([values for _, values in pieces]).take(
        pa.array(take_indices, mask=take_indices < 0)
    )


def _find_invalid_utf8(raw: pa.Array, start: int, stop: int) -> list[int]:
    """Find the indices of invalid UTF-8 values by recursive bisection."""
    try:
        raw[start:stop].cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = (start + stop) // 2
        return (
            _find_invalid_utf8(raw, start, mid) + _find_invalid_utf8(raw, mid, stop)
            if mid > start
            else [start]
        )
    return []


class AvroBatchReader:
    """Decoder for a batch of Avro payloads in one padded buffer, with a read position per payload.

    Methods take ``rows``, the sorted indices of the payloads to advance. ``broken`` flags malformed
    payloads; ``refused`` flags those with a non-null value that is incompatible with its target column.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = data
        self.positions = starts
        self.ends = ends
        self.broken = np.zeros(len(starts), bool)
        self.refused = np.zeros(len(starts), bool)
        self._open_records: list[AvroType] = []

    def read(
        self,
        avro: AvroType,
        rows: np.ndarray,
        target: pa.DataType,
        kinds: Collection[str] = (),
    ) -> pa.Array:
        """Decode the next value of each payload as ``target``. ``kinds`` overrides the accepted Avro types."""
        if avro.kind == "null" or not len(rows):
            return pa.nulls(len(rows), target)
        if avro.kind == "union":
            return self._union(avro, rows, target, kinds)
        if is_compatible_type(target, avro, kinds):
            values = self._value(avro, rows, target).cast(target)
            if values.null_count:
                self.refused[rows] |= values.is_null().to_numpy(zero_copy_only=False)
            return values
        self._value(avro, rows, SKIP)
        self.refused[rows] = True
        return pa.nulls(len(rows), target)

    def _value(
        self, avro: AvroType, rows: np.ndarray, target: pa.DataType
    ) -> pa.Array | None:
        if avro.kind == "record":
            return self._record(avro, rows, target)
        if avro.kind in ("array", "map"):
            return self._collection(avro, rows, target)
        if avro.kind == "string":
            return self._text(rows)
        if avro.kind == "int":
            return pa.array(
                self._within(rows, self._longs(rows), -(2**31), 2**31).astype(np.int32)
            )
        if avro.kind == "long":
            values = self._longs(rows)
            if pa.types.is_timestamp(target) and avro.logical.endswith("millis"):
                return pa.array(values * 1000, mask=values * 1000 // 1000 != values)
            return pa.array(values)
        if avro.kind == "boolean":
            return pa.array(
                self._within(rows, self.data[self._spans(rows, 1)[0]], 0, 2).astype(
                    bool
                )
            )
        if avro.kind in ("float", "double"):
            width = 4 if avro.kind == "float" else 8
            starts, _ = self._spans(rows, width)
            return pa.array(
                self.data[starts[:, None] + np.arange(width)].view(f"<f{width}").ravel()
            )
        if avro.kind == "enum":
            symbols = avro.attributes["symbols"]
            return pa.array(symbols or [""]).take(
                self._within(rows, self._longs(rows), 0, len(symbols))
            )
        starts, stops = self._spans(
            rows, avro.attributes["size"] if avro.kind == "fixed" else self._longs(rows)
        )
        if pa.types.is_decimal(target):
            return self._decimals(
                starts, stops, avro.attributes.get("scale", 0), target
            )
        return self._slices(starts, stops)

    def _fail(self, rows: np.ndarray) -> None:
        self.broken[rows] = True
        self.positions[rows] = self.ends[rows]

    def _within(
        self, rows: np.ndarray, values: np.ndarray, low: int, high: int | np.ndarray
    ) -> np.ndarray:
        out_of_range = (values < low) | (values >= high)
        if not out_of_range.any():
            return values
        self._fail(rows[out_of_range])
        return np.where(out_of_range, 0, values)

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        """Decode zigzag varints: seven bits per byte, low bits first, with the high bit as the continuation flag."""
        starts = self.positions[rows]
        byte = self.data[starts]
        zigzag = (byte & 0x7F).astype(np.uint64)
        stops = starts + 1
        has_more = byte > 0x7F
        for shift in range(7, 64, 7):
            if not has_more.any():
                break
            byte = self.data[stops] * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            stops += has_more
            has_more = byte > (0x7F if shift < 63 else 1)
        self.positions[rows] = stops
        if (invalid := has_more | (stops > self.ends[rows])).any():
            self._fail(rows[invalid])
            zigzag[invalid] = 0
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def _spans(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.positions[rows]
        stops = starts + self._within(rows, sizes, 0, self.ends[rows] - starts + 1)
        self.positions[rows] = stops
        return starts, stops

    def _slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        # View the buffer as alternating requested byte ranges and gaps, then copy only the requested ranges.
        offsets = np.column_stack([starts, stops]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return spans.take(np.arange(0, len(offsets), 2))

    def _text(self, rows: np.ndarray) -> pa.Array:
        starts, stops = self._spans(rows, self._longs(rows))
        raw = self._slices(starts, stops)
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            invalid = _find_invalid_utf8(raw, 0, len(raw))
            self._fail(rows[invalid])
            stops[invalid] = starts[invalid]
            return self._slices(starts, stops).cast(pa.string())

    def _decimals(
        self, starts: np.ndarray, stops: np.ndarray, scale: int, target: pa.DataType
    ) -> pa.Array:
        # Convert big-endian two's complement to Arrow's 32-byte little-endian layout.
        indices = stops[:, None] - 1 - np.arange(32)
        signs = np.where((stops > starts) & (self.data[starts] > 0x7F), 0xFF, 0).astype(
            np.uint8
        )
        byte_matrix = np.where(
            indices >= starts[:, None],
            self.data[np.maximum(indices, 0)],
            signs[:, None],
        )
        values = pa.Array.from_buffers(
            pa.decimal256(40, scale), len(starts), [None, pa.py_buffer(byte_matrix)]
        )
        # Decimal columns hold at most 16 bytes, so any extra leading bytes must be sign extension.
        pad_sizes = np.maximum(stops - starts - _DECIMAL_BYTES, 0)
        row_ids = np.repeat(np.arange(len(starts)), pad_sizes)
        padding = self.data[
            np.arange(len(row_ids))
            + (starts - np.cumsum(pad_sizes) + pad_sizes)[row_ids]
        ]
        values = pc.if_else(
            np.bincount(row_ids[padding != signs[row_ids]], minlength=len(starts)) == 0,
            values,
            None,
        )
        limit = pa.scalar(10 ** (target.precision - target.scale), pa.decimal256(39, 0))
        fits = pc.and_(
            pc.less(pc.abs(values), limit),
            pc.equal(pc.round(values, target.scale), values),
        )
        return pc.if_else(fits, values, None)

    def _union(
        self,
        avro: AvroType,
        rows: np.ndarray,
        target: pa.DataType,
        kinds: Collection[str],
    ) -> pa.Array:
        tags = self._within(rows, self._longs(rows), 0, len(avro.branches))
        tags[self.broken[rows]] = -1
        chunks = []
        for tag, branch in enumerate(avro.branches):
            indices = np.flatnonzero(tags == tag)
            if len(indices) and branch.kind != "null":
                chunks.append(
                    (indices, self.read(branch, rows[indices], target, kinds))
                )
        return scatter(chunks, len(rows), target)

    def _record(
        self, avro: AvroType, rows: np.ndarray, target: pa.DataType
    ) -> pa.Array | None:
        projection = (
            {} if target == SKIP else {field.name: field.type for field in target}
        )
        if not projection and avro in self._open_records:
            self._walk_each(rows, lambda cursor, _: cursor.value(avro))
            return None
        self._open_records.append(avro)
        decoded = {
            name: self.read(child, rows, projection.get(name, SKIP))
            for name, child in avro.fields.items()
        }
        self._open_records.pop()
        columns = [
            decoded[name] if name in decoded else pa.nulls(len(rows), dtype)
            for name, dtype in projection.items()
        ]
        return (
            pa.StructArray.from_arrays(columns, fields=list(target))
            if projection
            else None
        )

    def _walk_each(
        self, rows: np.ndarray, callback: Callable[[AvroCursor, int], None]
    ) -> None:
        """Advance payloads one at a time, passing ``callback`` a cursor and the payload's index in ``rows``."""
        for index, row in enumerate(rows):
            cursor = AvroCursor(
                self.data.data, int(self.positions[row]), int(self.ends[row])
            )
            try:
                callback(cursor, index)
                self.positions[row] = cursor.position
            except ValueError:
                self._fail(row)

    def _remaining_items(
        self, avro: AvroType, rows: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Scan each collection to its end and return the items' indices in ``rows``, start offsets and counts."""
        locations = []

        def collect_locations(cursor: AvroCursor, index: int) -> None:
            locations.extend(
                [(index, *item) for item in cursor.items(avro, int(remaining[index]))]
            )

        self._walk_each(rows, collect_locations)
        return np.array(locations, np.int64).reshape(-1, 3).T

    def _collection(
        self, avro: AvroType, rows: np.ndarray, target: pa.DataType
    ) -> pa.Array | None:
        """Decode arrays and maps, which are encoded as count-prefixed blocks terminated by an empty block.

        Each step reads one item per payload. Once few payloads are active, the remainder is located and read in bulk.
        """
        is_map = avro.kind == "map"
        item_type = (
            SKIP
            if target == SKIP
            else target.item_type if is_map else target.value_type
        )
        parent_chunks, keys, items = [], [], []

        def read_items(
            reader: AvroBatchReader, item_rows: np.ndarray, parents: np.ndarray
        ) -> None:
            parent_chunks.append(parents)
            if is_map:
                keys.append(reader.read(MAP_KEY, item_rows, pa.string()))
            items.append(reader.read(avro.item, item_rows, item_type))

        indices = np.arange(len(rows))
        remaining = np.zeros(len(rows), np.int64)
        while True:
            remaining[remaining == 0] = self._block_sizes(rows[indices[remaining == 0]])
            active = (remaining > 0) & ~self.broken[rows[indices]]
            indices = indices[active]
            remaining = remaining[active]
            if len(indices) < MIN_BODIES_IN_STEP:
                break
            prev_positions = self.positions[rows[indices]]
            read_items(self, rows[indices], indices)
            remaining -= 1
            if target == SKIP:
                # Zero-byte items, such as nulls, can be skipped a whole block at a time.
                remaining[self.positions[rows[indices]] == prev_positions] = 0
        tail_parents, starts, counts = self._remaining_items(
            avro, rows[indices], remaining
        )
        if target == SKIP:
            return None
        indices = indices[tail_parents].repeat(counts)
        tail_reader = AvroBatchReader(
            self.data, starts.repeat(counts), self.ends[rows[indices]]
        )
        read_items(tail_reader, np.arange(len(indices)), indices)
        self.refused[rows[indices[tail_reader.refused]]] = True
        parents = np.concatenate(parent_chunks)
        order = (
            _deduplicate_map_entries(parents, pa.concat_arrays(keys))
            if is_map
            else np.argsort(parents, kind="stable")
        )
        offsets = pa.array(
            np.searchsorted(parents[order], np.arange(len(rows) + 1)), pa.int32()
        )
        values = pa.concat_arrays(items).take(order)
        if is_map:
            return pa.MapArray.from_arrays(
                offsets, pa.concat_arrays(keys).take(order), values, type=target
            )
        return pa.ListArray.from_arrays(offsets, values, type=target)

    def _block_sizes(self, rows: np.ndarray) -> np.ndarray:
        counts = self._longs(rows)
        # A negative count is followed by the block's byte size. Ignore it, since the items must still be validated.
        self._longs(rows[counts < 0])
        return self._within(rows, np.abs(counts), 0, MAX_BLOCK_ITEMS)


def _deduplicate_map_entries(parents: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return the index of the last entry for each key in each map, ordered by parent row."""
    codes = keys.dictionary_encode().indices.to_numpy()
    _, reversed_indices = np.unique(
        (parents * len(keys) + codes)[::-1], return_index=True
    )
    last_indices = np.sort(len(keys) - 1 - reversed_indices)
    return last_indices[np.argsort(parents[last_indices], kind="stable")]
