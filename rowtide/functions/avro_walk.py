"""Validate and skip values in a single Avro payload, as a fallback where decoding cannot be vectorised.

Used for recursive records, whose depth is bounded only by message length, and for the tails of long collections.
"""

from __future__ import annotations

from rowtide.functions.avro_schema import AvroType

MAP_KEY = AvroType("string")
MAX_BLOCK_ITEMS = 2**31 - 1

_FIXED_WIDTHS = {"null": 0, "float": 4, "double": 8}


class AvroCursor:
    """Cursor over a single Avro payload. All methods raise ``ValueError`` on malformed data."""

    def __init__(self, data: memoryview, position: int, end: int):
        self._data = data
        self.position = position
        self._end = end

    def value(self, avro: AvroType) -> None:
        """Skip one value. A stack tracks the remaining item count and last position of each unfinished collection."""
        stack = [(avro, 0, 0)]
        while stack:
            avro, remaining, last_position = stack.pop()
            if avro.kind == "union":
                stack.append((avro.branches[self._long(0, len(avro.branches))], 0, 0))
            elif avro.kind == "record":
                if avro.is_endless:
                    raise ValueError("a record that always holds itself")
                stack.extend((child, 0, 0) for child in reversed(avro.fields.values()))
            elif avro.kind in ("array", "map"):
                # After a zero-byte item, such as a null, skip the rest of the block: it occupies no bytes either.
                if not remaining or last_position == self.position:
                    remaining = self._block_size()
                if remaining:
                    stack += [(avro, remaining - 1, self.position), (avro.item, 0, 0)]
                    if avro.kind == "map":
                        self._plain(MAP_KEY)
            else:
                self._plain(avro)

    def items(self, collection: AvroType, remaining: int) -> list[tuple[int, int]]:
        """Skip the current block's ``remaining`` items and all later blocks, returning (start offset, count) pairs."""
        locations = []
        while remaining := remaining or self._block_size():
            start = self.position
            if collection.kind == "map":
                self._plain(MAP_KEY)
            self.value(collection.item)
            locations.append((start, 1 if self.position > start else remaining))
            remaining -= locations[-1][1]
        return locations

    def _plain(self, avro: AvroType) -> None:
        if avro.kind == "string":
            str(self._bytes(self._long()), "utf-8")
        elif avro.kind == "bytes":
            self._bytes(self._long())
        elif avro.kind == "long":
            self._long()
        elif avro.kind == "int":
            self._long(-(2**31), 2**31)
        elif avro.kind == "enum":
            self._long(0, len(avro.attributes["symbols"]))
        elif avro.kind == "boolean":
            if self._bytes(1)[0] > 1:
                raise ValueError("not a boolean")
        else:
            self._bytes(
                avro.attributes["size"]
                if avro.kind == "fixed"
                else _FIXED_WIDTHS[avro.kind]
            )

    def _block_size(self) -> int:
        count = self._long(1 - MAX_BLOCK_ITEMS, MAX_BLOCK_ITEMS)
        if count < 0:
            self._long()
        return abs(count)

    def _bytes(self, size: int) -> memoryview:
        if not 0 <= size <= self._end - self.position:
            raise ValueError("cut off")
        self.position += size
        return self._data[self.position - size : self.position]

    def _long(self, low: int = -(2**63), high: int = 2**63) -> int:
        zigzag = 0
        for shift in range(0, 64, 7):
            (byte,) = self._bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                if low <= (decoded := (zigzag >> 1) ^ -(zigzag & 1)) < high:
                    return decoded
                break
        raise ValueError("a number out of range")
