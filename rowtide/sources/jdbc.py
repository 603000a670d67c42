"""Parallel JDBC reads from a live source table, partitioned by key range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession


class KeyRange(NamedTuple):
    """The half-open key range ``[low, high)``. A bound of None is unbounded."""

    low: int | None
    high: int | None

    def predicate(self, key_col: str) -> str:
        conditions = [
            f"{key_col} {op} {bound:d}"
            for op, bound in zip((">=", "<"), self)
            if bound is not None
        ]
        return " AND ".join(conditions) or "1 = 1"


def ranges_from_boundaries(boundaries: Sequence[int]) -> list[KeyRange]:
    """Split the key space at ``boundaries``. The first and last ranges are unbounded to cover later inserts."""
    return [
        KeyRange(low, high)
        for low, high in pairwise([None, *sorted(set(boundaries)), None])
    ]


class LiveTable(Protocol):
    """A source table that receives concurrent writes while it is read."""

    def position(self) -> int:
        """Return a log position up to which all changes are visible to subsequent reads."""

    def read(self, ranges: Sequence[KeyRange]) -> DataFrame:
        """Read the rows in the given contiguous key ranges."""


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table with an integer key. ``position_query`` must return the log position as a number."""

    spark: SparkSession
    url: str
    table: str
    key: str
    position_query: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def position(self) -> int:
        return int(self._first_row(self.position_query)[0])

    def even_cuts(self, num_ranges: int) -> list[int]:
        """Return boundaries for equal-width ranges. For skewed keys, use ``compute_range_boundaries``."""
        low, high = self._first_row(
            f"SELECT MIN({self.key}) AS low_key, MAX({self.key}) AS high_key FROM {self.table}"
        )
        return (
            []
            if low is None
            else [
                int(low) + int(high - low + 1) * i // num_ranges
                for i in range(1, num_ranges)
            ]
        )

    def read(self, ranges: Sequence[KeyRange]) -> DataFrame:
        """Read the key ranges in parallel, using one task and one connection per range."""
        predicates = [key_range.predicate(self.key) for key_range in ranges]
        return self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self._options()
        )

    def _options(self) -> dict[str, str]:
        # Without a fetch size, some databases return the entire result set at once.
        return {"fetchsize": "10000", **self.properties}

    def _first_row(self, query: str):
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._options())
            .load()
            .first()
        )
