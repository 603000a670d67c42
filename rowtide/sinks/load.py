"""Load identifiers, which tables use as idempotency keys to detect writes that are already committed."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LoadId:
    """Identifies a write by ``writer`` and ``sequence`` number. ``LoadId()`` is a unique id for a one-off write."""

    writer: str = field(default_factory=lambda: uuid.uuid4().hex)
    sequence: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.sequence}"


class Destination(Protocol):
    """A sink that supports appends, such as an ``AppendTable`` or a ``KafkaTopic``."""

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None: ...
