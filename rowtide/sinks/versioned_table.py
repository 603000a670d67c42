"""A Parquet table with atomic commits, for replicas, history tables and incrementally maintained aggregates."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rowtide.functions.frames import build_range_predicate
from rowtide.model import BIGINT, BOOLEAN, struct_of
from rowtide.operators.skew import greatest_per_key, prefilter_by_batch_keys
from rowtide.sinks.load import LoadId
from rowtide.storage import NumberedFiles, SharedPath, empty_dataframe

# Metadata columns on each patch row: a delete marker and the table version that wrote the row.
REMOVED, VERSION = "_removed", "_version"

# Parquet skips data at page granularity, so small pages reduce the rows scanned by a point lookup.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class _Version:
    """Metadata for one table version: its definition, data directories and last committed load per writer."""

    identity: str
    columns: dict
    keys: list[str]
    cluster_by: str | None = None
    number: int = 0
    base: str | None = None
    patches: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns).toNullable()

    @property
    def patch_schema(self) -> StructType:
        return struct_of(self.schema, **{REMOVED: BOOLEAN, VERSION: BIGINT})


class VersionedTable:
    """Emulates ``MERGE INTO`` and ``REPLACE TABLE``, which plain Parquet tables do not support.

    Each write goes to a new directory and is committed with one small version file, so readers and restarted
    jobs always see a consistent snapshot. A merge writes only the changed rows, as a patch that ``read``
    applies to the base (merge-on-read). Patches are compacted once there are more than ``max_patches``.
    Concurrent writers are not supported.

    For tables used in batch lookups, set ``cluster_by`` to an integer column. The base is then sorted by that
    column, and ``read_for`` scans only the files and pages that may contain a batch's values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
        max_patches: int = 8,
        cluster_by: str | None = None,
    ):
        """Open the table, creating it with ``schema``, ``keys`` and ``cluster_by`` if it does not exist."""
        self.spark = spark
        self.path = path
        self.max_patches = max_patches
        self._root = SharedPath(spark, path)
        self._versions = NumberedFiles(self._root / "_versions")
        if self._versions.latest()[1] is None:
            if schema is None:
                raise FileNotFoundError(f"there is no table at {path}")
            initial_version = _Version(
                uuid.uuid4().hex, schema.jsonValue(), list(keys), cluster_by
            )
            self._versions.create(0, json.dumps(asdict(initial_version)))
        self.identity = self._current().identity

    @classmethod
    def holding(
        cls, df: DataFrame, path: str, keys: Sequence[str] = ()
    ) -> VersionedTable:
        """Create or replace the table at ``path`` with the schema and rows of ``df``, and return it."""
        table = cls(df.sparkSession, path, df.schema, keys)
        table._replace(
            replace(table._current(), columns=df.schema.jsonValue(), keys=list(keys)),
            df,
            None,
        )
        return table

    @property
    def schema(self) -> StructType:
        return self._current().schema

    @property
    def version(self) -> int:
        """The current version number, equal to the number of committed writes."""
        return self._current().number

    def has_taken(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and self._current().loads.get(load_id.writer, -1) >= load_id.sequence
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._current())

    def read_for(
        self, batch_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows needed to join with ``batch_df`` on ``keys``, which default to the table's keys.

        ``batch_df`` should be cheap to count. See ``prefilter_by_batch_keys``.
        """
        current = self._current()
        if current.base is None:
            return self._rows(current)
        keys = keys or current.keys
        predicate = (
            build_range_predicate(batch_df, current.cluster_by)
            if current.cluster_by in keys
            else "true"
        )
        return prefilter_by_batch_keys(self._rows(current, predicate), batch_df, keys)

    def read_unmerged(self) -> DataFrame:
        """Read the current rows plus superseded rows not yet compacted. Unlike ``read``, this is a plain scan."""
        current = self._current()
        base_df = self._rows(replace(current, patches=[]))
        if not current.patches:
            return base_df
        return base_df.unionByName(
            self._patches(current).where(~col(REMOVED)).drop(REMOVED, VERSION)
        )

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has_taken(load_id):
            self._replace(self._current(), df, load_id)

    def merge(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        delete: Column | None = None,
        superseded: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete`` are deleted instead.

        Keys in ``superseded`` are also deleted, unless ``df`` upserts them.
        """
        current = self._current()
        if not current.keys:
            raise ValueError(f"the table at {self.path} has no key to merge on")
        if self.has_taken(load_id):
            return
        patch_df = df.withColumn(
            REMOVED, lit(False) if delete is None else delete.eqNullSafe(True)
        )
        if current.base is None:
            self._replace(current, patch_df.where(~col(REMOVED)), load_id)
            return
        if superseded is not None:
            deletes_df = superseded.select(*current.keys, lit(True).alias(REMOVED))
            patch_df = patch_df.unionByName(deletes_df, allowMissingColumns=True)
        patch_dir = self._write(
            patch_df.withColumn(VERSION, lit(current.number + 1)), current.patch_schema
        )
        merged = replace(current, patches=[*current.patches, patch_dir])
        self._commit(
            self._folded(merged) if len(merged.patches) > self.max_patches else merged,
            load_id,
        )

    def obsolete_folders(self) -> list[str]:
        """List directories from old versions and failed writes, for a retention job to delete once readers finish."""
        current = self._current()
        active_dirs = {current.base, *current.patches}
        return [
            self._folder(name).path
            for name in (self._root / "data").names()
            if name not in active_dirs
        ]

    def _current(self) -> _Version:
        return _Version(**json.loads(self._versions.latest()[1]))

    def _replace(
        self, version: _Version, df: DataFrame, load_id: LoadId | None
    ) -> None:
        self._commit(
            replace(
                version,
                base=self._write(df, version.schema, version.cluster_by),
                patches=[],
            ),
            load_id,
        )

    def _commit(self, version: _Version, load_id: LoadId | None) -> None:
        loads = (
            {**version.loads, load_id.writer: load_id.sequence}
            if load_id
            else version.loads
        )
        next_version = replace(version, number=version.number + 1, loads=loads)
        self._versions.create(next_version.number, json.dumps(asdict(next_version)))

    def _folder(self, name: str) -> SharedPath:
        return self._root / f"data/{name}"

    def _write(
        self, df: DataFrame, schema: StructType, cluster_by: str | None = None
    ) -> str:
        if missing_columns := sorted(set(schema.names) - set(df.columns)):
            raise ValueError(
                f"the rows for the table at {self.path} lack the columns {missing_columns}"
            )
        dir_name = uuid.uuid4().hex
        df, options = df.to(schema), {}
        if cluster_by:
            # Include the full key in the range partitioning so that a hot value spreads over multiple partitions.
            partitioned_df = df.repartitionByRange(
                *dict.fromkeys([cluster_by, *self._current().keys])
            )
            df = partitioned_df.sortWithinPartitions(cluster_by)
            options = _SMALL_PAGE_OPTIONS
        df.write.options(**options).parquet(self._folder(dir_name).path)
        return dir_name

    def _patches(self, version: _Version) -> DataFrame:
        paths = [self._folder(name).path for name in version.patches]
        return self.spark.read.schema(version.patch_schema).parquet(*paths)

    def _net_patch(self, version: _Version) -> DataFrame:
        """Return the latest patch row per key. Within a patch, an upsert takes precedence over a delete."""
        return greatest_per_key(
            self._patches(version), version.keys, [VERSION, ~col(REMOVED)]
        )

    def _rows(self, version: _Version, predicate: str = "true") -> DataFrame:
        """Read the rows of ``version`` that match ``predicate``, a filter on the ``cluster_by`` column."""
        if version.base is None:
            return empty_dataframe(self.spark, version.schema)
        base_df = (
            self.spark.read.schema(version.schema)
            .parquet(self._folder(version.base).path)
            .where(predicate)
        )
        if not version.patches:
            return base_df
        # Spark knows the size of the patches, so it broadcasts them while they are small and avoids shuffling the base.
        patch_df = self._patches(version).where(
            predicate if version.cluster_by in version.keys else "true"
        )
        unchanged_df = base_df.join(
            patch_df,
            [base_df[key].eqNullSafe(patch_df[key]) for key in version.keys],
            "left_anti",
        )
        return unchanged_df.unionByName(
            self._net_patch(version)
            .where(predicate)
            .where(~col(REMOVED))
            .drop(REMOVED, VERSION)
        )

    def _folded(self, version: _Version) -> _Version:
        """Compact the patches into a single patch, or into the base once they reach 25% of its size."""
        if (
            4 * sum(self._folder(name).size() for name in version.patches)
            >= self._folder(version.base).size()
        ):
            base_dir = self._write(
                self._rows(version), version.schema, version.cluster_by
            )
            return replace(version, base=base_dir, patches=[])
        patch_dir = self._write(
            self._net_patch(version), version.patch_schema, version.cluster_by
        )
        return replace(version, patches=[patch_dir])
