"""An append-only Parquet table that commits each load exactly once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.types import StructField, StructType

from rowtide.sinks.load import Destination, LoadId
from rowtide.storage import NumberedFiles, SharedPath, cached, empty_dataframe

# Move files in parallel: a large load has thousands of them, and each move blocks on the file system.
FILES_PER_MOVER, MAX_MOVERS = 64, 32


class AppendTable:
    """A plain Parquet directory that any engine can read and multiple jobs can append to.

    Opening the table creates it from ``schema`` if it does not exist; an existing table keeps its schema and
    data. Spark's streaming file sink cannot do this because its metadata log hides files from other writers.

    Each load is written to a hidden staging directory, committed with a manifest, then published by moving
    its files into the table. A retry finds the manifest and only completes the remaining moves.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self.catalog_name: str | None = None
        self._root = SharedPath(spark, path)
        self._definitions = NumberedFiles(self._root / "_schemas")
        if self._definitions.latest()[1] is None:
            if (self._root / "_spark_metadata").exists():
                raise ValueError(
                    f"{path} belongs to a streaming file sink, which would hide appended rows"
                )
            if _list_data_files(self._root):
                schema = spark.read.parquet(path).schema
                partition_by = _discover_partition_columns(self._root)
            elif schema is None:
                raise FileNotFoundError(f"there is no table at {path}")
            # Another job may be creating the table concurrently.
            with suppress(FileExistsError):
                self._define(0, schema, partition_by)
        self.partition_by = json.loads(self._definitions.latest()[1])["partition_by"]

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, name: str, schema: StructType, path: str | None = None
    ) -> AppendTable:
        """Open the Parquet table ``name`` in the catalog, creating it if needed (at ``path``, if given)."""
        if not spark.catalog.tableExists(name):
            if path:
                schema = cls(spark, path, schema).schema
            spark.catalog.createTable(name, path, "parquet", schema)
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        }
        if (
            details.get("Provider", "").lower() != "parquet"
            or "# Partition Information" in details
        ):
            raise ValueError(f"{name} is not an unpartitioned Parquet table")
        table = cls(spark, details["Location"], spark.table(name).schema)
        table.catalog_name = name
        return table

    @property
    def schema(self) -> StructType:
        if self.catalog_name:
            return self.spark.table(self.catalog_name).schema
        return StructType.fromJson(json.loads(self._definitions.latest()[1])["schema"])

    def add_columns(self, columns: Sequence[StructField]) -> None:
        """Add any ``columns`` missing from the table schema. New columns are null for existing rows."""
        schema_version, _ = self._definitions.latest()
        fields = {field.name.lower(): field for field in self.schema}
        num_existing = len(fields)
        for column in columns:
            fields.setdefault(column.name.lower(), column)
        new_schema = StructType(list(fields.values())).toNullable()
        if len(new_schema) > num_existing:
            self._define(schema_version + 1, new_schema, self.partition_by)
            if self.catalog_name:
                self.spark.sql(
                    f"ALTER TABLE {self.catalog_name} ADD COLUMNS ({new_schema[num_existing:].toDDL()})"
                )

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df``, matching columns by name. Idempotent for a given ``load_id``."""
        AppendTable.append_together({self: df}, load_id)

    @staticmethod
    def append_together(
        writes: Mapping[AppendTable, DataFrame], load_id: LoadId | None = None
    ) -> None:
        """Append to multiple tables under a single commit manifest, stored in the first table.

        All tables receive rows from the same attempt, even if a retry would route some rows differently.
        """
        manifest = next(iter(writes))._receipt(load_id or LoadId())
        if not manifest.exists():
            manifest.create_text(
                json.dumps([table._stage(df) for table, df in writes.items()])
            )
        for table, entry in zip(writes, json.loads(manifest.read_text()), strict=True):
            table._publish(**entry)

    def read(self) -> DataFrame:
        schema = self.schema
        return self.spark.read.schema(schema).parquet(self.path).to(schema)

    def read_load(self, load_id: LoadId, whole_folders: bool = False) -> DataFrame:
        """Read the rows appended by one load or, with ``whole_folders``, all rows in the partitions it wrote to."""
        schema = self.schema
        paths = [
            f"{self._root.path}/{name}"
            for name in json.loads(self._receipt(load_id).read_text())[0]["files"]
        ]
        if whole_folders:
            paths = sorted({path.rpartition("/")[0] for path in paths})
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def _define(
        self, schema_version: int, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        definition = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
        }
        self._definitions.create(schema_version, json.dumps(definition))

    def _receipt(self, load_id: LoadId) -> SharedPath:
        return self._root / f"_loads/{load_id}"

    def _stage(self, df: DataFrame) -> dict:
        schema = self.schema
        if unknown_columns := sorted(set(df.columns) - set(schema.names)):
            raise ValueError(
                f"the table at {self.path} has no columns {unknown_columns}"
            )
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        df.to(schema).write.partitionBy(*self.partition_by).parquet(
            f"{self._root.path}/{staging_dir}"
        )
        return {
            "staged": staging_dir,
            "files": _list_data_files(self._root / staging_dir, len(self.partition_by)),
        }

    def _publish(self, staged: str, files: Sequence[str]) -> None:
        def move_files(names: Sequence[str]) -> None:
            for name in names:
                if (staged_file := self._root / f"{staged}/{name}").exists():
                    staged_file.move_to(self._root / name)
                elif not (self._root / name).exists():
                    raise FileNotFoundError(
                        f"{staged_file.path} was lost before it was published"
                    )

        for partition_dir in {name.rpartition("/")[0] for name in files} - {""}:
            (self._root / partition_dir).make_folder()
        if len(files) <= FILES_PER_MOVER:
            move_files(files)
        else:
            with ThreadPoolExecutor(MAX_MOVERS) as pool:
                list(pool.map(move_files, batched(files, FILES_PER_MOVER)))
        if self.catalog_name:
            self.spark.catalog.refreshTable(self.catalog_name)


def open_table(
    spark: SparkSession, name_or_path: str, schema: StructType
) -> AppendTable:
    """Open or create a table. ``name_or_path`` is a path if it contains a slash, otherwise a catalog table name."""
    if "/" in name_or_path:
        return AppendTable(spark, name_or_path, schema)
    return AppendTable.in_catalog(spark, name_or_path, schema)


def append_or_quarantine(
    df: DataFrame,
    columns: Sequence[Column | str],
    target: Destination,
    quarantine: AppendTable,
    load_id: LoadId | None,
    **literals: Column,
) -> None:
    """Append ``columns`` of the rows with a null ``reason`` to ``target``, and the other rows to ``quarantine``.

    ``literals`` are extra constant columns for ``target``. Spark sorts each task's rows by the partition columns
    unless it knows they are constant, which it cannot infer for ``columns`` because they are read from the cache.
    """
    quarantine_record = when(
        isnotnull("reason"), struct(*quarantine.schema.names)
    ).alias("_aside")
    with cached(
        df.select(*columns, isnull("reason").alias("_accepted"), quarantine_record)
    ) as routed_df:
        accepted_df = (
            routed_df.where("_accepted")
            .drop("_accepted", "_aside")
            .withColumns(literals)
        )
        rejected_df = routed_df.where("NOT _accepted").select("_aside.*")
        if isinstance(target, AppendTable):
            AppendTable.append_together(
                {target: accepted_df, quarantine: rejected_df}, load_id
            )
        else:
            target.append(accepted_df, load_id)
            quarantine.append(rejected_df, load_id)


def _discover_partition_columns(root: SharedPath) -> list[str]:
    subdir = next((name for name in root.names() if "=" in name), None)
    return (
        [subdir.partition("=")[0], *_discover_partition_columns(root / subdir)]
        if subdir
        else []
    )


def _list_data_files(root: SharedPath, depth: int = 0) -> list[str]:
    """List the paths Spark would read under ``depth`` levels of partition directories, relative to ``root``."""
    names = [
        name for name in root.names() if "=" in name or not name.startswith(("_", "."))
    ]
    return (
        [
            f"{name}/{file}"
            for name in names
            for file in _list_data_files(root / name, depth - 1)
        ]
        if depth
        else names
    )
