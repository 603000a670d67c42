"""Shared file system utilities and scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rowtide.session import unless_set

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused after a table is written, so Spark can clean them up immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SharedPath:
    """A file or directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(
        self, spark: SparkSession, path: str, parent: SharedPath | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = (
            parent._path_class if parent else spark._jvm.org.apache.hadoop.fs.Path
        )
        self._handle = self._path_class(self.path)
        self._fs = (
            parent._fs
            if parent
            else self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._handle)
        )

    def size(self) -> int:
        return self._fs.getContentSummary(self._handle).getLength()

    def move_to(self, target: SharedPath) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = SharedPath(
            self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}", self
        )
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class NumberedFiles:
    """A directory of small text files versioned sequentially from 0. The highest version is current."""

    def __init__(self, directory: SharedPath):
        self._folder = directory
        self._number, self._text = -1, None

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}"

    def latest(self) -> tuple[int, str | None]:
        """Return the latest version and its contents, using exponential search to avoid listing a long history."""
        version, step = self._number, 1
        while step:
            version, step = (
                (version + step, 2 * step)
                if self._file(version + step).exists()
                else (version, step // 2)
            )
        if version != self._number:
            self._number, self._text = version, self._file(version).read_text()
        return self._number, self._text

    def create(self, version: int, text: str) -> None:
        """Create the file for ``version``. Fails if a concurrent writer has already created it."""
        self._file(version).create_text(text)
        self._number, self._text = version, text


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared location configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/rowtide/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so the result is computed once and survives executor loss.

    Unlike ``checkpoint()``, Parquet gives downstream steps column pruning, cheap counts and size statistics.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a large result as zstd-compressed Parquet to the new directory ``path`` and read it back."""
    spark = rows.sparkSession
    with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class ScratchDir:
    """A temporary shared directory for a job's intermediate tables, deleted when the ``with`` block exits.

    DataFrames returned by the job must not depend on it. Use ``keep`` to persist such results elsewhere.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark, self._purpose = spark, prefix
        self._folder = SharedPath(spark, new_work_dir(spark, f"{prefix}-scratch"))

    def __enter__(self) -> ScratchDir:
        if self._folder.exists():
            raise FileExistsError(self._folder.path)
        self._folder.make_folder()
        return self

    def __exit__(self, *_: object) -> None:
        self._folder._fs.delete(self._folder._handle, True)

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        return write_table(rows, self.new_path(), *partition_by)

    def keep(self, rows: DataFrame) -> DataFrame:
        return write_table(rows, new_work_dir(self._spark, self._purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across multiple writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer recognizes as empty, so joins against it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )
