"""JSON Lines sink partitioned by time window."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowtide.functions.columns import floor_to, to_json_with_nulls, window_start_ms
from rowtide.model import BIGINT, MINUTE_MS, STRING, TRANSPORT_WINDOW_MS, struct_of
from rowtide.operators.skew import broadcast_if_small
from rowtide.session import shuffle_partitions, unless_set
from rowtide.sinks.append_table import AppendTable
from rowtide.sinks.load import LoadId
from rowtide.storage import SharedPath, empty_dataframe

WINDOW_COLUMN = "window_start_ms"


@dataclass(frozen=True)
class WindowFiles:
    """Text files under ``<path>/window_start_ms=<start>/``. Rows with no timestamp go to the null partition.

    ``pretty`` enables human-readable output, with one field per line and a blank line after each record.
    """

    spark: SparkSession
    path: str
    window_ms: int = TRANSPORT_WINDOW_MS
    pretty: bool = False

    @property
    def record_end(self) -> str:
        return "\n\n" if self.pretty else "\n"

    def lines_of(self, df: DataFrame, time_col: str) -> DataFrame:
        """Serialize each row to a JSON ``line``. ``time_col`` determines the window and is omitted from the JSON."""
        line = to_json_with_nulls(
            struct(*df.drop(time_col).columns), self.pretty
        ).alias("line")
        return df.select(
            window_start_ms(time_col, self.window_ms).alias(WINDOW_COLUMN), line
        )

    def write_windows(self, lines: DataFrame) -> None:
        """Overwrite each window partition present in ``lines`` with a single file, leaving the others unchanged."""
        partitioned = lines.select(WINDOW_COLUMN, "line").repartition(
            shuffle_partitions(self.spark), WINDOW_COLUMN
        )
        writer = partitioned.write.partitionBy(WINDOW_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(self.path, lineSep=self.record_end)

    def stream_writer(self, lines: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends one file per task and window, without shuffling or rewriting."""
        writer = (
            lines.select(WINDOW_COLUMN, "line")
            .writeStream.format("text")
            .partitionBy(WINDOW_COLUMN)
        )
        return writer.options(path=self.path, lineSep=self.record_end)

    def read(self, record_schema: StructType) -> DataFrame:
        """Read the files as typed rows with the window start as the first column. Fails on malformed records."""
        schema = struct_of(record_schema, **{WINDOW_COLUMN: BIGINT})
        if not SharedPath(self.spark, self.path).exists():
            return empty_dataframe(self.spark, schema).select(
                WINDOW_COLUMN, *record_schema.names
            )
        # Cap listing parallelism: by default Spark launches a task per directory just to list a single file.
        listing_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        with unless_set(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            records = self.spark.read.schema(schema).json(
                self.path, mode="FAILFAST", lineSep=self.record_end
            )
            return records.select(WINDOW_COLUMN, *record_schema.names)


@dataclass(frozen=True)
class SingleWindowWriter:
    """Appends to the window containing ``moment_ms``, writing one directory per load atomically and idempotently."""

    files: WindowFiles
    moment_ms: int

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        root = SharedPath(df.sparkSession, self.files.path)
        window_dir = (
            root
            / f"{WINDOW_COLUMN}={self.moment_ms - self.moment_ms % self.files.window_ms}"
        )
        staging_dir = root / f"_staged/{uuid.uuid4().hex}"
        target_dir = window_dir / f"written_by={load_id or LoadId()}"
        if not target_dir.exists():
            lines = df.select(to_json_with_nulls(struct("*"), self.files.pretty))
            lines.write.text(staging_dir.path, lineSep=self.files.record_end)
            window_dir.make_folder()
            staging_dir.move_to(target_dir)


class WindowWriter:
    """Maintains exactly one text file per ``time_col`` window, regardless of how late rows arrive.

    Lines are first appended to a journal at ``journal_path``, partitioned by minute. The windows affected by
    a batch are then rebuilt from only the corresponding journal partitions, so retries are idempotent.
    """

    def __init__(self, files: WindowFiles, journal_path: str, time_col: str = "msg_ts"):
        self._files, self._time = files, time_col
        schema = struct_of(**{WINDOW_COLUMN: BIGINT}, line=STRING, minute_ms=BIGINT)
        self._journal = AppendTable(files.spark, journal_path, schema, ["minute_ms"])

    def append(self, df: DataFrame, load_id: LoadId) -> None:
        lines = self._files.lines_of(df, self._time).withColumn(
            "minute_ms", floor_to(WINDOW_COLUMN, MINUTE_MS)
        )
        self._journal.append(lines.hint("rebalance", "minute_ms"), load_id)
        affected_windows = broadcast_if_small(
            self._journal.read_load(load_id)
            .select(col(WINDOW_COLUMN).alias("touched"))
            .distinct()
        )
        journal_df = self._journal.read_load(load_id, whole_folders=True)
        self._files.write_windows(
            journal_df.join(
                affected_windows,
                col(WINDOW_COLUMN).eqNullSafe(col("touched")),
                "left_semi",
            )
        )
