"""Cross-document line deduplication using an incrementally built index.

The index is an LSM-style collection of sorted runs of line hashes. Each batch adds one run to level 0, and a
full level is compacted into a single run at the next level. A hash is therefore rewritten once per level, and
the number of runs is logarithmic in the number of batches. Runs are Parquet tables with identical bucketing and
sort order, so neither compaction nor a sort-merge join with a batch shuffles the index.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowtide.functions.frames import union_by_name
from rowtide.llm.documents import (
    DOCUMENT_FIELD,
    Columns,
    document_key,
    flat_map_texts,
    look_up,
    apply_text_udf,
    with_struct_fields,
)
from rowtide.llm.words import lengths_to_offsets, concat_ranges
from rowtide.session import shuffle_partitions
from rowtide.storage import NumberedFiles, ScratchDir, SharedPath, empty_dataframe

RESULT_SCHEMA = "text STRING, n_lines BIGINT, n_dropped BIGINT"

_LINE_KEY_SCHEMA = f"{DOCUMENT_FIELD}, position INT, key BINARY"
_RUN_SCHEMA = "key BINARY, documents BIGINT, lines BIGINT"

# A key is hot if it exceeds this fraction of the average lines per bucket, giving at most 4 * buckets hot keys.
_HOT_KEY_FRACTION = 0.25
_SPARK_MAX_BUCKETS = 100_000


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``min_documents`` documents.

    Lines are split on ``\\n``; a null or empty text counts as one empty line. Keys are built by trimming ASCII
    whitespace and lowercasing A-Z. Lines with an empty key are always kept. Adds ``n_lines`` (the count before
    filtering) and ``n_dropped``. The whole corpus is loaded into a new index in ``batches`` batches before any
    line is filtered, so the result does not depend on batch order.
    """
    spark = documents.sparkSession
    with ScratchDir(spark, "lines") as scratch:
        index = LineIndex(spark, scratch.new_path())
        batched = compute_line_keys(documents).withColumn(
            "batch", pmod(xxhash64("document"), lit(batches))
        )
        lines = scratch.store(batched, "batch")
        for batch_id in range(batches):
            index.add(lines.where(col("batch") == batch_id), batch_id)
        return _keep_lines(
            documents, scratch.keep(index.surviving_lines(lines, min_documents))
        )


def compute_line_keys(documents: DataFrame) -> DataFrame:
    """Return one row per line with its ``document``, ``position`` and 128-bit ``key`` (null for blank lines)."""
    return flat_map_texts(documents, _hash_lines, _LINE_KEY_SCHEMA, document_key())


class LineIndex:
    """Persistent index of document frequency per line key, stored at ``path``.

    Each batch is committed by writing a small manifest of the active runs, so a crash leaves the index unchanged.
    ``buckets`` is fixed by the first batch and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._path = path.rstrip("/")
        self._runs_per_level = runs_per_level
        self._states = NumberedFiles(SharedPath(spark, path) / "_states")
        self._last_batch, state = self._states.latest()
        initial_state = {
            "buckets": buckets or min(shuffle_partitions(spark), _SPARK_MAX_BUCKETS),
            "levels": [],
        }
        self._state = json.loads(state) if state else initial_state

    @property
    def levels(self) -> list[list[str]]:
        """Active run directories by level. Other ``run-`` directories have been compacted and may be expired."""
        return self._state["levels"]

    def admit(
        self, batch: DataFrame, batch_id: int, min_documents: int = 10
    ) -> DataFrame:
        """Index a batch of new documents and return it without the lines that are common in the updated index."""
        with ScratchDir(self._spark, "lines") as scratch:
            lines = scratch.store(compute_line_keys(batch))
            self.add(lines, batch_id)
            return _keep_lines(
                batch, scratch.keep(self.surviving_lines(lines, min_documents))
            )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of ``compute_line_keys`` output. Batch IDs start at 0; replaying a batch is a no-op."""
        if batch_id <= self._last_batch:
            return
        if batch_id != self._last_batch + 1:
            raise ValueError(f"expected batch {self._last_batch + 1}, not {batch_id}")
        per_document = (
            lines.where("key IS NOT NULL")
            .groupBy("key", "document")
            .agg(count("*").alias("lines"))
        )
        levels = [*self.levels, []]
        levels[0] = [
            *levels[0],
            self._write_run(per_document.withColumn("documents", lit(1))),
        ]
        for level, runs in enumerate(levels):
            if len(runs) >= self._runs_per_level:
                levels[level], levels[level + 1] = [], [
                    *levels[level + 1],
                    self._write_run(self._read_runs(runs)),
                ]
        state = {**self._state, "levels": levels if levels[-1] else levels[:-1]}
        self._states.create(batch_id, json.dumps(state))
        self._last_batch, self._state = batch_id, state

    def counts(self) -> DataFrame:
        """Return the ``documents`` and ``lines`` counts for each ``key``, summed across active runs."""
        return _sum_counts_by_key(
            self._read_runs([run for runs in self.levels for run in runs])
        )

    def surviving_lines(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Return the line ``positions`` to keep per document, given materialized ``compute_line_keys`` output.

        Hot keys are removed with a broadcast anti-join before the batch is shuffled, to avoid bucket skew.
        """
        counts = self.counts()
        hot_key_threshold = (
            (counts.agg(F.sum("lines")).first()[0] or 0)
            * _HOT_KEY_FRACTION
            / self._state["buckets"]
        )
        common = counts.where(col("documents") >= min_documents)
        hot_keys = common.where(col("lines") > hot_key_threshold)
        non_hot = lines.where("key IS NOT NULL").join(
            broadcast(hot_keys), "key", "left_anti"
        )
        retained = union_by_name(
            non_hot.join(common.hint("merge"), "key", "left_anti"),
            lines.where("key IS NULL"),
        )
        return retained.groupBy("document").agg(
            sort_array(collect_set("position")).alias("positions")
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit. Spark tracks bucketing only in its catalog."""
        name = f"rowtide_line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write_run(self, counts: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        totals = _sum_counts_by_key(counts)
        # Merged runs are already bucketed. Repartition a new batch so that it writes one file per bucket.
        partitioned = (
            totals.repartition(buckets, "key")
            if "document" in counts.columns
            else totals
        )
        with self._table_name() as name:
            writer = partitioned.write.bucketBy(buckets, "key").sortBy("key")
            writer.saveAsTable(name, format="parquet", path=f"{self._path}/{run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self._state['buckets']} BUCKETS"
        )
        location = f"{self._path}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(name)

    def _read_runs(self, runs: list[str]) -> DataFrame:
        return (
            union_by_name(*map(self._read_run, runs))
            if runs
            else empty_dataframe(self._spark, StructType.fromDDL(_RUN_SCHEMA))
        )


def _sum_counts_by_key(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(
        F.sum("documents").alias("documents"), F.sum("lines").alias("lines")
    )


def _keep_lines(documents: DataFrame, retained_positions: DataFrame) -> DataFrame:
    joined, lookup_col = look_up(documents, document_key(), retained_positions)
    return with_struct_fields(
        joined, apply_text_udf(_join_lines, RESULT_SCHEMA, col(lookup_col)["positions"])
    ).drop(lookup_col)


def _hash_lines(texts: pa.Array, documents: pa.Array) -> Columns:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    counts = lines.value_lengths().to_numpy()
    keys = (
        pc.ascii_trim_whitespace(lines.flatten())
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    return {
        "document": documents.take(lines.value_parent_indices()),
        "position": concat_ranges(np.zeros_like(counts), counts),
        "key": [
            hashlib.blake2b(key, digest_size=16).digest() if key else None
            for key in keys
        ],
    }


def _join_lines(texts: pa.Array, positions: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    n_lines = lines.value_lengths().to_numpy()
    n_kept = positions.value_lengths().fill_null(0).to_numpy()
    kept_lines = lines.flatten().take(
        np.repeat(lengths_to_offsets(n_lines)[:-1], n_kept)
        + positions.flatten().to_numpy()
    )
    lines_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(n_kept).astype(np.int32), kept_lines
    )
    return {
        "text": pc.binary_join(lines_by_text, "\n"),
        "n_lines": n_lines,
        "n_dropped": n_lines - n_kept,
    }
