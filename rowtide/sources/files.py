"""Batch and streaming readers for incoming Parquet files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.storage import SharedPath, empty_dataframe

# Approximate micro-batch size limit, so a failure reprocesses one batch rather than the entire backlog.
BATCH_BYTES_SETTING = "spark.rowtide.maxBatchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet data at ``path``, or return an empty DataFrame if the path does not exist yet."""
    if not SharedPath(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).to(schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream.

    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so convert the file path to a glob.
        parent, _, name = re.sub(
            r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")
        ).rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    if "maxFilesPerTrigger" not in options:
        default_bytes = (
            DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        options.setdefault(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        )
    return spark.readStream.schema(schema).options(**options).parquet(path).to(schema)
