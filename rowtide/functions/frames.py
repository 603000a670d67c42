"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, struct
from pyspark.sql.types import IntegralType

# Limits on the distinct values collected to the driver per batch, and on the ranges in the resulting predicate.
MAX_FETCHED_VALUES, MAX_RANGES = 20_000, 256

# Remaining values go into log-scale buckets, sized so that about MAX_FETCHED_VALUES buckets cover the 64-bit range.
BUCKETS_PER_DOUBLING = MAX_FETCHED_VALUES // 64


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter that references it. Generator output is
    not inlined, so the columns are passed through a generator that yields exactly one row.
    """
    computed = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.withColumn("_computed", computed).selectExpr(
        "* EXCEPT (_computed)", "inline(array(_computed))"
    )


def build_range_predicate(batch_df: DataFrame, col_name: str) -> str:
    """Build a Parquet data-skipping predicate that matches a superset of the ``col_name`` values in ``batch_df``."""
    if not isinstance(batch_df.schema[col_name].dataType, IntegralType):
        return "true"
    ranges = _compute_covering_ranges(batch_df.select(col_name).toDF("value").dropna())
    if not ranges:
        return f"`{col_name}` IS NULL"
    gap_sizes = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    split_indices = sorted(
        i
        for i in nlargest(MAX_RANGES - 1, gap_sizes, key=gap_sizes.get)
        if gap_sizes[i] > 1
    )
    gap_predicate = _build_gap_exclusion_predicate(
        col_name, [(ranges[i - 1][1], ranges[i][0]) for i in split_indices]
    )
    return f"(`{col_name}` IS NULL OR `{col_name}` >= {ranges[0][0]} AND `{col_name}` <= {ranges[-1][1]} AND {gap_predicate})"


def _build_gap_exclusion_predicate(col_name: str, gaps: list[tuple[int, int]]) -> str:
    """Build a predicate excluding the sorted open intervals in ``gaps``, as a binary search to limit comparisons."""
    if not gaps:
        return "true"
    mid = len(gaps) // 2
    start, end = gaps[mid]
    left = _build_gap_exclusion_predicate(col_name, gaps[:mid])
    right = _build_gap_exclusion_predicate(col_name, gaps[mid + 1 :])
    return f"(`{col_name}` <= {start} AND {left} OR `{col_name}` >= {end} AND {right})"


def _compute_covering_ranges(df: DataFrame) -> list[tuple[int, int]]:
    """Return sorted (min, max) ranges covering ``value``: one for each of the smallest values, then one per bucket."""
    ranges = [
        (value, value)
        for (value,) in df.distinct().orderBy("value").take(MAX_FETCHED_VALUES)
    ]
    if len(ranges) < MAX_FETCHED_VALUES:
        return ranges
    value_col = col("value")
    max_fetched = ranges[-1][1]
    bucket = floor(
        log2(value_col.cast("double") - max_fetched + 1) * BUCKETS_PER_DOUBLING
    )
    bucket_bounds_df = (
        df.where(value_col > max_fetched)
        .groupBy(bucket)
        .agg(F.min(value_col), F.max(value_col))
    )
    return ranges + sorted((low, high) for _, low, high in bucket_bounds_df.collect())
