"""Approximate aggregations using mergeable sketches, where an exact result would require shuffling every key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    unix_millis,
    when,
)

from rowtide.functions.columns import utc_date, window_start_ms
from rowtide.model import DELIVERY_ID, MINUTE_MS, SOURCE_TS, SourceTable
from rowtide.operators.volume import filter_timestamped_writes

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# Quantiles are exact up to this many keys; beyond that, the rank error is below 0.1%.
KLL_SIZE = 4096

# Per-partition sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 64


def daily_key_sketches(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return the number of rows written per day and an HLL ``sketch`` of their distinct keys."""
    writes = filter_timestamped_writes(changelog).where(isnotnull(table.key))
    return writes.groupBy(utc_date(SOURCE_TS).alias("change_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(table.key, HLL_PRECISION).alias("sketch"),
    )


def estimate_changed_keys_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct keys that changed between ``start_date`` and ``end_date``, inclusive."""
    sketches_in_range = sketches.where(col("change_date").between(start_date, end_date))
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def estimate_rolling_weekly_keys(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct key count for each day and for the seven-day window ending on that day."""
    is_window_end = col("age") == 0
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    rolling_counts = exploded.groupBy(
        date_add("change_date", "age").alias("change_date")
    ).agg(
        F.max(when(is_window_end, col("row_count"))).alias("row_count"),
        F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias("ids_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("ids_week"),
    )
    return rolling_counts.where("row_count IS NOT NULL")


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))


def find_frequent_keys(
    df: DataFrame, key: str, inverse_support: int = 1000
) -> DataFrame:
    """Find heavy hitters: all keys with at least 1/``inverse_support`` of the rows, and none with less than half that.

    The combined sketch error is under a quarter of that threshold, so a cutoff at three quarters of it is safe.
    """
    top_k = expr(
        f"approx_top_k({key}, {8 * inverse_support}, {16 * inverse_support}) AS top"
    )
    partial_counts = _group_for_merge(df.where(isnotnull(key))).agg(
        top_k, count("*").alias("total")
    )
    merged = partial_counts.selectExpr(
        "flatten(collect_list(top)) AS top", "sum(total) AS total"
    )
    estimates = merged.selectExpr("inline(top)", "total").groupBy(
        col("item").alias(key), "total"
    )
    estimates = estimates.agg(F.sum("count").alias("estimated_rows"))
    return estimates.where(f"4 * {inverse_support} * estimated_rows >= 3 * total").drop(
        "total"
    )


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the boundaries between ``num_ranges`` ranges of roughly equal size, for any key distribution.

    Each boundary is the minimum key of a range. Keys must be unique integers. Unlike ``percentile_approx``,
    the KLL sketch preserves their precision beyond 2**53.
    """
    partial_sketches = _group_for_merge(df).agg(
        kll_sketch_agg_bigint(key, KLL_SIZE).alias("sketch")
    )
    merged = partial_sketches.agg(
        kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        count("*").alias("groups"),
    )
    # Add a small epsilon to each rank to select the first key after the boundary.
    lower_bounds = kll_sketch_get_quantile_bigint(
        "sketch", lit([i / num_ranges + 1e-6 for i in range(num_ranges)])
    )
    return sorted(
        set(merged.select(when(col("groups") > 0, lower_bounds)).first()[0] or [])
    )[1:]


def split_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return the minimum key, maximum key and exact row count of each range from ``compute_range_boundaries``."""
    boundaries = compute_range_boundaries(df, key, num_ranges)

    def bisect_ranges(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(col(key) < boundaries[mid], bisect_ranges(low, mid)).otherwise(
            bisect_ranges(mid + 1, high)
        )

    return (
        df.withColumn("range_no", bisect_ranges(0, len(boundaries)))
        .groupBy("range_no")
        .agg(
            F.min(key).alias("low_id"),
            F.max(key).alias("high_id"),
            count("*").alias("row_count"),
        )
    )


def delivery_lag_percentiles(
    deliveries: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate source-to-publish lag percentiles per topic and minute, with a rank error of at most 1/``accuracy``.

    ``deliveries`` must already be decoded. Redelivered messages are counted once.
    """
    messages = deliveries.where(isnotnull(SOURCE_TS)).select(
        *DELIVERY_ID,
        window_start_ms("publish_ts", MINUTE_MS).alias("minute_start_ms"),
        (unix_millis("publish_ts") - col(SOURCE_TS)).alias("lag"),
    )
    percentiles = (50, 95, 99)
    lag_stats = (
        messages.distinct()
        .groupBy("topic", "minute_start_ms")
        .agg(
            count("*").alias("messages"),
            F.max("lag").alias("max_ms"),
            percentile_approx(
                "lag", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("lags"),
        )
    )
    estimates = {
        f"p{percentile}_ms": least(col("lags")[i], "max_ms")
        for i, percentile in enumerate(percentiles)
    }
    return lag_stats.withColumns(estimates).drop("lags")
