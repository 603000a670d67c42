"""Change volume metrics: table growth, write gaps, hourly anomalies and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    median,
    pmod,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from rowtide.functions.columns import byte_count, floor_to, is_delete, utc_date
from rowtide.functions.frames import union_by_name
from rowtide.model import (
    DAY_MS,
    HOUR_MS,
    LSN,
    OP,
    OPS,
    SOURCE_TS,
    WRITE_OPS,
    SourceTable,
)
from rowtide.operators.changelog import distinct_changes, has_key_and_lsn
from rowtide.operators.skew import KeyOrder, previous, sum_before
from rowtide.storage import materialize

OP_COUNTS = dict(zip(("snapshots", "inserts", "updates", "deletes"), OPS, strict=True))


def filter_timestamped_writes(changelog: DataFrame) -> DataFrame:
    """Keep inserts, updates and deletes that have a source timestamp. Snapshot rows do not count as write activity."""
    return changelog.where(col(OP).isin(*WRITE_OPS) & isnotnull(SOURCE_TS))


def daily_growth(changelog: DataFrame, table: SourceTable) -> DataFrame:
    """Return daily change counts by operation and the number of live rows at the end of each day."""
    changes = distinct_changes(changelog, table.with_only()).where(isnotnull(SOURCE_TS))
    per_key_day = changes.groupBy(
        table.key, utc_date(SOURCE_TS).alias("change_date")
    ).agg(
        *(count_if(col(OP) == op).alias(name) for name, op in OP_COUNTS.items()),
        count_if(isnull(OP) | ~col(OP).isin(*OPS)).alias("others"),
        F.max(LSN).alias("last_lsn"),
        F.max(when(~is_delete(), col(LSN))).alias("last_living_lsn"),
    )
    # Even a hot key has only one row per day here, so skew is not a concern.
    key_window = Window.partitionBy(table.key).orderBy("change_date")
    live_after, live_before = (
        coalesce(
            (
                F.max("last_living_lsn").over(frame) == F.max("last_lsn").over(frame)
            ).cast("int"),
            lit(0),
        )
        for frame in (
            key_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
    )
    count_cols = [*OP_COUNTS, "others"]
    per_day = per_key_day.withColumn("growth", live_after - live_before).groupBy(
        "change_date"
    )
    per_day = materialize(
        per_day.agg(*(F.sum(name).alias(name) for name in [*count_cols, "growth"]))
    )
    cumulative = KeyOrder.fit(per_day, [], ["change_date"]).scan(
        per_day, earlier=sum_before("growth")
    )
    return cumulative.selectExpr(
        "change_date", *count_cols, "earlier + growth AS live_rows"
    )


def control_totals_per_minute(compacted: DataFrame, table: SourceTable) -> DataFrame:
    """Compute per-minute control totals to reconcile the output of ``compact_window_files`` with its input."""
    return compacted.groupBy("minute_start_ms").agg(
        count_distinct("window_start_ms").alias("windows"),
        count("*").alias("row_count"),
        count_if(is_delete()).alias("deletes"),
        F.min(LSN).alias("min_lsn"),
        F.max(LSN).alias("max_lsn"),
        F.sum(sum(byte_count(name) for name in table.values)).alias("text_bytes"),
    )


def find_write_gaps(changelog: DataFrame, threshold_ms: int) -> DataFrame:
    """Find gaps longer than ``threshold_ms`` between consecutive writes, with the LSNs before and after each."""
    # Such a gap cannot fit inside a bucket of that length, so only each bucket's first and last writes matter.
    buckets = (
        filter_timestamped_writes(changelog)
        .groupBy(floor_to(SOURCE_TS, threshold_ms).alias("bucket"))
        .agg(
            F.min(
                struct(col(SOURCE_TS).alias("ts"), isnull(LSN), col(LSN).alias("lsn"))
            ).alias("opening"),
            F.max(struct(col(SOURCE_TS).alias("ts"), col(LSN).alias("lsn"))).alias(
                "closing"
            ),
        )
    )
    buckets = materialize(buckets)
    with_previous = KeyOrder.fit(buckets, [], ["bucket"]).scan(
        buckets, last=previous("closing")
    )
    return with_previous.selectExpr(
        "last.ts AS from_ts_ms",
        "opening.ts AS to_ts_ms",
        "opening.ts - last.ts AS silence_ms",
        "last.lsn AS lsn_before",
        "opening.lsn AS lsn_after",
    ).where(col("silence_ms") > threshold_ms)


def hourly_volume(
    changelog: DataFrame, table: SourceTable, from_ms: int, to_ms: int
) -> DataFrame:
    """Count distinct writes per hour in ``[from_ms, to_ms)``, including hours with no writes."""
    first_hour = from_ms - from_ms % HOUR_MS
    writes = filter_timestamped_writes(changelog).where(
        has_key_and_lsn(table) & col(SOURCE_TS).between(from_ms, to_ms - 1)
    )
    changes = writes.select(
        floor_to(SOURCE_TS, HOUR_MS).alias("hour_start_ms"), table.key, LSN
    ).distinct()
    hour_spine = changelog.sparkSession.range(first_hour, to_ms, HOUR_MS, 1).toDF(
        "hour_start_ms"
    )
    return (
        union_by_name(changes, hour_spine)
        .groupBy("hour_start_ms")
        .agg(count(LSN).alias("volume"))
    )


def volume_anomalies(hourly_counts: DataFrame, tolerance: float = 5) -> DataFrame:
    """Flag anomalous volumes using the median and median absolute deviation (MAD) for the same hour of day."""
    hour_of_day_window = Window.partitionBy(pmod("hour_start_ms", lit(DAY_MS)))
    deviation = col("volume") - col("expected")
    threshold = tolerance * greatest("spread", lit(1.0))
    return (
        hourly_counts.withColumn("expected", median("volume").over(hour_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .withColumn(
            "verdict",
            when(deviation > threshold, "high")
            .when(-deviation > threshold, "low")
            .otherwise("normal"),
        )
    )


def volume_forecast(hourly_counts: DataFrame, train_end_ms: int) -> DataFrame:
    """Forecast ``hourly_volume`` from ``train_end_ms`` onward, returning ``actual``, ``forecast`` and ``baseline``.

    The forecast is an hour-of-day profile scaled by a weekday or weekend factor. Before averaging, volumes
    are clipped to a band around their median, so that bulk statements and outages do not distort either component.
    The baseline is the simple mean for the hour of day. Both are fitted only on data before ``train_end_ms``.
    """
    hour_start = col("hour_start_ms")
    train_volume = col("known")
    hour_of_day_window = Window.partitionBy(pmod(hour_start, lit(DAY_MS)))
    day_type_window = Window.partitionBy(weekday(utc_date(hour_start)) >= 5)
    # The square root allows for noise in small counts, whose median absolute deviation is often 0.
    band = 3 * greatest(
        median(F.abs(train_volume - col("typical"))).over(hour_of_day_window),
        sqrt(col("typical") + 1),
    )
    clipped = when(
        train_volume.isNotNull(),
        least(greatest(train_volume, col("typical") - band), col("typical") + band),
    )
    train_profile = when(train_volume.isNotNull(), col("profile"))
    day_type_factor = try_divide(
        F.sum("clipped").over(day_type_window),
        F.sum(train_profile).over(day_type_window),
    )
    fitted = (
        hourly_counts.withColumn(
            "known", when(hour_start < train_end_ms, col("volume"))
        )
        .withColumn("typical", median(train_volume).over(hour_of_day_window))
        .withColumn("clipped", clipped)
        .withColumns(
            {
                "profile": avg("clipped").over(hour_of_day_window),
                "baseline": avg(train_volume).over(hour_of_day_window),
            }
        )
        .withColumn("forecast", col("profile") * coalesce(day_type_factor, lit(1.0)))
    )
    holdout = fitted.where(train_volume.isNull()).fillna(0.0, ["forecast", "baseline"])
    return holdout.selectExpr(
        "hour_start_ms", "volume AS actual", "forecast", "baseline"
    )


def forecast_errors(forecast: DataFrame) -> Row:
    """Return the mean absolute error of the ``model`` and of the ``baseline``."""
    mae_exprs = [
        "avg(abs(forecast - actual)) AS model",
        "avg(abs(baseline - actual)) AS baseline",
    ]
    return forecast.selectExpr(*mae_exprs).first()
