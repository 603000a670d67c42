"""Skew-aware per-key operations that stay parallel when one key holds a large share of all rows.

Hot keys are detected by sampling. The sample only affects partitioning; results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rowtide.functions.columns import column
from rowtide.session import shuffle_partitions
from rowtide.storage import materialize

# Inputs up to this row count are not worth splitting. Slices of a larger input hold at least a quarter as many rows.
SINGLE_TASK_ROWS_SETTING = "spark.rowtide.singleTaskRows"
DEFAULT_SINGLE_TASK_ROWS = 200_000

# A slice is at least 1/MAX_SLICES of the input. Regardless of data size, this bounds the number of hot keys,
# slice boundaries and carry-over values, which are all that this module collects or broadcasts.
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 32

# Broadcast rows hold only keys and numbers, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

SLICE_COLUMN = "_slice"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the greatest row per key by ``order``, nulls lowest. Each task shuffles only its top row per key."""
    return first_row_per_key(df, keys, [column(sort_col).desc() for sort_col in order])


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Spark applies the group limit both before and after the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, cheap-to-count ``lookup`` if it is small; otherwise Spark shuffles the join."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def prefilter_by_batch_keys(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_row_count: int | None = None,
) -> DataFrame:
    """Return a superset of the ``target`` rows whose keys occur in ``batch``.

    Spark cannot broadcast the outer side of a join, so prefiltering avoids shuffling a large table for a small batch.
    Key types must match and ``batch`` should be cheap to count. Pass ``batch_row_count`` to skip the count.
    """
    if (
        batch.count() if batch_row_count is None else batch_row_count
    ) > MAX_BROADCAST_ROWS:
        return target
    batch_hashes = broadcast(batch.select(_key_hash(keys).alias("_wanted")))
    return target.join(batch_hashes, _key_hash(keys) == col("_wanted"), "left_semi")


def get_max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(SINGLE_TASK_ROWS_SETTING, str(DEFAULT_SINGLE_TASK_ROWS)))


def _get_sampling_params(df: DataFrame) -> tuple[int, int] | None:
    """Return the sampling stride (one in N rows) and samples per slice, or None if the input fits in one task."""
    spark, row_count = df.sparkSession, df.count()
    if row_count <= get_max_rows_per_task(spark):
        return None
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * shuffle_partitions(spark))
    rows_per_slice = max(1, get_max_rows_per_task(spark) // 4, row_count // num_slices)
    stride = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    return stride, rows_per_slice // stride


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys``, including null, that have too many rows for a single task."""

    keys: list[str]
    hashes: list[int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        if not (sampling := _get_sampling_params(df)):
            return cls(list(keys), [])
        stride, samples_per_slice = sampling
        sample = df.select(*keys).sample(1 / stride, seed=0)
        counts = (
            sample.groupBy(_key_hash(keys).alias("hash"))
            .count()
            .where(col("count") > samples_per_slice)
        )
        return cls(list(keys), [row.hash for row in counts.collect()])

    @property
    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(self.hashes)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to a ``lookup`` with at most one row per join key. Key types must match.

        Hot keys use a broadcast join against their few lookup rows, which avoids shuffling the skewed data.
        """
        if not self.hashes:
            return df.join(lookup, self.keys, how)
        is_hot = self.is_hot
        hot_joined = df.where(is_hot).join(
            broadcast(lookup.where(is_hot)), self.keys, how
        )
        return (
            df.where(~is_hot)
            .join(lookup.where(~is_hot), self.keys, how)
            .unionByName(hot_joined)
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Detect hot keys and apply ``HotKeys.join``. ``df`` should be cheap to scan more than once."""
    return HotKeys.find(df, keys).join(df, lookup, how)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` evaluates it over an ordered window. ``summary`` reduces a slice to a partial aggregate, used in the
    window across its key's slices. ``merge`` combines a row's within-slice result with that cross-slice result.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    merge: Callable[[str, str], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column | str) -> SlicedWindowFunction:
    """Build a window function for the last non-null ``value`` in preceding rows."""
    return SlicedWindowFunction(
        column(value),
        over=lambda name, window: expr(f"lag({name}) IGNORE NULLS").over(window),
        summary=lambda name, sort_key: max_by(name, when(isnotnull(name), sort_key)),
        merge=coalesce,
    )


def following(value: Column | str) -> SlicedWindowFunction:
    """Build a window function for the first non-null ``value`` in following rows."""
    return SlicedWindowFunction(
        column(value),
        over=lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        summary=lambda name, sort_key: min_by(name, when(isnotnull(name), sort_key)),
        merge=coalesce,
    )


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Build a window function for the maximum ``value`` in preceding rows, or null if there are none."""
    return SlicedWindowFunction(
        column(value),
        over=lambda name, window: F.max(name).over(_preceding_rows_frame(window)),
        summary=lambda name, _: F.max(name),
        merge=greatest,
    )


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Build a window function for the sum of ``value`` over preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        column(value),
        over=lambda name, window: coalesce(
            F.sum(name).over(_preceding_rows_frame(window)), lit(0)
        ),
        summary=lambda name, _: F.sum(name),
        merge=lambda local_col, carry_col: col(local_col) + coalesce(carry_col, lit(0)),
    )


def key_total(value: Column | str) -> SlicedWindowFunction:
    """Build a window function for the sum of ``value`` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        column(value),
        over=lambda name, window: F.sum(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda name, _: F.sum(name),
        merge=lambda local_col, carry_col: coalesce(carry_col, local_col),
    )


def _place(order: Sequence[str]) -> Column:
    return col(order[0]) if len(order) == 1 else struct(*order)


def _union_regular_and_hot(regular_df: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Union regular and hot-key rows.

    The slice column is provably null on one side and non-null on the other, so the optimizer can split them for free.
    """
    sliced = hot_df.withColumn(SLICE_COLUMN, coalesce(SLICE_COLUMN, lit(0)))
    return regular_df.withColumn(SLICE_COLUMN, lit(None).cast("int")).unionByName(
        sliced
    )


@dataclass(frozen=True)
class KeyOrder:
    """A skew-aware equivalent of ``Window.partitionBy(keys).orderBy(order)``.

    A hot key's rows are range-partitioned into slices that are windowed in parallel. Values carried between slices
    are computed from one summary row per slice, so hot-key rows are materialized once and reused.
    All other keys use a regular window, with one shuffle and one sort for any number of scans.
    """

    hot: HotKeys
    order: list[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_piles: bool = False

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> KeyOrder:
        """Choose slice boundaries. ``df`` is scanned twice; it can be any cheap proxy for the data to be windowed."""
        keys, order = list(keys), list(order)
        if not (sampling := _get_sampling_params(df)):
            return cls(HotKeys(keys, []), order)
        stride, samples_per_slice = sampling
        sample = df.select(*keys, *order).sample(1 / stride, seed=0)
        sample = sample.select(
            _key_hash(keys).alias("_hash"), _place(order).alias("cut")
        )
        ranked = sample.withColumn(
            "rank", row_number().over(Window.partitionBy("_hash").orderBy("cut")) - 1
        )
        per_key = ranked.where(f"rank > 0 AND rank % {samples_per_slice} = 0").groupBy(
            "_hash"
        )
        boundaries = per_key.agg(
            sort_array(collect_set("cut")).alias("_cuts"), count("*").alias("wanted")
        )
        collected = boundaries.toArrow()
        if not collected.num_rows:
            return cls(HotKeys(keys, []), order)
        boundary_counts = [len(key_boundaries) for key_boundaries in collected["_cuts"]]
        return cls(
            HotKeys(keys, collected["_hash"].to_pylist()),
            order,
            df.sparkSession.createDataFrame(collected, boundaries.schema).drop(
                "wanted"
            ),
            most_cuts=max(boundary_counts),
            # Duplicate boundaries occur when more than a slice's worth of rows share the same sort key.
            has_piles=boundary_counts != collected["wanted"].to_pylist(),
        )

    def greatest_per_place(
        self, df: DataFrame, tie_breakers: Sequence[str]
    ) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the greatest row by ``tie_breakers``, nulls lowest.

        A subsequent ``scan`` or per-key aggregation reuses the shuffle and sort.
        """
        sort_key = struct(*self.order)

        def deduplicate(df: DataFrame) -> DataFrame:
            with_next = df.withColumn(
                "_next_place", lead(sort_key).over(self._window(df, *tie_breakers))
            )
            return with_next.where(~col("_next_place").eqNullSafe(sort_key)).drop(
                "_next_place"
            )

        if self.cuts is None:
            return deduplicate(df)
        hot_df = df.where(self.hot.is_hot)
        if self.has_piles:
            hot_df = greatest_per_key(
                hot_df, [*self.hot.keys, *self.order], tie_breakers
            )
        return _union_regular_and_hot(
            deduplicate(df.where(~self.hot.is_hot)),
            materialize(deduplicate(self._sliced(hot_df))),
        )

    def scan(self, df: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add a column for each of ``window_funcs``. A second scan of the result reuses the shuffle and sort."""
        keys = self.hot.keys
        input_cols = {name: f"_{name}_input" for name in window_funcs}
        input_exprs = {
            input_cols[name]: func.value for name, func in window_funcs.items()
        }

        def apply_window_funcs(df: DataFrame) -> DataFrame:
            window = self._window(df)
            output_exprs = {
                name: func.over(input_cols[name], window)
                for name, func in window_funcs.items()
            }
            return (
                df.withColumns(input_exprs).withColumns(output_exprs).drop(*input_exprs)
            )

        if self.cuts is None:
            return apply_window_funcs(df)
        regular_df, hot_df = self._apart(df)
        sort_key = struct(*self.order)
        slices = hot_df.withColumns(input_exprs).groupBy(*keys, SLICE_COLUMN)
        slices = slices.agg(
            *(
                func.summary(input_cols[name], sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        carry_cols = {name: f"_{name}_carried" for name in window_funcs}
        carry_df = slices.select(
            struct(*keys, SLICE_COLUMN).alias("_owner"),
            *(
                func.over(name, cross_slice_window).alias(carry_cols[name])
                for name, func in window_funcs.items()
            ),
        )
        joined = apply_window_funcs(hot_df).join(
            broadcast(carry_df), struct(*keys, SLICE_COLUMN) == col("_owner"), "left"
        )
        merged = joined.withColumns(
            {
                name: func.merge(name, carry_cols[name])
                for name, func in window_funcs.items()
            }
        )
        return _union_regular_and_hot(
            apply_window_funcs(regular_df), merged.drop("_owner", *carry_cols.values())
        )

    def _apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular rows and hot-key rows with their slice index."""
        if SLICE_COLUMN in df.columns:
            return df.where(isnull(SLICE_COLUMN)).drop(SLICE_COLUMN), df.where(
                isnotnull(SLICE_COLUMN)
            )
        return df.where(~self.hot.is_hot), materialize(
            self._sliced(df.where(self.hot.is_hot))
        )

    def _window(self, df: DataFrame, *tie_breakers: str) -> WindowSpec:
        partition_cols = (
            [*self.hot.keys, SLICE_COLUMN]
            if SLICE_COLUMN in df.columns
            else self.hot.keys
        )
        return Window.partitionBy(*partition_cols).orderBy(*self.order, *tie_breakers)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of its key's boundaries at or below it, found by binary search."""
        df = df.withColumn(SLICE_COLUMN, lit(0))
        df = df.join(
            broadcast(self.cuts), _key_hash(self.hot.keys) == col("_hash"), "left"
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_index = col(SLICE_COLUMN).bitwiseOR(1 << bit)
            boundary_reached = try_element_at("_cuts", candidate_index) <= _place(
                self.order
            )
            df = df.withColumn(
                SLICE_COLUMN,
                when(boundary_reached, candidate_index).otherwise(col(SLICE_COLUMN)),
            )
        return df.drop("_hash", "_cuts")
