"""Validate sketches against exact results and models against held-out data."""

from __future__ import annotations

import logging
import math
import os
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pandas as pd
import pytest

from rowtide.model import DAY_MS, MINUTE_MS
from rowtide.operators import sketches, volume
from rowtide.plans import capacity
from rowtide.plans.capacity import FORECAST_MS, START_MS, TODAY_MS
from rowtide.plans.dataset import CUSTOMERS, read_customer_changelog
from tests.support.brute_force import (
    BruteForce,
    project_fields_by_name,
    group_by_key,
    millis,
    window,
)
from tests.support.frames import add_parquet_file, bag, run_sql, stored_rows


def test_changed_key_estimates_are_within_five_percent(spark, larger_sample_dir):
    changes = [
        row
        for row in stored_rows(larger_sample_dir, "customer_changelog")
        if row["__op"] in ("c", "u", "d")
        and None not in (row["id"], row["__source_ts_ms"])
    ]
    changes_by_day = group_by_key(
        changes,
        lambda row: date(1970, 1, 1) + timedelta(row["__source_ts_ms"] // DAY_MS),
    )

    def count_distinct_keys(end_date, num_days):
        return len(
            {
                row["id"]
                for offset in range(num_days)
                for row in changes_by_day.get(end_date - timedelta(offset), [])
            }
        )

    actual = capacity.approx_changed_keys(spark, larger_sample_dir).collect()
    assert {row.change_date: row.row_count for row in actual} == {
        day: len(rows) for day, rows in changes_by_day.items()
    }
    for row in actual:
        assert row.ids_day == pytest.approx(
            count_distinct_keys(row.change_date, 1), rel=0.05
        )
        assert row.ids_week == pytest.approx(
            count_distinct_keys(row.change_date, 7), rel=0.05
        )
    sketches_df = sketches.daily_key_sketches(
        read_customer_changelog(spark, larger_sample_dir), CUSTOMERS
    )
    estimate = sketches.estimate_changed_keys_between(
        sketches_df, date(2024, 1, 3), date(2024, 1, 20)
    )
    assert estimate == pytest.approx(
        count_distinct_keys(date(2024, 1, 20), 18), rel=0.05
    )


def assert_frequent_keys(estimates, counts):
    total = counts.total()
    assert {key for key, count in counts.items() if count >= total / 1000} <= set(
        estimates
    )
    assert all(
        counts[key] >= total / 2000 >= abs(estimate - counts[key])
        for key, estimate in estimates.items()
    )


def test_finds_hot_keys_in_changelog(spark, data_dir):
    counts = Counter(
        row["id"]
        for row in stored_rows(data_dir, "customer_changelog")
        if row["id"] is not None
    )
    assert_frequent_keys(
        dict(capacity.approx_hot_keys(spark, data_dir).collect()), counts
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_key_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -int(sqrt(id / 5)) ELSE id END AS id"
    )
    df = spark.range(600_000).selectExpr(skewed_key_expr)
    counts = Counter(df.toArrow()["id"].to_pylist())
    assert_frequent_keys(dict(sketches.find_frequent_keys(df, "id").collect()), counts)


@pytest.mark.parametrize("size", [0, 1, 31, 32, 33, 63, 1000, 300_000])
def test_key_ranges_are_balanced_for_sparse_and_large_keys(spark, size):
    keys_df = spark.range(size).selectExpr(
        "IF(id % 3 = 0, -id * id, 4611686018427387904 + id) AS id"
    )
    ranges = sorted(sketches.split_key_ranges(keys_df, "id", 32).collect())
    assert [row.range_no for row in ranges] == list(range(min(32, size)))
    assert sum(row.row_count for row in ranges) == size
    assert all(
        abs(row.row_count - size / len(ranges)) <= size / 200 + 2 for row in ranges
    )
    assert all(left.high_id < right.low_id for left, right in pairwise(ranges))


def test_snapshot_ranges_cover_all_source_rows(spark, data_dir):
    sizes = [
        row.row_count
        for row in capacity.snapshot_split_ranges(spark, data_dir).collect()
    ]
    assert (len(sizes), sum(sizes)) == (
        32,
        len(stored_rows(data_dir, "source_customers")),
    )


def test_all_null_input_has_no_hot_keys(spark):
    assert sketches.find_frequent_keys(
        spark.range(5).selectExpr("bigint(NULL) AS id"), "id"
    ).isEmpty()


def test_delivery_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    messages = {
        (
            row["topic"],
            window(row["publish_ts"], MINUTE_MS),
            row["message_id"],
            millis(row["publish_ts"]) - source_ms,
        )
        for row, value in BruteForce(data_dir).deliveries()
        if (source_ms := project_fields_by_name(value.fields)[5]) is not None
    }
    messages_by_topic_minute = group_by_key(messages, lambda message: message[:2])
    actual = capacity.approx_delivery_lag(spark, data_dir).collect()
    assert bag(row[:2] for row in actual) == bag(messages_by_topic_minute)
    for row in actual:
        lags = sorted(message[3] for message in messages_by_topic_minute[row[:2]])
        assert (row.messages, row.max_ms) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[-3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(lags))
            max_rank = math.ceil((quantile + 0.005) * len(lags))
            assert lags[max(min_rank, 1) - 1] <= estimate <= lags[max_rank - 1]


@pytest.mark.parametrize(
    ("folder", "factor", "allowance"),
    [("sample_dir", 1.05, 0.25), ("larger_sample_dir", 0.8, 0)],
)
def test_forecast_error_is_bounded_relative_to_hourly_mean_baseline(
    spark, request, folder, factor, allowance
):
    df = read_customer_changelog(spark, request.getfixturevalue(folder))
    forecast_df = volume.volume_forecast(
        volume.hourly_volume(df, CUSTOMERS, START_MS, TODAY_MS + FORECAST_MS), TODAY_MS
    )
    errors = volume.forecast_errors(forecast_df)
    assert forecast_df.where("forecast >= 0").count() == 144
    assert errors.model <= factor * errors.baseline + allowance


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delete_risk_auc_is_near_or_above_recency_baseline(spark, scale, caplog):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = run_sql(
        input_dir,
        f"""
        WITH usable AS (
          SELECT *, __source_ts_ms < {TODAY_MS} AS past FROM customer_changelog
          WHERE id IS NOT NULL AND __lsn IS NOT NULL AND __source_ts_ms < {TODAY_MS + 7 * DAY_MS})
        SELECT id, count(*) FILTER (NOT past AND __op = 'd') > 0 AS deleted_later,
               coalesce(max(__source_ts_ms) FILTER (past AND __op IN ('c', 'u')), 0) AS recency
        FROM usable GROUP BY id
        HAVING max(__lsn) FILTER (past) IS DISTINCT FROM max(__lsn) FILTER (past AND __op = 'd')""",
    )
    with caplog.at_level(logging.INFO, "rowtide"):
        scored = capacity.delete_risk_model(spark, input_dir).toArrow()
    assert bag(scored.drop_columns("risk")) == bag(expected.drop_columns("recency"))
    scored = scored.to_pandas()
    expected = expected.to_pandas()
    auc = area_under_roc(scored.risk, scored.deleted_later)
    assert scored.risk.between(0, 1).all()
    assert auc >= area_under_roc(expected.recency, expected.deleted_later) - 0.05
    assert caplog.records[-1].args[-1] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    "plan", [capacity.change_volume_forecast, capacity.delete_risk_model]
)
def test_future_data_does_not_leak_into_predictions(spark, odd_dir, tmp_path, plan):
    past_rows = [
        row
        for row in stored_rows(odd_dir, "customer_changelog")
        if (row["__source_ts_ms"] or 0) < TODAY_MS
    ]
    add_parquet_file(
        tmp_path / "customer_changelog.parquet", past_rows, CUSTOMERS.changelog_schema
    )

    def get_predictions(input_dir):
        return {
            key: prediction
            for key, _, prediction in plan(spark, str(input_dir)).collect()
        }

    assert get_predictions(odd_dir) == pytest.approx(get_predictions(tmp_path))
