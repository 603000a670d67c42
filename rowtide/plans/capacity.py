"""Volume metrics, estimates and forecasts for capacity planning and change feed monitoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.wire import ReaderSchema
from rowtide.model import DAY_MS, DELIVERY_ID, METADATA_SCHEMA, MINUTE_MS, SOURCE_TS
from rowtide.operators import delete_risk, sketches, volume
from rowtide.operators.codec import decode_lenient
from rowtide.plans.dataset import (
    CUSTOMERS,
    Dataset,
    PlanRun,
    read_customer_changelog,
    epoch_ms,
)
from rowtide.sinks.versioned_table import VersionedTable
from rowtide.storage import materialize

log = logging.getLogger(__name__)

# Four-week analysis period. Models are trained on data before TODAY_MS and evaluated on data after it.
START_MS = epoch_ms("2024-01-01")
TODAY_MS = epoch_ms("2024-01-22")
END_MS = epoch_ms("2024-01-29")
FORECAST_MS = 6 * DAY_MS
RISK_HORIZON_MS = 7 * DAY_MS
LONGEST_PAUSE_MS = 15 * MINUTE_MS


def daily_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily change counts by operation and the source table's end-of-day row count."""
    return volume.daily_growth(read_customer_changelog(spark, data_dir), CUSTOMERS)


def changelog_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps in the warehouse changelog that may need a backfill."""
    return volume.find_write_gaps(
        read_customer_changelog(spark, data_dir), LONGEST_PAUSE_MS
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly change volume, flagging high and low outliers for that hour of the day."""
    return volume.volume_anomalies(
        volume.hourly_volume(
            read_customer_changelog(spark, data_dir), CUSTOMERS, START_MS, END_MS
        )
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume for six days, and log the model and baseline errors."""
    hourly_volume = volume.hourly_volume(
        read_customer_changelog(spark, data_dir),
        CUSTOMERS,
        START_MS,
        TODAY_MS + FORECAST_MS,
    )
    forecast = materialize(volume.volume_forecast(hourly_volume, TODAY_MS))
    log.info(
        "mean absolute error: model %.2f, baseline %.2f",
        *volume.forecast_errors(forecast),
    )
    return forecast.drop("baseline")


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of changed ids and use them to estimate daily and rolling weekly distinct counts."""
    daily_sketches = sketches.daily_key_sketches(
        read_customer_changelog(spark, data_dir), CUSTOMERS
    )
    sketch_table = VersionedTable.holding(
        daily_sketches, PlanRun(spark, "sketches").path("days"), ["change_date"]
    )
    return sketches.estimate_rolling_weekly_keys(sketch_table.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ids that account for roughly 0.1% or more of the changelog rows."""
    return sketches.find_frequent_keys(
        read_customer_changelog(spark, data_dir), CUSTOMERS.key
    )


def snapshot_split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source table's ids into 32 ranges of roughly equal size for a parallel snapshot."""
    return sketches.split_key_ranges(
        Dataset(spark, data_dir).read("source_customers"), CUSTOMERS.key, 32
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate source-to-bus latency percentiles per topic and minute."""
    dataset = Dataset(spark, data_dir)
    reader_schema = ReaderSchema.for_table(METADATA_SCHEMA, SOURCE_TS)
    passthrough_columns = [*DELIVERY_ID, "publish_ts"]
    return sketches.delivery_lag_percentiles(
        decode_lenient(
            dataset.read("bus_messages"),
            dataset.registry(),
            reader_schema,
            "payload",
            passthrough_columns,
        )
    )


def delete_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active customer's risk of deletion within a week, using a model trained on the previous week.

    Saves the model and logs its ROC AUC for the following week.
    """
    changelog = read_customer_changelog(spark, data_dir)
    train_features = delete_risk.build_features_as_of(
        changelog, CUSTOMERS, TODAY_MS - RISK_HORIZON_MS, RISK_HORIZON_MS
    )
    model = delete_risk.fit(materialize(train_features))
    path = PlanRun(spark, "risk").path("model")
    model.save(path)
    test_features = delete_risk.build_features_as_of(
        changelog, CUSTOMERS, TODAY_MS, RISK_HORIZON_MS
    )
    predictions = materialize(delete_risk.score(model, test_features, CUSTOMERS.key))
    log.info(
        "saved the model at %s; area under the ROC curve %.3f",
        path,
        delete_risk.area_under_roc(predictions),
    )
    return predictions
