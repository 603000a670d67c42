"""Predict from change history which active rows are likely to be deleted soon."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    isnotnull,
    lit,
    log1p,
    when,
)

from rowtide.functions.columns import is_delete
from rowtide.model import DAY_MS, INSERT, LSN, OP, SOURCE_TS, UPDATE, SourceTable
from rowtide.operators.changelog import has_key_and_lsn

# Row activity features and their coefficient lower bounds. Frequently written rows tend to be deleted, so
# activity never lowers the risk, and more recent writes rank higher when the training data has no signal.
FEATURE_DEFAULTS = {
    "written": 0.0,
    "day_freshness": 0.0,
    "week_freshness": 0.05,
    "week_writes": 0.0,
}

# Deletes are rare, so regularize as if this many rows had shown no effect. The prior weakens with more data.
PRIOR_ROWS = 500


def build_features_as_of(
    changelog: DataFrame, table: SourceTable, as_of_ms: int, horizon_ms: int
) -> DataFrame:
    """Build features for rows active at ``as_of_ms``, labelled ``deleted_later`` if deleted within ``horizon_ms``.

    Features use only earlier changes, and measure time relative to ``as_of_ms`` so they generalize to other cutoffs.
    """
    source_ts = col(SOURCE_TS)
    op = col(OP)
    lsn = col(LSN)
    is_past = source_ts < as_of_ms
    is_past_write = is_past & op.isin(INSERT, UPDATE)
    per_key = (
        changelog.where(has_key_and_lsn(table) & (source_ts < as_of_ms + horizon_ms))
        .groupBy(table.key)
        .agg(
            F.max(when(is_past, lsn)).alias("last_lsn"),
            F.max(when(is_past & is_delete(), lsn)).alias("last_delete_lsn"),
            F.max(when(is_past_write, source_ts)).alias("last_write_ms"),
            count_if(is_past_write & (source_ts >= as_of_ms - 7 * DAY_MS)).alias(
                "week_writes"
            ),
            bool_or(~is_past & is_delete()).alias("deleted_later"),
        )
    )

    def compute_freshness(decay_days: int) -> Column:
        return coalesce(
            exp(
                (col("last_write_ms").cast("double") - as_of_ms) / (decay_days * DAY_MS)
            ),
            lit(0.0),
        )

    features = (
        isnotnull("last_write_ms"),
        compute_freshness(1),
        compute_freshness(7),
        log1p("week_writes"),
    )
    return per_key.where("NOT (last_lsn <=> last_delete_lsn)").select(
        table.key,
        "deleted_later",
        *(
            value.cast("double").alias(name)
            for name, value in zip(FEATURE_DEFAULTS, features, strict=True)
        ),
    )


def fit(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``deleted_later`` from the features."""
    examples = features.select(
        *FEATURE_DEFAULTS, col("deleted_later").cast("double").alias("label")
    )
    # Add one all-zero example per class so that the fit is defined when the data is empty or has no deletes.
    pseudo_examples = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        *("0D" for _ in FEATURE_DEFAULTS), "double(id)"
    )
    regression = LogisticRegression(
        regParam=PRIOR_ROWS / (examples.count() + 2),
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURE_DEFAULTS), list(FEATURE_DEFAULTS.values())
        ),
        maxIter=30,
        tol=1e-4,
    )
    assembler = VectorAssembler(inputCols=list(FEATURE_DEFAULTS), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(examples.union(pseudo_examples))


def score(model: PipelineModel, features: DataFrame, key: str) -> DataFrame:
    """Predict each row's ``risk``: the estimated probability of ``deleted_later``."""
    return model.transform(features).select(
        key, "deleted_later", vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(predictions: DataFrame) -> float:
    labelled = predictions.withColumn("label", col("deleted_later").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
