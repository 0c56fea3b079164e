"""Predict each deal's win probability with a model trained on closed deals.

The model is a logistic regression on a deal's value, pipeline and activity counts. It is stored as a
human-readable table of weights, so later loads can be scored with a single SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal, named
from quayside.plans.crm.loaded_deals import current_deals
from quayside.schemas.crm import DEALS
from quayside.session import run_concurrently
from quayside.sources.scratch import materialize
from quayside.sources.small import create_dataframe, read_configuration
from quayside.sources.warehouse import Warehouse, read_current_table

# Closed deals added before this cutoff form the training set; the rest form the test set.
TRAIN_BEFORE = datetime(2024, 1, 1)

INTERCEPT = "intercept"

# Maximum number of pipelines to one-hot encode. Those with the most training deals are selected.
MAX_PIPELINES = 200

_PIPELINE_PREFIX = "pipeline_"
_NUMERIC_COLUMNS = [
    "value",
    *(name for name in DEALS.manifest if name.endswith("_count")),
]

# Amounts span orders of magnitude and may be negative, so apply a signed log transform.
FEATURES = {
    **{
        name: f"coalesce(signum({name}) * log1p(abs(CAST({name} AS DOUBLE))), 0D)"
        for name in _NUMERIC_COLUMNS
    },
    "value_unknown": "IF(value IS NULL, 1D, 0D)",
}


def _feature_expr(feature: str) -> str:
    """Return the SQL expression for a feature. A pipeline without a weight does not affect the log-odds."""
    if feature.startswith(_PIPELINE_PREFIX):
        return (
            f"IF(pipeline_id = {int(feature.removeprefix(_PIPELINE_PREFIX))}, 1D, 0D)"
        )
    return "1D" if feature == INTERCEPT else FEATURES[feature]


def add_label_and_split(deals_df: DataFrame, train_before: datetime) -> DataFrame:
    """Add the label ``is_won`` (null unless the deal is closed) and the split ``role``: TRAIN, TEST or SCORE."""
    labelled_df = deals_df.select(
        "*",
        *named(is_won="CASE status WHEN 'won' THEN true WHEN 'lost' THEN false END"),
    )
    role_expr = f"IF(is_won IS NULL, 'SCORE', IF(add_time < {literal(train_before)}, 'TRAIN', 'TEST'))"
    return labelled_df.select("*", *named(role=role_expr))


def fit_weights(train_df: DataFrame) -> dict[str, float]:
    """Fit the model and return its weights by feature, or just a zero intercept if either class is missing."""
    if not _has_both_classes(train_df):
        return {INTERCEPT: 0.0}
    pipeline_counts_df = (
        train_df.filter("pipeline_id IS NOT NULL").groupBy("pipeline_id").count()
    )
    top_pipelines = pipeline_counts_df.orderBy(F.desc("count"), "pipeline_id").take(
        MAX_PIPELINES
    )
    features = [
        *FEATURES,
        *(f"{_PIPELINE_PREFIX}{row.pipeline_id}" for row in top_pipelines),
    ]
    features_df = train_df.select(
        array_to_vector(
            F.expr(f"array({', '.join(map(_feature_expr, features))})")
        ).alias("features"),
        *named(label="CAST(is_won AS DOUBLE)"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(features_df)
    return {INTERCEPT: model.intercept} | dict(
        zip(features, model.coefficients.toArray().tolist())
    )


def score(deals_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a non-null ``win_probability`` column computed from the deal fields."""
    log_odds = " + ".join(
        f"{literal(weight)} * {_feature_expr(name)}" for name, weight in weights.items()
    )
    return deals_df.select("*", *named(win_probability=f"1 / (1 + exp(-({log_odds})))"))


def compute_auc(scored_df: DataFrame) -> float:
    """Return the area under the ROC curve, or NaN if either class is missing."""
    if not _has_both_classes(scored_df):
        return math.nan
    predictions_df = scored_df.selectExpr(
        "win_probability AS rawPrediction", "CAST(is_won AS DOUBLE) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(predictions_df)


def store_weights(warehouse: Warehouse, weights: Mapping[str, float]) -> None:
    """Overwrite the model weights stored in the warehouse."""
    records = ({"feature": name, "weight": weight} for name, weight in weights.items())
    weights_df = create_dataframe(
        warehouse.spark, records, {"feature": "string", "weight": "double"}
    )
    warehouse.table("models", "deal_win_weights").overwrite(weights_df)


def load_weights(warehouse: Warehouse) -> dict[str, float]:
    """Load the stored model weights for use with ``score``."""
    return dict(
        read_configuration(
            warehouse.table("models", "deal_win_weights").read(), "weights"
        )
    )


def _has_both_classes(labelled_df: DataFrame) -> bool:
    return bool(
        labelled_df.selectExpr("bool_or(is_won) AND bool_or(NOT is_won)").first()[0]
    )


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train the win model, store its weights and test-set AUC, and score every current deal."""
    warehouse = Warehouse(spark, warehouse_dir)
    labelled_df = add_label_and_split(
        current_deals(read_current_table(spark, data_dir, "wh_deals", warehouse_dir)),
        train_before,
    )
    deals_df = materialize(
        labelled_df.select(
            "region", "id", "role", "is_won", "pipeline_id", *_NUMERIC_COLUMNS
        )
    )
    weights = fit_weights(deals_df.filter("role = 'TRAIN'"))
    scored_df = score(deals_df, weights)

    def store_metrics() -> None:
        metrics = {
            "train_before": train_before,
            "test_auc": compute_auc(scored_df.filter("role = 'TEST'")),
        }
        metrics_df = create_dataframe(
            spark, [metrics], {"train_before": "timestamp_ntz", "test_auc": "double"}
        )
        warehouse.table("models", "deal_win_quality").overwrite(metrics_df)

    run_concurrently(spark, [partial(store_weights, warehouse, weights), store_metrics])
    return scored_df.select("region", "id", "role", "is_won", "win_probability")


def score_deals(spark: SparkSession, data_dir: str, *, warehouse_dir: str) -> DataFrame:
    """Score every current deal with the model stored by ``deal_win_model``, without retraining."""
    deals_df = current_deals(
        read_current_table(spark, data_dir, "wh_deals", warehouse_dir)
    )
    return score(deals_df, load_weights(Warehouse(spark, warehouse_dir))).select(
        "region", "id", "win_probability"
    )
