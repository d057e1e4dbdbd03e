"""Delivery duration and late-delivery risk models, using features available at purchase time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import holds
from martwright.functions.numbers import finite
from martwright.functions.times import (
    SECONDS_PER_DAY,
    calendar_days_between,
    seconds_between,
)
from martwright.models.features import (
    build_feature_assembler,
    fit_target_encoding,
    with_target_encoding,
    with_log_features,
)
from martwright.operators.cleaning import parse_timestamps
from martwright.operators.joins import lookup_join
from martwright.operators.rows import keep_last_by_id
from martwright.runtime import materialize
from martwright.schemas import (
    APPROVAL,
    CARRIER,
    DELIVERED,
    DELIVERY,
    DELTA_DATE,
    ESTIMATE,
    POSITION,
    PURCHASE,
)
from martwright.sources.files import Location
from martwright.sources.versions import latest_version, write_version

_CATEGORICAL_COLS = ("customer_state", "seller_state")
_NUMERIC_COLS = ("promised_days", "n_items", "mean_price", "mean_freight")
_BOOLEAN_COLS = ("same_state",)
_RIDGE_PENALTY = 0.01

# Used to scale a delay when the promised duration is unknown.
_DEFAULT_PROMISED_DAYS = 20.0
# Lower bound on the ratio of actual to promised duration.
_MIN_DURATION_RATIO = 0.05
# About 8,900 years. This cap only keeps predictions finite for extreme feature values.
_MAX_LOG_DAYS = 15.0


def build_order_examples(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build one feature row per order from the raw extracts, with ``actual_days`` and ``is_late`` if delivered.

    The origin is the seller of the order's first item, and the destination is the customer.
    """
    timestamp_cols = [PURCHASE, DELIVERY, ESTIMATE]
    order_versions = parse_timestamps(orders, timestamp_cols).drop(APPROVAL, CARRIER)
    item_stats = items.groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        F.avg(finite("price")).alias("mean_price"),
        F.avg(finite("freight_value")).alias("mean_freight"),
        F.min_by(
            "seller_id", F.when(F.col("seller_id").isNotNull(), F.col(POSITION))
        ).alias("seller_id"),
    )
    joined_df = keep_last_by_id(order_versions, "order_id").join(
        item_stats, "order_id", "left"
    )
    for dimension, key, state_col in (
        (customers, "customer_id", "customer_state"),
        (sellers, "seller_id", "seller_state"),
    ):
        joined_df = lookup_join(
            joined_df,
            keep_last_by_id(dimension.select(POSITION, key, state_col), key).drop(
                POSITION
            ),
            key,
        )

    is_delivered = F.col("order_status") == DELIVERED
    actual_days = seconds_between(PURCHASE, DELIVERY) / SECONDS_PER_DAY
    delay_days = F.when(is_delivered, calendar_days_between(ESTIMATE, DELIVERY))
    features_df = joined_df.select(
        "order_id",
        DELTA_DATE,
        *_CATEGORICAL_COLS,
        *_NUMERIC_COLS[1:],
        (seconds_between(PURCHASE, ESTIMATE) / SECONDS_PER_DAY).alias("promised_days"),
        holds(F.col("customer_state") == F.col("seller_state")).alias("same_state"),
        F.when(is_delivered & (actual_days >= 0), actual_days).alias("actual_days"),
        delay_days.alias("delay_days"),
        (delay_days > 0).alias("is_late"),
    )
    return with_log_features(features_df, {name: name for name in _NUMERIC_COLS})


def train_delivery_days(examples: DataFrame, model_path: str) -> None:
    """Fit and save a ridge regression of log duration.

    The log scale limits the influence of very slow deliveries and keeps predictions close to the median.
    """
    train_df = examples.filter(F.col("actual_days").isNotNull()).withColumn(
        "target", F.log1p("actual_days")
    )
    regression = LinearRegression(
        labelCol="target",
        predictionCol="log_days",
        regParam=_RIDGE_PENALTY,
        solver="normal",
    )
    _fit_and_save([regression], train_df, model_path)


def score_delivery_days(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_days`` from the saved model, or null if no model exists."""
    scored_df = _apply_saved_model(examples, model_path)
    if scored_df is None:
        return examples.withColumn("predicted_days", F.lit(None).cast("double"))
    log_days = F.least(F.greatest("log_days", F.lit(0.0)), F.lit(_MAX_LOG_DAYS))
    return scored_df.select(
        *examples.columns, F.expm1(log_days).alias("predicted_days")
    )


def train_late_risk(examples: DataFrame, model_path: str) -> None:
    """Fit and save a model of the probability of missing the promised delivery date.

    Late orders are too rare to estimate many coefficients. A linear regression on all labelled orders predicts the
    log ratio of actual to promised duration, and a logistic regression maps that single feature to a probability.
    """
    promised_days = F.when(
        F.col("promised_days") >= 1, F.col("promised_days")
    ).otherwise(_DEFAULT_PROMISED_DAYS)
    duration_ratio = F.greatest(
        1 + F.col("delay_days") / promised_days, F.lit(_MIN_DURATION_RATIO)
    )
    targets = {
        "target": F.log(duration_ratio),
        "label": F.col("is_late").cast("double"),
    }
    stages = [
        LinearRegression(
            labelCol="target",
            predictionCol="log_share",
            regParam=_RIDGE_PENALTY,
            solver="normal",
        ),
        VectorAssembler(inputCols=["log_share"], outputCol="tightness"),
        LogisticRegression(featuresCol="tightness", family="binomial", tol=1e-4),
    ]
    _fit_and_save(
        stages,
        examples.filter(F.col("is_late").isNotNull()).withColumns(targets),
        model_path,
    )


def score_late_risk(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``late_risk`` from the saved model, or null if no model exists."""
    scored_df = _apply_saved_model(examples, model_path)
    if scored_df is None:
        return examples.withColumn("late_risk", F.lit(None).cast("double"))
    return scored_df.select(
        *examples.columns, vector_to_array("probability")[1].alias("late_risk")
    )


def _fit_and_save(stages: list, train_df: DataFrame, model_path: str) -> None:
    if train_df.isEmpty():
        return
    encodings = materialize(
        fit_target_encoding(train_df, _CATEGORICAL_COLS, _NUMERIC_COLS, _BOOLEAN_COLS)
    )
    pipeline = Pipeline(
        stages=[
            build_feature_assembler(_CATEGORICAL_COLS, _NUMERIC_COLS, _BOOLEAN_COLS),
            *stages,
        ]
    )
    model = pipeline.fit(with_target_encoding(train_df, encodings, _CATEGORICAL_COLS))

    def save_artifacts(path: str) -> None:
        model.save(path)
        encodings.write.parquet(f"{path}/effects")

    write_version(Location(train_df.sparkSession, model_path), save_artifacts)


def _apply_saved_model(examples: DataFrame, model_path: str) -> DataFrame | None:
    model_location = latest_version(Location(examples.sparkSession, model_path))
    if model_location is None:
        return None
    encodings = examples.sparkSession.read.parquet(f"{model_location.uri}/effects")
    return PipelineModel.load(model_location.uri).transform(
        with_target_encoding(examples, encodings, _CATEGORICAL_COLS)
    )
