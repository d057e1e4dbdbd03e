"""Model training and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import finite
from martwright.models import delivery
from martwright.models.freight import fit_freight, flag_overcharged
from martwright.models.weights import predict_weights
from martwright.operators.cleaning import nullify_non_finite
from martwright.operators.joins import lookup_join
from martwright.operators.rows import keep_first_by_id
from martwright.runtime import path_or_scratch, materialize
from martwright.schemas import (
    DELTA_DATE,
    POSITION,
    RAW_CUSTOMERS,
    RAW_ITEMS,
    RAW_ORDERS,
    RAW_PRODUCTS,
    RAW_SELLERS,
)
from martwright.sources.extracts import Source, open_extracts


def predict_delivery_days(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Train a delivery time model on the initial orders, save it, and score the orders from the delta batches.

    Only features known at purchase time are used. ``actual_days`` is returned where available, so that prediction
    error can be measured on held-out orders.
    """
    location = path_or_scratch(spark, location, "delivery-days")
    train_df, scoring_df = _split_delivery_examples(spark, source)
    delivery.train_delivery_days(train_df, location)
    return delivery.score_delivery_days(scoring_df, location).select(
        "order_id", "actual_days", "predicted_days"
    )


def predict_late_delivery(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Train a late delivery classifier on the initial orders, save it, and score the orders from the delta batches.

    ``late_risk`` is the probability of missing the promised date. ``is_late`` is the label, or null if undelivered.
    """
    location = path_or_scratch(spark, location, "late-risk")
    train_df, scoring_df = _split_delivery_examples(spark, source)
    delivery.train_late_risk(train_df, location)
    return delivery.score_late_risk(scoring_df, location).select(
        "order_id", "is_late", "late_risk"
    )


def fit_freight_model(spark: SparkSession, source: Source) -> DataFrame:
    """Regress freight on price and product weight, and flag the items charged far more than predicted.

    An item is flagged if its residual exceeds three times the model's typical error. Items missing price, weight or
    freight get no prediction.
    """
    extracts = open_extracts(spark, source)
    products = extracts.read(RAW_PRODUCTS).select(
        POSITION, "product_id", finite("product_weight_g").alias("weight")
    )
    weights = keep_first_by_id(products, "product_id").drop(POSITION)
    items_with_weight = lookup_join(
        nullify_non_finite(extracts.read(RAW_ITEMS)), weights, "product_id"
    )
    items = materialize(
        items_with_weight.select(POSITION, "price", "weight", "freight_value")
    )
    return flag_overcharged(items, fit_freight(items)).drop("price", "weight")


def impute_product_weight(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's weight from its dimensions and category, to improve on global median imputation."""
    predictions = predict_weights(open_extracts(spark, source).read(RAW_PRODUCTS))
    return predictions.select(
        POSITION,
        "product_id",
        "known_weight_g",
        "predicted_weight_g",
        "filled_weight_g",
    )


def _split_delivery_examples(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Split orders by the batch of their latest version: the initial extract for training, the deltas for scoring."""
    inputs = map(
        open_extracts(spark, source).read,
        (RAW_ORDERS, RAW_CUSTOMERS, RAW_ITEMS, RAW_SELLERS),
    )
    examples = materialize(delivery.build_order_examples(*inputs))
    return examples.filter(F.col(DELTA_DATE).isNull()), examples.filter(
        F.col(DELTA_DATE).isNotNull()
    )
