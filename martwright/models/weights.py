"""Product weight imputation from dimensions and category."""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.missing import coalesce_unknown
from martwright.functions.numbers import finite
from martwright.models.features import (
    build_feature_assembler,
    fit_target_encoding,
    with_target_encoding,
    with_log_features,
)
from martwright.operators.rows import union_all
from martwright.runtime import run_concurrently, materialize
from martwright.schemas import POSITION

_DIMENSION_COLS = {
    "length": "product_length_cm",
    "height": "product_height_cm",
    "width": "product_width_cm",
}
_CATEGORICAL_COLS = ("category",)
_RIDGE_PENALTY = 0.001


def predict_weights(products: DataFrame, n_folds: int = 3) -> DataFrame:
    """Add ``known_weight_g``, ``predicted_weight_g`` and ``filled_weight_g`` to raw products.

    Weight is roughly volume times the category's density, so log weight is linear in the log dimensions.
    Predictions are out-of-fold: no row is scored by a model trained on its own weight, so the error on known
    weights is a leakage-free estimate of the imputation error.
    """
    weight = finite("product_weight_g")
    # Assign duplicates of a product to the same fold to prevent target leakage.
    fold_key = F.coalesce("product_id", F.col(POSITION).cast("string"))
    rows = with_log_features(products, _DIMENSION_COLS).withColumns(
        {
            "known_weight_g": F.when(weight > 0, weight),
            "target": F.log(weight),
            "category": F.lower(coalesce_unknown("product_category_name")),
            "fold": F.pmod(F.xxhash64(fold_key), F.lit(n_folds)),
        }
    )
    folds = _collect_labelled_folds(rows)
    if len(folds) == 1:
        rows = rows.withColumn("fold", (F.col(POSITION) == folds[0].first).cast("int"))
        folds = _collect_labelled_folds(rows)

    fold_tasks = [partial(_predict_fold, rows, fold, folds) for fold in range(n_folds)]
    predictions = union_all(run_concurrently(products.sparkSession, fold_tasks))
    imputed_weight = F.coalesce("known_weight_g", "predicted_weight_g").alias(
        "filled_weight_g"
    )
    return predictions.select(
        *products.columns, "known_weight_g", "predicted_weight_g", imputed_weight
    )


def _collect_labelled_folds(rows: DataFrame) -> list[Row]:
    """Collect the target range and first labelled row position of each fold that has known weights."""
    aggregations = (
        F.min("target").alias("low"),
        F.max("target").alias("high"),
        F.min(POSITION).alias("first"),
    )
    return (
        rows.filter(F.col("target").isNotNull())
        .groupBy("fold")
        .agg(*aggregations)
        .collect()
    )


def _predict_fold(rows: DataFrame, fold: int, folds: list[Row]) -> DataFrame:
    """Score one fold with a model trained on the others, clipping predictions to the training range."""
    holdout_df = rows.filter(F.col("fold") == fold)
    train_folds = [stats for stats in folds if stats.fold != fold]
    if not train_folds:
        return holdout_df.withColumn("predicted_weight_g", F.lit(None).cast("double"))
    train_df = rows.filter((F.col("fold") != fold) & F.col("target").isNotNull())
    encodings = materialize(
        fit_target_encoding(train_df, _CATEGORICAL_COLS, _DIMENSION_COLS)
    )

    def encode_features(df: DataFrame) -> DataFrame:
        return build_feature_assembler(_CATEGORICAL_COLS, _DIMENSION_COLS).transform(
            with_target_encoding(df, encodings, _CATEGORICAL_COLS)
        )

    model = LinearRegression(
        labelCol="target", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(encode_features(train_df))
    min_target = min(stats.low for stats in train_folds)
    max_target = max(stats.high for stats in train_folds)
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_target)), F.lit(max_target)
    )
    return model.transform(encode_features(holdout_df)).withColumn(
        "predicted_weight_g", F.exp(clipped_prediction)
    )
