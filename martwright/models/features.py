"""Feature encoding that handles missing values and unseen categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName
from martwright.functions.numbers import finite
from martwright.operators.joins import lookup_join

_RIDGE_PENALTY = 0.001
# Smoothing: shrink each category's encoding towards 0 as if it had this many extra rows with zero residual.
_SHRINKAGE = 2


def with_log_features(
    df: DataFrame, numeric_cols: dict[str, ColumnOrName]
) -> DataFrame:
    """Add ``log_<name>`` for each column, and a ``no_<name>`` indicator for missing or non-positive values."""
    features: dict[str, Column] = {}
    for name, column in numeric_cols.items():
        log_value = F.log(finite(column))
        features |= {
            f"log_{name}": F.coalesce(log_value, F.lit(0.0)),
            f"no_{name}": log_value.isNull(),
        }
    return df.withColumns(features)


def build_feature_assembler(
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    boolean_cols: Sequence[str] = (),
) -> VectorAssembler:
    """Build a ``features`` assembler for :func:`with_target_encoding` and :func:`with_log_features` output, plus flags."""
    log_feature_cols = [
        f"{prefix}_{name}" for name in numeric_cols for prefix in ("log", "no")
    ]
    return VectorAssembler(
        inputCols=[
            *(f"effect_{name}" for name in categorical_cols),
            *log_feature_cols,
            *boolean_cols,
        ],
        outputCol="features",
    )


def fit_target_encoding(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    boolean_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the smoothed mean residual per category after regressing ``target`` on the non-categorical features.

    The result has one row per category, even when dirty data makes the cardinality high.
    """
    features_df = build_feature_assembler((), numeric_cols, boolean_cols).transform(
        train_df
    )
    predictions = (
        LinearRegression(labelCol="target", regParam=_RIDGE_PENALTY, solver="normal")
        .fit(features_df)
        .transform(features_df)
    )
    residual = (F.col("target") - F.col("prediction")).alias("residual")
    residuals = predictions.select(
        F.explode(F.array(*map(_null_safe_join_key, categorical_cols))).alias(
            "label_key"
        ),
        residual,
    )
    return residuals.groupBy("label_key").agg(
        (F.sum("residual") / (F.count("*") + _SHRINKAGE)).alias("effect")
    )


def with_target_encoding(
    df: DataFrame, encodings: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add ``effect_<name>`` for each categorical column, using 0 for categories not seen in training."""
    for name in categorical_cols:
        joined_df = lookup_join(
            df.withColumn("label_key", _null_safe_join_key(name)),
            encodings,
            "label_key",
        )
        df = joined_df.select(
            *df.columns, F.coalesce("effect", F.lit(0.0)).alias(f"effect_{name}")
        )
    return df


def _null_safe_join_key(name: str) -> Column:
    """Wrap the column's name and value in a struct so that nulls match in a join."""
    return F.struct(F.lit(name).alias("label"), F.col(name).alias("value"))
