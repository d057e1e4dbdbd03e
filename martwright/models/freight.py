"""Linear regression of freight cost on item price and weight."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_unit

_REGRESSION_COLS = ("price", "weight", "freight_value")


@dataclass(frozen=True)
class FreightModel:
    """Coefficients and RMSE of a linear regression of freight on price and weight."""

    intercept: float
    per_price: float
    per_gram: float
    rmse: float = math.nan

    def expected(self) -> Column:
        return (
            self.intercept
            + self.per_price * F.col("price")
            + self.per_gram * F.col("weight")
        )


def fit_freight(items: DataFrame) -> FreightModel | None:
    """Fit ordinary least squares on the items that have ``price``, ``weight`` and ``freight_value``.

    The first pass finds scale factors that prevent overflow when squaring. The second computes the means and
    covariances that determine the fit; constant or collinear predictors are supported. The third computes the
    residuals directly, because deriving them from the covariances loses precision.
    """
    valid_df = items.dropna(subset=list(_REGRESSION_COLS))
    max_abs_values = valid_df.agg(
        *[F.max(F.abs(name)) for name in _REGRESSION_COLS]
    ).first()
    if None in tuple(max_abs_values):
        return None
    scale_factors = dict(
        zip(_REGRESSION_COLS, map(safe_unit, max_abs_values), strict=True)
    )
    scaled_df = valid_df.withColumns(
        {name: F.col(name) / factor for name, factor in scale_factors.items()}
    )
    means_expr = F.array(*[F.avg(name) for name in _REGRESSION_COLS])
    covariance_expr = F.array(
        *[
            F.array(*[F.covar_pop(a, b) for b in _REGRESSION_COLS])
            for a in _REGRESSION_COLS[:2]
        ]
    )
    means, covariance = map(
        np.array, scaled_df.agg(means_expr, covariance_expr).first()
    )

    stddev = np.sqrt(covariance.diagonal())
    scale = np.where(stddev > 0, stddev, 1.0)
    lstsq_result = np.linalg.lstsq(
        covariance[:, :2] / np.outer(scale, scale),
        covariance[:, 2] / scale,
        rcond=1e-12,
    )
    slopes = lstsq_result[0] / scale
    scaled_model = FreightModel(
        float(means[2] - slopes @ means[:2]), *map(float, slopes)
    )
    (mse,) = scaled_df.agg(
        F.avg((F.col("freight_value") - scaled_model.expected()) ** 2)
    ).first()
    price_scale, weight_scale, freight_scale = scale_factors.values()
    per_price = scaled_model.per_price * freight_scale / price_scale
    per_gram = scaled_model.per_gram * freight_scale / weight_scale
    return FreightModel(
        scaled_model.intercept * freight_scale,
        per_price,
        per_gram,
        math.sqrt(mse) * freight_scale,
    )


def flag_overcharged(
    items: DataFrame, model: FreightModel | None, rmse_multiplier: float = 3.0
) -> DataFrame:
    """Add ``expected_freight``, and set ``is_suspect`` where the residual exceeds ``rmse_multiplier`` times the RMSE."""
    if model is None:
        return items.withColumns(
            {"expected_freight": F.lit(None).cast("double"), "is_suspect": F.lit(False)}
        )
    expected = F.when(F.col("freight_value").isNotNull(), model.expected())
    is_suspect = F.coalesce(
        F.col("freight_value") - expected > rmse_multiplier * model.rmse, F.lit(False)
    )
    return items.withColumns({"expected_freight": expected, "is_suspect": is_suspect})
