"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.statistics`."""

from __future__ import annotations

from martwright.plans.common_sql import (
    BATCH_LABEL,
    ORDER_TIMELINES,
    finite_or_null,
    union,
)
from martwright.schemas import PRODUCT_MEASURES

_MONEY_COLUMNS = {
    "price": "raw_items",
    "freight_value": "raw_items",
    "payment_value": "raw_payments",
}
_BOXPLOT_COLUMNS = (
    dict.fromkeys(("product_photos_qty", *PRODUCT_MEASURES), "raw_products")
    | _MONEY_COLUMNS
)
_FENCES = "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
_FREIGHT = "SELECT freight_value AS x FROM raw_items WHERE isfinite(freight_value)"


def _values_with_fences(table: str, column: str) -> str:
    return f"""
    SELECT *, {_FENCES} FROM (
        SELECT src_pos, {finite_or_null(f"{column}::DOUBLE")} AS x,
               quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
        FROM {table}
    )
    """


EXACT_MONEY_QUANTILES = union(
    f"""
    SELECT '{column}' AS column_name, {percent} AS percent, count(*) AS n_values,
           quantile_cont({column}, {percent / 100}) AS quantile
    FROM {table} WHERE isfinite({column})
    """
    for column, table in _MONEY_COLUMNS.items()
    for percent in (0, 1, 25, 50, 75, 99, 100)
)

BOXPLOT_SUMMARIES = union(f"""
    SELECT '{column}' AS column_name, count(x) AS n_values, min(q1) AS q1, median(x) AS median, min(q3) AS q3,
           min(x) FILTER (x >= lower_fence) AS lower_whisker, max(x) FILTER (x <= upper_fence) AS upper_whisker,
           count(*) FILTER (x < lower_fence) AS n_below, count(*) FILTER (x > upper_fence) AS n_above
    FROM ({_values_with_fences(table, column)})
    """ for column, table in _BOXPLOT_COLUMNS.items())

BOXPLOT_OUTLIER_POINTS = union(f"""
    SELECT '{column}' AS column_name, x AS value, if(x < lower_fence, 'below', 'above') AS side, count(*) AS n_values
    FROM ({_values_with_fences(table, column)}) WHERE x NOT BETWEEN lower_fence AND upper_fence GROUP BY x, side
    """ for column, table in _BOXPLOT_COLUMNS.items())


def _outlier_flag(column: str) -> str:
    fences_sql = _values_with_fences("raw_products", column)
    outliers_sql = f"SELECT src_pos FROM ({fences_sql}) WHERE x NOT BETWEEN lower_fence AND upper_fence"
    return f"src_pos IN ({outliers_sql}) AS {column.split('_')[1]}_outlier"


FLAG_PRODUCT_OUTLIERS = f"""
SELECT src_pos, product_id, {", ".join(map(_outlier_flag, PRODUCT_MEASURES))} FROM raw_products
"""

HIGH_FREIGHT_ITEMS = f"""
SELECT src_pos, order_id, product_id, seller_id, {finite_or_null("price")} AS price, freight_value,
       CASE WHEN freight_value > 400 THEN 400 WHEN freight_value > 300 THEN 300 ELSE 100 END AS threshold,
       freight_value * 100 / nullif({finite_or_null("price")}, 0) AS freight_percent
FROM raw_items WHERE isfinite(freight_value) AND freight_value > 100
"""

FREIGHT_HISTOGRAM = f"""
WITH freight AS ({_FREIGHT}),
span AS (SELECT min(x) AS lo, max(x) AS hi FROM freight),
binned AS (SELECT if(lo = hi, 0, least(floor(100 * (x - lo) / (hi - lo)), 99)) AS slot FROM freight, span)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 100 AS bin_start, lo + (bin + 1) * (hi - lo) / 100 AS bin_end,
       (SELECT count(*) FROM binned WHERE slot = bin) AS n_values
FROM span, range(100) t(bin) WHERE lo < hi OR (lo = hi AND bin = 0)
"""

FREIGHT_DENSITY = f"""
WITH amounts AS ({_FREIGHT}),
span AS (SELECT min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM amounts),
grid AS (
    SELECT point::INT AS point, lo + point * (hi - lo) / 199 AS freight, h FROM span, range(200) t(point) WHERE lo < hi
),
curve AS (
    SELECT point, freight, h, avg(exp(-pow((freight - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS estimate
    FROM grid, amounts GROUP BY point, freight, h
)
SELECT point, freight, if(estimate < 1e-12, 0, estimate) AS density, h AS bandwidth FROM curve
"""

STAGE_DURATION_STATISTICS = f"""
WITH durations AS (
    SELECT {BATCH_LABEL} AS batch, unnest(['approval', 'dispatch', 'transit']) AS stage,
           unnest([epoch(a) - epoch(p), epoch(c) - epoch(a), epoch(d) - epoch(c)]) AS seconds
    FROM ({ORDER_TIMELINES})
),
ranked AS (
    SELECT *, floor(seconds / 86400) AS days, quantile_cont(days, 0.25) OVER peers AS q1,
           quantile_cont(days, 0.75) OVER peers AS q3
    FROM durations WHERE seconds IS NOT NULL WINDOW peers AS (PARTITION BY batch, stage)
)
SELECT batch, stage, count(*) AS n_rows, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (days NOT BETWEEN lower_fence AND upper_fence) AS n_outliers,
       avg(seconds) FILTER (days BETWEEN lower_fence AND upper_fence) AS mean_seconds
FROM (SELECT *, {_FENCES} FROM ranked) GROUP BY ALL
"""

DELTA_DRIFT_REPORT = union(
    f"""
    WITH shares AS (
        SELECT delta_date, [{column}] AS value, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY delta_date) AS share
        FROM {table} GROUP BY delta_date, {column}
    ),
    compared AS (
        SELECT day, value, sum(n) FILTER (delta_date = day) AS n, sum(share) FILTER (delta_date = day) AS now,
               sum(share) FILTER (delta_date IS NULL) AS at_first
        FROM (SELECT DISTINCT delta_date AS day FROM shares WHERE day IS NOT NULL), shares GROUP BY day, value
    )
    SELECT '{column}' AS column_name, day AS delta_date, sum(n)::BIGINT AS n_rows,
           count(now) FILTER (at_first IS NULL) AS n_new_values,
           if(count(at_first) > 0, sum(abs(coalesce(now, 0) - coalesce(at_first, 0))) / 2, NULL) AS distance
    FROM compared GROUP BY day
    """
    for column, table in (
        ("order_status", "raw_orders"),
        ("review_score", "raw_reviews"),
        ("customer_state", "raw_customers"),
    )
)
