"""DuckDB SQL equivalents of :mod:`martwright.plans.profiles`."""

from __future__ import annotations

from martwright import schemas
from martwright.plans.common_sql import finite_or_null, time, union


def _metric_sql(
    metric: str,
    value_expr: str,
    column: str = "",
    item_expr: str = "''",
    clauses: str = "",
) -> str:
    labels = f"'{metric}' AS metric, '{column}' AS column_name, {item_expr} AS item"
    return f"SELECT {labels}, ({value_expr})::DOUBLE AS value FROM t {clauses}"


def _profile_sql(extract: schemas.Extract, *extra_metrics: str) -> str:
    fields = [
        f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in extract.fields.items()
    ]
    base_metrics = [
        _metric_sql("rows", "count(*)"),
        _metric_sql("columns", f"{len(fields)} + 0 * count(*)"),
        _metric_sql(
            "duplicate_rows",
            "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t))",
        ),
        *[
            _metric_sql("nulls", f"count(*) - count({name})", name)
            for name in extract.fields
        ],
    ]
    return f"WITH t AS (SELECT {', '.join(fields)} FROM {extract.name}) {union([*base_metrics, *extra_metrics])}"


def _value_counts_sql(column: str, expr: str | None = None) -> str:
    return _metric_sql(
        "count",
        "count(*)",
        column,
        f"{expr or column}::VARCHAR",
        f"WHERE {column} IS NOT NULL GROUP BY 3",
    )


def _n_distinct(expr: str) -> str:
    return f"count(DISTINCT [{expr}])"


def _fences(column: str) -> tuple[str, str]:
    q1, q3 = (f"quantile_cont({column}, {quantile})" for quantile in (0.25, 0.75))
    return f"{q1} - 1.5 * ({q3} - {q1})", f"{q3} + 1.5 * ({q3} - {q1})"


def _n_outliers(column: str) -> str:
    lower, upper = _fences(column)
    return f"count(*) FILTER ({column} NOT BETWEEN (SELECT {lower} FROM t) AND (SELECT {upper} FROM t))"


_PRODUCT_NUMERIC_COLUMNS = ("product_photos_qty", *schemas.PRODUCT_MEASURES)
_DEAL_LABELS = {
    name: name for name in ("business_segment", "lead_type", "lead_behaviour_profile")
} | {"declared_monthly_revenue": "round(declared_monthly_revenue, 2)::DECIMAL(38, 2)"}

PROFILE_CATEGORIES = _profile_sql(schemas.RAW_CATEGORIES)

PROFILE_CUSTOMERS = _profile_sql(
    schemas.RAW_CUSTOMERS,
    _metric_sql(
        "duplicate_keys", f"count(*) - {_n_distinct('customer_id')}", "customer_id"
    ),
    _metric_sql(
        "duplicate_keys",
        f"count(*) - {_n_distinct('customer_unique_id')}",
        "customer_unique_id",
    ),
    _value_counts_sql("customer_city"),
)

PROFILE_PRODUCTS = _profile_sql(
    schemas.RAW_PRODUCTS,
    *[
        _metric_sql("outliers", _n_outliers(name), name)
        for name in _PRODUCT_NUMERIC_COLUMNS
    ],
    *[
        _metric_sql("lower_fence", _fences(name)[0], name)
        for name in _PRODUCT_NUMERIC_COLUMNS
    ],
    *[
        _metric_sql("upper_fence", _fences(name)[1], name)
        for name in _PRODUCT_NUMERIC_COLUMNS
    ],
)

PROFILE_SELLERS = _profile_sql(
    schemas.RAW_SELLERS,
    *[
        _metric_sql("filled", f"count({name})", name, f"'{dtype}'")
        for name, dtype in schemas.RAW_SELLERS.fields.items()
    ],
    _metric_sql("distinct", _n_distinct("seller_city"), "seller_city"),
)

PROFILE_CLOSED_DEALS = _profile_sql(
    schemas.RAW_CLOSED_DEALS,
    *[
        _metric_sql("distinct", _n_distinct(expr), name)
        for name, expr in _DEAL_LABELS.items()
    ],
    *[_value_counts_sql(name, expr) for name, expr in _DEAL_LABELS.items()],
)

PROFILE_ORDERS = _profile_sql(
    schemas.RAW_ORDERS,
    _value_counts_sql("order_status"),
    *[
        _metric_sql(
            "missing_by_status",
            f"count(*) - count({time(name)})",
            name,
            "order_status",
            "WHERE order_status IS NOT NULL GROUP BY 3",
        )
        for name in schemas.MILESTONES[1:]
    ],
)

PROFILE_ITEMS = _profile_sql(
    schemas.RAW_ITEMS,
    _value_counts_sql("order_item_id"),
    _metric_sql("max", "max(freight_value)", "freight_value"),
    *[
        _metric_sql(
            "above",
            f"count(*) FILTER (freight_value > {threshold})",
            "freight_value",
            f"'{threshold}'",
        )
        for threshold in (100, 300, 400)
    ],
)

PROFILE_PAYMENTS = _profile_sql(
    schemas.RAW_PAYMENTS,
    _value_counts_sql("payment_installments"),
    _value_counts_sql("payment_sequential"),
    _metric_sql("outliers", _n_outliers("payment_value"), "payment_value"),
    _metric_sql(
        "outlier_percent",
        f"100 * {_n_outliers('payment_value')} / nullif(count(*), 0)",
        "payment_value",
    ),
)

PROFILE_REVIEWS = _profile_sql(
    schemas.RAW_REVIEWS,
    *[
        _metric_sql("null_percent", f"100 * avg(({name} IS NULL)::INT)", name)
        for name in schemas.RAW_REVIEWS.fields
    ],
    _value_counts_sql("review_score"),
)

PROFILE_GEOLOCATION = _profile_sql(
    schemas.RAW_GEOLOCATION,
    _metric_sql(
        "distinct",
        _n_distinct("geolocation_zip_code_prefix"),
        "geolocation_zip_code_prefix",
    ),
    _value_counts_sql("geolocation_state"),
)

DESCRIBE_EXTRACTS = union(
    f"""
    SELECT '{extract.name}' AS table_name, '{name}' AS column_name, {position} AS column_position,
           '{dtype}' AS data_type, count(*) AS n_rows, count({finite_or_null(name) if dtype == "double" else name}) AS n_filled
    FROM {extract.name}
    """
    for extract in schemas.EXTRACTS
    for position, (name, dtype) in enumerate(extract.fields.items(), start=1)
)
