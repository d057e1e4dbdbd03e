"""DuckDB SQL equivalents of :mod:`martwright.plans.quality`."""

from __future__ import annotations

from martwright import schemas
from martwright.plans.common_sql import (
    BATCH_LABEL,
    BATCH_DATE,
    MISSING_MARKERS_SQL,
    ORDER_TIMELINES,
    PARSED_ORDERS,
    TIMESTAMP_PATTERN,
    finite_or_null,
    time,
    union,
)
from martwright.plans.loads_sql import (
    REPAIRED_ORDERS,
    TRANSLATED_PRODUCTS,
    ZIP_LOCATIONS,
)

CHECK_PRIMARY_KEYS = union(
    f"""
    SELECT '{extract.name}' AS table_name, {BATCH_LABEL if extract.has_deltas else "'initial'"} AS batch,
           if({key} IS NULL, 'null', 'repeated') AS violation, coalesce({key}, '') AS key_value, count(*) AS n_rows,
           min(src_pos) AS first_src_pos, count(DISTINCT row({", ".join(extract.fields)})) > 1 AS conflicting
    FROM {extract.name} GROUP BY batch, {key} HAVING count(*) > 1 OR {key} IS NULL
    """
    for extract, key in (
        (schemas.RAW_ORDERS, "order_id"),
        (schemas.RAW_CUSTOMERS, "customer_id"),
        (schemas.RAW_SELLERS, "seller_id"),
        (schemas.RAW_PRODUCTS, "product_id"),
        (schemas.RAW_CATEGORIES, "product_category_name_english"),
    )
)


def _foreign_key_check_sql(
    child: str, key: str, parent: str, parent_key: str | None = None
) -> str:
    is_orphan = (
        f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key or key} = c.{key})"
    )
    return f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, '{parent}' AS parent_table,
           count(*) - count(key) AS n_null, count(key) AS n_checked, count(key) FILTER (orphaned) AS n_violations,
           count(DISTINCT key) FILTER (orphaned) AS n_missing_keys
    FROM (SELECT {key} AS key, {is_orphan} AS orphaned FROM {child} c)
    """


CHECK_FOREIGN_KEYS = union(
    [
        _foreign_key_check_sql(
            "raw_products", "product_category_name", "raw_categories"
        ),
        _foreign_key_check_sql("raw_items", "product_id", "raw_products"),
        _foreign_key_check_sql("raw_orders", "customer_id", "raw_customers"),
        *[
            _foreign_key_check_sql(child, "seller_id", "raw_sellers")
            for child in ("raw_closed_deals", "raw_items")
        ],
        *[
            _foreign_key_check_sql(child, "order_id", "raw_orders")
            for child in ("raw_items", "raw_payments", "raw_reviews")
        ],
        *[
            _foreign_key_check_sql(
                f"raw_{entity}s",
                f"{entity}_zip_code_prefix",
                "raw_geolocation",
                "geolocation_zip_code_prefix",
            )
            for entity in ("seller", "customer")
        ],
    ]
)

ORDERS_WITHOUT_CUSTOMER = f"""
WITH arrivals AS (SELECT customer_id, min({BATCH_DATE}) AS customer_date FROM raw_customers GROUP BY customer_id)
SELECT src_pos, order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_key'
            WHEN customer_date IS NULL THEN 'unknown' ELSE 'late' END AS reason,
       customer_date
FROM raw_orders LEFT JOIN arrivals USING (customer_id) WHERE customer_date IS NULL OR customer_date > {BATCH_DATE}
"""


def _lookup_loss_sql(table: str, column: str, match_condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce({column}::VARCHAR, '') AS lookup_value, {column} IS NULL AS is_null,
           count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM {table}) AS percent_of_table
    FROM {table} WHERE NOT coalesce({match_condition}, false) GROUP BY {column}
    """


_TRANSLATED_CATEGORIES = "SELECT product_category_name FROM raw_categories WHERE product_category_name_english IS NOT NULL"

LOOKUP_LOSS_REPORT = union(
    [
        _lookup_loss_sql(
            "raw_geolocation",
            "geolocation_state",
            "geolocation_state IN (SELECT sigla FROM raw_states)",
        ),
        *[
            _lookup_loss_sql(
                table, column, f"{column} IN (SELECT zip_code FROM ({ZIP_LOCATIONS}))"
            )
            for table, column in (
                (f"raw_{entity}s", f"{entity}_zip_code_prefix")
                for entity in ("customer", "seller")
            )
        ],
        _lookup_loss_sql(
            "raw_products",
            "product_category_name",
            f"coalesce(product_category_name, 'sin_categoria') IN ({_TRANSLATED_CATEGORIES} UNION SELECT 'sin_categoria')",
        ),
    ]
)

QUARANTINE_BAD_TIMESTAMPS = union(f"""
    SELECT '{extract.name}' AS table_name, '{name}' AS column_name, src_pos, {name} AS raw_value,
           if(regexp_full_match({name}, {TIMESTAMP_PATTERN}), 'impossible', 'format') AS reason
    FROM {extract.name} WHERE {name} NOT IN {MISSING_MARKERS_SQL} AND {time(name)} IS NULL
    """ for extract in schemas.EXTRACTS for name in extract.times)

TIMELINE_REPAIR_AUDIT = f"WITH parsed AS ({PARSED_ORDERS}), r AS ({REPAIRED_ORDERS}) " + union(
    f"""
    SELECT src_pos, '{name}' AS column_name, r.order_id, if(parsed.{name} IS NULL, 'filled', 'repaired') AS action,
           parsed.{name} AS old_value, r.{name} AS new_value,
           coalesce({" OR ".join(f"r.{end} < r.{start}" for start, end in schemas.STAGES.values())}, false)
               AS still_out_of_order
    FROM parsed JOIN r USING (src_pos) WHERE r.delta_date IS NULL AND old_value IS DISTINCT FROM new_value
    """ for name in schemas.MILESTONES[1:]
)

ORDERS_MISSING_MILESTONES = f"""
SELECT src_pos, order_id, order_status, a IS NULL AS no_approval, c IS NULL AS no_carrier, d IS NULL AS no_delivery
FROM ({ORDER_TIMELINES}) WHERE no_approval OR no_carrier OR no_delivery
"""

PRODUCTS_MISSING_DETAILS = f"""
SELECT src_pos, product_id, product_category_name IS NULL AS no_category,
       {" OR ".join(f"{finite_or_null(name)} IS NULL" for name in schemas.PRODUCT_MEASURES)} AS no_measure
FROM raw_products WHERE no_category OR no_measure
"""

_DEAL_MARKER_CONDITIONS = {
    name: {
        "string": f"{name} IN {MISSING_MARKERS_SQL}",
        "double": f"isnan({name})",
    }.get(dtype, "false")
    for name, dtype in schemas.RAW_CLOSED_DEALS.columns.items()
}

NORMALIZE_MISSING_MARKERS = f"""
SELECT {", ".join(f"if({is_marker}, NULL, {name}) AS {name}" for name, is_marker in _DEAL_MARKER_CONDITIONS.items())},
       {" + ".join(f"if({is_marker}, 1, 0)" for is_marker in _DEAL_MARKER_CONDITIONS.values())} AS n_changed
FROM raw_closed_deals
"""


def _missing_column_names(extract: schemas.Extract) -> str:
    conditions = {
        name: (
            f"coalesce(isnan({name}), true)" if dtype == "double" else f"{name} IS NULL"
        )
        for name, dtype in extract.fields.items()
    }
    return " || ".join(
        f"if({is_missing}, ['{name}'], [])" for name, is_missing in conditions.items()
    )


MISSING_VALUE_PATTERNS = union(
    f"""
    SELECT '{extract.name}' AS table_name, array_to_string(missing, ',') AS missing_columns,
           len(missing)::INT AS n_missing, count(*) AS n_rows,
           100 * count(*) / sum(count(*)) OVER () AS percent_of_table
    FROM (SELECT list_sort({_missing_column_names(extract)}) AS missing FROM {extract.name}) GROUP BY missing
    """
    for extract in (schemas.RAW_PRODUCTS, schemas.RAW_CLOSED_DEALS, schemas.RAW_ORDERS)
)

PREVIEW_ORDERS = f"""
SELECT {BATCH_LABEL} AS batch, (row_number() OVER (PARTITION BY delta_date ORDER BY src_pos) - 1)::INT AS row_no,
       src_pos, order_id, customer_id, order_status, order_purchase_timestamp
FROM raw_orders QUALIFY row_no < 2
"""

PRODUCT_FILL_AUDIT = f"WITH products AS ({TRANSLATED_PRODUCTS})" + union(f"""
    SELECT product_category_name_english AS category, '{name}' AS column_name,
           count(*) - count({finite_or_null(name)}) AS n_missing, count({finite_or_null(name)}) AS n_known,
           (SELECT median({finite_or_null(name)}) FROM products) AS filled_with, median({finite_or_null(name)}) AS category_median
    FROM products GROUP BY category HAVING n_missing > 0
    """ for name in schemas.PRODUCT_MEASURES)
