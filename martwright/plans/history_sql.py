"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.history`."""

from __future__ import annotations

from martwright.plans.common_sql import BATCH_DATE


def _latest_version_per_batch_sql(extract: str, key: str) -> str:
    is_latest = (
        f"row_number() OVER (PARTITION BY {key}, delta_date ORDER BY src_pos DESC) = 1"
    )
    return f"(SELECT * FROM {extract} WHERE {key} IS NOT NULL QUALIFY {is_latest})"


ORDER_STATUS_CHANGES = f"""
WITH steps AS (
    SELECT delta_date, coalesce(order_status, 'unknown') AS to_status,
           lag(to_status) OVER (PARTITION BY order_id ORDER BY {BATCH_DATE}) AS from_status
    FROM {_latest_version_per_batch_sql("raw_orders", "order_id")}
)
SELECT delta_date, from_status, to_status, count(*) AS n_orders FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH moves AS (
    SELECT customer_id, customer_zip_code_prefix AS zip_code, delta_date
    FROM {_latest_version_per_batch_sql("raw_customers", "customer_id")}
    QUALIFY [zip_code] IS DISTINCT FROM lag([zip_code]) OVER (PARTITION BY customer_id ORDER BY {BATCH_DATE})
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version, zip_code, delta_date AS valid_from,
       lead(delta_date) OVER in_order AS valid_until
FROM moves WINDOW in_order AS (PARTITION BY customer_id ORDER BY {BATCH_DATE})
"""
