"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.upkeep`."""

from __future__ import annotations

from martwright.plans.common_sql import BATCH_DATE, finite_or_null, union
from martwright.plans.deltas_sql import (
    MERGE_ITEM_DELTAS,
    MERGE_PAYMENT_DELTAS,
    MERGED_WAREHOUSE,
)
from martwright.plans.loads_sql import LOAD_PRODUCTS, LOAD_SELLERS

RELEASE_QUARANTINED_FACTS = union(
    f"""
    WITH arrivals AS (SELECT order_id, min({BATCH_DATE}) AS arrival FROM raw_orders GROUP BY order_id)
    SELECT '{table_name}' AS table_name, src_pos, order_id, {finite_or_null(amount_col)} AS amount,
           CASE WHEN arrival IS NOT NULL THEN (SELECT coalesce(max({id_col}), -1) FROM ({merged_sql}))
                + row_number() OVER (PARTITION BY arrival IS NULL ORDER BY src_pos) END AS stored_id
    FROM {extract} LEFT JOIN arrivals USING (order_id)
    WHERE order_id IS NOT NULL AND coalesce(arrival > {BATCH_DATE}, true)
    """
    for table_name, extract, amount_col, id_col, merged_sql in (
        (
            "payment",
            "raw_payments",
            "payment_value",
            "payment_id",
            MERGE_PAYMENT_DELTAS,
        ),
        ("item", "raw_items", "price", "orderitem_id", MERGE_ITEM_DELTAS),
    )
)

BUILD_SALES_MART = f"""
{MERGED_WAREHOUSE},
paid AS (SELECT order_id, round(sum(payment_value), 2) AS order_paid FROM ({MERGE_PAYMENT_DELTAS}) GROUP BY order_id),
scored AS (SELECT order_id, avg(review_score) AS order_score FROM data_review GROUP BY order_id)
SELECT orderitem_id, order_id, product_id, seller_id, price, freight_value, order_status, order_purchase_timestamp,
       order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE AS on_time, customer_unique_id,
       customer.state_name AS customer_state, seller.state_name AS seller_state,
       product_category_name_english AS category, order_paid, order_score
FROM ({MERGE_ITEM_DELTAS}) LEFT JOIN data_order USING (order_id) LEFT JOIN customer USING (customer_id)
LEFT JOIN ({LOAD_SELLERS}) seller USING (seller_id) LEFT JOIN ({LOAD_PRODUCTS}) USING (product_id)
LEFT JOIN paid USING (order_id) LEFT JOIN scored USING (order_id)
"""
