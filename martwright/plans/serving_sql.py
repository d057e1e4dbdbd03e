"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.serving`."""

from __future__ import annotations

from martwright.plans.common_sql import finite_or_null, qualify_last_per_key
from martwright.plans.loads_sql import PAYMENT_FIELDS

PUBLISH_TO_DATABASE = f"""
SELECT row_number() OVER (ORDER BY src_pos) - 1 AS payment_id, {PAYMENT_FIELDS} FROM raw_payments
"""

CLUSTER_ORDER_FACTS = f"""
SELECT order_id, order_status,
       (SELECT count(*) FROM raw_items WHERE order_id = o.order_id) AS n_items,
       (SELECT count(*) FROM raw_payments WHERE order_id = o.order_id) AS n_payments,
       (SELECT count(*) FROM raw_reviews WHERE order_id = o.order_id) AS n_reviews,
       (SELECT round(sum({finite_or_null("price")}), 2) FROM raw_items WHERE order_id = o.order_id) AS price_total,
       (SELECT round(sum({finite_or_null("freight_value")}), 2) FROM raw_items WHERE order_id = o.order_id) AS freight_total,
       (SELECT round(sum({finite_or_null("payment_value")}), 2) FROM raw_payments WHERE order_id = o.order_id) AS paid_total,
       (SELECT avg(review_score) FROM raw_reviews WHERE order_id = o.order_id) AS mean_score
FROM (SELECT * FROM raw_orders {qualify_last_per_key("order_id")}) o
"""
