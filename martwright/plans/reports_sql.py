"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.reports`."""

from __future__ import annotations

from martwright.plans.common_sql import (
    ORDER_TIMELINES,
    finite_or_null,
    qualify_first_per_key,
    qualify_last_per_key,
    time,
)
from martwright.plans.loads_sql import (
    LOAD_CUSTOMERS,
    LOAD_GEOLOCATION,
    LOAD_ITEMS,
    LOAD_ORDERS,
    LOAD_PRODUCTS,
    LOAD_SELLERS,
    PAYMENT_FIELDS,
)

_ORDERS = f"""
(SELECT * EXCLUDE (src_pos), date_trunc('month', p)::DATE AS purchase_month, d::DATE - e::DATE AS delay
 FROM ({ORDER_TIMELINES}) {qualify_last_per_key("order_id")})
"""
_CUSTOMERS = f"(SELECT * FROM raw_customers {qualify_last_per_key('customer_id')})"

ON_TIME_DELIVERY = f"""
SELECT purchase_month, coalesce(customer_state, 'unknown') AS customer_state, count(*) AS n_orders,
       count(*) FILTER (delay <= 0) AS n_on_time, 100 * n_on_time / n_orders AS on_time_percent,
       avg(delay) FILTER (delay > 0) AS mean_days_late
FROM {_ORDERS} LEFT JOIN {_CUSTOMERS} USING (customer_id)
WHERE order_status = 'delivered' AND p IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2
"""

STAGE_LEAD_TIMES = f"""
WITH durations AS (
    SELECT date_trunc('month', p)::DATE AS purchase_month,
           unnest(['approval', 'dispatch', 'transit', 'total']) AS stage,
           unnest([epoch(a) - epoch(p), epoch(c) - epoch(a), epoch(d) - epoch(c), epoch(d) - epoch(p)]) / 3600 AS hours
    FROM ({LOAD_ORDERS}) t(order_id, customer_id, order_status, p, a, c, d)
    WHERE order_status = 'delivered' AND p IS NOT NULL
)
SELECT purchase_month, stage, count(*) AS n_orders, avg(hours) AS mean_hours, median(hours) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM durations WHERE hours >= 0 GROUP BY ALL
"""

UNCOMPLETED_SALES_SHARE = f"""
WITH valued AS (
    SELECT *, order_status IN ('canceled', 'unavailable') AS failed,
           (SELECT sum({finite_or_null("price")}) FROM raw_items WHERE order_id = o.order_id) AS amount
    FROM {_ORDERS} o WHERE p IS NOT NULL
)
SELECT purchase_month, count(*) AS n_orders, count(*) FILTER (order_status = 'delivered') AS n_delivered,
       count(*) FILTER (failed) AS n_failed, n_orders - n_delivered - n_failed AS n_open,
       100 * n_failed / n_orders AS failed_percent, 100 * (n_failed + n_open) / n_orders AS uncompleted_percent,
       coalesce(sum(amount) FILTER (failed), 0) AS failed_value
FROM valued GROUP BY purchase_month
"""

FREIGHT_SHARE_BY_CATEGORY = f"""
SELECT coalesce(product_category_name_english, 'unknown') AS category, count(*) AS n_items,
       100 * sum(freight_value) / sum(price) AS freight_percent,
       median(freight_value * 100 / price) AS median_item_percent,
       count(*) FILTER (freight_value > price) AS n_freight_above_price
FROM raw_items LEFT JOIN ({LOAD_PRODUCTS}) USING (product_id)
WHERE isfinite(price) AND price > 0 AND isfinite(freight_value) GROUP BY 1
"""

CUSTOMER_SATISFACTION = f"""
WITH reviews AS (
    SELECT order_id, review_score, date_trunc('month', {time("review_creation_date")})::DATE AS review_month
    FROM raw_reviews WHERE review_score BETWEEN 1 AND 5 AND review_month IS NOT NULL {qualify_last_per_key("order_id")}
)
SELECT review_month, CASE WHEN delay IS NULL THEN 'unknown' WHEN delay > 0 THEN 'late' ELSE 'on_time' END AS delivery,
       count(*) AS n_reviews, avg(review_score) AS mean_score, 100 * avg((review_score >= 4)::INT) AS satisfied_percent
FROM reviews JOIN {_ORDERS} USING (order_id) GROUP BY ALL
"""

WAREHOUSE_SALES_TOTALS = f"""
WITH sales AS (
    SELECT order_id, customer_unique_id, price, freight_value, coalesce(state_name, 'unknown') AS state,
           coalesce(product_category_name_english, 'unknown') AS kind
    FROM ({LOAD_ITEMS}) JOIN ({LOAD_ORDERS}) USING (order_id)
    LEFT JOIN ({LOAD_CUSTOMERS}) USING (customer_id) LEFT JOIN ({LOAD_PRODUCTS}) USING (product_id)
    WHERE order_status = 'delivered'
)
SELECT (2 - grouping(state) - grouping(kind))::INT AS level, coalesce(state, '') AS state_name,
       coalesce(kind, '') AS category, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_unique_id) AS n_buyers, coalesce(sum(price), 0) AS revenue,
       coalesce(sum(freight_value), 0) AS freight
FROM sales GROUP BY ROLLUP (state, kind) HAVING count(*) > 0
"""


def _to_cents(column: str) -> str:
    return f"if(isfinite({column}) AND abs({column}) <= 1e12, round({column} * 100), 0)::BIGINT"


RECONCILE_PAYMENTS = f"""
WITH due AS (
    SELECT order_id, sum({_to_cents("price")} + {_to_cents("freight_value")})::BIGINT AS due_cents FROM raw_items GROUP BY ALL
),
paid AS (SELECT order_id, sum({_to_cents("payment_value")})::BIGINT AS paid_cents FROM raw_payments GROUP BY ALL)
SELECT order_id, due_cents, paid_cents, coalesce(paid_cents, 0) - coalesce(due_cents, 0) AS difference_cents,
       CASE WHEN due_cents IS NULL THEN 'no_items' WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN paid_cents > due_cents THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM due FULL JOIN paid USING (order_id) WHERE order_id IS NOT NULL AND due_cents IS DISTINCT FROM paid_cents
"""

SELLER_SCORECARD = f"""
WITH scores AS (
    SELECT order_id, review_score FROM raw_reviews WHERE review_score BETWEEN 1 AND 5 {qualify_last_per_key("order_id")}
),
rated AS (
    SELECT seller_id, avg(review_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM raw_items) JOIN scores USING (order_id) GROUP BY ALL
),
sold AS (
    SELECT seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
           coalesce(sum({finite_or_null("price")}), 0) AS revenue,
           count(*) FILTER (c IS NOT NULL AND {time("shipping_limit_date")} IS NOT NULL) AS n_shipped,
           count(*) FILTER (c > {time("shipping_limit_date")}) AS n_shipped_late
    FROM raw_items LEFT JOIN {_ORDERS} USING (order_id) WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT * FROM sold LEFT JOIN rated USING (seller_id)
"""

DEAL_ACTIVATION = f"""
WITH deals AS (
    SELECT seller_id, business_segment, {time("won_date")} AS won
    FROM raw_closed_deals WHERE won IS NOT NULL {qualify_first_per_key("seller_id", "won, src_pos")}
),
sales AS (SELECT seller_id AS seller, p, {finite_or_null("price")} AS price FROM raw_items JOIN {_ORDERS} USING (order_id))
SELECT seller_id, business_segment, won AS won_date, min(p) AS first_sale,
       floor((epoch(min(p)) - epoch(won)) / 86400)::INT AS days_to_first_sale,
       coalesce(sum(price) FILTER (p < won + INTERVAL 90 DAY), 0) AS revenue_90_days
FROM deals LEFT JOIN sales ON seller = seller_id AND p >= won GROUP BY seller_id, business_segment, won
"""

BUYER_RETENTION = f"""
WITH purchases AS (
    SELECT customer_unique_id AS buyer, purchase_month, min(purchase_month) OVER (PARTITION BY buyer) AS cohort_month
    FROM {_ORDERS} JOIN {_CUSTOMERS} USING (customer_id) WHERE buyer IS NOT NULL AND p IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT buyer) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT buyer) AS n_buyers, 100 * n_buyers / min(cohort_size) AS retention_percent
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY 1, 2
"""

FREIGHT_BY_DISTANCE = f"""
WITH zips AS (SELECT zip_code, radians(geolatitud) AS lat, radians(geolongitud) AS lng FROM ({LOAD_GEOLOCATION})),
routes AS (
    SELECT freight_value, 2 * 6371 * asin(sqrt(
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)
           )) AS km
    FROM ({LOAD_ITEMS}) LEFT JOIN ({LOAD_ORDERS}) USING (order_id)
    LEFT JOIN ({LOAD_CUSTOMERS}) buyer USING (customer_id) LEFT JOIN ({LOAD_SELLERS}) seller USING (seller_id)
    LEFT JOIN zips a ON a.zip_code = seller.zip_code LEFT JOIN zips b ON b.zip_code = buyer.zip_code
    WHERE freight_value IS NOT NULL
)
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_km, count(*) AS n_items, avg(freight_value) AS mean_freight,
       avg(km) AS mean_km
FROM routes GROUP BY 1
"""

DAILY_STAGE_BACKLOG = f"""
WITH stays AS (
    FROM (
        SELECT order_status, unnest(['approval', 'dispatch', 'transit']) AS stage,
               unnest([p, a, c]) AS began, unnest([coalesce(a, c, d), coalesce(c, d), d]) AS ended
        FROM {_ORDERS}
    ) WHERE began <= ended OR ended IS NULL AND ifnull(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
),
spans AS (SELECT stage, began::DATE AS began, ended::DATE AS ended, count(*) AS n FROM stays GROUP BY ALL),
days AS (
    SELECT stage, unnest(generate_series(min(began), max(coalesce(ended, began)), INTERVAL 1 DAY))::DATE AS day
    FROM spans GROUP BY stage
)
SELECT stage, day, sum(if(began = day, n, 0))::BIGINT AS n_entered, sum(if(ended = day, n, 0))::BIGINT AS n_left,
       sum(if(began <= day AND (ended IS NULL OR ended > day), n, 0))::BIGINT AS n_waiting
FROM days JOIN spans USING (stage) WHERE day IS NOT NULL GROUP BY stage, day
"""

PAYMENT_MIX = f"""
WITH per_order AS (
    SELECT purchase_month, ifnull(payment_type, 'unknown') AS payment_type, order_id, count(*) AS n,
           sum(payment_value) AS paid, max(payment_installments) AS installments
    FROM (SELECT {PAYMENT_FIELDS} FROM raw_payments) JOIN {_ORDERS} USING (order_id) WHERE p IS NOT NULL GROUP BY ALL
)
SELECT purchase_month, payment_type, sum(n)::BIGINT AS n_payments, count(DISTINCT order_id) AS n_orders,
       ifnull(sum(paid), 0) AS paid, avg(installments) AS mean_installments
FROM per_order GROUP BY ALL
"""
