"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.deltas`."""

from __future__ import annotations

from martwright.plans.common_sql import (
    BATCH_DATE,
    PARSED_ORDERS,
    qualify_first_per_key,
    union,
)
from martwright.plans.loads_sql import (
    COMPLETE_DEALS,
    ITEM_FIELDS,
    LOAD_CATEGORIES,
    LOAD_GEOLOCATION,
    LOAD_PRODUCTS,
    LOAD_SELLERS,
    PAYMENT_FIELDS,
    CUSTOMERS_WITH_LOCATION,
    REPAIRED_ORDERS,
    REVIEW_FIELDS,
)
from martwright.schemas import ORDER_TIMES

_ARRIVAL_ORDER = f"{BATCH_DATE}, src_pos"

MERGE_CUSTOMER_DELTAS = f"SELECT * EXCLUDE (src_pos) FROM ({CUSTOMERS_WITH_LOCATION}) {qualify_first_per_key('customer_id', _ARRIVAL_ORDER)}"

MERGE_ORDER_DELTAS = f"SELECT * EXCLUDE (src_pos) FROM ({REPAIRED_ORDERS}) {qualify_first_per_key('order_id', _ARRIVAL_ORDER)}"


def _merge_facts_sql(extract: str, surrogate_key: str, fields: str) -> str:
    """Build the merge query for a fact table. Each batch's surrogate keys continue from the last accepted row."""
    return f"""
    WITH arrivals AS (SELECT order_id, min({BATCH_DATE}) AS arrival FROM raw_orders GROUP BY order_id),
    numbered AS (
        SELECT *, {BATCH_DATE} AS day, row_number() OVER (PARTITION BY day ORDER BY src_pos) AS number FROM {extract}
    ),
    kept AS (SELECT * FROM numbered LEFT JOIN arrivals USING (order_id) WHERE order_id IS NULL OR arrival <= day),
    starts AS (SELECT day, sum(max(number)) OVER (ORDER BY day) - max(number) AS first_id FROM kept GROUP BY day)
    SELECT (first_id + number - 1)::BIGINT AS {surrogate_key}, {fields}, delta_date FROM kept JOIN starts USING (day)
    """


MERGE_REVIEW_DELTAS = _merge_facts_sql("raw_reviews", "review_id", REVIEW_FIELDS)
MERGE_ITEM_DELTAS = _merge_facts_sql("raw_items", "orderitem_id", ITEM_FIELDS)
MERGE_PAYMENT_DELTAS = _merge_facts_sql("raw_payments", "payment_id", PAYMENT_FIELDS)

# Customers, orders and reviews after all deltas. A customer remains a stub if an order referenced it before it arrived.
MERGED_WAREHOUSE = f"""
WITH data_order AS ({MERGE_ORDER_DELTAS}), data_review AS ({MERGE_REVIEW_DELTAS}), arrived AS ({MERGE_CUSTOMER_DELTAS}),
mentions AS (
    SELECT customer_id, delta_date FROM data_order
    UNION ALL SELECT customer_id, delta_date FROM raw_orders WHERE delta_date IS NOT NULL
),
named AS (SELECT customer_id, min({BATCH_DATE}) AS first_named FROM mentions WHERE customer_id IS NOT NULL GROUP BY ALL),
stubs AS (
    SELECT customer_id, first_named AS delta_date FROM named n
    WHERE NOT EXISTS (SELECT 1 FROM arrived WHERE customer_id = n.customer_id AND {BATCH_DATE} <= first_named)
),
customer AS (
    SELECT *, false AS is_stub FROM arrived ANTI JOIN stubs USING (customer_id)
    UNION ALL BY NAME SELECT *, true AS is_stub FROM stubs
)
"""


def _with_item_stubs(query: str, key: str, *extra_references: str) -> str:
    sources = ("item", "raw_items WHERE delta_date IS NOT NULL")
    references = [f"SELECT {key}, delta_date FROM {source}" for source in sources]
    return f"""
    WITH loaded AS ({query})
    SELECT NULL, false FROM loaded UNION ALL
    SELECT min({BATCH_DATE}), true FROM ({union([*references, *extra_references])}) ANTI JOIN loaded USING ({key})
    WHERE {key} IS NOT NULL GROUP BY {key}
    """


# Per-table queries for the batch date and stub flag of each stored row.
_STORED_ROWS = {
    "category_product": f"SELECT NULL::DATE, false FROM ({LOAD_CATEGORIES})",
    "geolocation": f"SELECT NULL::DATE, false FROM ({LOAD_GEOLOCATION})",
    "closed_deal": f"SELECT NULL::DATE, false FROM ({COMPLETE_DEALS})",
    "seller": _with_item_stubs(
        LOAD_SELLERS, "seller_id", f"SELECT seller_id, NULL FROM ({COMPLETE_DEALS})"
    ),
    "product": _with_item_stubs(LOAD_PRODUCTS, "product_id"),
    "customer": "SELECT delta_date, is_stub FROM customer",
    **{
        name: f"SELECT delta_date, false FROM {name}"
        for name in ("data_order", "data_review", "payment", "item")
    },
}

REFRESH_WAREHOUSE = (
    f"{MERGED_WAREHOUSE}, payment AS ({MERGE_PAYMENT_DELTAS}), item AS ({MERGE_ITEM_DELTAS})"
    + union(f"""
    SELECT '{name}' AS table_name, if(day > DATE '0001-01-01', day::VARCHAR, 'initial') AS batch,
           count(*) AS n_rows, count(*) FILTER (is_stub) AS n_stubs
    FROM ({query}) t(day, is_stub) GROUP BY batch
    """ for name, query in _STORED_ROWS.items())
)

ARCHIVE_DELTA_SNAPSHOTS = f"""
SELECT src_pos, delta_date AS load_date, customer_id, customer_unique_id, zip_code, city, state_name
FROM ({CUSTOMERS_WITH_LOCATION}) WHERE delta_date IS NOT NULL
"""

BULK_LOAD_ALL_OR_NOTHING = """
WITH ids AS (SELECT delta_date, order_id, count(*) AS n FROM raw_orders WHERE delta_date IS NOT NULL GROUP BY ALL),
batches AS (
    SELECT delta_date, sum(n)::BIGINT AS n_rows, sum(if(order_id IS NULL, n, 0))::BIGINT AS n_null_keys,
           count(order_id) FILTER (n > 1) AS n_repeated_keys, n_null_keys + n_repeated_keys = 0 AS accepted
    FROM ids GROUP BY delta_date
),
inserted AS (SELECT min(delta_date) AS day FROM ids JOIN batches USING (delta_date) WHERE accepted GROUP BY order_id)
SELECT *, (SELECT count(*) FROM inserted WHERE day = delta_date) AS n_inserted,
          (SELECT count(*) FROM inserted WHERE day <= delta_date) AS n_rows_after
FROM batches
"""

UPSERT_ORDER_DELTAS = f"""
WITH versions AS (
    SELECT *, row(customer_id, order_status, {", ".join(ORDER_TIMES)}) AS content
    FROM ({PARSED_ORDERS}) QUALIFY row_number() OVER (PARTITION BY order_id, delta_date ORDER BY src_pos DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER history > 1 AND content IS DISTINCT FROM lag(content) OVER history AS changed
    FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY {BATCH_DATE})
)
SELECT * EXCLUDE (src_pos, content, changed), (sum(changed::INT) OVER (PARTITION BY order_id))::INT AS n_updates
FROM compared {qualify_first_per_key("order_id", f"{BATCH_DATE} DESC")}
"""

COMPLETE_CUSTOMER_STUBS = f"""
WITH arrived AS (SELECT *, {BATCH_DATE} AS day FROM raw_customers {qualify_first_per_key("customer_id", _ARRIVAL_ORDER)}),
named AS (SELECT customer_id, min({BATCH_DATE}) AS first_named FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       CASE WHEN day IS NULL THEN 'stub' WHEN first_named < day THEN 'completed' ELSE 'direct' END AS origin,
       if(first_named < day, day, NULL) AS completed_on
FROM arrived FULL JOIN named USING (customer_id)
"""
