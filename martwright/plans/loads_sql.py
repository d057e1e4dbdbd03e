"""DuckDB SQL equivalents of the plans in :mod:`martwright.plans.loads`."""

from __future__ import annotations

from martwright.plans.common_sql import (
    BATCH_LABEL,
    ORDER_TIMELINES,
    finite_or_null,
    qualify_first_per_key,
    time,
    union,
)
from martwright.schemas import PRODUCT_MEASURES
from martwright.warehouse.model import TABLES

_ROW_ID = "row_number() OVER (ORDER BY src_pos) - 1"
_ORDER_IS_INITIAL_OR_NULL = "order_id IS NULL OR order_id IN (SELECT order_id FROM raw_orders WHERE delta_date IS NULL)"

LOAD_CATEGORIES = f"""
SELECT * FROM (
    SELECT {_ROW_ID} AS product_name_id, product_category_name, product_category_name_english FROM raw_categories
    UNION ALL SELECT count(*), 'sin_categoria', 'NoCategory' FROM raw_categories
) {qualify_first_per_key("product_category_name_english", "product_name_id")}
"""

ZIP_LOCATIONS = rf"""
SELECT geolocation_zip_code_prefix AS zip_code, {finite_or_null("geolocation_lat")} AS lat, {finite_or_null("geolocation_lng")} AS lng,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(geolocation_city, '\pL+|\PL+')], '') AS city,
       nome AS state_name
FROM raw_geolocation JOIN raw_states ON geolocation_state = sigla
{qualify_first_per_key("geolocation_zip_code_prefix")}
"""

LOAD_GEOLOCATION = f"""
WITH signed AS (
    SELECT * REPLACE (if(lat > 5, -lat, lat) AS lat, if(lng > 0, -lng, lng) AS lng) FROM ({ZIP_LOCATIONS})
)
SELECT zip_code, coalesce(latitude, lat) AS geolatitud, coalesce(longitude, lng) AS geolongitud, city, state_name
FROM signed LEFT JOIN gazetteer ON place = if(lng < -73 OR lng > -34 OR lat < -33, state_name || ',' || city, NULL)
"""

LOAD_SELLERS = f"""
SELECT seller_id, zip_code, city, state_name
FROM raw_sellers JOIN ({ZIP_LOCATIONS}) ON zip_code = seller_zip_code_prefix {qualify_first_per_key("seller_id")}
"""

COMPLETE_DEALS = f"""
SELECT * FROM (
    SELECT {_ROW_ID} AS closed_id, mql_id, seller_id, {time("won_date")} AS won_date, business_segment
    FROM raw_closed_deals
) WHERE COLUMNS(*) IS NOT NULL
"""

LOAD_CLOSED_DEALS = f"""
SELECT *, seller_id NOT IN (SELECT seller_id FROM ({LOAD_SELLERS})) AS seller_is_stub FROM ({COMPLETE_DEALS})
"""

CUSTOMERS_WITH_LOCATION = f"""
SELECT src_pos, customer_id, customer_unique_id, zip_code, city, state_name, delta_date
FROM raw_customers JOIN ({ZIP_LOCATIONS}) ON zip_code = customer_zip_code_prefix
"""

LOAD_CUSTOMERS = f"""
SELECT * EXCLUDE (src_pos, delta_date) FROM ({CUSTOMERS_WITH_LOCATION}) WHERE delta_date IS NULL {qualify_first_per_key("customer_id")}
"""


def _with_trimmed_mean(relation: str, start: str, end: str, alias: str) -> str:
    """Build a query that adds the per-batch mean of ``end - start``, excluding outliers, as column ``alias``."""
    return f"""
    SELECT * FROM {relation} LEFT JOIN (
        SELECT batch, round_even(avg(micros), 0)::BIGINT AS {alias}
        FROM (
            SELECT batch, {end} - {start} AS micros, floor(micros / 86400e6) AS days,
                   quantile_cont(days, 0.25) OVER (PARTITION BY batch) AS q1,
                   quantile_cont(days, 0.75) OVER (PARTITION BY batch) AS q3
            FROM {relation}
        ) WHERE days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) GROUP BY batch
    ) USING (batch)
    """


def _round_to_second(micros: str) -> str:
    return f"make_timestamp(round_even({micros} / 1e6, 0)::BIGINT * 1000000)"


REPAIRED_ORDERS = f"""
WITH parsed AS (
    SELECT * REPLACE (epoch_us(p) AS p, epoch_us(a) AS a, epoch_us(c) AS c, epoch_us(d) AS d), {BATCH_LABEL} AS batch
    FROM ({ORDER_TIMELINES})
),
approved AS (SELECT * REPLACE (if(c < a, p + m1, a) AS a) FROM ({_with_trimmed_mean("parsed", "p", "a", "m1")})),
shipped AS (SELECT * REPLACE (if(c < a, a + m2, c) AS c) FROM ({_with_trimmed_mean("approved", "a", "c", "m2")})),
arrived AS (SELECT * REPLACE (if(d < c, c + m3, d) AS d) FROM ({_with_trimmed_mean("shipped", "c", "d", "m3")})),
filled AS (
    SELECT *, if(order_status = 'delivered', coalesce(a, p + m1), a) AS final_a,
              if(order_status = 'delivered', coalesce(c, final_a + m2), c) AS final_c,
              if(order_status = 'delivered', coalesce(d, final_c + m3), d) AS final_d
    FROM arrived
)
SELECT src_pos, order_id, customer_id, order_status, make_timestamp(p) AS order_purchase_timestamp,
       {_round_to_second("final_a")} AS order_approved_at,
       {_round_to_second("final_c")} AS order_delivered_carrier_date,
       {_round_to_second("final_d")} AS order_delivered_customer_date,
       e AS order_estimated_delivery_date, delta_date
FROM filled
"""

LOAD_ORDERS = f"""
SELECT * EXCLUDE (src_pos, delta_date) FROM ({REPAIRED_ORDERS}) WHERE delta_date IS NULL {qualify_first_per_key("order_id")}
"""

REVIEW_FIELDS = f"order_id, review_score, {time('review_creation_date')}::DATE AS review_creation_date"

PAYMENT_FIELDS = f"""
order_id, payment_sequential, if(payment_type = 'boleto', 'voucher', payment_type) AS payment_type,
payment_installments, {finite_or_null("payment_value")} AS payment_value
"""

ITEM_FIELDS = f"""
order_id, product_id, seller_id, {time("shipping_limit_date")} AS shipping_limit_date, order_item_id AS quantity,
{finite_or_null("price")} AS price, {finite_or_null("freight_value")} AS freight_value,
{finite_or_null("freight_value")} * 100 / nullif({finite_or_null("price")}, 0) AS percentagePF
"""


def _initial_facts_sql(extract: str, surrogate_key: str, fields: str) -> str:
    numbered = f"SELECT {_ROW_ID} AS {surrogate_key}, {fields} FROM {extract} WHERE delta_date IS NULL"
    return f"SELECT * FROM ({numbered}) WHERE {_ORDER_IS_INITIAL_OR_NULL}"


LOAD_REVIEWS = _initial_facts_sql("raw_reviews", "review_id", REVIEW_FIELDS)
LOAD_PAYMENTS = _initial_facts_sql("raw_payments", "payment_id", PAYMENT_FIELDS)
LOAD_ITEMS = _initial_facts_sql("raw_items", "orderitem_id", ITEM_FIELDS)

TRANSLATED_PRODUCTS = f"""
WITH translations AS (SELECT * FROM ({LOAD_CATEGORIES}) {qualify_first_per_key("product_category_name", "product_name_id")})
SELECT p.*, product_category_name_english
FROM raw_products p JOIN translations t ON t.product_category_name = coalesce(p.product_category_name, 'sin_categoria')
"""

LOAD_PRODUCTS = f"""
SELECT product_id, product_category_name_english,
       {", ".join(f"coalesce({finite_or_null(name)}, median({finite_or_null(name)}) OVER ()) AS {name}" for name in PRODUCT_MEASURES)}
FROM ({TRANSLATED_PRODUCTS}) {qualify_first_per_key("product_id")}
"""


def _with_stubs(query: str, key: str, *child_tables: str) -> str:
    references = union(
        f"SELECT {key} FROM {child} WHERE {key} IS NOT NULL" for child in child_tables
    )
    stubs = f"SELECT DISTINCT {key}, true AS is_stub FROM ({references}) ANTI JOIN loaded USING ({key})"
    return f"WITH loaded AS ({query}) SELECT *, false AS is_stub FROM loaded UNION ALL BY NAME {stubs}"


def _without_stubs(query: str) -> str:
    return f"SELECT *, false AS is_stub FROM ({query})"


_WAREHOUSE_CTES = f"""
WITH category_product AS ({_without_stubs(LOAD_CATEGORIES)}),
geolocation AS ({_without_stubs(LOAD_GEOLOCATION)}),
closed_deal AS ({_without_stubs(COMPLETE_DEALS)}),
data_order AS ({_without_stubs(LOAD_ORDERS)}),
data_review AS ({_without_stubs(LOAD_REVIEWS)}),
payment AS ({_without_stubs(LOAD_PAYMENTS)}),
item AS ({_without_stubs(LOAD_ITEMS)}),
seller AS ({_with_stubs(LOAD_SELLERS, "seller_id", "closed_deal", "item")}),
customer AS ({_with_stubs(LOAD_CUSTOMERS, "customer_id", "data_order")}),
product AS ({_with_stubs(LOAD_PRODUCTS, "product_id", "item")})
"""

INITIAL_LOAD = _WAREHOUSE_CTES + union(f"""
    SELECT '{table.name}' AS table_name, count(*) AS n_rows, count(*) FILTER (is_stub) AS n_stubs,
           {" + ".join(f"count(*) - count({name})" for name in table.columns)} AS n_null_cells,
           (SELECT count(*) FROM {table.extract.name} {"WHERE delta_date IS NULL" * table.extract.has_deltas})
               + {int(table.name == "category_product")} - count(*) FILTER (NOT is_stub) AS n_not_loaded
    FROM {table.name}
    """ for table in TABLES)

STORED_KEYS = _WAREHOUSE_CTES + union(f"""
    SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS key_value,
           {table.parents[0].key if table.parents else "NULL"}::VARCHAR AS parent_key,
           {" + ".join(f"({name} IS NULL)::INT" for name in table.columns)} AS n_null_cells
    FROM {table.name}
    """ for table in TABLES)

RESUME_INITIAL_LOAD = _WAREHOUSE_CTES + union(f"""
    SELECT '{table.name}' AS table_name, count(*) AS n_rows, count(DISTINCT {table.key}) AS n_keys,
           {1 if position < 5 else 2} AS finished_in_run
    FROM {table.name}
    """ for position, table in enumerate(TABLES))

CREATE_WAREHOUSE = _WAREHOUSE_CTES + union(f"""
    SELECT '{table.name}' AS table_name, '{name.lower()}' AS column_name, '{dtype}' AS data_type,
           {name == table.key} AS is_primary_key,
           nullif('{"".join(parent.name for parent in table.parents if parent.key == name)}', '') AS parent_table,
           count({name}) AS n_filled
    FROM {table.name}
    """ for table in TABLES for name, dtype in table.columns.items())

BACKFILL_PARENT_STUBS = f"""
WITH mentions(table_name, key_value) AS (
    SELECT 'customer', customer_id FROM raw_orders WHERE delta_date IS NULL
    UNION ALL SELECT 'seller', seller_id FROM raw_items WHERE delta_date IS NULL
    UNION ALL SELECT 'seller', seller_id FROM raw_closed_deals
    UNION ALL SELECT 'product', product_id FROM raw_items WHERE delta_date IS NULL
),
known(table_name, key_value) AS (
    SELECT 'customer', customer_id FROM ({LOAD_CUSTOMERS})
    UNION ALL SELECT 'seller', seller_id FROM ({LOAD_SELLERS})
    UNION ALL SELECT 'product', product_id FROM ({LOAD_PRODUCTS})
)
SELECT table_name, key_value, count(*) AS n_references
FROM mentions ANTI JOIN known USING (table_name, key_value) WHERE key_value IS NOT NULL GROUP BY ALL
"""


def _rejected_rows_sql(
    table: str,
    relation: str,
    reject_condition: str = "false",
    reason: str = "",
    key: str | None = None,
) -> str:
    """Build a query counting rejected rows by reason. ``reject_condition`` is checked before null or duplicate keys."""
    key_violation_cases = f"""
        WHEN {key} IS NULL THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY unusable, {key} ORDER BY src_pos) > 1 THEN 'repeated_key'
    """
    return f"""
    SELECT '{table}' AS table_name, NULL::DATE AS delta_date, reason, count(*) AS n_rows, min(src_pos) AS first_src_pos
    FROM (
        SELECT src_pos, CASE WHEN unusable THEN '{reason}' {key_violation_cases if key else ""} END AS reason
        FROM (SELECT *, coalesce({reject_condition}, true) AS unusable FROM {relation})
    ) WHERE reason IS NOT NULL GROUP BY reason
    """


_INITIAL_BATCH_FILTER = "WHERE delta_date IS NULL"
_IS_UNKNOWN_ORDER = f"NOT ({_ORDER_IS_INITIAL_OR_NULL})"
_IS_UNKNOWN_ZIP = f"zip_code_prefix NOT IN (SELECT zip_code FROM ({ZIP_LOCATIONS}))"
_IS_UNKNOWN_CATEGORY = f"""
coalesce(product_category_name, 'sin_categoria') NOT IN (SELECT product_category_name FROM ({LOAD_CATEGORIES}))
"""
_IS_INCOMPLETE_DEAL = (
    f"mql_id || seller_id || business_segment IS NULL OR {time('won_date')} IS NULL"
)
_CATEGORIES = """
(FROM raw_categories UNION ALL SELECT coalesce(max(src_pos) + 1, 0), 'sin_categoria', 'NoCategory' FROM raw_categories)
"""

QUARANTINE_REPORT = union(
    [
        _rejected_rows_sql(
            "category_product", _CATEGORIES, key="product_category_name_english"
        ),
        _rejected_rows_sql(
            "seller",
            "raw_sellers",
            f"seller_{_IS_UNKNOWN_ZIP}",
            "unknown_zip",
            "seller_id",
        ),
        _rejected_rows_sql(
            "closed_deal", "raw_closed_deals", _IS_INCOMPLETE_DEAL, "incomplete"
        ),
        _rejected_rows_sql(
            "customer",
            f"raw_customers {_INITIAL_BATCH_FILTER}",
            f"customer_{_IS_UNKNOWN_ZIP}",
            "unknown_zip",
            "customer_id",
        ),
        _rejected_rows_sql(
            "data_order", f"raw_orders {_INITIAL_BATCH_FILTER}", key="order_id"
        ),
        _rejected_rows_sql(
            "product",
            "raw_products",
            _IS_UNKNOWN_CATEGORY,
            "unknown_category",
            "product_id",
        ),
        *[
            _rejected_rows_sql(
                table.name,
                f"{table.extract.name} {_INITIAL_BATCH_FILTER}",
                _IS_UNKNOWN_ORDER,
                "unknown_order_id",
            )
            for table in TABLES
            if table.requires
        ],
    ]
)
