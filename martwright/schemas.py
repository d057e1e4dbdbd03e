"""Declared schemas of the marketplace's raw extracts."""

from __future__ import annotations

from dataclasses import dataclass

Columns = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""

POSITION = "src_pos"
"""A row's position in its source files: unique and non-null, but not consecutive."""

DELTA_DATE = "delta_date"
"""The date of the delta file a row came from; null for the initial extract."""


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Extract:
    """Definition of a raw extract. ``times`` lists the string fields expected to contain timestamps."""

    name: str
    fields: Columns
    times: tuple[str, ...] = ()
    ordered: bool = True
    has_deltas: bool = False

    @property
    def columns(self) -> Columns:
        """The business fields plus the position and batch columns, where applicable."""
        position = {POSITION: "bigint"} if self.ordered else {}
        batch = {DELTA_DATE: "date"} if self.has_deltas else {}
        return position | self.fields | batch


PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"
MILESTONES = (PURCHASE, APPROVAL, CARRIER, DELIVERY)
ORDER_TIMES = (*MILESTONES, ESTIMATE)
STAGES = {
    "approval": (PURCHASE, APPROVAL),
    "dispatch": (APPROVAL, CARRIER),
    "transit": (CARRIER, DELIVERY),
}
DELIVERED = "delivered"

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

RAW_ORDERS = Extract(
    "raw_orders",
    dict.fromkeys(("order_id", "customer_id", "order_status", *ORDER_TIMES), "string"),
    times=ORDER_TIMES,
    has_deltas=True,
)
RAW_CUSTOMERS = Extract(
    "raw_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    has_deltas=True,
)
RAW_REVIEWS = Extract(
    "raw_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    times=("review_creation_date", "review_answer_timestamp"),
    has_deltas=True,
)
RAW_ITEMS = Extract(
    "raw_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    times=("shipping_limit_date",),
    has_deltas=True,
)
RAW_PAYMENTS = Extract(
    "raw_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    has_deltas=True,
)
RAW_PRODUCTS = Extract(
    "raw_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        # "lenght" is how the source system spells it.
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        **dict.fromkeys(PRODUCT_MEASURES, "double"),
    },
)
RAW_SELLERS = Extract(
    "raw_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
)
RAW_CLOSED_DEALS = Extract(
    "raw_closed_deals",
    {
        "mql_id": "string",
        "seller_id": "string",
        "sdr_id": "string",
        "sr_id": "string",
        "won_date": "string",
        "business_segment": "string",
        "lead_type": "string",
        "lead_behaviour_profile": "string",
        "has_company": "boolean",
        "has_gtin": "boolean",
        "average_stock": "string",
        "business_type": "string",
        "declared_product_catalog_size": "double",
        "declared_monthly_revenue": "double",
    },
    times=("won_date",),
)
RAW_GEOLOCATION = Extract(
    "raw_geolocation",
    {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
)
RAW_CATEGORIES = Extract(
    "raw_categories",
    {"product_category_name": "string", "product_category_name_english": "string"},
)
RAW_STATES = Extract("raw_states", {"sigla": "string", "nome": "string"}, ordered=False)
GAZETTEER = Extract(
    "gazetteer",
    {"place": "string", "latitude": "double", "longitude": "double"},
    ordered=False,
)

EXTRACTS = (
    RAW_ORDERS,
    RAW_CUSTOMERS,
    RAW_REVIEWS,
    RAW_ITEMS,
    RAW_PAYMENTS,
    RAW_PRODUCTS,
    RAW_SELLERS,
    RAW_CLOSED_DEALS,
    RAW_GEOLOCATION,
    RAW_CATEGORIES,
    RAW_STATES,
    GAZETTEER,
)
