"""Table and key definitions for the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from martwright import schemas
from martwright.schemas import ORDER_TIMES, PRODUCT_MEASURES, Columns, Extract


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table and the key constraints enforced when loading it.

    ``row_id`` is a surrogate id column assigned in extract order. Large tables are bucketed by ``bucket_key``; tables
    with the same bucket key get the same bucket count and join without a shuffle. A foreign key column has the same
    name as its parent's primary key. Parents are grouped by how a load handles a missing parent key:

    - ``looks_up``: cleaning takes the value from the parent, so the key always exists;
    - ``requires``: the row is rejected;
    - ``backfills``: a stub row containing only the key is inserted into the parent.
    """

    name: str
    extract: Extract
    key: str
    columns: Columns
    row_id: str | None = None
    bucket_key: str | None = None
    looks_up: tuple[Table, ...] = ()
    requires: tuple[Table, ...] = ()
    backfills: tuple[Table, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def parents(self) -> tuple[Table, ...]:
        return self.looks_up + self.requires + self.backfills

    @property
    def ancestors(self) -> set[Table]:
        return {
            table for parent in self.parents for table in (parent, *parent.ancestors)
        }

    @property
    def is_fact(self) -> bool:
        """Whether the table is bucketed by a foreign key, which may be null or heavily skewed."""
        return self.bucket_key not in (None, self.key)


_LOCATION_COLUMNS = {"zip_code": "bigint", "city": "string", "state_name": "string"}

CATEGORY_PRODUCT = Table(
    "category_product",
    schemas.RAW_CATEGORIES,
    key="product_category_name_english",
    columns={
        "product_name_id": "bigint",
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    row_id="product_name_id",
)
GEOLOCATION = Table(
    "geolocation",
    schemas.RAW_GEOLOCATION,
    key="zip_code",
    columns={
        "zip_code": "bigint",
        "geolatitud": "double",
        "geolongitud": "double",
        "city": "string",
        "state_name": "string",
    },
)
SELLER = Table(
    "seller",
    schemas.RAW_SELLERS,
    key="seller_id",
    columns={"seller_id": "string", **_LOCATION_COLUMNS},
    bucket_key="seller_id",
    looks_up=(GEOLOCATION,),
)
CLOSED_DEAL = Table(
    "closed_deal",
    schemas.RAW_CLOSED_DEALS,
    key="closed_id",
    columns={
        "closed_id": "bigint",
        "mql_id": "string",
        "seller_id": "string",
        "won_date": "timestamp_ntz",
        "business_segment": "string",
    },
    row_id="closed_id",
    backfills=(SELLER,),
)
CUSTOMER = Table(
    "customer",
    schemas.RAW_CUSTOMERS,
    key="customer_id",
    columns={
        "customer_id": "string",
        "customer_unique_id": "string",
        **_LOCATION_COLUMNS,
    },
    bucket_key="customer_id",
    looks_up=(GEOLOCATION,),
)
DATA_ORDER = Table(
    "data_order",
    schemas.RAW_ORDERS,
    key="order_id",
    columns={
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMES, "timestamp_ntz"),
    },
    bucket_key="order_id",
    backfills=(CUSTOMER,),
)
DATA_REVIEW = Table(
    "data_review",
    schemas.RAW_REVIEWS,
    key="review_id",
    columns={
        "review_id": "bigint",
        "order_id": "string",
        "review_score": "int",
        "review_creation_date": "date",
    },
    row_id="review_id",
    bucket_key="order_id",
    requires=(DATA_ORDER,),
)
PRODUCT = Table(
    "product",
    schemas.RAW_PRODUCTS,
    key="product_id",
    columns={
        "product_id": "string",
        "product_category_name_english": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "double"),
    },
    bucket_key="product_id",
    looks_up=(CATEGORY_PRODUCT,),
)
PAYMENT = Table(
    "payment",
    schemas.RAW_PAYMENTS,
    key="payment_id",
    columns={"payment_id": "bigint", **schemas.RAW_PAYMENTS.fields},
    row_id="payment_id",
    bucket_key="order_id",
    requires=(DATA_ORDER,),
)
ITEM = Table(
    "item",
    schemas.RAW_ITEMS,
    key="orderitem_id",
    columns={
        "orderitem_id": "bigint",
        "order_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "quantity": "int",
        "price": "double",
        "freight_value": "double",
        "percentagePF": "double",
    },
    row_id="orderitem_id",
    bucket_key="order_id",
    requires=(DATA_ORDER,),
    backfills=(PRODUCT, SELLER),
)

TABLES = (
    CATEGORY_PRODUCT,
    GEOLOCATION,
    SELLER,
    CLOSED_DEAL,
    CUSTOMER,
    DATA_ORDER,
    DATA_REVIEW,
    PRODUCT,
    PAYMENT,
    ITEM,
)
"""All tables in load order: parents come before their children."""

TABLES_BY_NAME = {table.name: table for table in TABLES}
