"""Marketplace test data small enough to verify by hand, with an initial extract and two daily deltas."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from martwright.schemas import POSITION, PURCHASE
from martwright.warehouse.model import TABLES, Table
from martwright.warehouse.store import Warehouse
from tests.support import collect_sorted_rows, write_csv_file

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def customer(customer_id, zip_code=1000, day=None):
    return {
        "customer_id": customer_id,
        "customer_unique_id": "buyer",
        "customer_zip_code_prefix": zip_code,
        "delta_date": day,
    }


def make_order(
    order_id, customer_id, status="shipped", day=None, purchase="2024-03-01 10:00:00"
):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        PURCHASE: purchase,
        "delta_date": day,
    }


def make_review(order_id, score, day=None):
    return {
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": 'so,\n"so"',
        "delta_date": day,
    }


SHOP_EXTRACTS = {
    "raw_states": [{"sigla": "SP", "nome": "São Paulo"}],
    "raw_geolocation": [
        {
            "geolocation_zip_code_prefix": 1000,
            "geolocation_city": "itu",
            "geolocation_state": "SP",
        }
    ],
    "raw_categories": [
        {"product_category_name": "casa", "product_category_name_english": "home"}
    ],
    "raw_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": 1000}],
    "raw_closed_deals": [
        {
            "mql_id": lead,
            "seller_id": "s2",
            "won_date": "2024-01-01 00:00:00",
            "business_segment": "toys",
        }
        for lead in ("m1", "m2")
    ],
    "raw_products": [{"product_id": "p1", "product_category_name": "casa"}],
    "raw_customers": [
        customer("c1"),
        customer("c1"),
        customer(None),
        customer("c2", zip_code=9),
        customer("c3", day=MONDAY),
        customer("c4", day=TUESDAY),
    ],
    "raw_orders": [
        make_order("o1", "c1"),
        make_order("o2", "c2", purchase="soon"),
        make_order("o1", "c1", "delivered", MONDAY),
        make_order("o3", "c3", day=MONDAY),
        make_order("o4", "c4", day=MONDAY),
        make_order("o5", "c1", day=TUESDAY),
    ],
    "raw_reviews": [
        make_review("o1", 1),
        make_review("never", 2),
        make_review("o3", 3, MONDAY),
        make_review("o5", 4, MONDAY),
        make_review("o5", 5, TUESDAY),
    ],
    "raw_payments": [
        {"order_id": "o1", "payment_type": "boleto"},
        {"order_id": "o3", "delta_date": MONDAY},
    ],
    "raw_items": [
        {"order_id": "o1", "product_id": "p2", "seller_id": seller}
        for seller in ("s1", "s2", "s3", "s3")
    ],
}


def write_batch_csv(
    path: Path, table: Table, day: date | None, with_positions: bool = True
) -> None:
    """Write one batch of the table's test extract as a CSV file."""
    indexed_rows = [
        row | {POSITION: index}
        for index, row in enumerate(SHOP_EXTRACTS[table.extract.name])
    ]
    rows = [row for row in indexed_rows if row.get("delta_date") == day]
    write_csv_file(
        path, table.extract.columns if with_positions else table.extract.fields, rows
    )


def contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return all stored rows by table name, including each row's batch date and stub flag."""
    return {
        table.name: collect_sorted_rows(warehouse.read(table, "delta_date", "is_stub"))
        for table in TABLES
    }
