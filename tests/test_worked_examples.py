"""Tests for reports and audits on a small dataset with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from martwright.plans import deltas, history, loads, places, profiles, quality, reports
from martwright.schemas import ESTIMATE, MILESTONES, PRODUCT_MEASURES
from tests.small_shop import MONDAY, SHOP_EXTRACTS, TUESDAY
from tests.support import assert_same_rows, collect_sorted_rows, write_extracts

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
KM_PER_DEGREE = 6371 * math.pi / 180


def at(day: str | None) -> str | None:
    return day and f"2024-{day} 00:00:00"


def make_order(order_id, customer_id, status, *milestones, promised=None, day=None):
    timestamps = dict(zip(MILESTONES, map(at, milestones), strict=False)) | {
        ESTIMATE: at(promised)
    }
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "delta_date": day,
    } | timestamps


def point(zip_code, lat, lng):
    values = {
        "zip_code_prefix": zip_code,
        "lat": lat,
        "lng": lng,
        "city": "itu",
        "state": "SP",
    }
    return {f"geolocation_{name}": value for name, value in values.items()}


def customer(customer_id, zip_code, city="Itú", state="SP", day=None):
    values = {
        "id": customer_id,
        "unique_id": "buyer",
        "zip_code_prefix": zip_code,
        "city": city,
        "state": state,
    }
    return {f"customer_{name}": value for name, value in values.items()} | {
        "delta_date": day
    }


def product(product_id, category, weight):
    measures = dict.fromkeys(PRODUCT_MEASURES, 1.0) | {"product_weight_g": weight}
    return {"product_id": product_id, "product_category_name": category} | measures


def item(order_id, price, freight):
    keys = {"order_id": order_id, "product_id": "p1", "seller_id": "s1"}
    return keys | {
        "price": price,
        "freight_value": freight,
        "shipping_limit_date": at("01-04"),
    }


def payment(order_id, method, value, installments=1):
    return {
        "order_id": order_id,
        "payment_type": method,
        "payment_value": value,
        "payment_installments": installments,
    }


MARKET_EXTRACTS = {
    "raw_states": SHOP_EXTRACTS["raw_states"],
    "raw_categories": SHOP_EXTRACTS["raw_categories"],
    "raw_geolocation": [
        point(1, -20.00004, -47.00004),
        point(2, -21.00004, -47.00004),
        point(3, -60.0, -10.0),
    ],
    "raw_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": 2}],
    "raw_closed_deals": [
        {
            "mql_id": "m1",
            "seller_id": "s1",
            "won_date": at("01-15"),
            "business_segment": "toys",
        }
    ],
    "raw_products": [
        product("p1", "casa", 100.0),
        product("p2", "casa", math.inf),
        product("p3", None, 500.0),
    ],
    "raw_customers": [
        customer("c1", 1),
        customer("c2", 1, "Salto"),
        customer("c1", 1, day=MONDAY),
        customer("c1", 2, state="RJ", day=TUESDAY),
    ],
    "raw_orders": [
        make_order(
            "o1",
            "c1",
            "delivered",
            "01-01",
            "01-02",
            "01-03",
            "01-06",
            promised="01-06",
        ),
        make_order(
            "o2",
            "c2",
            "delivered",
            "02-01",
            "02-01",
            "02-03",
            "02-10",
            promised="02-07",
        ),
        make_order("o3", "c2", "created", "02-02"),
        make_order("o3", "c2", "canceled", "02-02", day=MONDAY),
    ],
    "raw_items": [
        item("o1", 10.0, 1.0),
        item("o1", 10.0, 3.0),
        item("o2", 5.0, 6.0),
        item("o3", 25.0, 0.0),
    ],
    "raw_payments": [
        payment("o1", "boleto", 20.0),
        payment("o1", "voucher", 4.0, 3),
        payment("o9", "voucher", 1.0),
        payment("o2", "credit_card", 10.5) | {"delta_date": MONDAY},
    ],
    "raw_reviews": [
        {
            "order_id": order_id,
            "review_score": score,
            "review_creation_date": at("02-20"),
        }
        for order_id, score in (("o1", 2), ("o1", 5), ("o2", 1), ("o2", 9))
    ],
}

EXPECTED_RESULTS = {
    reports.on_time_delivery: [
        (JANUARY, "RJ", 1, 1, 100, None),
        (FEBRUARY, "SP", 1, 0, 0, 3),
    ],
    reports.uncompleted_sales_share: [
        (JANUARY, 1, 1, 0, 0, 0, 0, 0),
        (FEBRUARY, 2, 1, 1, 0, 50, 50, 25),
    ],
    reports.freight_share_by_category: [("home", 4, 20, 20, 1)],
    reports.customer_satisfaction: [
        (FEBRUARY, "late", 1, 1, 0),
        (FEBRUARY, "on_time", 1, 5, 100),
    ],
    reports.payment_mix: [
        (JANUARY, "voucher", 2, 1, 24, 3),
        (FEBRUARY, "credit_card", 1, 1, 10.5, 1),
    ],
    reports.reconcile_payments: [
        ("o2", 1100, 1050, -50, "underpaid"),
        ("o3", 2500, None, -2500, "no_payments"),
        ("o9", None, 100, 100, "no_items"),
    ],
    reports.seller_scorecard: [("s1", 4, 3, 50, 3, 1, 3)],
    reports.deal_activation: [
        ("s1", "toys", datetime(2024, 1, 15), datetime(2024, 2, 1), 17, 30)
    ],
    reports.buyer_retention: [(JANUARY, 0, 1, 100), (JANUARY, 1, 1, 100)],
    reports.freight_by_distance: [(0, 4, 2.5, KM_PER_DEGREE)],
    reports.stage_lead_times: [
        (month, stage, 1, hours, hours, hours)
        for month, stage_hours in (
            (JANUARY, (24, 24, 120, 72)),
            (FEBRUARY, (0, 48, 216, 168)),
        )
        for stage, hours in zip(
            ("approval", "dispatch", "total", "transit"), stage_hours, strict=True
        )
    ],
    history.order_status_changes: [(MONDAY, "created", "canceled", 1)],
    history.customer_address_history: [
        ("c1", 1, 1, None, TUESDAY),
        ("c1", 2, 2, TUESDAY, None),
        ("c2", 1, 1, None, None),
    ],
    quality.products_missing_details: [
        (10, "p2", False, True),
        (20, "p3", True, False),
    ],
    quality.product_fill_audit: [("home", "product_weight_g", 1, 1, 300, 100)],
    places.zip_location_audit: [
        (1, -20.00004, -47.00004, 1, -20.00004, -47.00004, 0),
        (2, -21.00004, -47.00004, 1, -21.00004, -47.00004, 0),
        (3, -60, -10, 0, None, None, None),
    ],
    places.address_mismatches: [
        ("raw_customers", 1, "SP", "Salto", "SP", "itu", "city", 1),
        ("raw_customers", 2, "RJ", "Itú", "SP", "itu", "state", 1),
    ],
    loads.quarantine_report: [("payment", None, "unknown_order_id", 1, 20)],
    deltas.merge_payment_deltas: [
        (0, "o1", None, "voucher", 1, 20, None),
        (1, "o1", None, "voucher", 3, 4, None),
        (2, "o2", None, "credit_card", 1, 10.5, MONDAY),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("market"), **MARKET_EXTRACTS)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, market, job):
    assert_same_rows(collect_sorted_rows(job(spark, market)), EXPECTED_RESULTS[job])


def test_profiles_extracts_and_geolocation(spark, market):
    category_profile = ("raw_products", "product_category_name", 2, "string", 3, 2)
    assert category_profile in collect_sorted_rows(
        profiles.describe_extracts(spark, market)
    )
    assert collect_sorted_rows(
        profiles.profile_geolocation(spark, market).filter("value > 0")
    ) == [
        ("columns", "", "", 5),
        ("count", "geolocation_state", "SP", 3),
        ("distinct", "geolocation_zip_code_prefix", "", 3),
        ("rows", "", "", 3),
    ]


def test_backlog_closes_stage_with_skipped_milestone_and_fills_date_gaps(
    spark, tmp_path
):
    source = write_extracts(
        tmp_path, raw_orders=[make_order("o1", "c1", "shipped", "01-01", None, "01-03")]
    )
    assert collect_sorted_rows(reports.daily_stage_backlog(spark, source)) == [
        ("approval", date(2024, 1, 1), 1, 0, 1),
        ("approval", date(2024, 1, 2), 0, 0, 1),
        ("approval", date(2024, 1, 3), 0, 1, 0),
        ("transit", date(2024, 1, 3), 1, 0, 1),
    ]
