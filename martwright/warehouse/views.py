"""Views of the data the initial load would store, computed from the extracts without a warehouse.

These views are used by reports and when loading a table whose parents are not in the warehouse yet. To stay cheap,
they skip steps that need extra passes over the data: assigning row ids, imputing measures and repairing timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.batches import batch_rank
from martwright.operators.integrity import accepted
from martwright.operators.joins import distinct_keys, lookup_join
from martwright.operators.rows import keep_first_by_id
from martwright.runtime import materialize
from martwright.schemas import POSITION
from martwright.sources.extracts import Extracts
from martwright.warehouse import cleaning


def categories(extracts: Extracts) -> DataFrame:
    """Return the categories, using the source position as ``product_name_id`` because it has the same sort order."""
    cleaned = cleaning.clean_categories(extracts.read(schemas.RAW_CATEGORIES))
    return keep_first_by_id(cleaned, "product_category_name_english").withColumnRenamed(
        POSITION, "product_name_id"
    )


def places(extracts: Extracts) -> DataFrame:
    """Return the city and state name for each zip code.

    The result is materialized; otherwise Spark would estimate its size from the raw points and never broadcast it.
    """
    zip_locations = cleaning.zip_locations(
        extracts.read(schemas.RAW_GEOLOCATION), extracts.read(schemas.RAW_STATES)
    )
    return materialize(zip_locations.select("zip_code", "city", "state_name"))


def locations(extracts: Extracts) -> DataFrame:
    """Return :func:`places` with corrected coordinates."""
    inputs = map(
        extracts.read, (schemas.RAW_GEOLOCATION, schemas.RAW_STATES, schemas.GAZETTEER)
    )
    return materialize(cleaning.clean_geolocation(*inputs).drop(POSITION))


def sellers(extracts: Extracts, zips: DataFrame | None = None) -> DataFrame:
    """Return sellers with their location, without stubs. Pass ``zips`` to avoid recomputing :func:`places`."""
    cleaned = cleaning.clean_sellers(
        extracts.read(schemas.RAW_SELLERS), places(extracts) if zips is None else zips
    )
    return keep_first_by_id(accepted(cleaned), "seller_id").drop(POSITION)


def customers(extracts: Extracts, zips: DataFrame | None = None) -> DataFrame:
    """Return initial customers with their location, without stubs. Pass ``zips`` to avoid recomputing :func:`places`."""
    cleaned = cleaning.clean_customers(
        extracts.initial(schemas.RAW_CUSTOMERS),
        places(extracts) if zips is None else zips,
    )
    return keep_first_by_id(accepted(cleaned), "customer_id").drop(POSITION)


def products(extracts: Extracts) -> DataFrame:
    """Return products with their English category, without stubs."""
    translated = cleaning.translate_products(
        extracts.read(schemas.RAW_PRODUCTS), categories(extracts)
    )
    return keep_first_by_id(
        accepted(translated).drop(*schemas.PRODUCT_MEASURES), "product_id"
    ).drop(POSITION)


def orders(extracts: Extracts) -> DataFrame:
    """Return the customer and status of each initial order."""
    raw_orders = extracts.initial(schemas.RAW_ORDERS).select(
        POSITION, "order_id", "customer_id", "order_status"
    )
    return keep_first_by_id(raw_orders, "order_id").drop(POSITION)


def order_ids(extracts: Extracts) -> DataFrame:
    """Return the distinct ids of the initial orders."""
    return distinct_keys(extracts.initial(schemas.RAW_ORDERS), "order_id")


def get_order_arrivals(extracts: Extracts, facts: DataFrame) -> DataFrame:
    """Return the order ids referenced by ``facts``, with the rank of each order's first batch as ``arrival``."""
    orders = extracts.read(schemas.RAW_ORDERS).select(
        "order_id", batch_rank().alias("arrival")
    )
    referenced_orders = lookup_join(
        orders, materialize(distinct_keys(facts, "order_id")), "order_id", "left_semi"
    )
    return referenced_orders.groupBy("order_id").agg(F.min("arrival").alias("arrival"))
