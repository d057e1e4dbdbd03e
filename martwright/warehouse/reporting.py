"""Table sources for reports, either read from a warehouse or computed directly from the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.cleaning import nullify_non_finite
from martwright.operators.joins import lookup_join
from martwright.operators.rows import keep_first_by_id
from martwright.schemas import MILESTONES, POSITION, RAW_ITEMS, RAW_ORDERS
from martwright.sources.extracts import Extracts
from martwright.warehouse import views
from martwright.warehouse.cleaning import clean_orders
from martwright.warehouse.mart import join_items_with_orders
from martwright.warehouse.model import (
    CUSTOMER,
    DATA_ORDER,
    GEOLOCATION,
    PRODUCT,
    SELLER,
)
from martwright.warehouse.store import Warehouse


class StoredTables:
    """Warehouse tables across all batches. Rows are already clean, and items join to orders without a shuffle."""

    def __init__(self, warehouse: Warehouse):
        if not warehouse.is_loaded(DATA_ORDER):
            raise FileNotFoundError(f"{warehouse.root.uri} holds no loaded warehouse")
        self.warehouse = warehouse

    def timelines(self) -> DataFrame:
        """Return each order's status and repaired milestone timestamps."""
        return self.warehouse.read(DATA_ORDER)

    def sales(self) -> DataFrame:
        """Return each item with the customer and status of its order."""
        orders = self.warehouse.read_by_key(DATA_ORDER).select(
            "order_id", "customer_id", "order_status"
        )
        return join_items_with_orders(self.warehouse, orders)

    def locations(self) -> DataFrame:
        return self.warehouse.read(GEOLOCATION)

    def customers(self) -> DataFrame:
        return self.warehouse.read(CUSTOMER)

    def sellers(self) -> DataFrame:
        return self.warehouse.read(SELLER)

    def products(self) -> DataFrame:
        return self.warehouse.read(PRODUCT)


class PlannedTables:
    """Tables computed from the extracts, matching :class:`StoredTables` after an initial load but without stub rows."""

    def __init__(self, extracts: Extracts):
        self.extracts = extracts
        self._zips: DataFrame | None = None

    def timelines(self) -> DataFrame:
        cleaned_orders = clean_orders(self.extracts.initial(RAW_ORDERS))
        return keep_first_by_id(
            cleaned_orders.select(POSITION, "order_id", "order_status", *MILESTONES),
            "order_id",
        )

    def sales(self) -> DataFrame:
        items = nullify_non_finite(self.extracts.initial(RAW_ITEMS))
        orders = views.orders(self.extracts)
        return lookup_join(
            items, orders.withColumn("known", F.lit(True)), "order_id"
        ).filter("known OR order_id IS NULL")

    def locations(self) -> DataFrame:
        self._zips = views.locations(self.extracts)
        return self._zips

    def customers(self) -> DataFrame:
        return views.customers(self.extracts, self._zips)

    def sellers(self) -> DataFrame:
        return views.sellers(self.extracts, self._zips)

    def products(self) -> DataFrame:
        return views.products(self.extracts)
