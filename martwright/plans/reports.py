"""Business metrics for deliveries, sales, freight, sellers and buyers.

By default, reports use the latest version of each order across all batches, with unrepaired timestamps.
Reports on warehouse tables read them from ``location``, or compute the result of an initial load if it is not set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import holds
from martwright.functions.geo import great_circle_km
from martwright.functions.missing import UNKNOWN, coalesce_unknown
from martwright.functions.numbers import finite, percent_of, sum_or_zero, whole_cents
from martwright.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    calendar_days_between,
    truncate_to_day,
    truncate_to_month,
    parse_time,
    seconds_between,
)
from martwright.operators.cleaning import parse_timestamps
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import exact_quantiles, value_counts
from martwright.operators.rows import keep_first, keep_last_by_id, union_all
from martwright.operators.timeline import stage_durations
from martwright.runtime import materialize
from martwright.schemas import (
    CARRIER,
    DELIVERED,
    DELIVERY,
    ESTIMATE,
    MILESTONES,
    ORDER_TIMES,
    POSITION,
    PURCHASE,
    RAW_CLOSED_DEALS,
    RAW_CUSTOMERS,
    RAW_ITEMS,
    RAW_ORDERS,
    RAW_PAYMENTS,
    RAW_REVIEWS,
    STAGES,
)
from martwright.sources.extracts import Extracts, Source, open_extracts
from martwright.warehouse import views
from martwright.warehouse.cleaning import clean_items, clean_payments
from martwright.warehouse.reporting import PlannedTables, StoredTables
from martwright.warehouse.store import Warehouse

FAILED_STATUSES = ("canceled", "unavailable")

# Larger amounts are treated as input errors.
_MAX_PLAUSIBLE_AMOUNT = 1e12


def on_time_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the on-time rate of delivered orders by purchase month and customer state.

    Compares calendar dates, so delivery at any time on the estimated date is on time. ``mean_days_late`` covers only
    late orders.
    """
    extracts = open_extracts(spark, source)
    orders = _current_orders(
        extracts, "customer_id", "order_status", PURCHASE, DELIVERY, ESTIMATE
    )
    delivered = orders.filter(F.col("order_status") == DELIVERED).dropna(
        subset=[PURCHASE, DELIVERY, ESTIMATE]
    )
    delay_days = calendar_days_between(ESTIMATE, DELIVERY)
    delays = delivered.select(
        "customer_id", _purchase_month(), delay_days.alias("delay")
    )
    with_state = lookup_join(
        delays, _current_customers(extracts, "customer_state"), "customer_id"
    )
    n_on_time = F.count_if(F.col("delay") <= 0)
    return with_state.groupBy(
        "purchase_month", coalesce_unknown("customer_state").alias("customer_state")
    ).agg(
        F.count("*").alias("n_orders"),
        n_on_time.alias("n_on_time"),
        percent_of(n_on_time, F.count("*")).alias("on_time_percent"),
        F.avg(F.when(F.col("delay") > 0, F.col("delay"))).alias("mean_days_late"),
    )


def stage_lead_times(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Compute the mean, median and 90th percentile duration of each delivery stage by purchase month.

    Uses delivered orders from the warehouse tables and excludes durations that are still negative after timestamp
    repair. Outliers are kept because the report is meant to expose slow deliveries.
    """
    orders = _loaded_tables(spark, source, location).timelines()
    delivered = orders.filter(
        (F.col("order_status") == DELIVERED) & F.col(PURCHASE).isNotNull()
    )
    stages = STAGES | {"total": (PURCHASE, DELIVERY)}
    keys = ["purchase_month", "stage"]
    with_month = delivered.select("*", _purchase_month())
    durations = stage_durations(with_month, stages, "purchase_month").filter(
        "seconds >= 0"
    )

    counts = materialize(
        value_counts(
            durations.withColumn("value", F.col("seconds") / SECONDS_PER_HOUR), keys
        )
    )
    means = counts.groupBy(*keys).agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_hours")
    )
    quantiles = exact_quantiles(counts, keys, {"median_hours": 50, "p90_hours": 90})
    return means.join(quantiles, keys).selectExpr(
        *keys, "n_values AS n_orders", "mean_hours", "median_hours", "p90_hours"
    )


def daily_stage_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders entering and leaving each delivery stage per day, along with the end-of-day backlog.

    A stage ends at the next non-null milestone. An order counts toward a stage if its start is at or before its end,
    or if it has started the stage, has no later milestone and is neither delivered nor failed. The result has a row
    for every day between a stage's first and last transition, inclusive.
    """
    orders = _current_orders(open_extracts(spark, source), "order_status", *MILESTONES)
    interval_exprs = [
        f"struct('{stage}' AS stage, {start} AS began, coalesce({', '.join(MILESTONES[end_index:])}) AS ended)"
        for end_index, (stage, (start, _)) in enumerate(STAGES.items(), start=1)
    ]
    is_open = F.col("ended").isNull() & ~holds(
        F.col("order_status").isin(DELIVERED, *FAILED_STATUSES)
    )
    intervals = orders.selectExpr(
        "order_status", f"inline(array({', '.join(interval_exprs)}))"
    )
    valid_intervals = intervals.filter(is_open | (F.col("began") <= F.col("ended")))
    transitions = valid_intervals.selectExpr(
        "stage", "stack(2, began, true, ended, false) AS (time, enters)"
    ).dropna()
    daily = transitions.groupBy("stage", truncate_to_day("time").alias("moved")).agg(
        F.count_if("enters").alias("n_entered"),
        F.count_if(~F.col("enters")).alias("n_left"),
    )
    window = Window.partitionBy("stage").orderBy("moved")
    end_date = F.coalesce(F.date_sub(F.lead("moved").over(window), 1), "moved")
    backlog = daily.withColumns(
        {
            "n_waiting": F.sum(F.col("n_entered") - F.col("n_left")).over(window),
            "until": end_date,
        }
    )
    gap_filled = backlog.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.datediff("until", "moved")))
    )
    count_exprs = [
        f"if(later = 0, {name}, 0) AS {name}" for name in ("n_entered", "n_left")
    ]
    return gap_filled.selectExpr(
        "stage", "date_add(moved, later) AS day", *count_exprs, "n_waiting"
    )


def uncompleted_sales_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly share of failed or open orders, and the value of the failed orders.

    Canceled and unavailable orders count as failed; all other undelivered orders count as open. Order value is the
    sum of item prices, excluding freight.
    """
    extracts = open_extracts(spark, source)
    orders = _current_orders(extracts, "order_status", PURCHASE).filter(
        F.col(PURCHASE).isNotNull()
    )
    order_totals = (
        extracts.read(RAW_ITEMS)
        .groupBy("order_id")
        .agg(F.sum(finite("price")).alias("value"))
    )
    is_failed = F.col("order_status").isin(*FAILED_STATUSES)
    n_orders = F.count("*")
    n_delivered = F.count_if(F.col("order_status") == DELIVERED)
    n_failed = F.count_if(is_failed)
    return (
        orders.join(order_totals, "order_id", "left")
        .groupBy(_purchase_month())
        .agg(
            n_orders.alias("n_orders"),
            n_delivered.alias("n_delivered"),
            n_failed.alias("n_failed"),
            (n_orders - n_delivered - n_failed).alias("n_open"),
            percent_of(n_failed, n_orders).alias("failed_percent"),
            percent_of(n_orders - n_delivered, n_orders).alias("uncompleted_percent"),
            sum_or_zero(F.when(is_failed, F.col("value"))).alias("failed_value"),
        )
    )


def freight_share_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute freight as a percentage of price per product category, both overall and as the median across items.

    Only includes items with a positive price and a freight value. Items whose product was not loaded are grouped
    under 'unknown'.
    """
    extracts = open_extracts(spark, source)
    items = clean_items(extracts.read(RAW_ITEMS)).filter(
        "price > 0 AND freight_value IS NOT NULL"
    )
    counts = materialize(
        _with_category(items, views.products(extracts))
        .groupBy("category", F.col("percentagePF").alias("value"))
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            F.count_if(F.col("freight_value") > F.col("price")).alias("n_above"),
        )
    )
    totals = counts.groupBy("category").agg(
        percent_of(F.sum("freight"), F.sum("price")).alias("freight_percent"),
        F.sum("n_above").alias("n_freight_above_price"),
    )
    medians = exact_quantiles(counts, ["category"], {"median_item_percent": 50})
    return totals.join(medians, "category").selectExpr(
        "category",
        "n_values AS n_items",
        "freight_percent",
        "median_item_percent",
        "n_freight_above_price",
    )


def customer_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the latest valid review of each order by review month and on-time delivery status.

    A valid review has a creation timestamp and a score from 1 to 5; scores of 4 or 5 count as satisfied. Reviews with
    no matching order are excluded.
    """
    extracts = open_extracts(spark, source)
    review_month = truncate_to_month(parse_time("review_creation_date")).alias(
        "review_month"
    )
    reviews = (
        _valid_reviews(extracts)
        .select(POSITION, "order_id", "review_score", review_month)
        .dropna()
    )
    latest_reviews = keep_last_by_id(reviews, "order_id")
    delay_days = calendar_days_between(ESTIMATE, DELIVERY)
    delivery_status = (
        F.when(delay_days > 0, "late")
        .when(delay_days <= 0, "on_time")
        .otherwise(UNKNOWN)
    )
    return (
        latest_reviews.join(_current_orders(extracts, DELIVERY, ESTIMATE), "order_id")
        .groupBy("review_month", delivery_status.alias("delivery"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("review_score").alias("mean_score"),
            percent_of(F.count_if(F.col("review_score") >= 4), F.count("*")).alias(
                "satisfied_percent"
            ),
        )
    )


def warehouse_sales_totals(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Roll up delivered sales in the warehouse tables by state and category (level 2), state (1) and overall (0).

    Order and buyer counts are distinct at each level, so they are not additive across rows. Rolled-up dimensions are
    set to ''.
    """
    tables = _loaded_tables(spark, source, location)
    # Aggregating by category reduces even the largest order to a few dozen rows, so the window needs no salting.
    order_category_totals = (
        _with_category(
            tables.sales().filter(F.col("order_status") == DELIVERED), tables.products()
        )
        .groupBy("order_id", "customer_id", "category")
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
        )
        .withColumn(
            "opens_order",
            F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
            == 1,
        )
    )
    # A second distinct count would make Spark expand each row into nine copies instead of three.
    n_orders = F.when(F.grouping("category") == 0, F.count("*")).otherwise(
        F.count_if("opens_order")
    )
    totals = (
        lookup_join(order_category_totals, tables.customers(), "customer_id")
        .withColumn("state_name", coalesce_unknown("state_name"))
        .rollup("state_name", "category")
        .agg(
            (2 - F.grouping("state_name") - F.grouping("category"))
            .cast("int")
            .alias("level"),
            F.sum("n").alias("n_items"),
            n_orders.alias("n_orders"),
            F.count_distinct("customer_unique_id").alias("n_buyers"),
            sum_or_zero("price").alias("revenue"),
            sum_or_zero("freight").alias("freight"),
        )
    )
    output_columns = (
        "level",
        "state_name",
        "category",
        "n_items",
        "n_orders",
        "n_buyers",
        "revenue",
        "freight",
    )
    return totals.filter("n_items > 0").fillna("").select(*output_columns)


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute payment count, order count, amount paid and mean installments by purchase month and payment type.

    An order with multiple payment types counts once per type, using its maximum installment count for that type.
    """
    extracts = open_extracts(spark, source)
    payments = clean_payments(extracts.read(RAW_PAYMENTS))
    order_payments = payments.groupBy(
        "order_id", coalesce_unknown("payment_type").alias("payment_type")
    ).agg(
        F.count("*").alias("n"),
        F.sum("payment_value").alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    order_months = (
        _current_orders(extracts, PURCHASE)
        .select("order_id", _purchase_month())
        .dropna()
    )
    return (
        lookup_join(order_payments, order_months, "order_id", "inner")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("n").alias("n_payments"),
            F.count("*").alias("n_orders"),
            sum_or_zero("paid").alias("paid"),
            F.avg("installments").alias("mean_installments"),
        )
    )


def reconcile_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose payments do not match the total price and freight of their items, in whole cents.

    Unions both tables into one aggregation, which avoids a join and allows map-side partial aggregation.
    """
    extracts = open_extracts(spark, source)

    def to_cents(column: str) -> Column:
        return (
            F.when(F.abs(column) <= _MAX_PLAUSIBLE_AMOUNT, whole_cents(column))
            .otherwise(0)
            .cast("bigint")
        )

    charges = extracts.read(RAW_ITEMS).select(
        "order_id", (to_cents("price") + to_cents("freight_value")).alias("due")
    )
    payments = extracts.read(RAW_PAYMENTS).select(
        "order_id", to_cents("payment_value").alias("paid")
    )
    entries = union_all([charges, payments]).filter(F.col("order_id").isNotNull())
    balances = entries.groupBy("order_id").agg(
        F.sum("due").alias("due_cents"),
        F.sum("paid").alias("paid_cents"),
        (sum_or_zero("paid") - sum_or_zero("due")).alias("difference_cents"),
    )
    mismatch_type = (
        F.when(F.isnull("due_cents"), "no_items")
        .when(F.isnull("paid_cents"), "no_payments")
        .when(F.col("difference_cents") > 0, "overpaid")
        .when(F.col("difference_cents") < 0, "underpaid")
    )
    return balances.withColumn("finding", mismatch_type).filter(
        F.col("finding").isNotNull()
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales, late shipments and mean review score for each seller.

    An item is late if the carrier received its order after the item's shipping deadline. The latest valid review of
    each order counts once per seller, regardless of how many items the seller has in that order.
    """
    extracts = open_extracts(spark, source)
    scores = keep_last_by_id(
        _valid_reviews(extracts).select(POSITION, "order_id", "review_score"),
        "order_id",
    )
    orders = _current_orders(extracts, CARRIER).join(
        scores.drop(POSITION), "order_id", "full"
    )
    shipped_late = F.col(CARRIER) > F.col("shipping_limit_date")
    sales = (
        lookup_join(
            clean_items(extracts.read(RAW_ITEMS)).filter(
                F.col("seller_id").isNotNull()
            ),
            orders,
            "order_id",
        )
        .groupBy("seller_id", "order_id", "review_score")
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("price"),
            F.count(shipped_late).alias("shipped"),
            F.count_if(shipped_late).alias("late"),
        )
    )
    return sales.groupBy("seller_id").agg(
        F.sum("n").alias("n_items"),
        F.count("order_id").alias("n_orders"),
        sum_or_zero("price").alias("revenue"),
        F.sum("shipped").alias("n_shipped"),
        F.sum("late").alias("n_shipped_late"),
        F.avg("review_score").alias("mean_score"),
    )


def deal_activation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's time to first sale and 90-day revenue, measured from their earliest won deal.

    Sales before the deal are excluded. Sellers with no sales are kept, with a null first sale and zero revenue.
    """
    extracts = open_extracts(spark, source)
    won = parse_timestamps(extracts.read(RAW_CLOSED_DEALS), ["won_date"]).dropna(
        subset=["seller_id", "won_date"]
    )
    ranked = won.select(
        "seller_id",
        "business_segment",
        "won_date",
        F.struct("won_date", POSITION).alias("rank"),
    )
    first_deals = keep_first(ranked, "seller_id", order_by="rank").drop("rank")

    items = lookup_join(extracts.read(RAW_ITEMS), first_deals, "seller_id", "inner")
    purchases = lookup_join(
        items, _current_orders(extracts, PURCHASE), "order_id", "inner"
    )
    sales = purchases.filter(F.col(PURCHASE) >= F.col("won_date"))
    is_within_90_days = seconds_between("won_date", PURCHASE) < 90 * SECONDS_PER_DAY
    seller_metrics = sales.groupBy("seller_id").agg(
        F.min(PURCHASE).alias("first_sale"),
        F.sum(F.when(is_within_90_days, finite("price"))).alias("revenue"),
    )
    return first_deals.join(seller_metrics, "seller_id", "left").select(
        *first_deals.columns,
        "first_sale",
        F.floor(seconds_between("won_date", "first_sale") / SECONDS_PER_DAY)
        .cast("int")
        .alias("days_to_first_sale"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue_90_days"),
    )


def buyer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month.

    Both windows run on distinct months, which limits skew: even a buyer with a third of all orders has only a few
    dozen rows.
    """
    extracts = open_extracts(spark, source)
    orders = _current_orders(extracts, "customer_id", PURCHASE).select(
        "customer_id", _purchase_month()
    )
    purchases = lookup_join(
        orders,
        _current_customers(extracts, "customer_unique_id"),
        "customer_id",
        "inner",
    )
    buyer_months = (
        purchases.select("customer_unique_id", "purchase_month").dropna().distinct()
    )
    cohorts = buyer_months.withColumn(
        "cohort_month",
        F.min("purchase_month").over(Window.partitionBy("customer_unique_id")),
    )
    months_since = (
        F.round(F.months_between("purchase_month", "cohort_month"))
        .cast("int")
        .alias("months_since")
    )
    counts = cohorts.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("n_buyers")
    )
    cohort_size = F.first("n_buyers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return counts.withColumn("retention_percent", percent_of("n_buyers", cohort_size))


def freight_by_distance(
    spark: SparkSession, source: Source, location: str | None = None, band_km: int = 250
) -> DataFrame:
    """Aggregate item freight in the warehouse tables by seller-to-customer distance band (-1 if unknown)."""
    tables = _loaded_tables(spark, source, location)
    locations = tables.locations()

    def add_coordinates(df: DataFrame, key: str, prefix: str) -> DataFrame:
        coordinates = F.col("geolatitud").alias(f"{prefix}_lat"), F.col(
            "geolongitud"
        ).alias(f"{prefix}_lng")
        return lookup_join(df.select(key, "zip_code"), locations, "zip_code").select(
            key, *coordinates
        )

    items = tables.sales().filter(F.col("freight_value").isNotNull())
    with_destination = lookup_join(
        items, add_coordinates(tables.customers(), "customer_id", "to"), "customer_id"
    )
    routes = lookup_join(
        with_destination,
        add_coordinates(tables.sellers(), "seller_id", "from"),
        "seller_id",
    )
    with_distance = routes.withColumn(
        "km", great_circle_km("from_lat", "from_lng", "to_lat", "to_lng")
    )
    band = F.coalesce(F.floor(F.col("km") / band_km) * band_km, F.lit(-1)).cast("int")
    return with_distance.groupBy(band.alias("band_km")).agg(
        F.count("*").alias("n_items"),
        F.avg("freight_value").alias("mean_freight"),
        F.avg("km").alias("mean_km"),
    )


def _current_orders(extracts: Extracts, *columns: str) -> DataFrame:
    versions = parse_timestamps(
        extracts.read(RAW_ORDERS), [name for name in columns if name in ORDER_TIMES]
    )
    return keep_last_by_id(
        versions.select(POSITION, "order_id", *columns), "order_id"
    ).drop(POSITION)


def _current_customers(extracts: Extracts, column: str) -> DataFrame:
    versions = extracts.read(RAW_CUSTOMERS).select(POSITION, "customer_id", column)
    return keep_last_by_id(versions, "customer_id").drop(POSITION)


def _valid_reviews(extracts: Extracts) -> DataFrame:
    return extracts.read(RAW_REVIEWS).filter(F.col("review_score").between(1, 5))


def _loaded_tables(
    spark: SparkSession, source: Source, location: str | None
) -> StoredTables | PlannedTables:
    return (
        StoredTables(Warehouse(spark, location))
        if location
        else PlannedTables(open_extracts(spark, source))
    )


def _with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(items, products, "product_id").withColumn(
        "category", coalesce_unknown("product_category_name_english")
    )


def _purchase_month() -> Column:
    return truncate_to_month(PURCHASE).alias("purchase_month")
