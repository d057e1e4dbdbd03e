"""Per-table cleaning rules that transform raw rows into warehouse rows.

Row positions are preserved, and rows that cannot be cleaned are kept with a rejection ``reason``. Row ids and keys
are handled by the load step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import any_of
from martwright.functions.geo import out_of_bounds, signed_latitude, signed_longitude
from martwright.functions.numbers import finite, percent_of
from martwright.functions.text import place_key, title_case
from martwright.functions.times import truncate_to_day, parse_time
from martwright.operators.cleaning import nullify_non_finite, parse_timestamps
from martwright.operators.integrity import REASON_COL, mark_rejected
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import impute_median
from martwright.operators.rows import append_row, keep_first_by_id, keep_first
from martwright.operators.timeline import repair_timeline
from martwright.schemas import (
    DELIVERED,
    MILESTONES,
    ORDER_TIMES,
    POSITION,
    PRODUCT_MEASURES,
)

# Default for products without a category, in the source language and in English.
DEFAULT_CATEGORY = {
    "product_category_name": "sin_categoria",
    "product_category_name_english": "NoCategory",
}

UNKNOWN_ZIP = "unknown_zip"
UNKNOWN_CATEGORY = "unknown_category"
INCOMPLETE = "incomplete"
CLEANING_REASONS = (UNKNOWN_ZIP, UNKNOWN_CATEGORY, INCOMPLETE)


def clean_categories(raw: DataFrame) -> DataFrame:
    """Append the default category to the category translations."""
    return append_row(raw, DEFAULT_CATEGORY)


def geolocation_points(raw: DataFrame) -> DataFrame:
    """Rename raw geolocation columns to the warehouse schema and nullify non-finite coordinates, with no other fixes."""
    return raw.select(
        POSITION,
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        finite("geolocation_lat").alias("geolatitud"),
        finite("geolocation_lng").alias("geolongitud"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )


def with_state_names(points_df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name``, dropping rows with an unknown ``state`` code."""
    return lookup_join(
        points_df,
        states.selectExpr("sigla AS state", "nome AS state_name"),
        "state",
        "inner",
    )


def zip_locations(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Return the first point with a known state for each zip code, with the city in title case."""
    points_df = with_state_names(geolocation_points(raw), states).drop("state")
    return keep_first_by_id(points_df, "zip_code").withColumn(
        "city", title_case("city")
    )


def clean_geolocation(
    raw: DataFrame, states: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Fix coordinate signs in :func:`zip_locations`. Points still outside the country use their city's, if listed."""
    locations_df = zip_locations(raw, states).withColumns(
        {
            "geolatitud": signed_latitude("geolatitud"),
            "geolongitud": signed_longitude("geolongitud"),
            "place": place_key("state_name", "city"),
        }
    )
    use_city_coords = (
        out_of_bounds("geolatitud", "geolongitud") & F.col("latitude").isNotNull()
    )
    corrected_coords = {
        "geolatitud": F.when(use_city_coords, F.col("latitude")).otherwise(
            F.col("geolatitud")
        ),
        "geolongitud": F.when(use_city_coords, F.col("longitude")).otherwise(
            F.col("geolongitud")
        ),
    }
    return (
        lookup_join(locations_df, gazetteer, "place")
        .withColumns(corrected_coords)
        .drop(*gazetteer.columns)
    )


def clean_sellers(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Look up each seller's city and state by zip code. The self-reported values are too unreliable to keep."""
    return _join_zip_locations(
        raw.select(
            POSITION, "seller_id", F.col("seller_zip_code_prefix").alias("zip_code")
        ),
        places,
    )


def clean_customers(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Look up each customer's city and state by zip code, as in :func:`clean_sellers`."""
    zip_code = F.col("customer_zip_code_prefix").alias("zip_code")
    return _join_zip_locations(
        raw.select(POSITION, "customer_id", "customer_unique_id", zip_code), places
    )


def _join_zip_locations(df: DataFrame, places: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df,
        places.select("zip_code", "city", "state_name", F.lit(True).alias("_found")),
        "zip_code",
    )
    return mark_rejected(joined_df, F.col("_found").isNull(), UNKNOWN_ZIP).drop(
        "_found"
    )


def clean_closed_deals(raw: DataFrame) -> DataFrame:
    """Select the four reliably populated deal columns and reject rows in which any is null."""
    deals_df = raw.select(
        POSITION,
        "mql_id",
        "seller_id",
        parse_time("won_date").alias("won_date"),
        "business_segment",
    )
    return mark_rejected(
        deals_df, any_of(F.isnull(name) for name in deals_df.columns), INCOMPLETE
    )


def repair_orders(parsed_df: DataFrame) -> DataFrame:
    """Repair milestone timestamps using the input's typical durations. Impute all missing ones for delivered orders."""
    return repair_timeline(
        parsed_df, MILESTONES, complete_if=F.col("order_status") == DELIVERED
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse and repair order timestamps."""
    return repair_orders(parse_timestamps(raw, ORDER_TIMES))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Select review scores and creation dates. The source review id is not unique, and comments are not analysed."""
    creation_date = truncate_to_day(parse_time("review_creation_date")).alias(
        "review_creation_date"
    )
    return raw.select(POSITION, "order_id", "review_score", creation_date)


def translate_products(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace each product's category with its first English translation and nullify non-finite measures."""
    name_col, english_col = DEFAULT_CATEGORY
    category = F.coalesce(name_col, F.lit(DEFAULT_CATEGORY[name_col])).alias(name_col)
    products_df = nullify_non_finite(
        raw.select(POSITION, "product_id", category, *PRODUCT_MEASURES)
    )
    translations_df = keep_first(
        categories.select("product_name_id", name_col, english_col),
        name_col,
        order_by="product_name_id",
    )
    translated_df = lookup_join(products_df, translations_df, name_col).drop(
        name_col, "product_name_id"
    )
    return mark_rejected(translated_df, F.col(english_col).isNull(), UNKNOWN_CATEGORY)


def clean_products(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Translate categories and impute missing measures with the medians of all successfully translated products."""
    return impute_median(
        translate_products(raw, categories),
        PRODUCT_MEASURES,
        among=F.col(REASON_COL).isNull(),
    )


def normalized_payment_type() -> Column:
    """Return the payment type with ``boleto`` (bank slip) mapped to ``voucher``."""
    return F.when(F.col("payment_type") == "boleto", "voucher").otherwise(
        F.col("payment_type")
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Nullify non-finite payment values and normalize the payment type."""
    return nullify_non_finite(raw).withColumn("payment_type", normalized_payment_type())


def clean_items(raw: DataFrame) -> DataFrame:
    """Parse order items and add freight as a percentage of price. ``quantity`` holds the order line number."""
    items_df = parse_timestamps(
        nullify_non_finite(raw), ["shipping_limit_date"]
    ).withColumnRenamed("order_item_id", "quantity")
    return items_df.withColumn("percentagePF", percent_of("freight_value", "price"))
