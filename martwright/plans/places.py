"""Data quality checks, fuzzy matching and clustering for coordinates and city names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import geo
from martwright.functions.text import spelling_key
from martwright.models.zones import assign_zones, find_zone_centres
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import exact_quantiles, value_counts
from martwright.operators.rows import dedupe_rows, keep_first_by_id, union_all
from martwright.operators.similarity import similar_pairs, build_similarity_edges
from martwright.runtime import materialize
from martwright.schemas import (
    GAZETTEER,
    POSITION,
    RAW_CUSTOMERS,
    RAW_GEOLOCATION,
    RAW_SELLERS,
    RAW_STATES,
)
from martwright.sources.extracts import Source, open_extracts
from martwright.warehouse import views
from martwright.warehouse.cleaning import geolocation_points, with_state_names


def dedupe_geolocation_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate identical points, keeping the first source position and the occurrence count of each."""
    return dedupe_rows(_read_points(spark, source))


def audit_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """List the points that are missing a minus sign or lie outside the country after sign correction."""
    flags = ("lat_flipped", "lng_flipped", "out_of_bounds")
    points = _read_corrected_points(spark, source).filter(" OR ".join(flags))
    return points.select(POSITION, "zip_code", "geolatitud", "geolongitud", *flags)


def zip_location_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance from each zip code's loaded location, based on its first point, to its median coordinates.

    The medians use only points inside the country. Zip codes with no such points have a null median and distance.
    """
    extracts = open_extracts(spark, source)
    group_keys = ["zip_code", "axis"]
    coordinates = _read_in_bounds_points(spark, extracts).unpivot(
        "zip_code", ["geolatitud", "geolongitud"], "axis", "value"
    )
    medians = exact_quantiles(
        value_counts(coordinates.dropna(), group_keys), group_keys, {"median": 50}
    )

    def get_axis_median(axis: str) -> Column:
        return F.max(F.when(F.col("axis") == axis, F.col("median")))

    median_points = medians.groupBy(
        "zip_code", F.col("n_values").alias("n_points")
    ).agg(
        get_axis_median("geolatitud").alias("median_lat"),
        get_axis_median("geolongitud").alias("median_lng"),
    )
    loaded = views.locations(extracts).select("zip_code", "geolatitud", "geolongitud")
    joined = loaded.join(median_points, "zip_code", "left").fillna(0, "n_points")
    distance = geo.great_circle_km(
        "geolatitud", "geolongitud", "median_lat", "median_lng"
    )
    return joined.withColumn("off_by_km", distance)


def address_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw addresses whose state or city the load overwrites with a different value from the zip code lookup.

    Missing values, and cities that differ only in case, accents or punctuation, do not count as mismatches.
    """
    extracts = open_extracts(spark, source)
    raw_addresses = union_all(
        extracts.read(extract)
        .select(
            F.lit(extract.name),
            f"{entity}_zip_code_prefix",
            f"{entity}_state",
            f"{entity}_city",
        )
        .toDF("table_name", "zip_code", "typed_state", "typed_city")
        for entity, extract in (("customer", RAW_CUSTOMERS), ("seller", RAW_SELLERS))
    )
    address_counts = raw_addresses.groupBy(*raw_addresses.columns).agg(
        F.count("*").alias("n_rows")
    )
    points = with_state_names(_read_points(spark, extracts), extracts.read(RAW_STATES))
    zip_lookup = keep_first_by_id(
        points.select(POSITION, "zip_code", "state", "city"), "zip_code"
    )
    city_differs = spelling_key("typed_city") != spelling_key("city")
    differs_in = F.when(F.col("typed_state") != F.col("state"), "state").when(
        city_differs, "city"
    )
    joined = lookup_join(address_counts, zip_lookup, "zip_code", "inner").withColumn(
        "differs_in", differs_in
    )
    return joined.dropna(subset="differs_in").select(
        *raw_addresses.columns, "state", "city", "differs_in", "n_rows"
    )


def cluster_delivery_zones(
    spark: SparkSession, source: Source, n_zones: int = 20
) -> DataFrame:
    """Cluster all points inside the country into compact zones, and add the zone centre to each point."""
    points = _read_in_bounds_points(spark, source).drop("zip_code")
    return assign_zones(points, find_zone_centres(points, n_zones))


def match_places_fuzzy(
    spark: SparkSession, source: Source, max_edits: int = 3
) -> DataFrame:
    """Geocode each city spelling using the closest case-insensitive gazetteer match in the same state.

    The edit distance must be at most ``max_edits``, and ties are broken by place name. Unmatched spellings are kept
    with null match columns.
    """
    extracts = open_extracts(spark, source)
    distinct_cities = materialize(
        _read_points(spark, extracts).select("state", "city").dropna().distinct()
    )
    spellings = with_state_names(distinct_cities, extracts.read(RAW_STATES)).withColumn(
        "typed", F.lower("city")
    )

    # A state name may itself contain a comma, so try every comma as the state/city delimiter.
    entries = extracts.read(GAZETTEER).select(
        "*", F.posexplode(F.split("place", ",")).alias("n_parts", "part")
    )
    state_name = F.expr("substring_index(place, ',', n_parts)")
    gazetteer_cities = entries.filter("n_parts > 0").select(
        *GAZETTEER.fields,
        state_name.alias("state_name"),
        F.lower(F.substr("place", F.length(state_name) + 2)).alias("listed"),
    )

    match_columns = ("distance", "place", "latitude", "longitude")
    candidates = similar_pairs(
        spellings, gazetteer_cities, "typed", "listed", ["state_name"], max_edits
    )
    best_matches = candidates.groupBy("state", "city").agg(
        F.min(F.struct(*match_columns)).alias("best")
    )
    matched = spellings.join(best_matches, ["state", "city"], "left")
    return matched.select(
        "state",
        "city",
        "best.place",
        "best.distance",
        "best.latitude",
        "best.longitude",
    )


def normalize_city_names(spark: SparkSession, source: Source) -> DataFrame:
    """Map each raw city name to the most frequent spelling that differs only in case, accents or punctuation.

    Spellings are counted per state across customers and sellers. A name without any letter or digit maps to itself.
    """
    extracts = open_extracts(spark, source)
    customers = extracts.read(RAW_CUSTOMERS).select("customer_state", "customer_city")
    sellers = extracts.read(RAW_SELLERS).select("seller_state", "seller_city")
    cities = (
        customers.union(sellers)
        .toDF("state", "city")
        .filter("state IS NOT NULL AND city IS NOT NULL")
    )
    city_counts = cities.groupBy("state", "city").agg(F.count("*").alias("n_rows"))
    spellings = materialize(city_counts.withColumn("city_key", spelling_key("city")))

    most_frequent = spellings.groupBy("state", "city_key").agg(
        _most_frequent_city().alias("commonest")
    )
    standard_city = F.when(F.col("city_key") == "", F.col("city")).otherwise(
        F.col("commonest")
    )
    matched = lookup_join(spellings, most_frequent, ["state", "city_key"])
    return matched.select(
        "state", "city", "city_key", standard_city.alias("standard_city"), "n_rows"
    )


def cluster_city_spellings(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Cluster the city spellings in each state using connected components.

    Two spellings are connected if they share a zip code and are at most ``max_edits`` edits apart. A spelling's node
    ID is the source position of its first row. Each cluster is labelled with its most frequent spelling.
    """
    points = _read_points(spark, source).dropna(subset=["state", "city"])
    first_position = F.min(POSITION)
    n_rows = F.count("*").alias("n_rows")
    city_zip_counts = materialize(
        points.groupBy("state", "city", "zip_code").agg(
            first_position.alias(POSITION), n_rows
        )
    )
    spellings = city_zip_counts.groupBy("state", "city").agg(
        first_position.alias("node"), F.sum("n_rows").alias("n_rows")
    )

    zip_spellings = lookup_join(
        city_zip_counts.dropna(subset="zip_code"),
        spellings.drop("n_rows"),
        ["state", "city"],
    )
    nodes = zip_spellings.select(
        "state", "zip_code", "node", F.lower("city").alias("text")
    )
    components = connected_components(
        build_similarity_edges(nodes, ["state", "zip_code"], max_edits)
    )

    members = spellings.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        _most_frequent_city().alias("cluster_city"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "root").select(
        "state", "city", "n_rows", "cluster_city", "cluster_size"
    )


def _most_frequent_city() -> Column:
    """Return an aggregate expression for the city with the most rows, breaking ties by code point order."""
    return F.min(F.struct(-F.col("n_rows"), "city"))["city"]


def _read_points(spark: SparkSession, source: Source) -> DataFrame:
    return geolocation_points(open_extracts(spark, source).read(RAW_GEOLOCATION))


def _read_in_bounds_points(spark: SparkSession, source: Source) -> DataFrame:
    points = (
        _read_corrected_points(spark, source)
        .filter("NOT out_of_bounds")
        .dropna(subset=["geolatitud", "geolongitud"])
    )
    return points.select(POSITION, "zip_code", "geolatitud", "geolongitud")


def _read_corrected_points(spark: SparkSession, source: Source) -> DataFrame:
    corrections = {
        "lat_flipped": geo.is_latitude_sign_missing("geolatitud"),
        "lng_flipped": geo.is_longitude_sign_missing("geolongitud"),
        "geolatitud": geo.signed_latitude("geolatitud"),
        "geolongitud": geo.signed_longitude("geolongitud"),
    }
    points = _read_points(spark, source).withColumns(corrections)
    return points.withColumn(
        "out_of_bounds", geo.out_of_bounds("geolatitud", "geolongitud")
    )
