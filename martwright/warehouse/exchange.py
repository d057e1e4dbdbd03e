"""Import and export individual tables as text files, independently of warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import nullify_non_finite, parse_timestamps
from martwright.schemas import (
    POSITION,
    RAW_GEOLOCATION,
    RAW_ITEMS,
    RAW_REVIEWS,
    RAW_STATES,
)
from martwright.sources.csv import CsvFormat, export_csv_once, read_csv, read_export
from martwright.sources.extracts import read_json_document
from martwright.warehouse.cleaning import geolocation_points, with_state_names
from martwright.warehouse.model import GEOLOCATION

_MARKERS_AS_NULL = CsvFormat(markers_as_null=True)
_EXPORTED_ITEM_COLUMNS = (
    {POSITION: "bigint"}
    | RAW_ITEMS.fields
    | dict.fromkeys(RAW_ITEMS.times, "timestamp_ntz")
)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read review CSV files whose header must match the raw schema.

    Quotes, line breaks and whitespace in comments are preserved. Missing-value markers become null and timestamps
    are parsed.
    """
    return parse_timestamps(
        read_csv(spark, path, RAW_REVIEWS.columns, _MARKERS_AS_NULL), RAW_REVIEWS.times
    )


def read_points(spark: SparkSession, points_path: str, states_path: str) -> DataFrame:
    """Read geolocation points from CSV and join state names from a JSON document, without applying corrections.

    Points with an unknown state are dropped.
    """
    points = geolocation_points(
        read_csv(spark, points_path, RAW_GEOLOCATION.columns, _MARKERS_AS_NULL)
    )
    points_with_states = with_state_names(
        points, read_json_document(spark, states_path, RAW_STATES.fields)
    )
    return points_with_states.select(POSITION, *GEOLOCATION.columns)


def export_items(raw_df: DataFrame, path: str) -> bool:
    """Export raw items as typed CSV unless ``path`` contains a completed export. Return whether it was written.

    Invalid timestamps, non-finite numbers and empty strings are written as empty fields.
    """
    items = parse_timestamps(nullify_non_finite(raw_df), RAW_ITEMS.times).replace(
        "", None
    )
    return export_csv_once(items.select(*_EXPORTED_ITEM_COLUMNS), path)


def read_exported_items(spark: SparkSession, path: str) -> DataFrame:
    """Read the items written by :func:`export_items`."""
    return read_export(spark, path, _EXPORTED_ITEM_COLUMNS)
