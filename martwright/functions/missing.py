"""Detect and normalize the missing-value markers used by source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column

# Placeholder strings that export tools write for missing values. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

UNKNOWN = "unknown"


def is_marker(text: ColumnOrName) -> Column:
    """Check whether the text exactly matches a missing-value marker."""
    return as_column(text).isin(*MISSING_MARKERS)


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_marker(text), as_column(text))


def coalesce_unknown(label: ColumnOrName) -> Column:
    """Replace null labels with 'unknown' for reporting."""
    return F.coalesce(label, F.lit(UNKNOWN))
