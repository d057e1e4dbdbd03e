"""Cleaning and validation rules applied across multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import any_of, count_true
from martwright.functions.missing import is_marker
from martwright.functions.numbers import finite
from martwright.functions.times import parse_time, time_defect
from martwright.schemas import POSITION, Columns


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_cols else "NULL" for name in schema
    }
    return df.selectExpr(
        *[
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        ]
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def normalize_missing(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace missing-value markers in strings and NaN in doubles with null.

    If ``count_as`` is given, add a column of that name with the number of replacements per row.
    """
    checks_by_type = {"string": is_marker, "double": F.isnan}
    missing_conditions = {
        name: checks_by_type[dtype](name)
        for name, dtype in df.dtypes
        if dtype in checks_by_type
    }
    updates = {
        name: F.when(~is_missing, F.col(name))
        for name, is_missing in missing_conditions.items()
    }
    if count_as:
        updates[count_as] = count_true(missing_conditions.values())
    return df.withColumns(updates)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timestamps; invalid values become null."""
    return df.withColumns({name: parse_time(name) for name in columns})


def has_invalid_timestamp(columns: Sequence[str]) -> Column:
    """Check whether any of the string columns is neither a valid timestamp nor a missing-value marker."""
    return any_of(time_defect(name).isNotNull() for name in columns)


def invalid_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row, with a ``reason``, per value that is neither a valid timestamp nor a missing-value marker."""
    unpivoted_df = df.unpivot(POSITION, list(columns), "column_name", "raw_value")
    validated_df = unpivoted_df.select(
        "column_name", POSITION, "raw_value", time_defect("raw_value").alias("reason")
    )
    return validated_df.filter(F.col("reason").isNotNull())
