"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = make_unique_column_name(df, "_record")
    with_struct_df = df.withColumn(temp_col, struct_expr)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def text_key(id_col: str, text_col: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("version")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Columns containing maps are cast to string because Spark cannot hash maps."""
    columns = [
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*[part for col in columns for part in (col.isNull(), col)])


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_REGEX)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array. JSON encoding passes thousands of values to the query plan in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` in a sorted array using binary search. Returns 0 if either input is null."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
