"""Order-dependent row operators. DataFrames are unordered, so row order comes from a position column."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.runtime import materialize, shuffle_partitions
from martwright.schemas import POSITION

# Use more ranges than partitions so that hash partitioning distributes them evenly.
_RANGES_PER_PARTITION = 8
_ACCURACY_PER_RANGE = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first(df: DataFrame, *keys: str, order_by: str = POSITION) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row of each key.

    Partial aggregation means each task shuffles only one row per key, however often the key occurs.
    """
    return _keep_one_per_key(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, *keys: str, order_by: str = POSITION) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire last row of each key; see :func:`keep_first`."""
    return _keep_one_per_key(df, keys, order_by, F.max_by)


def keep_first_by_id(df: DataFrame, key: str) -> DataFrame:
    """Return the first record for each non-null id, as an insert-only table would store it."""
    return keep_first(df.filter(F.col(key).isNotNull()), key)


def keep_last_by_id(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each non-null id, which represents its current state."""
    return keep_last(df.filter(F.col(key).isNotNull()), key)


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*non_key_columns), order_by).alias("_row")
    )
    return deduped.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], n: int, order_by: str = POSITION
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 0 in ``row_no``.

    Spark applies a limit on ``row_number`` before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    )
    return ranked.filter(F.col("row_no") <= n).withColumn("row_no", F.col("row_no") - 1)


def dedupe_rows(df: DataFrame, order_by: str = POSITION) -> DataFrame:
    """Deduplicate rows, keeping each row's first position and adding its occurrence count as ``n_copies``."""
    data_columns = [name for name in df.columns if name != order_by]
    deduped = df.groupBy(*data_columns).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("n_copies")
    )
    return deduped.select(*df.columns, "n_copies")


def append_row(
    df: DataFrame, values: dict[str, str], order_by: str = POSITION
) -> DataFrame:
    """Append one row after the last, such as the default member of a dimension."""
    new_row = df.agg(F.coalesce(F.max(order_by) + 1, F.lit(0)).alias(order_by))
    return union_all(
        [
            df,
            new_row.withColumns({name: F.lit(value) for name, value in values.items()}),
        ]
    )


def add_sequential_ids(
    df: DataFrame,
    id_column: str,
    order_by: str = POSITION,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add ids 0, 1, 2, ... ordered by a unique numeric column, without a single-partition sort.

    That column is scanned twice, to split it into ranges of similar size and to count each range; ``positions`` can
    supply a cheaper source for it. Each id is the row's index within its range plus the count of all preceding
    ranges. The boundaries are literals in the final plan, so the ids are deterministic across task retries.

    If ``positions`` is given and holds consecutive integers, such as the record numbers of text files, the ids are
    computed by subtracting the minimum, and the rows are not shuffled.
    """
    has_positions = positions is not None
    positions = (df if positions is None else positions).select(order_by)
    sketch = _approx_range_boundaries(
        order_by, _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    boundaries, first, last, n_rows = positions.agg(
        sketch, F.min(order_by), F.max(order_by), F.count("*")
    ).first()
    if (
        has_positions
        and isinstance(first, int)
        and last - first + 1 == n_rows
        and _is_contiguous(positions, first, n_rows)
    ):
        return df.withColumn(id_column, F.col(order_by).cast("bigint") - first)

    boundaries = sorted(set(boundaries or [0.0]))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_by, outputCol="_range"
    )
    bucketed = bucketizer.transform(df).withColumn(
        "_range", F.col("_range").cast("int")
    )

    range_sizes = dict(
        bucketizer.transform(positions).groupBy("_range").count().collect()
    )
    range_offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(len(boundaries))), initial=0
        )
    )
    # JSON passes thousands of offsets to the plan in one call, and Spark constant-folds them into a single literal.
    range_offset = F.from_json(F.lit(str(range_offsets)), "array<bigint>")[
        F.col("_range")
    ]
    index_in_range = (
        F.row_number().over(Window.partitionBy("_range").orderBy(order_by)) - 1
    )
    return bucketed.withColumn(id_column, range_offset + index_in_range).drop("_range")


def with_offsets(
    df: DataFrame, group: str, order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add ``offset``, the cumulative ``weight`` of the preceding rows in the same ``group``, which must not be null.

    Range partitioning spreads a large group over many partitions. Only a group that continues from an earlier
    partition needs a starting offset, so the broadcast table has at most one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(group, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(group, "_range").agg(F.sum(weight).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group).orderBy("_range")
    ) - F.col("total")
    base_offsets = totals.select(
        group, "_range", preceding_total.alias("_carried")
    ).filter("_carried > 0")
    window = (
        Window.partitionBy(group, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        F.coalesce("_carried", F.lit(0)) + F.sum(weight).over(window) - F.col(weight)
    )
    return partitioned.join(
        F.broadcast(base_offsets), [group, "_range"], "left"
    ).select(*df.columns, offset.alias("offset"))


def _approx_range_boundaries(column: str, n_ranges: int) -> Column:
    """Estimate boundaries for about ``n_ranges`` ranges with one sketch. They affect partition balance, not the ids."""
    percentages = F.expr(
        f"array({', '.join(f'{index / n_ranges}D' for index in range(n_ranges))})"
    )
    return F.percentile_approx(
        F.col(column).cast("double"), percentages, _ACCURACY_PER_RANGE * n_ranges
    )


def _is_contiguous(positions: DataFrame, first: int, n_rows: int) -> bool:
    """Check that ``n_rows`` positions are consecutive from ``first``. A checksum detects gaps masked by duplicates."""
    offsets = positions.select((positions[0].cast("bigint") - first).alias("id"))
    return (
        offsets.union(positions.sparkSession.range(n_rows))
        .agg(F.bit_xor(F.xxhash64("id")))
        .first()[0]
        == 0
    )
