"""Shard rows along a Hilbert curve over metadata columns, so that a filter on any one dimension skips most files."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    bind,
    column,
    count_at_most,
    long_array,
    integer_divide,
    row_hash,
    make_unique_column_name,
)
from martwright.llm.ordering import rank_rows
from martwright.operators.rows import with_offsets


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int,
    *,
    weight: Column | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and consecutive ``slot`` within the shard.

    Each dimension, of any sortable type, is quantised into ``2 ** bits`` roughly equal-frequency buckets. Rows are
    ranked along the Hilbert curve over these buckets and split into contiguous rank ranges. Shard row counts differ
    by at most one. If ``weight`` is given, each shard's weight is instead within the maximum row weight of the mean.

    Null dimension values go in the lowest bucket, and null or negative weights count as 0. Ties are broken by a
    full-row hash, so results are deterministic and a hot cell is spread across shards and tasks. Duplicate rows get
    separate slots. With fewer rows than shards, some shards are empty. Existing output columns are overwritten.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need at least one shard, and 1 to 63 bits for all dimensions together"
        )
    dim_cols = [column(dim) if isinstance(dim, str) else dim for dim in dimensions]
    rank_col, tiebreak_col, weight_col = (
        make_unique_column_name(df, name) for name in ("_rank", "_tie", "_load")
    )
    n_rows = df.count()
    new_cols = {
        "curve_index": hilbert_index(_quantise(df, dim_cols, 1 << bits, n_rows), bits),
        tiebreak_col: row_hash(df),
    }
    if weight is not None:
        new_cols[weight_col] = F.greatest(weight.cast("long"), F.lit(0))
    ranked = rank_rows(
        df.withColumns(new_cols), ["curve_index", tiebreak_col], rank_col
    )

    if weight is None:
        shard_starts = long_array(
            -(-shard * n_rows // n_shards) for shard in range(n_shards)
        )
    else:
        shard_starts = long_array(
            _compute_weighted_boundaries(
                ranked.select(rank_col, weight_col).toDF("rank", "weight"), n_shards
            )
        )
    sharded = ranked.withColumn(
        "shard", count_at_most(shard_starts, F.col(rank_col), n_shards) - 1
    )
    return sharded.withColumn(
        "slot", F.col(rank_col) - shard_starts[F.col("shard")]
    ).drop(rank_col, tiebreak_col, weight_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of :func:`assign_hilbert_shards` as Parquet, partitioned by shard and sorted in curve order.

    Rows are already range-partitioned along the curve, so no shuffle is needed and multiple tasks can write one shard.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max statistics for data skipping."""
    min_max_aggs = [
        agg_fn(column(name)).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *min_max_aggs)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a cell with coordinates below ``2 ** bits``.

    Applies the transform from Skilling, "Programming the Hilbert curve" (2004), to the interleaved coordinates. From
    most to least significant, each bit either reflects the first axis's lower bits or swaps them with its own axis's.
    """
    n_axes = len(coordinates)

    def interleave_bits(cell: Column) -> Column:
        bit_positions = [
            (axis, bit, (bit + 1) * n_axes - 1 - axis)
            for axis in range(n_axes)
            for bit in range(bits)
        ]
        return reduce(
            operator.add,
            (
                F.getbit(cell[axis], F.lit(bit)).cast("long") * 2**target_bit
                for axis, bit, target_bit in bit_positions
            ),
        )

    def reflect_or_swap(code: Column, step: Column) -> Column:
        axis = step["axis"]
        diff_bits = code.bitwiseXOR(
            F.call_function("shiftleft", code, axis)
        ).bitwiseAND(step["finer"])
        swap_mask = diff_bits.bitwiseXOR(F.call_function("shiftright", diff_bits, axis))
        return code.bitwiseXOR(
            F.when(F.getbit(code, step["place"]) == 1, step["finer"]).otherwise(
                swap_mask
            )
        )

    def xor_shift_right(code: Column, shift: Column) -> Column:
        return code.bitwiseXOR(F.call_function("shiftright", code, shift))

    steps = [
        F.struct(
            F.lit(axis).alias("axis"),
            F.lit((bit + 1) * n_axes - 1 - axis).alias("place"),
            F.lit(sum(1 << (lower_bit + 1) * n_axes - 1 for lower_bit in range(bit)))
            .cast("long")
            .alias("finer"),
        )
        for bit in reversed(range(bits))
        for axis in range(n_axes)
    ]
    gray_code = F.aggregate(
        F.array(*steps),
        bind(F.array(*coordinates).cast("array<bigint>"), interleave_bits),
        reflect_or_swap,
    )
    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), gray_code, xor_shift_right)


def _quantise(
    df: DataFrame, dim_cols: Sequence[Column], n_buckets: int, n_rows: int
) -> list[Column]:
    """Return each dimension's quantile bucket, based on the midrank of the row's value as a fraction of all rows.

    A single scan counts the values of all dimensions. Only each bucket's lower bound is collected to the driver.
    """
    names = [f"value_{axis}" for axis in range(len(dim_cols))]
    exploded = (
        df.select(*dim_cols)
        .toDF(*names)
        .withColumn("axis", F.explode(F.lit(list(range(len(names))))))
    )
    axis_values = [
        F.when(F.col("axis") == axis, F.col(name)).alias(name)
        for axis, name in enumerate(names)
    ]
    cumulative_counts = with_offsets(
        exploded.groupBy("axis", *axis_values).count(), "axis", names, "count"
    )
    bucket = integer_divide(
        (2 * F.col("offset") + F.col("count")) * n_buckets, 2 * max(n_rows, 1)
    )
    lower_bounds = cumulative_counts.groupBy("axis", bucket.alias("level")).agg(
        *[F.min(name).alias(name) for name in names]
    )
    bound_rows = sorted(lower_bounds.collect(), key=lambda row: row.level)

    def bucketize(value: Column, name: str) -> Column:
        axis_bounds = [row for row in bound_rows if row[name] is not None]
        if not axis_bounds:
            return F.lit(0)
        splits = F.array(
            *[
                F.lit(row[name]).cast(lower_bounds.schema[name].dataType)
                for row in axis_bounds
            ]
        )
        return long_array([0, *(row.level for row in axis_bounds)])[
            count_at_most(splits, value, len(axis_bounds))
        ]

    return [bucketize(value, name) for value, name in zip(dim_cols, names, strict=True)]


def _compute_weighted_boundaries(ranked: DataFrame, n_shards: int) -> list[int]:
    """Return each shard's first rank, assigning rows to shards by the midpoint of their cumulative weight interval."""
    total_weight = ranked.agg(F.sum("weight")).first()[0] or 1
    cumulative_weights = with_offsets(
        ranked.withColumn("all", F.lit(0)), "all", ["rank"], "weight"
    )
    shard = F.least(
        F.floor((F.col("offset") + F.col("weight") / 2) / total_weight * n_shards),
        F.lit(n_shards - 1),
    )
    shard_sizes = dict(cumulative_weights.groupBy(shard).count().collect())
    return list(
        accumulate(
            (shard_sizes.get(index, 0) for index in range(n_shards - 1)), initial=0
        )
    )
