"""Compute global row ranks without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import long_array
from martwright.runtime import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add consecutive zero-based ranks in ``order_by`` order, using a single range shuffle.

    Rows are materialized with their per-partition indices, so executor loss cannot change the ranks.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(ordered.withColumn(rank_col, F.monotonically_increasing_id()))
    partition_id = F.shiftright(rank_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return indexed.withColumn(
        rank_col,
        long_array(offsets)[partition_id]
        + F.col(rank_col).bitwiseAND((1 << _ROW_BITS) - 1),
    )
