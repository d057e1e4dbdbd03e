"""Test Hilbert curve indexing and shard assignment."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_clashing_columns_intact
from tests.support import collect_sorted_rows


def shard_sizes(rows) -> list[int]:
    """Return the row count per shard, asserting that slots are contiguous and ordered by Hilbert index."""
    slots_by_shard = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )
    return list(map(len, slots_by_shard.values()))


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(frame, n_axes, bits):
    names = list("wxyz"[:n_axes])
    cells = frame(
        ", ".join(f"{name} int" for name in names),
        list(product(range(1 << bits), repeat=n_axes)),
    )
    path = sorted(
        cells.select(
            hilbert_index([F.col(name) for name in names], bits), *names
        ).collect()
    )
    assert [step[0] for step in path] == list(range(1 << bits * n_axes))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:], strict=True)) == 1
        for prev, curr in pairwise(path)
    )


def test_shards_are_compact_in_every_dimension_and_round_trip_through_parquet(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    grid_df = spark.range(1024).selectExpr(
        "pow(2, id % 32) AS x", "date_add(DATE '2020-01-01', int(id / 32)) AS y"
    )
    sharded_df = assign_hilbert_shards(grid_df, ["x", "y"], 16)
    for bounds in shard_bounds(sharded_df, ["x", "y"]).collect():
        assert (
            bounds.n_rows,
            bounds.max_x / bounds.min_x,
            (bounds.max_y - bounds.min_y).days,
        ) == (64, 2**7, 7)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)


def test_skewed_key_is_balanced_across_shards_regardless_of_partitioning(spark):
    skewed_df = spark.range(500).selectExpr(
        "id", "if(id < 400, 'hot', string(id)) AS source", "id % 50 AS size"
    )
    sharded_df, repartitioned_df = (
        assign_hilbert_shards(df, ["source"], 7, weight=F.col("size"))
        for df in (skewed_df, skewed_df.repartition(3))
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(repartitioned_df)
    assert len(shard_sizes(sharded_df.collect())) == 7
    assert all(
        abs(total - 1750) <= 49
        for _, total in sharded_df.groupBy("shard").sum("size").collect()
    )


def test_assigns_slot_to_every_edge_case_row(odd_documents, documents):
    rows = assign_hilbert_shards(
        odd_documents.selectExpr("*", "'old' AS shard"), ["lang", F.length("text")], 4
    ).collect()
    assert sorted(shard_sizes(rows)) == [4, 4, 4, 5] and len(rows) == len(
        EDGE_CASE_ROWS
    )
    assert_clashing_columns_intact(rows)
    assert assign_hilbert_shards(documents([]), ["lang"], 4).isEmpty()


def test_splits_corpus_into_sixteen_balanced_shards(spark, sample, sample_documents):
    rows = queries.hilbert_sharding(spark, sample).collect()
    sizes = shard_sizes(rows)
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    texts = {
        doc_id: document["text"].encode()
        for doc_id, document in sample_documents.items()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
