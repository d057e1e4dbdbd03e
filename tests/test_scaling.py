"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from martwright.cli import JOBS
from martwright.functions.batches import in_batches
from martwright.operators import integrity, quantiles, rows
from martwright.operators.joins import HOT_KEY_COL, lookup_join
from martwright.sources import bucketed
from martwright.sources.bucketed import APART, BucketLayout, bucket_count
from martwright.sources.files import Location
from martwright.sources.versions import MAX_UNCOMPACTED_BATCHES
from martwright.warehouse.compaction import compact
from martwright.warehouse.mart import join_items_with_orders, sales_mart
from martwright.warehouse.model import CUSTOMER, DATA_ORDER
from martwright.warehouse.store import Warehouse
from martwright.warehouse.upserts import UpsertTable
from tests.small_shop import MONDAY
from tests.support import get_executed_plan, collect_sorted_rows

N_ROWS = 90_000
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.endswith(
        ("profiles", "quality", "statistics", "reports", "places")
    )
]


@pytest.fixture
def facts(spark, configure):
    """Return skewed facts (a third share one key) and configure Spark to plan as it would for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    range_df = spark.range(N_ROWS, numPartitions=16)
    return range_df.select(
        F.col("id").alias("src_pos"), key.alias("key"), F.rand(1).alias("x")
    )


@pytest.fixture
def rebucketed(spark, loaded, monkeypatch):
    """Return the small_shop warehouse, compacted into several buckets per table."""
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 1)
    compact(Warehouse(spark, loaded))
    return Warehouse(spark, loaded)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(partition_ids) == N_ROWS
    return partition_ids.value_counts().max() / N_ROWS


def test_lookup_join_splits_skewed_partition_unlike_plain_join(facts):
    dimension_df = facts.groupBy("key").count()
    assert get_max_partition_fraction(facts.join(dimension_df, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup_join(facts, dimension_df, "key")) < 0.05
    assert "skew=true" in get_executed_plan(
        lookup_join(facts, dimension_df, "key")
        .groupBy("key")
        .agg(F.sum("x"), F.sum("count"))
    )


def test_sequential_ids_and_primary_key_check_avoid_partition_skew(facts):
    assert get_max_partition_fraction(rows.add_sequential_ids(facts, "id")) < 0.05
    assert get_max_partition_fraction(integrity.screen_primary_key(facts, "key")) < 0.05


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salting_hot_key_preserves_rejection_reasons(facts, frame, hot_key):
    key = F.when(F.col("key") == "hot", hot_key).otherwise(
        F.concat(F.lit("hot#"), F.col("src_pos") % 50_000)
    )
    incoming_df = integrity.mark_rejected(
        facts.select("src_pos", key.alias("key")),
        F.col("src_pos") < 9_000,
        "unknown_zip",
    )
    screened_df = integrity.screen_primary_key(
        incoming_df, "key", frame("key string", ["hot#1", "hot#2"]), n_buckets=64
    )

    seen_keys, expected = set(), []
    for position, value, reason in collect_sorted_rows(incoming_df):
        if not reason:
            first_seen_reason = (
                "already_stored" if value in ("hot#1", "hot#2") else None
            )
            reason = (
                "null_key"
                if value is None
                else "repeated_key" if value in seen_keys else first_seen_reason
            )
            seen_keys.add(value)
        expected.append((position, value, reason))
    assert collect_sorted_rows(screened_df) == expected
    assert get_max_partition_fraction(screened_df) < 0.05


def test_batch_key_checks_do_not_shuffle_or_sort_existing_table(rebucketed, facts):
    batch_df = facts.withColumnRenamed("key", "customer_id")
    existing_df = rebucketed.read_by_key(CUSTOMER)
    args = batch_df, "customer_id", existing_df, rebucketed.n_buckets(CUSTOMER), N_ROWS
    plan = get_executed_plan(integrity.screen_primary_key(*args))
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "LeftOuter, BuildLeft" in plan and plan.count("Sort [") == 1
    # Spark disables the bucketed scan if the rows end up being shuffled anyway.
    plan = get_executed_plan(integrity.find_missing_parent_keys(*args))
    assert "Bucketed: true" in plan and "Sort" not in plan


def test_bucket_count_scales_with_row_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    row_counts = 0, 100_000 * n_cores, 1_000_000 * n_cores, 5_000_000_000
    assert [bucket_count(spark, n_rows) for n_rows in row_counts] == [
        1,
        n_cores,
        2 * n_cores,
        10_000,
    ]


def test_stored_versions_are_joined_and_merged_without_shuffle(spark, facts, tmp_path):
    table = UpsertTable(Location(spark, str(tmp_path)), "src_pos", dict(facts.dtypes))
    table.write("first", facts.where("src_pos < 200"))
    table.write("second", facts.where("src_pos BETWEEN 100 AND 299"))
    assert "Exchange" not in get_executed_plan(table.read())
    matched_df = table.before("third", facts.where("src_pos >= 299"))
    assert "Bucketed: true" in get_executed_plan(matched_df)
    assert collect_sorted_rows(matched_df.select("src_pos")) == [(299,)]


def test_upsert_input_file_count_stays_bounded_as_batches_accumulate(spark, tmp_path):
    def open_table():
        return UpsertTable(
            Location(spark, str(tmp_path)), "id", {"id": "bigint", "day": "int"}
        )

    table = open_table()
    for day in range(50):
        updates_df = spark.range(day, day + 2, numPartitions=1).withColumn(
            "day", F.lit(day)
        )
        assert (
            len(table.before(f"{day:02d}", updates_df).inputFiles())
            <= MAX_UNCOMPACTED_BATCHES
        )
        table.write(f"{day:02d}", updates_df, str(day))
    assert collect_sorted_rows(open_table().read()) == [
        (key, min(key, 49)) for key in range(51)
    ]
    assert open_table().contents() == {f"{day:02d}": {str(day)} for day in range(50)}


def test_non_skewed_items_join_orders_without_shuffle(rebucketed, facts):
    plan = get_executed_plan(
        join_items_with_orders(rebucketed, rebucketed.read_by_key(DATA_ORDER))
    )
    non_skewed_branch = re.search(r"Union\n( +):.*\n(\1:.*\n)*", plan)[0]
    assert (
        non_skewed_branch.count("Bucketed: true") == 2
        and "Exchange" not in non_skewed_branch
    )


def test_sales_mart_shuffles_wide_rows_once(rebucketed, facts, capsys):
    sales_mart(rebucketed).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(
            "freight_value" in columns and "order_status" in columns
            for columns in exchange_inputs
        )
        == 1
    )


def test_rows_are_reduced_before_shuffle(facts):
    assert "partial_min_by" in get_executed_plan(rows.keep_first(facts, "key"))
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(rows.top_n_per_group(facts, ["key"], 2)),
    )


def test_exact_quantiles_scan_once(facts):
    counts_df = quantiles.column_value_counts(facts, ["x"])
    plan = get_executed_plan(
        quantiles.exact_quantiles(counts_df, ["column_name"], {"median": 50})
    )
    assert plan.count("Range (") == 1
    assert "SinglePartition" not in plan


def test_hot_and_null_keys_are_stored_separately_without_changing_totals(
    spark, facts, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 1_000)
    first_df = facts.withColumn("key", F.when(F.col("src_pos") % 10 != 1, F.col("key")))
    second_df = first_df.where("src_pos < 7")
    layout = BucketLayout(Location(spark, str(tmp_path)), "key", 16)
    assert get_max_partition_fraction(layout.align_facts(first_df, N_ROWS)) < 0.15
    for name, batch_df, n_rows in (
        ("first", first_df, N_ROWS),
        ("second", second_df, 7),
    ):
        layout.write(layout.align_facts(batch_df, n_rows), layout.folder / name, APART)

    stored_facts = layout.read_facts(dict(facts.dtypes))
    assert collect_sorted_rows(stored_facts.apart.groupBy("key").count()) == [
        (None, 9_001),
        ("hot", 27_000),
    ]
    assert "Exchange" not in get_executed_plan(
        stored_facts.ordinary.groupBy("key").count()
    )
    totals_df = stored_facts.add_totals(
        second_df.select("key").distinct(), {"n": F.lit(1)}
    )
    assert collect_sorted_rows(totals_df) == [
        (None, None),
        ("2", 2),
        ("4", 2),
        ("5", 2),
        ("hot", 27_003),
    ]


def test_foreign_key_check_flags_hot_keys_for_bucketing(
    spark, frame, facts, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 1_000)
    screened_df = integrity.screen_foreign_key(
        facts, "key", frame("key string", ["hot", "2"]), hot_from=N_ROWS // 3
    )
    expected = [(False, None, 1), (False, "unknown_key", 59_999), (True, None, 30_000)]
    assert (
        collect_sorted_rows(
            screened_df.groupBy(HOT_KEY_COL, integrity.REASON_COL).count()
        )
        == expected
    )

    monkeypatch.setattr(bucketed, "materialize", None)
    aligned_df = BucketLayout(Location(spark, str(tmp_path)), "key", 16).align_facts(
        screened_df, N_ROWS
    )
    assert get_max_partition_fraction(aligned_df) < 0.15
    assert collect_sorted_rows(aligned_df.where(APART).groupBy("key").count()) == [
        ("hot", 30_000)
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThan(freight_value,100.0)" in get_executed_plan(
        JOBS["high_freight_items"](spark, sample)
    )
    filtered_df = spark.read.parquet(f"{sample}/raw_customers.parquet").where(
        in_batches([None, MONDAY])
    )
    assert (
        "PushedFilters: [Or(EqualTo(delta_date,2024-03-04),IsNull(delta_date))]"
        in get_executed_plan(filtered_df)
    )
    assert "review_comment" not in get_executed_plan(
        JOBS["customer_satisfaction"](spark, sample)
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cross_joins_row_udfs_and_collect_aggregates(spark, odd, name):
    plan = get_executed_plan(JOBS[name](spark, odd))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|collect_list|collect_set", plan
    )
