"""Running counts over incoming order files. Each monitor stores its table and checkpoint in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.batches import batch_label
from martwright.functions.columns import any_of, count_true
from martwright.functions.missing import coalesce_unknown
from martwright.functions.times import truncate_to_day, is_out_of_order, parse_time
from martwright.operators.cleaning import parse_timestamps
from martwright.operators.rows import keep_last_by_id, union_all
from martwright.runtime import cached
from martwright.schemas import (
    DELIVERED,
    MILESTONES,
    ORDER_TIMES,
    POSITION,
    PURCHASE,
    RAW_ORDERS,
)
from martwright.sources.csv import DEFAULT_FORMAT, CsvFormat
from martwright.sources.files import Location
from martwright.sources.versions import BatchTable
from martwright.streaming.files import start, stream_rows
from martwright.warehouse.upserts import UpsertTable

_DEFECT_COLUMNS = ("n_null_keys", "n_bad_times", "n_out_of_order", "n_incomplete")


def count_order_defects(raw_df: DataFrame) -> DataFrame:
    """Count the raw order rows with each type of defect per batch. Works on streaming and static DataFrames."""
    n_non_null_times = count_true(F.isnotnull(name) for name in ORDER_TIMES)
    parsed_df = parse_timestamps(
        raw_df.withColumn("n_texts", n_non_null_times), ORDER_TIMES
    )
    conditions = (
        F.isnull("order_id") | F.isnull("customer_id"),
        n_non_null_times < F.col("n_texts"),
        is_out_of_order(MILESTONES),
        (F.col("order_status") == DELIVERED)
        & any_of(F.isnull(name) for name in MILESTONES[1:]),
    )
    defect_counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(_DEFECT_COLUMNS, conditions, strict=True)
    ]
    return parsed_df.groupBy(batch_label().alias("batch")).agg(
        F.count("*").alias("n_rows"), *defect_counts
    )


class QualityMonitor:
    """Runs :func:`count_order_defects` as a streaming aggregation. Spark's state store holds one row per batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)
        columns = {"batch": "string"} | dict.fromkeys(
            ("n_rows", *_DEFECT_COLUMNS), "bigint"
        )
        self.counts = BatchTable(self.root / "counts", columns, "epoch")

    def start(
        self,
        folder: str,
        interval: str | None = None,
        csv_format: CsvFormat = DEFAULT_FORMAT,
    ) -> StreamingQuery:
        defects_df = count_order_defects(
            stream_rows(self.spark, folder, RAW_ORDERS, csv_format)
        )
        checkpoint = (self.root / "checkpoint").uri
        return start(
            defects_df,
            lambda df, epoch: self.counts.write(epoch, df),
            checkpoint,
            interval,
            "complete",
        )

    def read(self) -> DataFrame:
        return self.counts.read_last()


class DailyStatusMonitor:
    """Counts orders by purchase day and current status. Each order is counted under its latest version.

    Versions can arrive out of order and arbitrarily late, so the latest one is stored in a table rather than in
    watermarked state. Each micro-batch upserts only new or updated orders and adjusts the counts incrementally.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)
        group_key_type = "struct<purchase_day: date, order_status: string>"
        columns = {
            "order_id": "string",
            POSITION: "bigint",
            "cell": group_key_type,
            "previous_cell": group_key_type,
        }
        self.orders = UpsertTable(self.root / "orders", "order_id", columns)
        count_columns = {
            "purchase_day": "date",
            "order_status": "string",
            "n_orders": "bigint",
        }
        self.counts = BatchTable(self.root / "counts", count_columns, "epoch")

    def start(
        self,
        folder: str,
        interval: str | None = None,
        csv_format: CsvFormat = DEFAULT_FORMAT,
    ) -> StreamingQuery:
        raw_df = stream_rows(self.spark, folder, RAW_ORDERS, csv_format)
        day = truncate_to_day(parse_time(PURCHASE))
        status = coalesce_unknown("order_status")
        group_key = F.struct(
            day.alias("purchase_day"), status.alias("order_status")
        ).alias("cell")
        return start(
            raw_df.select("order_id", POSITION, group_key),
            self._count,
            (self.root / "checkpoint").uri,
            interval,
        )

    def read(self) -> DataFrame:
        return self.counts.read_last()

    def _count(self, batch_df: DataFrame, epoch: str) -> None:
        if self.counts.has(epoch):
            return
        if not self.orders.changes.has(epoch):
            self._move_orders(batch_df, epoch)
        changes_df = self.orders.changes.read([epoch])
        unpivoted_df = changes_df.selectExpr(
            "stack(2, cell, 1L, previous_cell, -1L) AS (cell, n_orders)"
        )
        count_deltas_df = unpivoted_df.select("cell.*", "n_orders").filter(
            F.col("purchase_day").isNotNull()
        )
        grouped = union_all([self.counts.read_last(), count_deltas_df]).groupBy(
            "purchase_day", "order_status"
        )
        self.counts.write(
            epoch,
            grouped.agg(F.sum("n_orders").alias("n_orders")).filter("n_orders > 0"),
        )

    def _move_orders(self, batch_df: DataFrame, epoch: str) -> None:
        with cached(keep_last_by_id(batch_df, "order_id")) as incoming_df:
            existing_df = self.orders.before(epoch, incoming_df)
            previous_df = existing_df.selectExpr(
                "order_id", f"{POSITION} AS seen", "cell AS previous_cell"
            )
            is_newer = F.col("seen").isNull() | (F.col(POSITION) > F.col("seen"))
            self.orders.write(
                epoch,
                incoming_df.join(previous_df, "order_id", "left").filter(is_newer),
            )
