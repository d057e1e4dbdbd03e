"""Buffer reviews that arrive before their order, instead of discarding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.batches import batch_rank, rank_day
from martwright.operators.joins import lookup_join, filter_new_keys
from martwright.operators.rows import union_all
from martwright.runtime import cached
from martwright.schemas import POSITION, RAW_ORDERS, RAW_REVIEWS
from martwright.sources.csv import DEFAULT_FORMAT, CsvFormat
from martwright.sources.files import Location
from martwright.sources.versions import BatchTable, KeyedTable
from martwright.streaming.files import start, stream_rows

_REVIEW_COLUMNS = {
    POSITION: "bigint",
    "order_id": "string",
    "review_score": "int",
    "outcome": "string",
    "released_on": "date",
}


class EarlyReviewBuffer:
    """Releases each review once its order has arrived. All state is stored under ``location``.

    An order can be arbitrarily late, so a stream-stream join would have to keep every review in state indefinitely,
    with all reviews of an order in one partition. This buffer carries forward only the pending reviews.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)
        self.orders = KeyedTable(
            self.root / "orders",
            "order_id",
            {"order_id": "string", "order_rank": "int"},
            "epoch",
        )
        self.released = BatchTable(self.root / "released", _REVIEW_COLUMNS, "epoch")
        self.waiting = BatchTable(
            self.root / "waiting", _REVIEW_COLUMNS | {"rank": "int"}, "epoch"
        )

    def start(
        self,
        review_folder: str,
        order_folder: str,
        interval: str | None = None,
        csv_format: CsvFormat = DEFAULT_FORMAT,
    ) -> StreamingQuery:
        rank = batch_rank().alias("rank")
        reviews_df = stream_rows(self.spark, review_folder, RAW_REVIEWS, csv_format)
        orders_df = stream_rows(self.spark, order_folder, RAW_ORDERS, csv_format)
        stream_df = union_all(
            [
                reviews_df.select(
                    POSITION,
                    "order_id",
                    "review_score",
                    rank,
                    F.lit(False).alias("is_order"),
                ),
                orders_df.select("order_id", rank, F.lit(True).alias("is_order")),
            ]
        )
        return start(stream_df, self._process, (self.root / "checkpoint").uri, interval)

    def read(self) -> DataFrame:
        """Return every review processed so far, with its ``outcome``.

        The outcome is 'no_key' if the order id is null, 'direct' if the order arrived no later than the review,
        'waited' if it arrived later (on ``released_on``), and 'pending' if it has not arrived yet.
        """
        epochs = self.waiting.batches()
        return union_all(
            [self.released.read(epochs), self.waiting.read(epochs[-1:])]
        ).select(*_REVIEW_COLUMNS)

    def _process(self, batch_df: DataFrame, epoch: str) -> None:
        """Apply one micro-batch to the stored state. Writing the pending reviews commits the epoch."""
        if self.waiting.has(epoch):
            return
        self.orders.fold(before=epoch)
        with cached(batch_df):
            orders_df = (
                batch_df.filter("is_order")
                .groupBy("order_id")
                .agg(F.min("rank").alias("order_rank"))
            )
            existing_df = self.orders.matching(orders_df, without=epoch)
            self.orders.write(
                epoch,
                filter_new_keys(
                    self.orders.buckets.align(orders_df), existing_df, "order_id"
                ),
            )
            reviews_df = union_all(
                [batch_df.filter("NOT is_order"), self.waiting.read_last()]
            )
            self._release(reviews_df, self.orders.matching(reviews_df), epoch)

    def _release(self, reviews_df: DataFrame, orders_df: DataFrame, epoch: str) -> None:
        is_early = F.col("order_rank") > F.col("rank")
        outcome = (
            F.when(F.col("order_id").isNull(), "no_key")
            .when(F.col("order_rank").isNull(), "pending")
            .when(is_early, "waited")
            .otherwise("direct")
        )
        outcome_cols = {
            "outcome": outcome,
            "released_on": F.when(is_early, rank_day("order_rank")),
        }
        with cached(
            lookup_join(reviews_df, orders_df, "order_id").withColumns(outcome_cols)
        ) as classified_df:
            self.released.write(epoch, classified_df.filter("outcome != 'pending'"))
            self.waiting.write(epoch, classified_df.filter("outcome = 'pending'"))
