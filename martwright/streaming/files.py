"""Shared helpers for file streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.columns import any_of
from martwright.schemas import POSITION, Extract
from martwright.sources.csv import CsvFormat, stream_csv


def is_trailer(extract: Extract) -> Column:
    """Return whether a record is null except for ``delta_date``, which marks that day's files as complete."""
    return ~any_of(F.isnotnull(name) for name in (POSITION, *extract.fields))


def stream_rows(
    spark: SparkSession, folder: str, extract: Extract, csv_format: CsvFormat
) -> DataFrame:
    """Stream raw rows from a folder, excluding trailer records."""
    return stream_csv(spark, folder, extract.columns, csv_format).filter(
        ~is_trailer(extract)
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its epoch, zero-padded to sort in order.

    After a failure Spark replays the last micro-batch with the same epoch, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, epoch: process_batch(batch_df, f"{epoch:010d}")
    )
    return (
        writer.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
