"""Batch naming and ordering: the initial extract first, then one batch per delta date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, as_column
from martwright.schemas import DELTA_DATE

INITIAL = "initial"

_MIN_DAY_SENTINEL = -(2**31)


def format_batch_name(day: date | None) -> str:
    """Return the batch name used in reports and folders: its ISO date, or 'initial'."""
    return day.isoformat() if day else INITIAL


def parse_batch_date(name: str) -> date | None:
    """Parse a batch name into its date, or None for 'initial'. Inverse of :func:`format_batch_name`."""
    return None if name == INITIAL else date.fromisoformat(name)


def in_batches(batch_dates: Collection[date | None]) -> Column:
    """Build a filter for rows in ``batch_dates`` that supports predicate pushdown. None selects the initial batch."""
    in_deltas = F.col(DELTA_DATE).isin([day for day in batch_dates if day])
    return in_deltas | F.isnull(DELTA_DATE) if None in batch_dates else in_deltas


def up_to_batch(day: date | None) -> Column:
    """Build a filter for rows from the initial extract or from a delta dated on or before ``day``."""
    return (
        F.isnull(DELTA_DATE) | (F.col(DELTA_DATE) <= day)
        if day
        else F.isnull(DELTA_DATE)
    )


def batch_label(day: ColumnOrName = DELTA_DATE) -> Column:
    """Format a date column as batch names. Column equivalent of :func:`format_batch_name`."""
    return F.coalesce(as_column(day).cast("string"), F.lit(INITIAL))


def parse_batch_date_column(label: ColumnOrName) -> Column:
    """Parse a column of batch names into dates. Column equivalent of :func:`parse_batch_date`."""
    return F.nullif(label, F.lit(INITIAL)).cast("date")


def batch_rank(day: ColumnOrName = DELTA_DATE) -> Column:
    """Return an integer sort key that orders batches by arrival and, unlike the date, is never null."""
    return F.coalesce(F.unix_date(day), F.lit(_MIN_DAY_SENTINEL))


def rank_day(rank: ColumnOrName) -> Column:
    """Convert a batch sort key back to its date. Inverse of :func:`batch_rank`."""
    return F.date_from_unix_date(F.nullif(rank, F.lit(_MIN_DAY_SENTINEL)))
