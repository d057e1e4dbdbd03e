"""Parsing and arithmetic for timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import ColumnOrName, any_of, as_column
from martwright.functions.missing import is_marker

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Java matches repeated \d twice as fast as a {n} quantifier. In Java, \d matches ASCII digits only.
_TIME_REGEX = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for anything else.

    The regex is checked first because a cast also accepts dates, fractional seconds, padding and the year 0000.
    """
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A(?!0000){_TIME_REGEX}\z"), text.try_cast("timestamp_ntz")
    )


def time_defect(text: ColumnOrName) -> Column:
    """Classify a timestamp parse failure as 'impossible' (well-formed but out of range) or 'format' (malformed).

    Returns null for valid or missing values.
    """
    text = as_column(text)
    reason = F.when(text.rlike(rf"\A{_TIME_REGEX}\z"), "impossible").otherwise("format")
    return F.when(parse_time(text).isNull() & ~is_marker(text), reason)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a parsed timestamp, which has second precision, to epoch microseconds."""
    return seconds_between(F.expr(_EPOCH), timestamp) * MICROS_PER_SECOND


def to_nearest_second(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp, rounded to the nearest second (half to even)."""
    seconds = (F.bround(micros, -6) / MICROS_PER_SECOND).cast("bigint")
    return F.expr(_EPOCH) + seconds.cast("interval second")


def floor_days(micros: ColumnOrName) -> Column:
    """Convert a duration in microseconds to 24-hour days, rounding down: minus one hour gives -1."""
    micros = as_column(micros)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast(
        "bigint"
    )


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; negative if ``end`` is on an earlier date."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def is_out_of_order(timestamp_cols: Sequence[str]) -> Column:
    """Check whether any timestamp is earlier than the one immediately before it in ``timestamp_cols``."""
    return any_of(
        F.col(next_col) < F.col(prev_col)
        for prev_col, next_col in pairwise(timestamp_cols)
    )
