"""DuckDB expressions shared by the jobs' reference SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

from martwright.functions.missing import MISSING_MARKERS
from martwright.schemas import ORDER_TIMES

MISSING_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
BATCH_LABEL = "coalesce(delta_date::VARCHAR, 'initial')"
BATCH_DATE = "coalesce(delta_date, DATE '0001-01-01')"
TIMESTAMP_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def time(column: str) -> str:
    """Build SQL that parses a string column as a timestamp, yielding null for invalid values."""
    is_valid = (
        f"regexp_full_match({column}, {TIMESTAMP_PATTERN}) AND {column} >= '0001'"
    )
    return (
        f"(CASE WHEN {is_valid} THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END)"
    )


def finite_or_null(column: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def null_if_missing_marker(column: str) -> str:
    """Build SQL that replaces missing-value markers with null."""
    return f"(CASE WHEN {column} NOT IN {MISSING_MARKERS_SQL} THEN {column} END)"


def qualify_first_per_key(key: str, order_by: str = "src_pos") -> str:
    """Build a QUALIFY clause that keeps the first row for each non-null key."""
    return f"QUALIFY {key} IS NOT NULL AND row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def qualify_last_per_key(key: str) -> str:
    """Build a QUALIFY clause that keeps the last row for each non-null key."""
    return qualify_first_per_key(key, "src_pos DESC")


def union(queries: Iterable[str]) -> str:
    """Combine queries that have the same columns with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


PARSED_ORDERS = f"SELECT * REPLACE ({', '.join(f'{time(name)} AS {name}' for name in ORDER_TIMES)}) FROM raw_orders"

# PARSED_ORDERS with short timestamp aliases: purchase (p), approval (a), carrier (c), delivery (d) and estimate (e).
ORDER_TIMELINES = f"SELECT * FROM ({PARSED_ORDERS}) t(src_pos, order_id, customer_id, order_status, p, a, c, d, e)"
