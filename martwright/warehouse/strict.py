"""All-or-nothing batch loads that enforce a primary key constraint."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.functions.batches import format_batch_name
from martwright.functions.columns import fingerprint
from martwright.operators.cleaning import conform_to_schema
from martwright.operators.contents import FINGERPRINT_COL, content_of
from martwright.operators.integrity import count_key_violations
from martwright.operators.joins import filter_new_keys
from martwright.runtime import cached
from martwright.sources.versions import KeyedTable


class LoadResult(NamedTuple):
    """The outcome and row counts of a batch load."""

    n_rows: int
    n_null_keys: int
    n_repeated_keys: int
    accepted: bool
    n_inserted: int


def load_or_reject(target: KeyedTable, df: DataFrame, day: date | None) -> LoadResult:
    """Append the rows with new keys, or reject the whole batch if it contains null or duplicate keys.

    The batch is conformed to the target's schema and cached for the duration of the call. The load is idempotent:
    replaying a batch inserts nothing and returns the same result. Passing different rows for a day that is already
    loaded raises ``ValueError``.
    """
    batch = format_batch_name(day)
    with cached(conform_to_schema(df, target.columns)) as staged:
        checksum = content_of(
            staged.select(fingerprint(staged.columns).alias(FINGERPRINT_COL))
        )
        if target.notes().get(batch, checksum) != checksum:
            raise ValueError(f"batch {batch} differs from the one that was loaded")
        violations = count_key_violations(staged, target.key).first()
        if violations.n_null_keys or violations.n_repeated_keys:
            return LoadResult(*violations, accepted=False, n_inserted=0)
        if not target.has(batch):
            target.fold(before=batch)
            target.write(
                batch,
                filter_new_keys(
                    target.buckets.align(staged), target.matching(staged), target.key
                ),
                checksum,
            )
    return LoadResult(
        *violations, accepted=True, n_inserted=target.read([batch]).count()
    )
