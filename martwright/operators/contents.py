"""Row fingerprints and batch checksums, independent of row order and source (file, table or stream)."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.batches import in_batches
from martwright.functions.columns import fingerprint
from martwright.functions.missing import marker_to_null
from martwright.functions.numbers import finite
from martwright.operators.joins import lookup_join
from martwright.schemas import DELTA_DATE, POSITION, Extract

FINGERPRINT_COL = "print"
EMPTY_CHECKSUM = "0"


def row_fingerprint(extract: Extract) -> Column:
    """Hash a raw row's business fields after normalizing missing values and line endings."""
    normalizers = {
        "string": lambda name: F.replace(marker_to_null(name), F.lit("\r")),
        "double": finite,
    }
    return fingerprint(
        normalizers.get(dtype, F.col)(name) for name, dtype in extract.fields.items()
    ).alias(FINGERPRINT_COL)


def content_of(prints: DataFrame) -> str:
    """Compute a checksum from the row count and the fingerprints, summed in 32-bit halves to avoid overflow."""
    return prints.agg(_content()).first()[0]


def compute_batch_checksums(
    df: DataFrame, extract: Extract, batch_dates: Iterable[date | None]
) -> dict[date | None, str]:
    """Compute the :func:`content_of` checksum for each of ``batch_dates`` in a single scan."""
    checksums = dict.fromkeys(batch_dates, EMPTY_CHECKSUM)
    if checksums:
        fingerprints = df.filter(in_batches(checksums)).select(
            DELTA_DATE, row_fingerprint(extract)
        )
        checksums |= dict(fingerprints.groupBy(DELTA_DATE).agg(_content()).collect())
    return checksums


def row_count(checksum: str) -> int:
    """Return the row count encoded in a checksum."""
    return int(checksum.partition("-")[0])


def filter_new_rows(
    df: DataFrame, extract: Extract, seen_fingerprints: DataFrame
) -> DataFrame:
    """Drop previously seen raw rows. A fingerprint seen ``n`` times removes the first ``n`` matching rows."""
    seen_counts = seen_fingerprints.groupBy(FINGERPRINT_COL).agg(
        F.count("*").alias("_seen")
    )
    joined_df = lookup_join(
        df.select("*", row_fingerprint(extract)), seen_counts, FINGERPRINT_COL
    )
    # Duplicates of an unseen row need no ranking, so also partition them by position to avoid skew.
    duplicate_window = Window.partitionBy(
        FINGERPRINT_COL, F.when(F.isnull("_seen"), F.col(POSITION))
    ).orderBy(POSITION)
    ranked_df = joined_df.withColumn("_copy", F.row_number().over(duplicate_window))
    return ranked_df.filter("_seen IS NULL OR _copy > _seen").select(*df.columns)


def _content() -> Column:
    sum_exprs = [
        f"hex(sum(shiftright({half}, 32)))"
        for half in (FINGERPRINT_COL, f"shiftleft({FINGERPRINT_COL}, 32)")
    ]
    return F.expr(f"concat_ws('-', count(*), {', '.join(sum_exprs)})")
