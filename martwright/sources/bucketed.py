"""Parquet tables bucketed by a join key, which speeds up joins much as an index does in a relational database."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import HOT_KEY_COL, flag_existing_keys
from martwright.runtime import (
    TABLE_CODEC,
    materialize,
    create_small_dataframe,
    quote_sql_string,
)
from martwright.schemas import POSITION, Columns, to_ddl
from martwright.sources.files import Location

APART = "apart"
ROWS_PER_BUCKET = 500_000

# Smaller buckets do not justify the overhead of a separate task and file.
_FEWEST_ROWS_PER_BUCKET = 10_000
# Buckets may grow to this multiple of their target size before the table is rewritten.
_MAX_GROWTH = 4
# The hot key threshold as a fraction of a full bucket, and as a row count in the sample. Neither affects results.
_HOT_SHARE = 0.2
_HOT_SIGHTINGS = 100


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a bucket count for ``n_rows`` rows. Smaller tables get smaller buckets to keep all cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _FEWEST_ROWS_PER_BUCKET
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(1, parallelism, math.ceil(n_rows / ROWS_PER_BUCKET)), max_buckets)


def hot_key_threshold() -> float:
    """Return the row count at which a key is considered hot and its facts are stored separately."""
    return _HOT_SHARE * ROWS_PER_BUCKET


class BucketedFacts(NamedTuple):
    """A fact table with a non-unique key, split into bucketed rows (``ordinary``) and null or hot keys (``apart``)."""

    key: str
    n_buckets: int
    ordinary: DataFrame
    apart: DataFrame

    def add_totals(self, rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
        """Sum each measure by key and left-join the totals to ``rows``. Keys without values get null.

        If ``rows`` is bucketed the same way, only the partial sums of the hot keys are shuffled.
        """

        def sum_by_key(df: DataFrame, suffix: str) -> DataFrame:
            sums = [
                F.sum(measure).alias(name + suffix)
                for name, measure in measures.items()
            ]
            return df.groupBy(self.key).agg(*sums)

        hot_totals = sum_by_key(self.apart, APART).repartition(self.n_buckets, self.key)
        joined = rows.join(sum_by_key(self.ordinary, ""), self.key, "left").join(
            hot_totals, self.key, "left"
        )
        totals = [
            F.coalesce(F.col(name) + F.col(name + APART), name, name + APART).alias(
                name
            )
            for name in measures
        ]
        return joined.select(*rows.columns, *totals)


class BucketLayout:
    """The layout of an incrementally loaded Parquet table in ``folder``, bucketed by ``key``.

    Batches can be joined to the table without shuffling the stored data. A new table uses ``count`` buckets if
    given, and is otherwise sized from its first batch. Changing the count requires a rewrite into another folder.
    """

    def __init__(self, folder: Location, key: str, count: int | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.key = key
        self._file = folder / "_buckets"
        self.count = int(self._file.read_text()) if self._file.exists() else count

    def fit(self, rows: DataFrame) -> int:
        """Return the bucket count, initializing it from the size of ``rows`` if it is not set yet."""
        self.count = self.count or bucket_count(self.spark, rows.count())
        return self.count

    def can_hold(self, n_rows: int) -> bool:
        """Return whether a table of ``n_rows`` rows stays within the bucket growth limit."""
        return not self.count or n_rows <= self.count * ROWS_PER_BUCKET * _MAX_GROWTH

    def record(self) -> None:
        """Save the bucket count for later runs. Must be called before the table's first data file is written."""
        if not self._file.exists():
            self._file.write_text(str(self.count))

    def clause(self) -> str:
        """Return the bucketing clause for ``CREATE TABLE``, or an empty string if the count is not set yet."""
        return (
            f"CLUSTERED BY (`{self.key}`) INTO {self.count} BUCKETS"
            if self.count
            else ""
        )

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, shuffling only if needed. Keys must not be skewed."""
        return rows.repartition(self.fit(rows), self.key)

    def align_facts(
        self, rows: DataFrame, n_rows: int, scratch: Location | None = None
    ) -> DataFrame:
        """Repartition like :meth:`align`, but allow skewed keys. ``n_rows`` is the approximate row count.

        Rows with null or hot keys are flagged in ``APART`` and salted across tasks. The result must be written with
        ``APART`` as a partition column. Hot keys are detected by sampling unless ``rows`` has ``HOT_KEY_COL``.
        """
        key = F.col(self.key)
        threshold = hot_key_threshold()
        flagged = rows.withColumn(APART, key.isNull())
        if HOT_KEY_COL in rows.columns:
            flagged = rows.withColumn(APART, F.col(HOT_KEY_COL) | key.isNull()).drop(
                HOT_KEY_COL
            )
        elif n_rows >= threshold:
            fraction = min(1.0, _HOT_SIGHTINGS / threshold)
            sample_counts = (
                rows.select(key).sample(fraction, seed=0).groupBy(key).count()
            )
            hot_keys = materialize(
                sample_counts.filter(F.col("count") >= fraction * threshold), scratch
            )
            flagged = flag_existing_keys(rows, hot_keys, self.key, APART).withColumn(
                APART, F.col(APART) | key.isNull()
            )
        salt = F.when(
            F.col(APART),
            F.pmod(F.xxhash64(POSITION), F.lit(n_rows // ROWS_PER_BUCKET + 1)),
        )
        return flagged.repartition(self.fit(rows), F.concat_ws("#", key, salt))

    def write(
        self, aligned_df: DataFrame, target: Location, *partition_by: str
    ) -> None:
        """Write bucketed files to a new folder that is inside the table's folder or can be moved there."""
        with self._catalog_entry() as name:
            writer = aligned_df.write.bucketBy(self.count, self.key).partitionBy(
                *partition_by
            )
            writer.saveAsTable(
                name, format="parquet", path=target.qualified(), compression=TABLE_CODEC
            )

    def read(
        self, columns: Columns, subfolders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table's files across all writes, or only those in ``subfolders`` if given."""
        if not (self.folder.exists() if subfolders is None else subfolders):
            return create_small_dataframe(self.spark, [], to_ddl(columns))
        pattern = "/{" + ",".join(subfolders) + "}" if subfolders else ""
        with self._catalog_entry() as name:
            self.spark.sql(
                external_table_ddl(
                    name, columns, self.folder.qualified() + pattern, self.clause()
                )
            )
            return self.spark.table(name)

    def read_facts(self, columns: Columns) -> BucketedFacts:
        """Read facts laid out by :meth:`align_facts`. Files of null and hot keys use a regular, splittable scan."""
        if not self.folder.exists():
            return BucketedFacts(
                self.key, self.count or 1, self.read(columns), self.read(columns)
            )
        is_skewed = F.col("_metadata.file_path").contains(f"/{APART}=true/")
        df = self.spark.read.schema(to_ddl(columns)).parquet(
            self.folder.uri, recursiveFileLookup=True
        )
        return BucketedFacts(
            self.key,
            self.count or 1,
            self.read(columns).filter(~is_skewed),
            df.filter(is_skewed),
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps the files.
        """
        name = f"martwright_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def external_table_ddl(
    name: str, columns: Columns, path: str, layout_clause: str = ""
) -> str:
    """Build the DDL for an external table over all Parquet files under ``path``."""
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet OPTIONS (recursiveFileLookup true) "
        f"{layout_clause} LOCATION {quote_sql_string(path)}"
    )
