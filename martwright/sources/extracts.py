"""Readers for the raw extracts that every job takes as input."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.batches import INITIAL, batch_label, format_batch_name
from martwright.operators.cleaning import conform_to_schema
from martwright.operators.contents import EMPTY_CHECKSUM, compute_batch_checksums
from martwright.operators.joins import lookup_join
from martwright.operators.rows import top_n_per_group, union_all
from martwright.runtime import (
    TABLE_CODEC,
    materialize,
    scratch_folder,
    create_small_dataframe,
    temporary_folder,
)
from martwright.schemas import DELTA_DATE, GAZETTEER, POSITION, Columns, Extract, to_ddl
from martwright.sources.csv import DEFAULT_FORMAT, CsvFormat, read_csv, read_header
from martwright.sources.files import Location

_SUFFIXES = (".parquet", ".csv", ".json")


class Extracts:
    """Reads extracts with their declared schemas from ``<folder>/<name>.parquet``, ``.csv`` or ``.json``.

    Each path may be a single file or a folder of files. ``file_names`` overrides the file name per extract name,
    and ``given`` supplies DataFrames for extracts stored elsewhere. The gazetteer is optional: without one,
    place lookups return no matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        csv_format: CsvFormat = DEFAULT_FORMAT,
        file_names: dict[str, str] | None = None,
        given: dict[Extract, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.csv_format = csv_format
        self.file_names = file_names or {}
        self._opened = dict(given or {})

    def read(self, extract: Extract) -> DataFrame:
        """Return an extract's rows across all batches."""
        if extract not in self._opened:
            self._opened[extract] = self._open(extract)
        return self._opened[extract]

    def check(self, extract: Extract) -> None:
        """Raise if a Parquet extract lacks a field or its position column, which would otherwise be read as null."""
        path = self._find(extract)
        if path and not path.endswith((".csv", ".json")):
            required = [name for name in extract.columns if name != DELTA_DATE]
            _require_columns(required, self.spark.read.parquet(path).columns, path)

    def fields(self, extract: Extract) -> DataFrame:
        """Return all rows without the position and batch columns."""
        return self.read(extract).select(*extract.fields)

    def batch(self, extract: Extract, day: date | None) -> DataFrame:
        """Return the rows that arrived on ``day``, or the initial extract if ``day`` is None."""
        df = self.read(extract)
        if not extract.has_deltas:
            return df.limit(0) if day else df
        return df.filter(
            F.col(DELTA_DATE) == day if day else F.col(DELTA_DATE).isNull()
        )

    def initial(self, extract: Extract) -> DataFrame:
        """Return the rows of the initial extract."""
        return self.batch(extract, None)

    def preview(self, extract: Extract, n_rows: int) -> DataFrame:
        """Return the first ``n_rows`` per ``batch`` with their ``row_no``, in file order or by key if unordered."""
        df = self.read(extract).withColumn(
            "batch", batch_label() if extract.has_deltas else F.lit(INITIAL)
        )
        columns = [name for name in extract.columns if name != DELTA_DATE]
        return top_n_per_group(df, ["batch"], n_rows, order_by=columns[0]).select(
            "batch", "row_no", *columns
        )

    def delta_days(self, *extracts: Extract) -> list[date]:
        """Return the sorted, distinct delta dates across the extracts."""
        days = (
            union_all(self.read(extract).select(DELTA_DATE) for extract in extracts)
            .dropna()
            .distinct()
        )
        return sorted(day for (day,) in days.collect())

    def pending_days(
        self,
        processed: Mapping[str, Collection[str]],
        *extracts: Extract,
        since: date = date.min,
    ) -> list[date | None]:
        """Return the dates of new or changed batches, with the initial extract (None) ordered first.

        ``processed`` maps batch names to their known checksums; checksums of multiple extracts are joined with '+'.
        Processed batches before ``since`` are not read again, and those with no rows in this source are skipped.
        """
        days = [None, *self.delta_days(*extracts)]
        days_to_check = [
            day
            for day in days
            if format_batch_name(day) in processed and (day or date.min) >= since
        ]
        per_extract = [
            compute_batch_checksums(self.read(extract), extract, days_to_check)
            for extract in extracts
        ]

        def has_changed(day: date | None) -> bool:
            checksums = [
                checksum_by_day.get(day, EMPTY_CHECKSUM)
                for checksum_by_day in per_extract
            ]
            return (
                set(checksums) != {EMPTY_CHECKSUM}
                and "+".join(checksums) not in processed[format_batch_name(day)]
            )

        return [
            day
            for day in days
            if format_batch_name(day) not in processed or has_changed(day)
        ]

    @contextmanager
    def batches(
        self, extract: Extract, days: Sequence[date | None]
    ) -> Iterator[dict[date | None, DataFrame]]:
        """Yield a mapping from each of ``days`` to its batch, for repeated reads within the ``with`` block.

        The deltas are staged in a single scan. Otherwise every pass over a batch would scan the whole extract.
        """
        if days:
            self.check(extract)
        with temporary_folder(self.spark, "deltas") as folder:
            deltas = self.read(extract).filter(
                F.col(DELTA_DATE).isin([day for day in days if day])
            )
            if any(days):
                deltas = materialize(
                    deltas, folder, partition_by=[DELTA_DATE], codec=TABLE_CODEC
                )
            yield {
                day: (
                    deltas.filter(F.col(DELTA_DATE) == day)
                    if day
                    else self.initial(extract)
                )
                for day in days
            }

    def _find(self, extract: Extract) -> str | None:
        """Resolve an extract's path. Return None only if the optional gazetteer is absent."""
        override = self.file_names.get(extract.name)
        names = (
            [override] if override else [extract.name + suffix for suffix in _SUFFIXES]
        )
        path = next(
            (file.uri for name in names if (file := self.folder / name).exists()), None
        )
        if path is None and (override or extract is not GAZETTEER):
            raise FileNotFoundError(f"{self.folder.uri} has no {' or '.join(names)}")
        return path

    def _open(self, extract: Extract) -> DataFrame:
        path = self._find(extract)
        if path is None:
            return create_small_dataframe(self.spark, [], to_ddl(extract.columns))
        if path.endswith(".csv"):
            return read_csv_extract(self.spark, path, extract, self.csv_format)
        if path.endswith(".json"):
            return _stage_with_positions(
                read_json_document(self.spark, path, extract.fields).withColumns(
                    _piece()
                ),
                extract,
            )
        return self.spark.read.schema(to_ddl(extract.columns)).parquet(path)


Source = Extracts | str
"""A job's input: the path to a folder of extracts, or a configured :class:`Extracts` instance."""


def open_extracts(spark: SparkSession, source: Source) -> Extracts:
    """Normalize a :data:`Source` to an :class:`Extracts` instance."""
    return source if isinstance(source, Extracts) else Extracts(spark, source)


def read_json_document(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the declared fields from a JSON array of objects, which may span multiple lines."""
    return spark.read.schema(to_ddl(columns)).json(
        path, multiLine=True, mode="FAILFAST"
    )


def read_csv_extract(
    spark: SparkSession,
    path: str,
    extract: Extract,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    scratch: Location | None = None,
) -> DataFrame:
    """Read an extract from CSV, matching columns by name. Extra columns are ignored; a missing field is an error.

    The CSV is parsed once and staged, in ``scratch`` if given. If the files have no position column, positions are
    assigned in record order.
    """
    header = read_header(spark, path, csv_format)
    _require_columns(extract.fields, header, path)
    columns = {name: extract.columns.get(name, "string") for name in header}
    return _stage_with_positions(
        read_csv(spark, path, columns, csv_format, origin=_piece()), extract, scratch
    )


def _require_columns(required: Iterable[str], actual: Sequence[str], path: str) -> None:
    if missing := [name for name in required if name not in actual]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _piece() -> dict[str, Column]:
    """Return the metadata columns that identify a row's file split."""
    return {
        "_file": F.col("_metadata.file_path"),
        "_offset": F.col("_metadata.file_block_start"),
    }


def _stage_with_positions(
    rows: DataFrame, extract: Extract, scratch: Location | None = None
) -> DataFrame:
    """Stage rows read directly from text files, assigning positions by file name and then record order.

    Records get consecutive IDs within each file split. The IDs are materialized so that they cannot change, then
    offset by the row counts of the preceding splits. The unpartitioned window only processes one row per split.
    """
    scratch = scratch or scratch_folder(rows.sparkSession, extract.name)
    if POSITION in rows.columns or not extract.ordered:
        return materialize(
            conform_to_schema(rows, extract.columns), scratch, codec=TABLE_CODEC
        )
    split_cols = list(_piece())
    staged = materialize(
        rows.withColumn("_number", F.monotonically_increasing_id()),
        scratch / "rows",
        codec=TABLE_CODEC,
    )
    split_stats = staged.groupBy(*split_cols).agg(
        F.count("*").alias("size"), F.min("_number").alias("first")
    )
    id_offset = (
        F.sum("size").over(Window.orderBy(*split_cols)) - F.col("size") - F.col("first")
    )
    id_offsets = materialize(
        split_stats.select(*split_cols, id_offset.alias("_shift")), scratch / "shifts"
    )
    joined = lookup_join(staged, id_offsets, split_cols)
    return conform_to_schema(
        joined.withColumn(POSITION, F.col("_number") + F.col("_shift")), extract.columns
    )
