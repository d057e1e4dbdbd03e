"""Versioned outputs that are replaced without overwriting existing files.

Each write goes to a new numbered subfolder and is committed by writing a marker file last. Readers use the highest
committed version, so a failed write leaves the previous version readable. Cleanup of superseded versions is left to
the storage retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from martwright.operators.joins import distinct_keys, hint_hash_join
from martwright.runtime import create_small_dataframe
from martwright.schemas import Columns, to_ddl
from martwright.sources.bucketed import BucketLayout
from martwright.sources.files import Location

_VERSION_PREFIX = "version="
_FINISHED = "_FINISHED"

MAX_UNCOMPACTED_BATCHES = 16


def write_version(
    folder: Location, write_fn: Callable[[str], None], note: str = ""
) -> Location:
    """Call ``write_fn`` with the path of a new version, then commit it with a marker file containing ``note``."""
    version = (
        folder / f"{_VERSION_PREFIX}{max(_list_version_numbers(folder), default=0) + 1}"
    )
    write_fn(version.uri)
    (version / _FINISHED).write_text(note)
    return version


def latest_version(folder: Location) -> Location | None:
    """Return the latest committed version, or None if there is none."""
    versions = (
        folder / f"{_VERSION_PREFIX}{number}"
        for number in sorted(_list_version_numbers(folder), reverse=True)
    )
    return next(
        (version for version in versions if (version / _FINISHED).exists()), None
    )


def _list_version_numbers(folder: Location) -> list[int]:
    return [
        int(child.name.removeprefix(_VERSION_PREFIX))
        for child in folder.children()
        if child.name.startswith(_VERSION_PREFIX)
    ]


class BatchTable:
    """A Parquet table with one partition per batch. Batch writes are atomic, and rewriting a batch replaces it."""

    def __init__(self, folder: Location, columns: Columns, partition: str = "batch"):
        self.folder = folder
        self.columns = columns
        self.partition = partition

    def has(self, batch: str) -> bool:
        return latest_version(self._folder_of(batch)) is not None

    def batches(self) -> list[str]:
        """Return the names of the committed batches in lexicographic order."""
        return list(filter(self.has, self._started()))

    def last(self) -> str | None:
        """Return the name of the last committed batch without checking earlier ones."""
        return next(filter(self.has, reversed(self._started())), None)

    def notes(self) -> dict[str, str]:
        """Return each batch's commit note, which may for example identify its source content."""
        return {
            batch: (self._current(batch) / _FINISHED).read_text()
            for batch in self.batches()
        }

    def write(self, batch: str, df: DataFrame, note: str = "") -> None:
        write_version(
            self._folder_of(batch),
            partial(self._write_files, df.select(*self.columns)),
            note,
        )

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch name in the partition column."""
        spark = self.folder.spark
        schema = to_ddl(self.columns | {self.partition: "string"})
        paths = [
            self._current(batch).uri
            for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.uri)
            .parquet(*paths)
            .drop("version")
        )

    def read_last(self) -> DataFrame:
        """Read the last batch. Intended for tables in which each batch is a full snapshot."""
        return self.read(filter(None, [self.last()])).drop(self.partition)

    def _started(self) -> list[str]:
        prefix = f"{self.partition}="
        return [
            child.name.removeprefix(prefix)
            for child in self.folder.children()
            if child.name.startswith(prefix)
        ]

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _folder_of(self, batch: str) -> Location:
        return self.folder / f"{self.partition}={batch}"

    def _current(self, batch: str) -> Location:
        version = latest_version(self._folder_of(batch))
        if version is None:
            raise FileNotFoundError(f"{self.folder.uri} has no batch {batch}")
        return version


class KeyedTable(BatchTable):
    """A :class:`BatchTable` bucketed by ``key``, which is unique within each batch.

    :meth:`fold` compacts old batches into a base, so that reading by key opens a bounded number of folders.
    """

    def __init__(
        self, folder: Location, key: str, columns: Columns, partition: str = "batch"
    ):
        super().__init__(folder, columns, partition)
        self.key = key
        self._open_base()

    def has(self, batch: str) -> bool:
        return batch in self.folded or super().has(batch)

    def notes(self) -> dict[str, str]:
        return self.folded | {
            batch: (self._current(batch) / _FINISHED).read_text()
            for batch in self._unfolded()
        }

    def read_by_key(self, without: str | None = None) -> DataFrame:
        """Read all but the uncompacted batch ``without``, bucketed to join or group on the key without a shuffle."""
        versions = [
            self._current(batch) for batch in self._unfolded() if batch != without
        ]
        subpaths = [
            version.uri.removeprefix(f"{self.folder.uri}/")
            for version in [self._base, *versions]
            if version
        ]
        return self.buckets.read(self.columns, subpaths)

    def matching(self, df: DataFrame, without: str | None = None) -> DataFrame:
        """Semi-join :meth:`read_by_key` with the keys in ``df``, without shuffling or sorting the stored rows."""
        keys_df = self.buckets.align(distinct_keys(df, self.key))
        return self.read_by_key(without).join(
            hint_hash_join(keys_df, df.count(), self.buckets.count),
            self.key,
            "left_semi",
        )

    def fold(
        self, before: str, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact existing batches into a new base ahead of the new batch ``before``, if enough have accumulated.

        ``reduce_fn`` selects the rows to keep. The base's bucket count is sized to its data and reused by later batches.
        """
        if self.has(before) or len(self._unfolded()) < MAX_UNCOMPACTED_BATCHES:
            return
        compacted_df = reduce_fn(self.read_by_key())

        def write_base(path: str) -> None:
            layout = BucketLayout(Location(self.folder.spark, path), self.key)
            layout.write(layout.align(compacted_df), layout.folder)
            layout.record()

        write_version(self.folder / "base", write_base, json.dumps(self.notes()))
        self._open_base()

    def _open_base(self) -> None:
        self._base = latest_version(self.folder / "base")
        self.folded: dict[str, str] = (
            json.loads((self._base / _FINISHED).read_text()) if self._base else {}
        )
        self.buckets = BucketLayout(self.folder, self.key)
        if self._base:
            self.buckets.count = BucketLayout(self._base, self.key).count

    def _unfolded(self) -> list[str]:
        return [batch for batch in self.batches() if batch not in self.folded]

    def _write_files(self, df: DataFrame, path: str) -> None:
        aligned_df = self.buckets.align(df)
        self.buckets.record()
        self.buckets.write(aligned_df, Location(self.folder.spark, path))
