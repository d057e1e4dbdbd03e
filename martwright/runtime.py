"""Session setup, shared scratch storage and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.files import Location, OwnedFolder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

TABLE_CODEC = "zstd"
"""Compression codec for ID-heavy Parquet files, which Spark's default codec barely compresses."""

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads run the same plans for every batch. These two settings let them reuse generated code, even when streaming.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scratch_scopes: list[ExitStack] = []
_application_folders: dict[tuple[str, str], str] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("martwright").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Name a fresh folder in the shared space that ``spark.checkpoint.dir`` points to.

    A session without that setting uses its SQL warehouse folder, which executors share too. Whatever is left in
    the application's scratch folders is removed when it ends.
    """
    context = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    if (context.applicationId, root) not in _application_folders:
        app_folder = OwnedFolder(Location(spark, root), "martwright")
        app_folder.discard_at_exit()
        _application_folders[context.applicationId, root] = app_folder.uri
    folder = OwnedFolder(
        Location(spark, _application_folders[context.applicationId, root]), label
    )
    return _scratch_scopes[-1].enter_context(folder) if _scratch_scopes else folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created by any thread during the ``with`` block.

    A job's result may still read its scratch data, so it must be saved or shown inside the block.
    """
    with ExitStack() as stack:
        _scratch_scopes.append(stack)
        stack.callback(_scratch_scopes.remove, stack)
        yield


def path_or_scratch(spark: SparkSession, path: str | None, label: str) -> str:
    """Return ``path``, or a new scratch path if none is given, as in a trial run."""
    return path or scratch_folder(spark, label).uri


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a scratch folder that is deleted when the ``with`` block exits."""
    with scratch_folder(spark, label) as folder:
        yield folder


def materialize(
    df: DataFrame,
    folder: Location | None = None,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "table")
    df.write.partitionBy(*partition_by).parquet(folder.uri, compression=codec)
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
