"""Read and write RFC 4180 CSV files: UTF-8, a header row, quotes escaped by doubling, and no backslash escapes.

An empty field is null and a quoted empty field is an empty string, so tables round-trip without loss.
Records may end in CRLF or LF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.missing import marker_to_null
from martwright.functions.times import TIME_FORMAT
from martwright.operators.rows import union_all
from martwright.schemas import Columns, to_ddl
from martwright.sources.files import Location
from martwright.sources.versions import latest_version, write_version

# By default, a file stream ignores files modified more than a week before the newest one.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_DIALECT_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_LOSSLESS_OPTIONS = {
    # Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel is not valid text.
    "nullValue": "\uffff\ufffe",
    # The default is NUL, which causes NUL characters to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
_SPARK_TYPES = {
    "empty": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}


@dataclass(frozen=True)
class CsvFormat:
    """Options for reading CSV files.

    ``multiline`` allows line breaks in quoted fields, but each file is then read by a single task. By default it is
    detected per table with a parallel scan; streaming reads cannot scan ahead, so they enable it.
    ``markers_as_null`` treats markers such as 'NA' as null in string columns too; other columns always do.
    ``record_end`` sets the line separator (LF or CRLF) for streaming reads. Batch reads detect it per file.
    """

    multiline: bool | None = None
    markers_as_null: bool = False
    record_end: str | None = None

    def options(self) -> dict:
        """Return Spark reader options that fail on a malformed record or a header that does not match the schema."""
        strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
        return (
            _DIALECT_OPTIONS
            | _LOSSLESS_OPTIONS
            | strict_options
            | {"multiLine": self.multiline is not False}
        )

    def typed(self, df: DataFrame, columns: Columns) -> DataFrame:
        """Cast columns that were read as strings to their declared types."""
        cols_to_cast = [
            name
            for name, dtype in columns.items()
            if dtype != "string" or self.markers_as_null
        ]
        return df.withColumns(
            {
                name: marker_to_null(f"`{name}`").cast(columns[name])
                for name in cols_to_cast
            }
        )


DEFAULT_FORMAT = CsvFormat()


def read_header(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> list[str]:
    """Return the column names of a CSV file or a folder of CSV files."""
    return _read_untyped(spark, path, csv_format).columns


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    origin: dict[str, Column] | None = None,
) -> DataFrame:
    """Read CSV files with a declared schema, validating each file's header against it.

    ``origin`` adds columns from the files' ``_metadata``.
    """

    def read(**options) -> DataFrame:
        return (
            spark.read.schema(_to_string_schema(columns))
            .options(**csv_format.options() | options)
            .csv(path)
        )

    multiline = (
        _has_multiline_records(spark, path)
        if csv_format.multiline is None
        else csv_format.multiline
    )
    if not multiline:
        dfs = [read(multiLine=False)]
    elif crlf_files := _files_with_crlf(spark, path):
        # Set lineSep explicitly, since auto-detection also normalizes line endings inside quoted fields.
        has_crlf = F.col("_metadata.file_path").isin(crlf_files)
        dfs = [
            read(lineSep="\r\n").filter(has_crlf),
            read(lineSep="\n").filter(~has_crlf),
        ]
    else:
        dfs = [read(lineSep="\n")]
    return csv_format.typed(
        union_all(df.withColumns(origin or {}) for df in dfs), columns
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    columns: Columns,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Stream CSV files as they arrive anywhere under a folder, parsing them like :func:`read_csv`.

    Streaming reads cannot inspect files in advance. For CRLF files, set ``csv_format.record_end``; otherwise a CRLF
    inside a quoted field is read as LF.
    """
    reader = spark.readStream.schema(_to_string_schema(columns)).options(
        **csv_format.options(), **FILE_STREAM_OPTIONS
    )
    if csv_format.record_end:
        reader = reader.option("lineSep", csv_format.record_end)
    return csv_format.typed(reader.csv(path), columns)


def count_records(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> int:
    """Count the records in CSV files of any schema."""
    return _read_untyped(spark, path, csv_format).count()


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> None:
    """Write CSV files to a new folder, preserving whitespace and compressing with ``codec`` if given."""
    no_trim = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer = df.write.options(
        **_DIALECT_OPTIONS, **no_trim, timestampNTZFormat=TIME_FORMAT
    ).partitionBy(*partition_by)
    writer.csv(path, compression=codec)


def export_csv_once(df: DataFrame, path: str) -> bool:
    """Export ``df`` unless ``path`` already contains a completed export. Return whether it was written.

    Partial output from an interrupted export is ignored and never read.
    """
    folder = Location(df.sparkSession, path)
    if latest_version(folder):
        return False
    write_version(folder, lambda target: write_csv(df, target))
    return True


def read_export(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the completed export written by :func:`export_csv_once`."""
    version = latest_version(Location(spark, path))
    if version is None:
        raise FileNotFoundError(f"no finished export in {path}")
    return read_csv(spark, version.uri, columns)


def infer_types(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Infer each column's narrowest type and count its non-missing values in one full scan.

    The types are 'empty', 'boolean', 'integer' (64-bit), 'decimal' and 'text'. Unlike Spark's schema inference,
    this allows any missing-value marker in a numeric column.
    """
    names = read_header(spark, path, csv_format)
    raw_df = read_csv(spark, path, dict.fromkeys(names, "string"), csv_format)
    cells = raw_df.select(F.posexplode(F.array("*")).alias("index", "field"))
    field = F.col("field")
    cell_type = (
        F.when(marker_to_null(field).isNull(), None)
        .when(
            field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull(),
            "integer",
        )
        .when(field.rlike(_DECIMAL_PATTERN), "decimal")
        .when(field.rlike(_BOOLEAN_PATTERN), "boolean")
        .otherwise("text")
    )
    all_cols = spark.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS index", "string(NULL) AS kind"
    )
    type_counts = (
        cells.select("index", cell_type.alias("kind"))
        .unionByName(all_cols)
        .groupBy("index", "kind")
        .count()
    )
    inferred_type = (
        F.when(F.count("kind") == 0, "empty")
        .when(F.count("kind") == 1, F.max("kind"))
        .when(F.bool_and(F.col("kind").isin("integer", "decimal")), "decimal")
        .otherwise("text")
    )
    n_filled = F.sum(F.when(F.col("kind").isNull(), 0).otherwise(F.col("count")))
    column_stats = type_counts.groupBy("index").agg(
        inferred_type.alias("inferred_type"), n_filled.alias("n_filled")
    )
    return column_stats.select(
        F.lit(names)[F.col("index")].alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        "inferred_type",
        "n_filled",
    )


def read_csv_inferred(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read CSV files with the schema inferred by :func:`infer_types`, at the cost of an extra scan."""
    inferred = sorted(
        infer_types(spark, path, csv_format).collect(),
        key=lambda column: column.column_position,
    )
    columns = {
        column.column_name: _SPARK_TYPES[column.inferred_type] for column in inferred
    }
    return read_csv(spark, path, columns, csv_format)


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any record spans multiple lines, as indicated by a line with an odd number of quotes."""
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def _files_with_crlf(spark: SparkSession, path: str) -> list[str]:
    """Return the files whose header ends in CRLF. Only the first split of each file is read."""
    first_splits = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    headers = first_splits.groupBy("_metadata.file_path").agg(
        F.first(F.col("value").endswith("\r")).alias("crlf")
    )
    return [row.file_path for row in headers.filter("crlf").collect()]


def _read_untyped(spark: SparkSession, path: str, csv_format: CsvFormat) -> DataFrame:
    return spark.read.options(
        **_DIALECT_OPTIONS, multiLine=csv_format.multiline is not False
    ).csv(path)


def _to_string_schema(columns: Columns) -> str:
    return to_ddl(dict.fromkeys(columns, "string"))
