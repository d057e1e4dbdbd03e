"""Helpers for building small test inputs and comparing results against DuckDB."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from functools import partial
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.runtime import run_concurrently
from martwright.schemas import EXTRACTS, POSITION, Extract

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


def get_sample_folder(name: str) -> str:
    """Return the path to a folder of sample extracts, such as 'sf0.01'."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_extract_table(extract: Extract, rows: list[dict]) -> pa.Table:
    """Build an Arrow table for an extract. Omitted fields are null, and source positions default to list order."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in extract.columns.items()}
    )
    return pa.Table.from_pylist(
        [{POSITION: 10 * index} | row for index, row in enumerate(rows)], schema
    )


def write_extracts(folder: Path, **rows: list[dict]) -> str:
    """Write every extract to ``folder`` as Parquet; omitted extracts are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for extract in EXTRACTS:
        pq.write_table(
            make_extract_table(extract, rows.get(extract.name, [])),
            folder / f"{extract.name}.parquet",
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL on a folder of extracts."""
    with duckdb.connect() as connection:
        for extract in EXTRACTS:
            connection.sql(
                f"CREATE TABLE {extract.name} AS FROM '{folder}/{extract.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic sort order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, sql: str, folders: Iterable[str]
) -> None:
    """Assert that a job matches its reference SQL, checking the extract folders concurrently."""

    def check_folder(folder: str) -> None:
        try:
            assert_matches_sql(job(spark, folder), sql, folder)
        except Exception as error:
            error.add_note(f"on the extracts in {folder}")
            raise

    run_concurrently(spark, [partial(check_folder, folder) for folder in folders])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, for detecting writes."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in folder.rglob("*")
        if file.is_file()
    }


def write_csv_file(
    path: Path, columns: Iterable[str], rows: list[dict], line_terminator: str = "\r\n"
) -> None:
    """Write a CSV file as an upstream system would, with quoted strings and nulls as empty fields."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        dialect = {"quoting": csv.QUOTE_STRINGS, "lineterminator": line_terminator}
        writer = csv.DictWriter(
            file, list(columns), restval=None, extrasaction="ignore", **dialect
        )
        writer.writeheader()
        writer.writerows(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]
