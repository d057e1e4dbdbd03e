"""Tests for file and database I/O: lossless round trips and state after a failure."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martwright import runtime
from martwright.operators.cleaning import (
    normalize_missing,
    nullify_non_finite,
    parse_timestamps,
)
from martwright.schemas import (
    GAZETTEER,
    RAW_ITEMS,
    RAW_ORDERS,
    RAW_REVIEWS,
    RAW_SELLERS,
    RAW_STATES,
)
from martwright.sources import csv
from martwright.sources.extracts import Extracts
from martwright.sources.files import Location
from martwright.sources.versions import BatchTable, KeyedTable
from martwright.streaming.files import start
from martwright.warehouse import exchange
from tests.support import get_file_mtimes, collect_sorted_rows, write_csv_file


def inject_row_failure(df, column="id"):
    """Return the same rows, but raise an error when `column` is evaluated for the row with id 3."""
    return df.withColumn(
        column,
        F.when(F.col("id") == 3, F.raise_error("broken row")).otherwise(F.col(column)),
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path):
    # Fuzz with random strings built from tokens that CSV parsers can mishandle.
    rng, tokens = random.Random(1), [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "😀",
        "\0",
        "NA",
    ]
    texts = [
        None,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)),
    ]
    rows = [(text, index, rng.choice(texts)) for index, text in enumerate(texts)]
    df = frame("first string, id int, last string", rows)
    csv.write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        csv.read_csv(spark, str(tmp_path / "out"), dict(df.dtypes))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts",
    [
        ["a\r\nb", "a\nb", "a\rb", '"\r\n', "end\r", " "],
        ['say "so", \\', " ", "", "#\0"],
    ],
)
def test_reading_external_csv_preserves_embedded_line_breaks(
    spark, tmp_path, record_end, texts
):
    rows = [{"id": index, "text": text} for index, text in enumerate([*texts, None])]
    write_csv_file(tmp_path / "in.csv", ["id", "text"], rows, record_end)
    result_df = csv.read_csv(
        spark, str(tmp_path / "in.csv"), {"id": "int", "text": "string"}
    )
    assert collect_sorted_rows(result_df) == [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_stream_with_explicit_line_ending_preserves_embedded_line_breaks(
    spark, tmp_path, record_end
):
    rows = [
        {"id": index, "text": text}
        for index, text in enumerate(["a\r\nb", "a\nb", "a\rb", None])
    ]
    (tmp_path / "in").mkdir()
    write_csv_file(tmp_path / "in" / "a.csv", ["id", "text"], rows, record_end)
    csv_format = csv.CsvFormat(record_end=record_end)
    actual = []
    stream_df = csv.stream_csv(
        spark, str(tmp_path / "in"), {"id": "int", "text": "string"}, csv_format
    )
    start(
        stream_df,
        lambda batch_df, _: actual.extend(collect_sorted_rows(batch_df)),
        str(tmp_path / "progress"),
        None,
    ).awaitTermination()
    assert actual == [tuple(row.values()) for row in rows]


def test_reads_folder_with_mixed_line_endings(spark, tmp_path):
    for name, eol in (("a.csv", "\r\n"), ("b.csv", "\n")):
        (tmp_path / name).write_bytes(
            f'text,file{eol}"x\r\ny\nz",{name}{eol}plain,{name}{eol}'.encode()
        )
    result_df = csv.read_csv(spark, str(tmp_path), {"text": "string", "file": "string"})
    assert collect_sorted_rows(result_df) == [
        (text, name) for text in ("plain", "x\r\ny\nz") for name in ("a.csv", "b.csv")
    ]


def test_orders_csv_is_splittable_but_multiline_reviews_csv_is_not(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    partition_counts = []
    for extract in (RAW_ORDERS, RAW_REVIEWS):
        rows = [
            {"order_id": str(index), "review_comment_title": "two\nlines"}
            for index in range(500)
        ]
        write_csv_file(tmp_path / f"{extract.name}.csv", extract.fields, rows)
        assert (
            Extracts(spark, str(tmp_path))
            .read(extract)
            .filter("src_pos = order_id")
            .count()
            == 500
        )
        df = csv.read_csv(spark, str(tmp_path / f"{extract.name}.csv"), extract.fields)
        partition_counts.append(df.select(F.spark_partition_id()).distinct().count())
    assert partition_counts[0] > 5 and partition_counts[1] == 1


def test_null_markers_apply_to_numeric_columns_and_optionally_to_strings(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text('zip,city\n01037,NA\nNA,"NULL"\n7, NA\n')
    schema = {"zip": "bigint", "city": "string"}
    path = str(tmp_path / "in.csv")
    assert collect_sorted_rows(csv.read_csv(spark, path, schema)) == [
        (None, "NULL"),
        (7, " NA"),
        (1037, "NA"),
    ]
    nullified_df = csv.read_csv(
        spark, path, schema, csv.CsvFormat(markers_as_null=True)
    )
    assert collect_sorted_rows(nullified_df) == [(None, None), (7, " NA"), (1037, None)]


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1,two\n"])
def test_header_mismatch_or_malformed_record_raises(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|CAST_INVALID_INPUT"):
        csv.read_csv(
            spark, str(tmp_path / "in.csv"), {"a": "int", "b": "int"}
        ).collect()


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "empty": ("empty", ["", "NA", "#N/A"]),
        "flag": ("boolean", ["true", "FALSE", "NULL"]),
        "whole": ("integer", ["+1", "-9223372036854775808", "007"]),
        "huge": ("decimal", ["1", "2", "9223372036854775808"]),
        "part.of": ("decimal", ["1", ".5", "1e-3"]),
        "mixed": ("text", ["1", "true", "0"]),
        "padded": ("text", ["1", "2", " 3"]),
    }
    records = zip(*[values for _, values in columns.values()], strict=True)
    (tmp_path / "in.csv").write_text("\n".join(map(",".join, [columns, *records])))
    actual = (
        csv.infer_types(spark, str(tmp_path / "in.csv"))
        .orderBy("column_position")
        .collect()
    )
    assert [row.column_name for row in actual] == list(columns)
    assert [row.inferred_type for row in actual] == [
        expected_type for expected_type, _ in columns.values()
    ]
    assert [row.n_filled for row in actual] == [0, 2, 3, 3, 3, 3, 3]
    typed_df = csv.read_csv_inferred(
        spark, str(tmp_path / "in.csv"), csv.CsvFormat(markers_as_null=True)
    )
    assert collect_sorted_rows(typed_df)[0] == (
        None,
        None,
        7,
        2.0**63,
        0.001,
        "0",
        " 3",
    )


def test_failed_export_is_ignored_and_completed_export_is_not_overwritten(
    spark, tmp_path
):
    df = spark.range(5).withColumn(
        "time", F.expr("TIMESTAMP_NTZ '2018-11-04 00:30:00'")
    )
    with pytest.raises(Exception, match="broken row"):
        csv.export_csv_once(inject_row_failure(df), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        csv.read_export(spark, str(tmp_path), dict(df.dtypes))

    assert csv.export_csv_once(df, str(tmp_path))
    original_mtimes = get_file_mtimes(tmp_path)
    assert not csv.export_csv_once(df.limit(1), str(tmp_path))
    assert get_file_mtimes(tmp_path) == original_mtimes
    exported_df = csv.read_export(spark, str(tmp_path), dict(df.dtypes))
    assert collect_sorted_rows(exported_df) == [
        (index, datetime(2018, 11, 4, 0, 30)) for index in range(5)
    ]


def test_rewriting_batch_overwrites_only_that_batch(spark, tmp_path):
    table = BatchTable(Location(spark, str(tmp_path)), {"id": "bigint"})
    table.write("007", spark.range(1))
    table.write("2024-01-02", spark.range(10, 12))
    table.write("2024-01-02", spark.range(20, 21))
    with pytest.raises(Exception, match="broken row"):
        table.write("007", inject_row_failure(spark.range(5)))
    assert collect_sorted_rows(table.read()) == [(0, "007"), (20, "2024-01-02")]
    assert all("batch=007" in file for file in table.read(["007"]).inputFiles())


def test_bucketed_read_skips_superseded_and_uncommitted_versions(spark, tmp_path):
    table = KeyedTable(Location(spark, str(tmp_path)), "id", {"id": "bigint"})
    assert table.read_by_key().isEmpty()
    for batch_id, key in (("a", 1), ("b", 2), ("b", 3), ("c", 4)):
        table.write(batch_id, spark.range(key, key + 1))
    (tmp_path / "batch=c" / "version=1" / "_FINISHED").unlink()
    assert collect_sorted_rows(table.read_by_key()) == [(1,), (3,)]
    assert collect_sorted_rows(table.read_by_key(without="a")) == [(3,)]
    assert not spark.catalog.listTables(pattern="martwright_*")


def test_reviews_and_items_round_trip_as_typed_csv(spark, odd, tmp_path):
    extracts = Extracts(spark, odd)
    csv.write_csv(extracts.read(RAW_REVIEWS), str(tmp_path / "reviews"))
    expected_df = parse_timestamps(
        normalize_missing(extracts.read(RAW_REVIEWS)), RAW_REVIEWS.times
    )
    assert collect_sorted_rows(
        exchange.read_reviews(spark, str(tmp_path / "reviews"))
    ) == collect_sorted_rows(expected_df)

    items_df = extracts.read(RAW_ITEMS)
    path = str(tmp_path / "items")
    assert (
        exchange.export_items(items_df, path),
        exchange.export_items(items_df.limit(1), path),
    ) == (True, False)
    exported_df = exchange.read_exported_items(spark, path).select("src_pos", "price")
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        nullify_non_finite(items_df).select("src_pos", "price")
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_extracts_resolve_columns_by_name_and_order_rows_by_file(
    spark, configure, tmp_path, multiline
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    header = ["note", *reversed(RAW_SELLERS.fields)]
    for name, zip_prefixes in (
        ("c", range(1010, 1020)),
        ("a", range(10)),
        ("b", range(10, 1010)),
    ):
        write_csv_file(
            tmp_path / "vendors.csv" / name,
            header,
            [{"seller_zip_code_prefix": n} for n in zip_prefixes],
        )
    extracts = Extracts(
        spark, str(tmp_path), csv.CsvFormat(multiline), {"raw_sellers": "vendors.csv"}
    )
    assert collect_sorted_rows(extracts.read(RAW_SELLERS)) == [
        (n, None, n, None, None) for n in range(1020)
    ]


def test_staged_delta_does_not_rescan_extract(spark, shop):
    extracts = Extracts(spark, shop)
    with extracts.batches(
        RAW_ORDERS, [None, *extracts.delta_days(RAW_ORDERS)]
    ) as batches:
        for day, batch_df in batches.items():
            assert collect_sorted_rows(batch_df) == collect_sorted_rows(
                extracts.batch(RAW_ORDERS, day)
            )
            assert any(shop in file for file in batch_df.inputFiles()) == (day is None)


def test_lookups_and_missing_inputs(spark, tmp_path):
    states_json = (
        '[\n {"id": 1, "sigla": "SP",\n "nome": "São Paulo", "regiao": {"id": 3}}\n]'
    )
    (tmp_path / "raw_states.json").write_text(states_json)
    (tmp_path / "raw_sellers.csv").write_text("seller_id\ns1\n")
    extracts = Extracts(spark, str(tmp_path))
    assert collect_sorted_rows(extracts.read(RAW_STATES)) == [("SP", "São Paulo")]
    assert extracts.read(GAZETTEER).isEmpty()
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        extracts.read(RAW_ORDERS)
    with pytest.raises(ValueError, match="seller_zip_code_prefix"):
        extracts.read(RAW_SELLERS)


def test_temporary_folder_uses_shared_storage_and_is_deleted_on_exit(spark):
    with runtime.temporary_folder(spark, "trial") as folder:
        runtime.materialize(spark.range(3), folder)
        scratch_root = (
            spark.conf.get(runtime.SCRATCH_DIR_CONFIG_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert folder.exists() and folder.uri.startswith(scratch_root)
    assert not folder.exists()


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        folder = runtime.scratch_folder(spark, "trial")
        assert runtime.materialize(outer_df, folder).count() == 3
    assert not folder.exists()
    assert outer_df.count() == 3
