"""Remove boilerplate lines that appear on many sites, such as cookie notices, share buttons and syndicated footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    bind,
    column,
    text_key,
    make_unique_column_name,
    with_struct_fields,
)
from martwright.llm.sieve import sparse_lookup
from martwright.operators.joins import lookup_join
from martwright.runtime import materialize, temporary_folder

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    min_sites: int = 10,
    sketch_bits: int = 10,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are trimmed for comparison. Only the distinct site count matters, so a line
    repeated on every page of a single site is kept. Only line hashes and texts with lines to remove are shuffled.

    Blank lines are kept. Null text stays null and has zero lines, empty text has one line, and text with all its lines
    removed becomes empty. Documents with a null site are cleaned but do not contribute to site counts. Rows with null
    or duplicate ids are cleaned normally. Existing ``n_lines`` and ``n_removed`` columns are overwritten. Empty input
    returns an empty DataFrame.
    """
    key_col = make_unique_column_name(docs, "_key")
    removed_col = make_unique_column_name(docs, "_removed")
    keyed_df = docs.withColumn(key_col, text_key(id_col, text_col))
    line_array = F.split(column(text_col), "\n")
    exploded_df = keyed_df.select(
        key_col,
        column(site_col).alias("site"),
        F.posexplode(line_array).alias("line_no", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    hashed_df = exploded_df.filter(trimmed_line != "").select(
        key_col, "site", "line_no", F.unhex(F.md5(trimmed_line)).alias("line_hash")
    )
    with temporary_folder(docs.sparkSession, "lines") as folder:
        lines_df = materialize(hashed_df, folder)
        matched_df = lookup_join(
            lines_df,
            find_boilerplate_lines(lines_df, min_sites, sketch_bits).select(
                "line_hash"
            ),
            "line_hash",
            "inner",
        )
        removals_df = materialize(
            matched_df.groupBy(key_col).agg(F.collect_set("line_no").alias(removed_col))
        )
    cleaned_struct = bind(
        line_array, lambda lines: _remove_lines(lines, F.col(removed_col), text_col)
    )
    return with_struct_fields(
        sparse_lookup(keyed_df, removals_df, key_col), cleaned_struct
    ).drop(key_col, removed_col)


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Find line hashes that appear on at least ``min_sites`` distinct sites.

    Takes ``line_hash`` and ``site`` columns. Returns ``line_hash``, ``n_sites`` and an ``exact`` flag that is false
    where the count is approximate.

    Each task builds a HyperLogLog sketch of the sites per line and the aggregation merges them, so even a line on
    millions of sites needs only ``2 ** sketch_bits`` registers. Exact counts are computed only for lines near the
    threshold, where site cardinality is low.
    """
    with_site_df = lines_df.filter(F.col("site").isNotNull())
    sketches_df = with_site_df.groupBy("line_hash").agg(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits).alias("sites")
    )
    margin = max(1.0, min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2))
    estimates_df = sketches_df.select(
        "line_hash", F.hll_sketch_estimate("sites").alias("n_sites")
    )
    candidates_df = materialize(
        estimates_df.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_df = lookup_join(
        with_site_df,
        candidates_df.filter(~is_above_margin).select("line_hash"),
        "line_hash",
        "inner",
    )
    exact_counts_df = borderline_df.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed_df = exact_counts_df.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return (
        candidates_df.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(confirmed_df)
    )


def _remove_lines(lines: Column, removed_indices: Column, text_col: str) -> Column:
    removed_indices = F.coalesce(removed_indices, F.array())
    retained_indices = F.array_except(
        F.transform(lines, lambda _, index: index), removed_indices
    )
    return F.struct(
        F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        ).alias(text_col),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
    )
