"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.columns import column, row_hash, make_unique_column_name
from martwright.llm.count_tree import (
    POINT_BITS,
    TreeShape,
    compute_count_vectors,
    similarity_self_join,
)
from martwright.llm.sieve import prefilter_by_key, sparse_lookup
from martwright.llm.words import (
    NON_SPACE_LOWER_ALPHABET,
    iter_chunk_slices,
    to_hash_list_array,
    mix64,
    counts_to_offsets,
    pad_runs,
    counts_to_run_ids,
    split_words,
    hash_ngrams,
)
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.runtime import materialize, shuffle_partitions, temporary_folder
from martwright.sources.bucketed import BucketLayout
from martwright.sources.files import Location

# A shingle is sampled as a probe if the low byte of its hash is below this value. The sampled fraction is well above
# the 25% of a text's shingles that must be unique to it for the text to be pruned at the default threshold.
_PROBE_HASH_THRESHOLD = 88

_SUMMARY_SCHEMA = "size long, digest long, checksum long"
_PROBES_SCHEMA = "digest long, probes array<long>"
_FULL_SET_SCHEMA = "size long, point array<long>, tokens array<long>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_components(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    shape: TreeShape = TreeShape(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and ``component_id`` (the smallest connected id) for each integer id.

    Each text is represented as a set of ``width``-word shingles, with A-Z lowercased; shorter texts form one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``. No step introduces false negatives:

    1. Deduplicate identical sets.
    2. Prune sets that provably have too many unique shingles to reach the threshold.
    3. Partition the remaining sets into trees so that no link crosses trees. A single R-tree over the whole corpus
       would prune poorly, because unrelated texts of the same length have similar count vectors.
    4. Self-join each tree as a count-vector R-tree and verify the pairs that its bounds do not prune.

    Null texts and texts without words have no shingles or links. Rows with a null id are dropped. Rows sharing an id
    are treated as one document, using the text with the smallest hash. Other columns are ignored. Empty input
    returns no rows.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"),
        column(text_col).cast("string").alias("text"),
    )
    return (
        _compute_components(texts, threshold, width, shape)
        .drop("version", "n_rows")
        .withColumnRenamed("id", id_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each component found by :func:`jaccard_components`.

    Ties between rows with the same id and text are broken by smallest row hash. Rows whose id is unique and the
    smallest in its component need no deduplication, so most of the corpus goes from scan to output without a shuffle.
    """
    doc_id = column(id_col).cast("long")
    text = column(text_col).cast("string")
    key_col, version_col, rank_col = (
        make_unique_column_name(docs, name) for name in ("_key", "_wanted", "_rank")
    )
    components = _compute_components(
        docs.select(doc_id.alias("id"), text.alias("text")),
        threshold,
        width,
        TreeShape(),
    )
    is_root = F.col("id") == F.col("component_id")
    decisions = components.where(~is_root | (F.col("n_rows") > 1)).select(
        "id", F.when(is_root, F.col("version"))
    )
    duplicate_keys = materialize(decisions.toDF(key_col, version_col))

    keyed = docs.withColumn(key_col, doc_id).where(F.col(key_col).isNotNull())
    passthrough = sparse_lookup(
        keyed, duplicate_keys.select(key_col), key_col, "left_anti"
    )
    candidates = sparse_lookup(keyed, duplicate_keys.dropna(), key_col, "inner").where(
        F.col(version_col) == F.xxhash64(text)
    )
    ranked = candidates.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(row_hash(docs))),
    )
    return passthrough.unionByName(
        ranked.where(F.col(rank_col) == 1).drop(version_col, rank_col)
    ).drop(key_col)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the shingle count per text."""
    words = split_words(texts, NON_SPACE_LOWER_ALPHABET)
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    shingles, _ = hash_ngrams(
        pad_runs(words.hashes(), words.counts, lengths, 1),
        counts_to_offsets(lengths),
        width,
    )
    text_indices = counts_to_run_ids(np.maximum(lengths - width + 1, 0))
    is_first = ~pd.Index(shingles + text_indices.astype(np.uint64)).duplicated()
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _compute_components(
    texts: DataFrame, threshold: float, width: int, shape: TreeShape
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = texts.sparkSession
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = texts.where("id IS NOT NULL").withColumn("version", F.xxhash64("text"))
    with _enable_shuffle_cleanup(spark):
        summaries = texts.select(
            "id",
            "version",
            _map_shingle_sets(_SUMMARY_SCHEMA, _summarise_sets, width).alias("summary"),
        )
        doc_summaries = materialize(
            _deduplicate_by_id(summaries.select("id", "version", "summary.*"))
        )
        distinct_sets = materialize(_group_identical_sets(doc_summaries))
        # Rehash the texts instead of storing their probes, to save disk space.
        doc_probes = texts.select(
            "id",
            _map_shingle_sets(_PROBES_SCHEMA, _extract_probes, width).alias("probed"),
        ).select("id", "probed.*")
        candidates = materialize(
            _filter_candidate_sets(distinct_sets, doc_probes, threshold_ratio)
        )
        with temporary_folder(spark, "sets") as folder:
            sets = _materialize_candidate_sets(texts, candidates, width, folder)
            points = sets.select("id", "size", "point").join(
                _assign_trees(sets, threshold_ratio), "id"
            )
            links = materialize(
                similarity_self_join(points, sets, threshold_ratio, shape)
            )
        roots = connected_components(links.select("id", "root")).withColumnRenamed(
            "node", "id"
        )

    degrees = links.groupBy("id").agg(F.sum("n_links").alias("degree"))
    set_components = distinct_sets.join(degrees, "id", "left").join(roots, "id", "left")
    n_links = (F.col("copies") - 1 + F.coalesce("degree", F.lit(0))).alias("n_links")
    set_components = set_components.select(
        "digest", "checksum", F.coalesce("root", "id").alias("root"), n_links
    )
    return lookup_join(doc_summaries, set_components, ["digest", "checksum"]).select(
        "id",
        "version",
        "n_rows",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _deduplicate_by_id(summaries: DataFrame) -> DataFrame:
    """Keep the summary with the smallest text hash per id, adding ``only_text`` (one distinct text) and ``n_rows``."""
    summary_aggs = [
        F.min_by(name, "version").alias(name)
        for name in ("version", "size", "digest", "checksum")
    ]
    has_single_text = F.min("version") == F.max("version")
    return summaries.groupBy("id").agg(
        *summary_aggs, has_single_text.alias("only_text"), F.count("*").alias("n_rows")
    )


def _group_identical_sets(doc_summaries: DataFrame) -> DataFrame:
    """Return the document with the smallest id for each distinct non-empty set, with the number of ``copies``."""
    representative_aggs = [
        F.min_by(name, "id").alias(name) for name in ("id", "version", "only_text")
    ]
    return (
        doc_summaries.where("size > 0")
        .groupBy("digest", "checksum", "size")
        .agg(*representative_aggs, F.count("*").alias("copies"))
    )


def _filter_candidate_sets(
    distinct_sets: DataFrame, doc_probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the sets that can still reach the threshold after excluding probes that occur in no other set.

    Probe selection depends only on the shingle hash, so a probe emitted by only one set is unique to that set. Unique
    probes are counted per id, so the count cannot be used to prune an id with multiple texts.
    """
    # A plain explode would add a filter on the array, causing Spark to hash the texts a second time.
    probes = doc_probes.select(
        "id", "digest", F.explode_outer("probes").alias("shingle")
    ).where("shingle IS NOT NULL")
    probe_stats = probes.groupBy("shingle").agg(
        F.min("id").alias("id"), (F.min("digest") == F.max("digest")).alias("own")
    )
    with_unique_counts = distinct_sets.join(
        probe_stats.where("own").groupBy("id").count(), "id", "left"
    )
    max_overlap = F.col("size") - F.coalesce(
        F.when(F.col("only_text"), F.col("count")), F.lit(0)
    )
    is_candidate = (
        max_overlap * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return with_unique_counts.where(is_candidate).select("id", "version", "copies")


def _materialize_candidate_sets(
    texts: DataFrame, candidates: DataFrame, width: int, folder: Location
) -> DataFrame:
    """Materialize the candidates' full shingle sets, bucketed by id. Only candidate texts are shuffled, and only once."""
    buckets = BucketLayout(folder, "id", shuffle_partitions(texts.sparkSession))
    distinct_texts = buckets.align(
        prefilter_by_key(texts, candidates, "id")
    ).dropDuplicates(["id", "version"])
    # Compare versions with XOR: an equality predicate would become a second join key and cause another shuffle.
    candidate_texts = distinct_texts.join(
        candidates.withColumnRenamed("version", "wanted"), "id"
    ).where("version ^ wanted = 0")
    with_sets = candidate_texts.select(
        "id",
        "copies",
        _map_shingle_sets(_FULL_SET_SCHEMA, _build_full_sets, width).alias("set"),
    )
    sets = with_sets.select("id", "copies", "set.*")
    buckets.write(sets, folder)
    return buckets.read(dict(sets.dtypes))


def _assign_trees(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``tree`` to each ``id`` that may have a link, using prefix filtering.

    With shingles ordered by ascending frequency, the first shingle shared by two linked sets precedes the rest of
    their overlap, so it must be in both prefixes. Sets connected by prefix shingles form one tree. Boilerplate sorts
    last and does not connect sets. Shingles with the same frequency and minimum id are processed as one group.
    """
    postings = sets.select("id", "size", F.explode("tokens").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("id").alias("first")
    )
    shared_shingles = materialize(frequencies.where("n > 1"))
    group_counts = (
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .groupBy("id", "size", "n", "first")
        .count()
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("n"), "first")
    )
    is_prefix = (
        suffix_size * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes = materialize(
        group_counts.withColumn("early", is_prefix)
        .where("early")
        .select("id", "n", "first")
    )
    representatives = prefixes.groupBy("n", "first").agg(F.min("id").alias("leader"))
    components = connected_components(
        lookup_join(prefixes, representatives, ["n", "first"]).select("id", "leader")
    )
    return components.toDF("id", "tree").union(
        components.select("root", F.col("root").alias("tree")).distinct()
    )


def _map_shingle_sets(
    schema: str, build_columns: Callable[[np.ndarray, np.ndarray], dict], width: int
) -> Column:
    """Return a ``schema`` struct per ``text`` by applying ``build_columns`` to the output of :func:`shingle_sets`."""

    def apply(texts: pa.Array) -> pa.Array:
        chunk_columns = (
            build_columns(*shingle_sets(texts[chunk], width))
            for chunk in iter_chunk_slices(texts, 1 << 18)
        )
        return pa.concat_arrays(
            [pa.record_batch(columns).to_struct_array() for columns in chunk_columns]
        )

    return F.arrow_udf(apply, schema)("text")


def _summarise_sets(shingles: np.ndarray, sizes: np.ndarray) -> dict:
    """Return each set's size and the two hash sums that form its fingerprint."""
    return {
        "size": sizes,
        "digest": _sum_hashes_per_set(shingles, sizes),
        "checksum": _sum_hashes_per_set(mix64(shingles), sizes),
    }


def _extract_probes(shingles: np.ndarray, sizes: np.ndarray) -> dict:
    probe_indices = np.flatnonzero(shingles.astype(np.uint8) < _PROBE_HASH_THRESHOLD)
    probes = to_hash_list_array(
        shingles[probe_indices],
        np.searchsorted(probe_indices, counts_to_offsets(sizes)),
    )
    return {"digest": _sum_hashes_per_set(shingles, sizes), "probes": probes}


def _build_full_sets(shingles: np.ndarray, sizes: np.ndarray) -> dict:
    points = to_hash_list_array(
        compute_count_vectors(shingles, sizes, POINT_BITS).ravel(),
        np.arange(len(sizes) + 1) << POINT_BITS,
    )
    return {
        "size": sizes,
        "point": points,
        "tokens": to_hash_list_array(shingles, counts_to_offsets(sizes)),
    }


def _sum_hashes_per_set(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(hashes.view(np.int64))[counts_to_offsets(sizes)])


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Every step materializes its result, so the files are never reread."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
