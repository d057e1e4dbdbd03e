"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    boilerplate,
    decontamination,
    language,
    license_texts,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    urls,
)
from martwright.runtime import create_small_dataframe

N_SHARDS = 16
RECIPE = mixing.MixConfig(weights=(1, 2, 3), n_shards=N_SHARDS)
URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_corpus_language_model(
    docs: DataFrame, vocabulary: str | None = None
) -> language.LanguageModel:
    """Train the language identification model on the labelled documents outside the holdout set."""
    return language.train_language_model(
        docs.filter(~held_out()), language.read_pieces(vocabulary)
    )


def stored_size_bytes() -> Column:
    """Return a document's stored size in a shard: its UTF-8 byte length plus one separator byte."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, prediction probability and holdout flag."""
    docs = read_table(spark, folder, "documents")
    predictions = language.identify_language(
        docs.select("doc_id", "text"), train_corpus_language_model(docs)
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def hilbert_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by language, source and size.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard moves every shard boundary.
    """
    text_metadata_cols = [
        stored_size_bytes().alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    ]
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", *text_metadata_cols
    )
    sharded = sharding.assign_hilbert_shards(docs, ["lang", "source", "size"], N_SHARDS)
    annotated = sharded.withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )
    return annotated.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source (a proxy for its host) pass the rules."""
    evaluated = quality.evaluate_document_quality(
        read_table(spark, folder, "documents")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "host_rate")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words to sample from each document for a corpus-sized mix, with source weights 1, 2, 3, 1, ..."""
    return mixing.plan_source_mix(read_table(spark, folder, "documents"), RECIPE).drop(
        "spans"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a SHA-256 digest for the three base kinds."""
    docs = read_table(spark, folder, "documents")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rule_order = F.array_position(
        F.lit([rule.kind for rule in secret_scan.RULES]), F.col("kind")
    )
    secret = F.struct(
        "start",
        rule_order,
        "kind",
        F.concat_ws(":", "kind", "start", "end").alias("name"),
    )
    findings = (
        secret_scan.find_secrets(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(secret)).alias("found"))
    )
    secrets = F.coalesce("found", F.array())

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*kinds))

    return docs.join(findings, "doc_id", "left").select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(F.array_join(filter_by_kind(*base_kinds)["name"], ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(secrets["name"], ",").alias("spans"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by many sources and return each cleaned text with its original and removed line counts."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count, and its connected component and degree in the near-duplicate graph."""
    return near_duplicates.jaccard_components(read_table(spark, folder, "documents"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return an allow or block verdict for each page's URL, training the classifier on the URLs that match a rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    labelled = urls.match_rules(pages, rules).select(
        "url", (F.col("verdict") == urls.BLOCK).alias("blocked")
    )
    classified = urls.filter_urls(pages, rules, urls.UrlClassifier.train(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the leaked item and its overlap."""
    docs = read_table(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    flagged = decontamination.flag_contaminated(docs, leaks)
    return flagged.select("doc_id", "contaminated", "leaked_item", "leak_overlap")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and highest template similarity. Base columns cover name templates only."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    base_spans = F.filter(
        "spans", lambda span: span["template"] < len(license_texts.NAME_TEMPLATES)
    )

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )
