"""Training corpus pipeline: language ID, near-duplicate removal, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including any extra ones, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontamination, language, mixing, near_duplicates, sharding
from martwright.llm.queries import (
    N_SHARDS,
    RECIPE,
    train_corpus_language_model,
    read_table,
    stored_size_bytes,
)
from martwright.runtime import materialize, scratch_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an undetermined or low-confidence language, including null and empty texts.

    The model is trained on the labelled input documents, so the result is empty if there are no labels. A document's
    own label, null or not, is ignored at prediction time, and duplicate rows get the same prediction.
    """
    packed_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = language.identify_language(
        packed_df, train_corpus_language_model(docs)
    )
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Texts with no words are not treated as duplicates of each other. Identical rows are collapsed into one, and rows
    with a null id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts never match; rows are not deduplicated."""
    leaks_df = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks_df)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, returning each one zero to three times.

    A null source is treated like any other, texts with no words are never sampled, and duplicate rows count separately.
    """
    packed_df = docs.select(F.struct("*").alias("row")).select(
        "row.doc_id", "row.source", "row.text", "row"
    )
    return mixing.sample_mixed_documents(packed_df, RECIPE).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot``. Every row gets its own slot, regardless of content."""
    return sharding.assign_hilbert_shards(
        docs, ["lang", "source", stored_size_bytes()], N_SHARDS
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as input to the next.

    A stage's temporary data and intermediate input table are deleted as soon as its output is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output_folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = output_folder
    return docs
