"""Language identification using unigram models over a fixed public subword vocabulary.

Each language is modelled as a probability distribution over subword pieces. A word's probability is marginalized over
all of its segmentations, so predictions do not depend on any one tokenizer's segmentation.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import column, with_struct_fields
from martwright.llm.lattice import Lattice, PieceTrie
from martwright.llm.words import (
    LETTERS_LOWER_ALPHABET,
    iter_chunk_slices,
    counts_to_run_ids,
    split_batches,
    split_words,
)
from martwright.runtime import materialize, temporary_folder

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Words are deduplicated per chunk before counting or scoring. Task memory is about 12 times the chunk size.
_TEXT_CHUNK_BYTES = 4 << 20
# Maximum lattice size, as positions times languages.
_LATTICE_CELLS = 1 << 18
# Maximum number of positions in a training lattice. Edges take about 150 bytes per position.
_TRAINING_POSITIONS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read a byte-level BPE rank file, keeping the pieces that can occur in a lowercase word with a leading space.

    ``path`` defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        .read_bytes()
        .splitlines()
    )
    pieces = (base64.b64decode(line.split()[0]) for line in lines if line.strip())
    return [
        piece
        for piece in pieces
        if piece
        and piece == piece.translate(LETTERS_LOWER_ALPHABET)
        and b" " not in piece[1:]
    ]


def train_language_model(
    docs: DataFrame,
    pieces: Iterable[bytes],
    *,
    n_iterations: int = 3,
    smoothing: float = 1e-3,
    max_languages: int = 500,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit per-language piece probabilities on all labelled texts using expectation-maximization (EM).

    The texts are scanned once and aggregated into counts by language and word. Each iteration then sums the expected
    piece counts over all segmentations of those words. A ``smoothing`` fraction of the probability mass is spread
    uniformly over all pieces, and every single byte is a piece, so no word has zero probability in any language.

    Rows with a null text or label are ignored, and duplicate rows are counted each time. If no rows remain, the model
    has no languages. ``max_languages`` limits the size of the broadcast model; exceeding it raises ``ValueError``.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        column(lang_col).cast("string"), column(text_col).cast("string")
    ).toDF("lang", "text")
    pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
    with temporary_folder(spark, "words") as temp_dir:
        partial_counts = labelled.dropna().mapInArrow(
            _count_words, "lang string, word binary, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), temp_dir
        )
        n_docs = dict(
            sorted(
                word_counts.filter("word IS NULL")
                .select("lang", "n")
                .head(max_languages + 1)
            )
        )
        if len(n_docs) > max_languages:
            raise ValueError(f"{lang_col} holds more than {max_languages} languages")
        log_probabilities = np.full((len(pieces), len(n_docs)), -np.log(len(pieces)))
        trie = PieceTrie.of(pieces)
        for _ in range(n_iterations if n_docs else 0):
            piece_counts = _compute_expected_counts(
                word_counts.dropna(), trie, list(n_docs), log_probabilities
            )
            probabilities = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
            log_probabilities = np.log(
                (1 - smoothing) * probabilities + smoothing / len(pieces)
            )
    class_counts = np.array(list(n_docs.values()), float)
    return LanguageModel(
        pieces,
        list(n_docs),
        np.log(class_counts / class_counts.sum()),
        log_probabilities,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Each row is classified independently from its text, without a shuffle. Texts that are null or contain no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken by language sort order.
    Existing columns with the same names are replaced. Empty input produces empty output.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(PieceTrie.of(model.pieces)), model.log_probabilities)
    )

    def predict(texts: pa.Array) -> pa.Array:
        trie = PieceTrie(*broadcast_model.value[0])
        log_probabilities = broadcast_model.value[1]
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        for chunk in (
            iter_chunk_slices(texts, _TEXT_CHUNK_BYTES) if len(log_priors) else ()
        ):
            log_joint = (
                log_likelihoods(texts[chunk], trie, log_probabilities) + log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letters = (
                pc.match_substring_regex(texts[chunk], r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            label_indices[chunk][has_letters], scores[chunk][has_letters] = (
                log_joint.argmax(axis=1)[has_letters],
                posterior[has_letters],
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs,
        F.arrow_udf(predict, "lang_pred string, score double")(
            column(text_col).cast("string")
        ),
    )


def log_likelihoods(
    texts: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute each text's log-likelihood per language. Pieces never span words, so per-word scores are summed."""
    words, text_indices = _tokenize_and_encode(texts)
    n_languages = log_probabilities.shape[1]
    scores = np.empty((n_languages, len(words.dictionary)), np.float32)
    for chunk in iter_chunk_slices(words.dictionary, _LATTICE_CELLS // n_languages):
        scores[:, chunk] = (
            Lattice(words.dictionary[chunk], trie).log_marginals(log_probabilities).T
        )
    codes = words.indices.to_numpy()
    return np.column_stack(
        [
            np.bincount(text_indices, word_scores[codes], len(texts))
            for word_scores in scores
        ]
    )


def _tokenize_and_encode(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded lowercase words, excluding ASCII digits and punctuation, and each word's text index."""
    words = split_words(pc.utf8_lower(texts), LETTERS_LOWER_ALPHABET)
    return words.spellings().dictionary_encode(), counts_to_run_ids(words.counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per language. Rows with a null word hold the document count."""
    for batch in split_batches(batches, _TEXT_CHUNK_BYTES):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, _ = _tokenize_and_encode(texts)
            distinct_words = pa.concat_arrays(
                [words.dictionary.cast(pa.binary()), pa.nulls(1, pa.binary())]
            )
            counts = np.append(np.bincount(words.indices.to_numpy()), len(texts))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": distinct_words,
                    "n": counts,
                }
            )


def _compute_expected_counts(
    word_counts: DataFrame,
    trie: PieceTrie,
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts per language, weighting segmentations by the current model (the E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (tuple(trie), log_probabilities)
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trie = PieceTrie(*broadcast_model.value[0])
        local_log_probs = broadcast_model.value[1]
        totals = np.zeros(local_log_probs.shape)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_index = languages.index(language.as_py())
                for chunk in iter_chunk_slices(lang_batch["word"], _TRAINING_POSITIONS):
                    lattice = Lattice(lang_batch["word"][chunk], local_trie)
                    totals[:, lang_index] += lattice.expected_counts(
                        local_log_probs[:, lang_index],
                        lang_batch["n"][chunk].to_numpy(),
                    )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "n": totals.ravel()[flat_indices]})

    aggregated = (
        word_counts.mapInArrow(count_pieces, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(log_probabilities.shape)
    counts.ravel()[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return counts
