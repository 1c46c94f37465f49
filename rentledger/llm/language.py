"""Language identification with unigram models that marginalize over all segmentations.

All languages share a fixed subword vocabulary, and each has its own piece probabilities, fitted by
expectation-maximization (Kudo, "Subword Regularization", 2018). A text's likelihood is the sum over
all its segmentations. Text is lowercased and only letters are scored. Pieces never cross word
boundaries, so the sum factorizes over words and each distinct word is scored only once.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from rentledger.llm.rows import with_struct_fields
from rentledger.llm.segmentation import PieceVocabulary
from rentledger.llm.tasks import (
    make_batched_udf,
    ship_library,
    split_batches,
    sum_vectors,
    whole_text,
)
from rentledger.llm.words import tokenize_words
from rentledger.sources.scratch import materialized

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 4000
MAX_LANGUAGES = 256
ITERATIONS = 3

_PRIOR_COUNT = 0.05
_MIN_PROBABILITY = 1e-9
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclasses.dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. ``probabilities`` has shape (pieces, languages)."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        strings = texts.to_pylist()
        words = tokenize_words(strings)
        word_log_probs = self.vocabulary.log_likelihoods(
            words.distinct, self.probabilities
        )
        text_log_probs = [
            np.bincount(words.text, log_probs[words.word], len(texts))
            for log_probs in word_log_probs.T
        ]
        log_joint = np.column_stack(text_log_probs) + self.log_priors
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = [
            (
                (self.languages[best_index], posterior)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, posterior in zip(
                strings, log_joint.argmax(axis=1), posteriors
            )
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def expect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Run the E-step: yield expected piece counts per language from batches of word counts."""
        counts = np.zeros_like(self.probabilities)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                counts[:, language] += self.vocabulary.expected_counts(
                    language_batch["word"],
                    language_batch["count"].to_numpy(),
                    self.probabilities[:, language].copy(),
                )
        yield counts.ravel()


def fit_language_models(
    labelled_df: DataFrame,
    vocabulary: PieceVocabulary,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModels:
    """Fit one model per language on the rows with a non-null language label.

    Priors are computed from all labelled rows. A language with more than ``examples_per_language``
    rows is downsampled by text hash to about that many. Texts are not truncated.
    """
    texts_df = labelled_df.select(
        col(language_column).cast("string"), whole_text(text_column)
    )
    texts_df = texts_df.toDF("name", "text").filter("name IS NOT NULL")
    doc_counts = dict(sorted(texts_df.groupBy("name").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    uniform_probs = np.full(
        (len(vocabulary.pieces), len(doc_counts)), 1 / len(vocabulary.pieces)
    )
    models = LanguageModels(
        vocabulary, list(doc_counts), np.log(list(doc_counts.values())), uniform_probs
    )
    if not doc_counts:
        return models

    ship_library(labelled_df.sparkSession)
    language_index = (array_position(lit(list(doc_counts)), col("name")) - 1).cast(
        "int"
    )
    is_sampled = (
        pmod(xxhash64("text"), lit(list(doc_counts.values()))[language_index])
        < examples_per_language
    )
    sample_df = texts_df.filter(is_sampled).select(
        language_index.alias("language"), "text"
    )
    word_counts_df = sample_df.mapInArrow(
        _count_words, "language int, word string, count bigint"
    )
    word_counts_df = word_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )
    with materialized(
        labelled_df.sparkSession, word_counts_df.sortWithinPartitions("language")
    ) as words_df:
        for _ in range(iterations):
            counts = (
                sum_vectors(words_df, models.expect, uniform_probs.size).reshape(
                    uniform_probs.shape
                )
                + _PRIOR_COUNT
            )
            probabilities = np.maximum(counts / counts.sum(axis=0), _MIN_PROBABILITY)
            models = dataclasses.replace(models, probabilities=probabilities)
    return models


def identify_language(
    docs: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    Ties go to the language that sorts first. Texts that are null or have no letters get ``und``
    with a score of 0, as do all texts if ``models`` has no languages. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the same names are overwritten.
    """
    # Cap the batch size, since scoring allocates one value per word and language.
    batch_limit = 2**24 // max(len(models.languages), 4)
    predict_udf = make_batched_udf(
        docs.sparkSession, models.predict, _PREDICTION_TYPE, batch_limit
    )
    return with_struct_fields(docs, predict_udf(whole_text(text_column)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = tokenize_words(batch["text"].to_pylist())
        languages = batch["language"].to_numpy()[words.text]
        keys = words.word.astype(np.int64) * MAX_LANGUAGES + languages
        keys, counts = np.unique(keys, return_counts=True)
        word_index, language_index = np.divmod(keys, MAX_LANGUAGES)
        columns = [
            language_index.astype(np.int32),
            words.distinct.take(word_index),
            counts,
        ]
        yield pa.record_batch(columns, ["language", "word", "count"])
