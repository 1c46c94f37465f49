"""Toxicity scoring for deobfuscated text.

Stems that indicate abuse are learned from labelled documents. Each word takes the evidence of its
strongest stem, and a document is scored on its top-k words, so that harmless text cannot dilute an
insult. A logistic regression converts that evidence into a probability.
"""

import dataclasses
import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from rentledger.llm.arrays import to_list_array
from rentledger.llm.deobfuscation import Deobfuscator, deobfuscate_text
from rentledger.llm.rows import let, filter_by_keys
from rentledger.llm.tasks import make_batched_udf, split_batches, whole_text
from rentledger.llm.words import WordOccurrences, tokenize_words
from rentledger.sources.scratch import materialize

EXAMPLES_PER_CLASS = 8000
MAX_STEMS = 20_000

_STEM_LENGTHS = range(3, 11)
_TOP_K_STEMS = 4
_MARKER_PRIOR_ODDS = 0.03
_MIN_LOG_ODDS = -3.5
_L2_PENALTY = 0.5
_SKETCH_SIZE = 8


@dataclasses.dataclass(frozen=True)
class Lexicon:
    """Stems, each with its strength as a toxicity marker and the log odds that it is one.

    A stem is a word prefix; a trailing space denotes a whole word. A neutral stem is more likely to
    occur in a text longer than ``usual_length``, so the odds are reduced in proportion to length.
    """

    stems: pa.Array
    strengths: np.ndarray
    log_odds: np.ndarray
    usual_length: float

    def features(self, texts: list[str]) -> np.ndarray:
        """Return per-text features: top-k distinct word evidence, log length and an intercept.

        The length feature is scaled by the strongest evidence, so it is zero when there is none.
        """
        words = tokenize_words(texts)
        base_evidence = np.append(self.strengths * _sigmoid(self.log_odds), 0.0)
        best_stem = np.full(len(words.distinct), -1)
        for stems in _extract_stems(words.distinct):
            stem_idx = pc.index_in(stems, self.stems).fill_null(-1).to_numpy()
            best_stem = np.where(
                base_evidence[stem_idx] > base_evidence[best_stem], stem_idx, best_stem
            )

        text_idx, word_idx = _distinct_words_per_text(words, best_stem[words.word] >= 0)
        length_penalty = np.log(
            [max(len(text) / self.usual_length, 1) for text in texts]
        )
        evidence = self.strengths[best_stem[word_idx]] * _sigmoid(
            self.log_odds[best_stem[word_idx]] - length_penalty[text_idx]
        )
        rank = np.arange(len(text_idx)) - text_idx.searchsorted(text_idx)
        is_top_k = rank < _TOP_K_STEMS
        top_evidence = np.zeros((len(texts), _TOP_K_STEMS))
        top_evidence[text_idx[is_top_k], rank[is_top_k]] = evidence[
            np.lexsort((-evidence, text_idx))
        ][is_top_k]
        log_length = np.log1p(np.bincount(words.text, minlength=len(texts)))
        return np.column_stack(
            [
                top_evidence,
                log_length * np.tanh(top_evidence[:, 0]),
                np.ones(len(texts)),
            ]
        )

    def feature_lists(self, texts: pa.Array) -> pa.Array:
        features = self.features(texts.to_pylist())
        return to_list_array(
            features.ravel(), np.arange(0, features.size + 1, features.shape[1])
        )


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    restorer: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        features = self.lexicon.features(self.restorer.restore_all(texts.to_pylist()))
        return pa.array(_sigmoid((features * self.coefficients).sum(axis=1)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_stems: int = MAX_STEMS,
) -> ToxicityModel:
    """Fit a model on the deobfuscated text of documents labelled 1 (toxic) or 0 in ``labels``.

    Samples at most ``examples_per_class`` labels per class by id hash and keeps the top
    ``max_stems`` stems. Null ids and labels are ignored, a document with both labels is toxic, and
    near-duplicates count once. Without labels, every text scores close to 0.
    """
    doc_labels = labels.select(id_column, col(label_column).cast("int")).toDF(
        "id", "label"
    )
    doc_labels = doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    doc_labels = materialize(
        doc_labels.groupBy("id").agg(F.max("label").alias("label"))
    )
    texts = docs.select(id_column, whole_text(text_column)).toDF("id", "text")
    examples = _prepare_training_examples(
        texts, doc_labels, deobfuscator, examples_per_class
    )
    stems = _select_top_stems(examples, max_stems).flatten()
    avg_length = examples.select(avg(F.length("text"))).first()[0] or 1

    def build_lexicon(evidence_column: str) -> Lexicon:
        stats = (
            stems[f"{evidence_column}.{name}"].to_numpy()
            for name in ("strength", "log_odds")
        )
        return Lexicon(
            pa.array(stems["stem"].to_pylist(), pa.string()), *stats, avg_length
        )

    # Use leave-one-out counts so that training examples are featurized like unseen text.
    features = [
        _collect_features(
            examples.filter(f"label = {n}"), build_lexicon(f"without_{n}")
        )
        for n in (0, 1)
    ]
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    coefficients = _calibrate(*features, class_counts.get(0, 0), class_counts.get(1, 0))
    return ToxicityModel(deobfuscator, build_lexicon("evidence"), coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the whole text is toxic.

    The score depends only on the text. Null or empty text scores like any text with no lexicon
    match. Duplicate rows are each scored, empty input gives empty output, and an existing ``score``
    column is replaced.
    """
    score_udf = make_batched_udf(docs.sparkSession, model.score, pa.float64())
    return docs.withColumn("score", score_udf(whole_text(text_column)))


def _prepare_training_examples(
    texts: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, limit: int
) -> DataFrame:
    """Sample, deobfuscate and MinHash-deduplicate each class, returning ``label`` and ``text``."""
    clean, toxic = (
        labels.filter(f"label = {n}").orderBy(xxhash64("id")).limit(limit)
        for n in (0, 1)
    )
    sampled = texts.join(broadcast(clean.union(toxic)), "id")
    sampled = sampled.groupBy("id", "label").agg(F.max("text").alias("text"))
    deobfuscated = deobfuscate_text(sampled, deobfuscator).selectExpr(
        "id", "label", "restored AS text"
    )
    examples = materialize(deobfuscated)

    shingles = examples.select(
        "id", "label", explode(_minhash_sketch("text")).alias("phrase")
    )
    min_id = F.min("id").over(Window.partitionBy("label", "phrase"))
    duplicate_ids = (
        shingles.withColumn("first", min_id)
        .filter("id > first")
        .select("id")
        .distinct()
    )
    return filter_by_keys(
        examples, col("id"), materialize(duplicate_ids), "anti"
    ).select("label", "text")


def _minhash_sketch(text_column: str) -> Column:
    """Return the smallest hashes of a text's five-word shingles; near-duplicates share some."""

    def smallest_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - 4, lit(1)))
        hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
        return F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SIZE)

    return let(split(text_column, " "), smallest_hashes)


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield one array of stems per stem length, with nulls where a word is too short."""
    terminated_words = pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(terminated_words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terminated_words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _distinct_words_per_text(
    words: WordOccurrences, selection: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    return _distinct_pairs(words.text[selection], words.word[selection])


def _distinct_pairs(
    text_idx: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text_idx << 32 | item_idx)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys & (2**32 - 1)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stem's document frequency in the toxic and clean texts of each batch."""
    for batch in split_batches(batches, "text"):
        words = tokenize_words(batch["text"].to_pylist())
        labels = batch["label"].to_numpy()
        text_idx, word_idx = _distinct_words_per_text(words, slice(None))
        for stems in map(pc.dictionary_encode, _extract_stems(words.distinct)):
            stem_idx = stems.indices.fill_null(-1).to_numpy()[word_idx]
            stem_text_idx, stem_idx = _distinct_pairs(
                text_idx[stem_idx >= 0], stem_idx[stem_idx >= 0]
            )
            counts = np.bincount(
                2 * stem_idx + labels[stem_text_idx],
                minlength=2 * len(stems.dictionary),
            )
            columns = [stems.dictionary, counts[1::2], counts[::2]]
            yield pa.record_batch(columns, ["stem", "toxic", "clean"])


def _select_top_stems(examples: DataFrame, limit: int) -> pa.Table:
    """Return the top stems with ``evidence`` and leave-one-out variants (0: clean, 1: toxic)."""
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = examples.mapInArrow(
        _count_stems, "stem string, toxic bigint, clean bigint"
    )
    counts = materialize(counts.groupBy("stem").agg(*sums))
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts.select(*sums).first()
    )
    compute_evidence = functools.partial(
        _compute_stem_evidence, total_toxic / (total_toxic + total_clean)
    )
    toxic, clean = col("toxic"), col("clean")
    scored = counts.filter(toxic > 1).select(
        "stem",
        compute_evidence(toxic, clean).alias("evidence"),
        compute_evidence(toxic, greatest(clean - 1, lit(0))).alias("without_0"),
        compute_evidence(toxic - 1, clean).alias("without_1"),
    )
    candidates = scored.filter(col("without_0.log_odds") > _MIN_LOG_ODDS)
    ranked = candidates.filter("without_0.strength > 0").orderBy(
        desc("evidence.log_odds"), "stem"
    )
    return ranked.limit(limit).toArrow()


def _compute_stem_evidence(usual: float, toxic: Column, clean: Column) -> Column:
    """Return a stem's log odds ratio and the log odds that its toxic rate is not the base rate.

    ``usual`` is the base rate. Nearly all stems are neutral, so small counts are weak evidence. The
    Bayes factor uses the Schwarz (BIC) approximation.
    """
    toxic_rate = (toxic + usual) / (toxic + clean + 1)
    toxic_llr = log(toxic_rate / usual)
    clean_llr = log((1 - toxic_rate) / (1 - usual))
    log_odds = (
        toxic * toxic_llr
        + clean * clean_llr
        - log1p(toxic + clean) / 2
        + math.log(_MARKER_PRIOR_ODDS)
    )
    return struct((toxic_llr - clean_llr).alias("strength"), log_odds.alias("log_odds"))


def _collect_features(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    features_udf = make_batched_udf(
        examples.sparkSession, lexicon.feature_lists, pa.list_(pa.float64())
    )
    rows = sorted(row[0] for row in examples.select(features_udf("text")).collect())
    return np.array(rows).reshape(-1, _TOP_K_STEMS + 2)


def _calibrate(
    clean: np.ndarray, toxic: np.ndarray, total_clean: int, total_toxic: int
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method and correct the intercept for sampling."""
    features = np.vstack([clean, toxic])
    coefficients = np.zeros(features.shape[1])
    if not (len(clean) and len(toxic)):
        coefficients[-1] = 10 if len(toxic) else -10
        return coefficients
    labels = np.arange(len(features)) >= len(clean)
    ridge = np.diag([_L2_PENALTY] * (len(coefficients) - 1) + [1e-3])
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - ridge @ coefficients
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + ridge, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
    coefficients[-1] += math.log(total_toxic / len(toxic)) - math.log(
        total_clean / len(clean)
    )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
