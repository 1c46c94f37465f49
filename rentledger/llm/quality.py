"""Score document quality by similarity to trusted text, using only Spark SQL.

Three kinds of n-gram are hashed into buckets: word unigrams, word bigrams, and two-character word
suffixes. One multinomial over the buckets is fitted on trusted documents and another on the whole
corpus. A document's score is its mean log-likelihood ratio per n-gram (following Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Case and punctuation are preserved,
and suffixes capture their misuse even in words that are too rare to have reliable counts.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from rentledger.llm.rows import let, with_temp_column

NUM_BUCKETS = 2**16
PRIOR_COUNT = 8.0
# Reject documents whose n-grams are, on average, less than 2/3 as likely in trusted text.
MIN_SCORE = -0.4
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Store weights as integer thousandths of a nat so that sums are exact.
_UNITS_PER_NAT = 1000


def fit_quality_weights(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    text_column: str = "text",
    buckets: int = NUM_BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> list[int]:
    """Return each bucket's log probability ratio of ``trusted_df`` to ``corpus_df``.

    All n-grams in both inputs are counted; each task shuffles at most one row per bucket.
    ``prior_count`` is added to both the trusted count and the count expected from the corpus, which
    shrinks the weights of rare buckets towards 0. If there are no trusted words, all weights are 0
    and no document is penalized.
    """
    trusted_counts, corpus_counts = (
        _count_ngrams_by_bucket(df, text_column, buckets)
        for df in (trusted_df, corpus_df)
    )
    scale = sum(trusted_counts) / max(sum(corpus_counts), 1)
    ratios = (
        (n_trusted + prior_count) / (n_corpus * scale + prior_count)
        for n_trusted, n_corpus in zip(trusted_counts, corpus_counts)
    )
    return [round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]


def score_quality(
    docs: DataFrame,
    weights: Sequence[int],
    text_column: str = "text",
    min_score: float = MIN_SCORE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each document. Deterministic and shuffle-free.

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their total code points;
    - ``n_symbols``: number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in a trigram that occurs more than once;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``log_ratio``: the score in nats per n-gram, using ``weights`` from ``fit_quality_weights``;
    - ``kept``: not ``base_failed``, and a score of at least ``min_score``.

    All metrics are 0 for a null or empty text. Texts are never truncated, duplicate rows are
    preserved, empty input gives empty output, and existing columns with the same names are
    overwritten.
    """
    metrics_df, metrics = _compute_quality_metrics(
        docs, weights, text_column, min_score, min_words, max_repeat_percent
    )
    return metrics_df.withColumns(metrics).drop(
        *metrics_df.columns[len(docs.columns) :]
    )


def drop_low_quality(
    docs: DataFrame, weights: Sequence[int], text_column: str = "text", **options
) -> DataFrame:
    """Return the documents that ``score_quality`` marks as ``kept``, with no added columns."""
    metrics_df, metrics = _compute_quality_metrics(
        docs, weights, text_column, **options
    )
    return metrics_df.filter(metrics["kept"]).drop(
        *metrics_df.columns[len(docs.columns) :]
    )


def _compute_quality_metrics(
    docs: DataFrame,
    weights: Sequence[int],
    text_column: str,
    min_score: float = MIN_SCORE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``docs`` with temporary columns appended, and the metric expressions that use them."""

    def add_temp_column(expr: Column) -> Column:
        nonlocal docs
        docs, name = with_temp_column(docs, expr)
        return col(name)

    text = coalesce(col(text_column).cast("string"), lit(""))
    words = add_temp_column(_split_words(text))
    word_hashes = add_temp_column(transform(words, _hash_word))
    bigram_hashes = add_temp_column(
        transform(
            _drop_first(word_hashes, 1),
            lambda last_hash, i: _hash_bigram(word_hashes[i], last_hash),
        )
    )
    trigram_keys = add_temp_column(
        sort_array(add_temp_column(_encode_trigrams(word_hashes, bigram_hashes)))
    )
    n_repeat_words = add_temp_column(
        _count_repeated_words(words, trigram_keys).cast("bigint")
    )
    log_ratio = add_temp_column(
        _mean_weight(words, word_hashes, bigram_hashes, weights)
    )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    n_dup_lines = let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    n_words = size(words).cast("bigint")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return docs, {
        "n_words": n_words,
        "word_chars": length(concat_ws("", words)).cast("bigint"),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)).cast("bigint"),
        "n_dup_lines": n_dup_lines.cast("bigint"),
        "n_repeat_words": n_repeat_words,
        "log_ratio": log_ratio,
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= min_score),
    }


def _split_words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _hash_word(word: Column) -> Column:
    return F.hash(word)


def _hash_bigram(first_hash: Column, second_hash: Column) -> Column:
    """Combine two word hashes into a bigram hash."""
    return shiftrightunsigned(first_hash, 7).bitwiseXOR(second_hash)


def _hash_suffix(word: Column) -> Column:
    return bitwise_not(_hash_word(substring(word, -2, 2)))


def _bucket_index(hash_value: Column, buckets: int) -> Column:
    if buckets.bit_count() != 1:
        raise ValueError("the number of buckets must be a power of two")
    return hash_value.bitwiseAND(buckets - 1)


def _count_ngrams_by_bucket(
    docs: DataFrame, text_column: str, buckets: int
) -> list[int]:
    """Count n-grams per hash bucket.

    Words are exploded first because Spark codegen covers row expressions but not array lambdas.
    """
    tokenized_df = docs.select(
        _split_words(col(text_column).cast("string")).alias("words")
    )
    exploded_df = tokenized_df.select(
        "words", posexplode_outer("words").alias("at", "word")
    ).filter("at >= 0")
    word = col("word")
    previous_word = get("words", col("at") - 1)
    bigram_hash = when(
        col("at") > 0, _hash_bigram(_hash_word(previous_word), _hash_word(word))
    )
    hashes = array(_hash_word(word), bigram_hash, _hash_suffix(word))
    hashes_df = exploded_df.select(explode_outer(hashes).alias("hashed")).filter(
        "hashed IS NOT NULL"
    )
    counts = [0] * buckets
    for bucket, count in (
        hashes_df.groupBy(_bucket_index(col("hashed"), buckets)).count().collect()
    ):
        counts[bucket] = count
    return counts


def _mean_weight(
    words: Column, word_hashes: Column, bigram_hashes: Column, weights: Sequence[int]
) -> Column:
    weight_lookup = from_json(
        lit(json.dumps(list(weights), separators=",:")), "array<bigint>"
    )

    def sum_weights(
        items: Column, hash_fn: Callable[[Column], Column] = lambda item: item
    ) -> Column:
        def add_weight(acc: Column, item: Column) -> Column:
            return acc + weight_lookup[_bucket_index(hash_fn(item), len(weights))]

        return aggregate(items, lit(0).cast("bigint"), add_weight)

    ngram_count = greatest(3 * size(words) - 1, lit(1))
    return (
        (
            sum_weights(word_hashes)
            + sum_weights(bigram_hashes)
            + sum_weights(words, _hash_suffix)
        )
        / ngram_count
        / _UNITS_PER_NAT
    )


def _encode_trigrams(word_hashes: Column, bigram_hashes: Column) -> Column:
    """Encode each trigram as a bigint with its hash in the high 32 bits and position in the low 32.

    The keys are made non-nullable because Spark only sorts arrays unboxed if they cannot hold nulls.
    """

    def encode_trigram(last_hash: Column, i: Column) -> Column:
        key = shiftleft(
            _hash_bigram(bigram_hashes[i], last_hash).cast("bigint"), 32
        ).bitwiseOR(i)
        return coalesce(key, lit(0))

    return transform(_drop_first(word_hashes, 2), encode_trigram)


def _count_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words in repeated trigrams, given the sorted output of ``_encode_trigrams``.

    Only the few trigrams that share a hash are compared as strings, so long texts cost O(n log n).
    """

    def pair_if_same_hash(key: Column, i: Column) -> Column:
        shares_hash = shiftright(key.bitwiseXOR(trigram_keys[i]), 32) == 0
        return when(shares_hash, array(trigram_keys[i], key)).otherwise(array())

    def decode_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *(words[position + i] for i in range(3))).alias("run"),
            position.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram.run == get(trigrams, i - 1).run) | (
                trigram.run == get(trigrams, i + 1).run
            )

        positions = transform(
            F.filter(trigrams, is_duplicate), lambda t: array(t.at, t.at + 1, t.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    candidate_keys = array_distinct(
        flatten(transform(_drop_first(trigram_keys, 1), pair_if_same_hash))
    )
    return let(
        sort_array(transform(candidate_keys, decode_trigram)), count_covered_words
    )
