import itertools
import math
import re
from collections import Counter

import pytest

from rentledger.llm.quality import (
    PRIOR_COUNT,
    drop_low_quality,
    fit_quality_weights,
    score_quality,
)
from rentledger.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    collect_by_text,
    make_documents_df,
    get_executed_plan,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_WEIGHTS = [0] * 8


def numbered_words(count):
    return " ".join(f"w{n}" for n in range(count))


EDGE_CASE_TEXTS = [
    "a a a",
    "a a a a",
    "a b\nc\n\n \n \na b\nc\r\na b",
    "<b>#1 & 100% | $*</b>",
    "\t a\vb\fc\r\n a  b\tc \n",
    "a\u00a0b a\x1cb a\x85b a\u2028b",
    numbered_words(49),
    numbered_words(50),
    f"{numbered_words(26)} {'x ' * 26}",
    f"{numbered_words(26)} {'x ' * 27}",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def extract_ngrams(text):
    words = split_words(text)
    return [*words, *itertools.pairwise(words), *((word[-2:],) for word in words)]


def test_metrics_match_reference_implementation(spark, sample_texts):
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS + sample_texts[:200]))
    scored_df = score_quality(make_documents_df(spark, rows), NEUTRAL_WEIGHTS)
    assert collect_by_text(scored_df, *METRIC_COLUMNS) == {
        text: reference_metrics(text) for _, text in rows
    }
    assert_rows_preserved(scored_df, "n_words", "kept", rows=rows)


def test_preserves_input_columns_named_like_intermediate_columns(spark):
    names = "row", "words", "_step", "_STEP_", "a.b"
    docs_df = spark.createDataFrame([(*names, numbered_words(50))], [*names, "body"])
    scored_row = score_quality(docs_df, NEUTRAL_WEIGHTS, text_column="body").first()
    assert (scored_row[: len(names)], scored_row.n_words, scored_row.kept) == (
        names,
        50,
        True,
    )
    assert (
        drop_low_quality(docs_df, NEUTRAL_WEIGHTS, text_column="body").collect()
        == docs_df.collect()
    )


def test_filter_plan_computes_only_required_metrics(spark):
    plan = get_executed_plan(
        drop_low_quality(make_documents_df(spark, EDGE_CASE_ROWS), NEUTRAL_WEIGHTS)
    )
    assert "regexp_extract_all" not in plan and "RLIKE" not in plan
    assert plan.count("array_remove(split(") == 1


def test_scores_match_log_ratio_of_unhashed_multinomials(spark):
    clean = ["the cat sat", "the dog sat down"] * 20
    spam = ["BUY!! the NOW!!"] * 30
    docs_df = make_documents_df(spark, list(enumerate([*clean, *spam, None])))
    scores = collect_by_text(
        score_quality(
            docs_df, fit_quality_weights(docs_df.filter("doc_id < 40"), docs_df)
        ),
        "log_ratio",
    )

    trusted_counts, raw_counts = (
        Counter(g for text in texts for g in extract_ngrams(text))
        for texts in (clean, clean + spam)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for text in {*clean, *spam}:
        ratios = [
            (trusted_counts[g] + PRIOR_COUNT) / (raw_counts[g] * scale + PRIOR_COUNT)
            for g in extract_ngrams(text)
        ]
        assert scores[text] == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=1e-3
        )
    assert scores[None] == 0


def test_drops_spam_and_keeps_trusted_and_untrusted_prose(spark):
    clean = [(n, generate_text(n, 120)) for n in range(60)]
    # Generate synthetic spam by appending symbols to each word.
    spam = [(n, generate_text(n, 120).replace(" ", "$$$ ")) for n in range(60, 70)]
    docs_df = make_documents_df(spark, clean + spam)
    filtered_df = drop_low_quality(
        docs_df, fit_quality_weights(docs_df.filter("doc_id < 20"), docs_df)
    )
    assert_rows_preserved(filtered_df, rows=clean)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(filtered_df))


def test_min_score_threshold_is_inclusive(spark):
    docs_df = make_documents_df(spark, [(1, numbered_words(50))])
    kept_flags = [
        score_quality(docs_df, [weight], min_score=-0.5).first().kept
        for weight in (-500, -501)
    ]
    assert kept_flags == [True, False]


def test_empty_trusted_set_yields_neutral_weights(odd_docs, no_docs):
    for corpus_df in (odd_docs, no_docs):
        assert fit_quality_weights(no_docs, corpus_df, buckets=8) == NEUTRAL_WEIGHTS
    assert score_quality(no_docs, NEUTRAL_WEIGHTS).isEmpty()


def test_predictions_match_held_out_labels(spark, sample):
    labelled_df = read_table(spark, sample, "documents").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    weights = fit_quality_weights(
        labelled_df.filter("quality = 1 AND doc_id % 2 = 0"), labelled_df
    )
    held_out_df = score_quality(labelled_df.filter("doc_id % 2 = 1"), weights).filter(
        "NOT base_failed"
    )
    assert set(map(tuple, held_out_df.select("quality", "kept").collect())) == {
        (0, False),
        (1, True),
    }


def test_report_classifies_every_document(spark, tiny):
    outcome_counts = Counter(
        (row.base_failed, row.kept) for row in quality_verdicts(spark, tiny).collect()
    )
    assert outcome_counts.total() == read_table(spark, tiny, "documents").count()
    assert set(outcome_counts) == {(True, False), (False, False), (False, True)}
