import itertools
import random
from collections import Counter

import pytest

from rentledger.llm import deobfuscation
from rentledger.llm.deobfuscation import fit_deobfuscator, deobfuscate_text
from rentledger.llm.queries import read_table, toxicity_scores
from rentledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    assert_rows_preserved,
    collect_by_text,
    make_documents_df,
    generate_text,
)

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "buffoon", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d,": "stupid,",
    "l o s e r": "loser",
    "I.D.I.O.T": "IDIOT",
    "stuuuuupid": "stupid",
    "stuupid": "stupid",
    "buff00000n!": "buffoon!",
    "w0rthle$$": "worthless",
    "st*pid": "stupid",
    "l 0 s 3 r": "loser",
    "lo\u200bser": "loser",
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every tenth document contains two insults."""
    rng = random.Random(2)
    insults = [" ".join(rng.sample(INSULTS, 2)) * (n % 10 == 0) for n in range(600)]
    return make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 40)} {words} {generate_text(n + 600, 9)}")
            for n, words in enumerate(insults)
        ],
    )


@pytest.fixture(scope="module")
def labels(corpus):
    return corpus.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")


@pytest.fixture(scope="module")
def restorer(corpus):
    return fit_deobfuscator(corpus)


@pytest.fixture(scope="module")
def model(corpus, labels, restorer):
    return fit_toxicity_model(corpus, labels, restorer, examples_per_class=300)


def score_texts(spark, model, texts):
    scores = collect_by_text(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model), "score"
    )
    return [scores[text] for text in texts]


def test_deobfuscates_words_in_place(restorer):
    texts = [f"kalo {word}\nmiten" for word in OBFUSCATED_INSULTS]
    assert restorer.restore_all(texts) == [
        f"kalo {word}\nmiten" for word in OBFUSCATED_INSULTS.values()
    ]


def test_plain_text_is_unchanged(restorer):
    texts = [
        generate_text(9000, 2000),
        "buffoon! 1984, 3.14 (kalo) 1 2 3",
        "",
        "ten-sur",
    ]
    assert restorer.restore_all(texts) == texts


@pytest.mark.parametrize("word", ["1d!0t", "l.0.s", "ka11o", "s**r", "t3nnn"])
def test_decoder_finds_minimum_cost_path(restorer, word):
    runs = ["".join(run) for _, run in itertools.groupby(word + "\n")]
    candidates = [
        deobfuscation._candidate_decodings(
            run, next_run[0].isalpha(), "." in word and next_run != "\n"
        )
        for run, next_run in zip(runs, [*runs[1:], "\n"])
    ]

    def path_cost(path):
        symbols = [
            0,
            0,
            0,
            *(symbol for _, run_symbols, _ in path for symbol in run_symbols),
        ]
        ngrams = (
            sum(s * 32**k for k, s in enumerate(symbols[i : i + 4][::-1]))
            for i in range(len(symbols) - 3)
        )
        return sum(channel_cost for *_, channel_cost in path) + sum(
            float(restorer._costs[g]) for g in ngrams
        )

    best_path = min(itertools.product(*candidates), key=path_cost)
    expected = "".join(
        run if decoded is None else decoded
        for run, (decoded, *_) in zip(runs, best_path)
    )
    assert restorer.restore_all([word]) == [expected.strip()]


def test_insults_score_high_when_obfuscated_or_in_long_text(spark, model):
    toxic_texts = [
        "you stupid idiot",
        "you $tup!d 1d10t",
        "l o s e r and w0rthle$$",
        f"{LONG_TEXT} stupid loser",
    ]
    *toxic_scores, short_clean_score, long_clean_score = score_texts(
        spark, model, [*toxic_texts, generate_text(9001, 30), LONG_TEXT]
    )
    assert toxic_scores[0] == toxic_scores[1]
    assert min(toxic_scores) > 0.5
    assert max(short_clean_score, long_clean_score) < 0.1


def test_near_duplicate_toxic_documents_do_not_bias_benign_words(
    spark, corpus, labels, restorer
):
    duplicates_df = make_documents_df(
        spark,
        [
            (1000 + n, f"idiot loser fennel parsnip {generate_text(7, 60)} {n}")
            for n in range(80)
        ],
    )
    all_labels_df = labels.union(duplicates_df.selectExpr("doc_id", "1")).union(
        labels.selectExpr("doc_id", "NULL")
    )
    model = fit_toxicity_model(corpus.union(duplicates_df), all_labels_df, restorer)
    assert score_texts(spark, model, ["fennel and parsnip"])[0] < 0.1


def test_edge_case_rows_score_low(odd_docs, no_docs, model, restorer):
    assert_rows_preserved(
        score_toxicity(odd_docs, model).filter("score BETWEEN 0 AND 0.1"), "score"
    )
    assert (
        collect_by_text(deobfuscate_text(odd_docs, restorer), "restored")[None] is None
    )
    assert score_toxicity(no_docs, model).isEmpty()


def test_model_fit_on_empty_corpus_scores_near_zero(spark, no_docs, labels):
    model = fit_toxicity_model(no_docs, labels.limit(0), fit_deobfuscator(no_docs))
    assert 0 < score_texts(spark, model, ["stupid 1d10t"])[0] < 0.001


def test_held_out_precision_and_recall_exceed_90_percent(spark, large):
    report_df = toxicity_scores(spark, large).join(
        read_table(spark, large, "labels"), "doc_id"
    )
    confusion = Counter(
        (row.toxic, row.predicted) for row in report_df.filter("held_out").collect()
    )
    assert confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion[0, 1])
