import re

import duckdb
import pytest

from rentledger.llm.decontamination import drop_contaminated, find_benchmark_overlap
from rentledger.llm.queries import benchmark_overlap
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    collect_by_text,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_sql_file

# These questions and answers are synthetic test data.
QUESTION = "Which of the nine long rivers of Vexel runs north past the old mill of Quorim today?"
BENCHMARK_ITEMS = [
    (10, QUESTION, "the Blue Ünder"),
    (9, QUESTION.upper(), None),
    (9, QUESTION.upper(), None),
    (11, "", "?!"),
    (None, "an item without an id", None),
    (12, LONG_TEXT[5000:5400], "mill of Quorim today and tomorrow"),
]
CONTAMINATED_TEXTS = [
    f"😀 {QUESTION.replace(' ', ' -- ')} And tomorrow, {generate_text(5, 30)} THE blue_Ünder.",
    " ".join(QUESTION.split()[:12]),
    "the blue ünder, bathe blue Ünder",
    f"the blue Ünder {'word ' * 57}",
    f"the blue Ünder {'word ' * 58}",
    "An item without an ID",
]
ROWS = EDGE_CASE_ROWS + list(enumerate(CONTAMINATED_TEXTS, start=100))
ADDED_COLUMNS = "n_words", "spans"


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for field_words in filter(None, map(words_of, fields)):
            n = min(len(field_words), 13)
            ngrams = {
                tuple(field_words[i : i + n]) for i in range(len(field_words) - n + 1)
            }
            for i in range(len(words)):
                if tuple(words[i : i + n]) in ngrams:
                    matched_positions.update(range(i, i + n))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.fixture(scope="module")
def scan(spark):
    docs_df = make_documents_df(spark, ROWS)
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id bigint, question string, answer string"
    )
    column_options = {"item_text_columns": ["question", "answer"]}
    return lambda operator=find_benchmark_overlap, **options: operator(
        docs_df, benchmark_df, **column_options, **options
    )


def test_overlap_matches_brute_force_ngram_comparison(scan):
    result_df = scan()
    assert collect_by_text(result_df, "n_words", "n_hit", "item_ids") == {
        t: reference_contamination(t) for _, t in ROWS
    }
    assert_rows_preserved(result_df, *ADDED_COLUMNS, rows=ROWS)


def test_span_offsets_index_original_text(scan):
    spans = collect_by_text(scan(), "spans")[CONTAMINATED_TEXTS[0]]
    passages = [CONTAMINATED_TEXTS[0][span.start : span.end] for span in spans]
    assert passages == [
        f"{QUESTION.replace(' ', ' -- ')} And tomorrow",
        "THE blue_Ünder",
    ]


def test_sharding_benchmark_across_automata_does_not_change_results(scan):
    columns = "n_hit", "item_ids", "spans", "contaminated"
    assert collect_by_text(scan(max_pattern_bytes=2000), *columns) == collect_by_text(
        scan(), *columns
    )


def test_drops_documents_with_at_least_five_percent_overlap(scan):
    dropped_texts = [
        CONTAMINATED_TEXTS[0],
        CONTAMINATED_TEXTS[3],
        CONTAMINATED_TEXTS[5],
    ]
    assert_rows_preserved(
        scan(drop_contaminated),
        rows=[row for row in ROWS if row[1] not in dropped_texts],
    )


def test_handles_empty_documents_or_benchmark(spark, odd_docs, no_docs):
    benchmark_df = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert find_benchmark_overlap(no_docs, benchmark_df).isEmpty()
    assert_rows_preserved(drop_contaminated(odd_docs, benchmark_df.limit(0)))


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.sql(
            get_sql_file(benchmark_overlap).read_text()
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, sample).collect(), expected)
