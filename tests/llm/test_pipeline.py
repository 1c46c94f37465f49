import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

import corpus_pipeline
from rentledger.sources.scratch import materialize
from tests.llm.support import LONG_TEXT, reference_token_ids, generate_text

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
# The benchmark question, email address and spam are synthetic test data.
QUESTION = generate_text(500, 20)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)} | {
    30: LONG_TEXT
}
TEXT_WITH_EMAIL = f"{generate_text(40, 80)} someone@mail.example"
INJECTED_ROWS = [
    (100, None),
    (101, "too short"),
    (102, "again and " * 90),
    (103, generate_text(41, 400).replace(" ", "### ")),
    (200, CLEAN_TEXTS[3]),
    (3, CLEAN_TEXTS[3]),
    (201, LONG_TEXT + " more"),
    (300, generate_text(42, 90) + QUESTION),
    (400, TEXT_WITH_EMAIL),
]


def write_corpus(spark, corpus_dir, rows):
    docs = [
        (doc_id, text, None, "one", len(text or ""), "clash") for doc_id, text in rows
    ]
    tables = {
        "documents": spark.createDataFrame(docs, DOCUMENT_SCHEMA),
        "labels": spark.range(31).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*CLEAN_TEXTS.items(), *INJECTED_ROWS]
    )


def group_ids_by_document(pieces_df):
    ids_by_doc = {}
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] = ids_by_doc.get(piece.doc_id, b"") + piece.ids
    return ids_by_doc


def test_each_stage_drops_expected_rows_despite_task_retries(spark, folder):
    @udf("boolean")
    def fail_first_attempt(doc_id):
        if doc_id == 7 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")
        return True

    docs_df, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df.filter(fail_first_attempt("doc_id")), folder)
        )
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("kept = 'clash'").collect())
        )
    remaining_injected_ids = [3, 200, 201, 300, 400], [300, 400], [400], [400]
    assert ids_by_stage == [
        sorted([*CLEAN_TEXTS, *doc_ids]) for doc_ids in remaining_injected_ids
    ]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    pieces_df = corpus_pipeline.pack(
        spark, docs_df.filter(fail_first_attempt("doc_id")), folder
    )
    last_tokens = [
        np.frombuffer(ids, "<u4")[-1]
        for ids in group_ids_by_document(pieces_df).values()
    ]
    assert last_tokens == [2] * (len(CLEAN_TEXTS) + 1)


def test_packed_token_ids_match_cleaned_texts(spark, folder):
    texts = CLEAN_TEXTS | {
        400: TEXT_WITH_EMAIL.replace("someone@mail.example", "[EMAIL]")
    }
    expected = {
        doc_id: reference_token_ids("word_bpe_49k.json", text, 2)
        for doc_id, text in texts.items()
    }
    assert group_ids_by_document(corpus_pipeline.run(spark, folder)) == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
