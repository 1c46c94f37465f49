"""Small synthetic corpora and shared test helpers."""

import functools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rentledger.llm.tokenizer import get_vocabulary_path
from rentledger.sources.scratch import materialize

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "id key row copy count hits spans score kept n_words bucket rank shard slot start ids "
    "fingerprint label name lang_pred restored _result _key _slice _salt _wanted"
).split()


def generate_text(seed, num_words):
    """Generate random pseudo-words with skewed frequencies and occasional line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi ten sur vo an bre ul di".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words)


LONG_TEXT = generate_text(0, 70_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, "Ünï cödé 😀 東京 İstanbul \x00 nul"),
    (6, LONG_TEXT),
    (7, "x" * 20_000),
    (8, generate_text(1, 80)),
    (8, generate_text(1, 80)),
    (8, generate_text(2, 80)),
    (9, generate_text(1, 80)),
    (None, generate_text(3, 80)),
    (None, None),
    (-(2**40), "12 34 ... !!"),
]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame of ``doc_id``, ``text`` and colliding columns set to their own names."""
    ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = {name: lit(name) for name in COLLIDING_COLUMNS}
    return materialize(
        spark.createDataFrame(table).withColumns(extra_cols).repartition(num_partitions)
    )


def collect_by_text(rows, *columns):
    """Map each text to its value or tuple of values, asserting that duplicate texts agree."""
    values_by_text = {}
    for text, *values in rows.select("text", *columns).collect():
        value = tuple(values) if len(values) > 1 else values[0]
        assert values_by_text.setdefault(text, value) == value
    return values_by_text


def assert_rows_preserved(result_df, *added_columns, rows=EDGE_CASE_ROWS):
    """Assert that all rows are present and all columns except ``added_columns`` are unchanged."""
    passthrough_cols = [name for name in COLLIDING_COLUMNS if name not in added_columns]
    assert len(result_df.columns) == len(set(result_df.columns))
    actual = Counter(
        map(tuple, result_df.select("doc_id", "text", *passthrough_cols).collect())
    )
    assert actual == Counter((*row, *passthrough_cols) for row in rows)


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@functools.cache
def _tokenizer(name):
    return Tokenizer.from_file(get_vocabulary_path(name))


def reference_token_ids(name, text, eos_id):
    """Encode the full text with ``tokenizers``, append ``eos_id`` and pack as uint32 bytes."""
    ids = _tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()
