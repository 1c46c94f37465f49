"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Text is normalized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. The
automaton holds every sliding word window (n-gram) of the benchmark questions and answers. It scans
each document once, without a shuffle, and matches are mapped back to offsets in the original text.
"""

import functools
import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    col,
    concat,
    explode,
    greatest,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from rentledger.llm.tasks import make_batched_udf, whole_text
from rentledger.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
MAX_PATTERN_BYTES = 4_000_000

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    - ``n_words`` and ``n_hit``: the word count, and the number of words inside a matched window;
    - ``item_ids``: the ids of the matched benchmark items, as sorted strings;
    - ``spans``: the matched ranges, as word and code point offsets with exclusive ends;
    - ``contaminated``: whether at least one word and ``contaminated_percent`` of all words match.

    Windows are built separately for each of ``item_text_columns``, such as a question and its
    answer; a text shorter than ``window_words`` words forms a single window. Null or empty text has
    no words, in both documents and items. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate items count once, and an empty benchmark matches nothing. Texts are never
    truncated, duplicate rows each get a result, and existing output columns are overwritten.

    An automaton uses about 80 bytes of memory per pattern byte. Patterns exceeding
    ``max_pattern_bytes`` in total are split across several automata, which gives the same result
    but costs one pass per automaton.
    """
    texts = explode(array(*map(whole_text, item_text_columns)))
    items = benchmark.select(col(item_id_column).cast("string"), texts).distinct()
    scanned = docs.select(struct("*").alias("row"))
    for windows in _build_pattern_batches(
        items.toLocalIterator(), window_words, max_pattern_bytes
    ):
        scan_udf = make_batched_udf(
            docs.sparkSession, _ContaminationScanner(windows).scan_all, _MATCHES_TYPE
        )
        hits = scan_udf(whole_text(col("row")[text_column]))
        if "hits" in scanned.columns:
            scanned = materialize(scanned)
            hits = _merge_matches(col("hits"), hits)
        scanned = scanned.withColumn("hits", explode(array(hits)))

    hits = col("hits")
    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        hits.spans, zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    overlap_cols = {
        "n_words": hits.n_words,
        "n_hit": n_hit,
        "item_ids": hits.item_ids,
        "spans": hits.spans,
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= contaminated_percent * hits.n_words),
    }
    input_cols = {
        name: col("row")[name]
        for name in docs.columns
        if name.lower() not in overlap_cols
    }
    return scanned.select(
        *(column.alias(name) for name, column in (input_cols | overlap_cols).items())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_overlap``, returning the rest unchanged."""
    nested = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    scanned = find_benchmark_overlap(nested, benchmark, **options)
    return scanned.filter("NOT contaminated").select("row.*")


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_with_boundaries(words: list[bytes]) -> str:
    """Join words as Latin-1 (one character per byte), space-padded so only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_pattern_batches(
    items: Iterable[tuple[str | None, str]], window_words: int, max_bytes: int
) -> Iterator[dict[str, set[str | None]]]:
    """Yield one or more size-bounded batches, each mapping windows to their item ids."""
    windows, batch_bytes = defaultdict(set), 0
    for item_id, text in items:
        words = _normalize_words(text)
        for start in range(max(len(words) - window_words, 0) + bool(words)):
            window = _join_with_boundaries(words[start : start + window_words])
            if windows and batch_bytes + len(window) > max_bytes:
                yield windows
                windows, batch_bytes = defaultdict(set), 0
            windows[window].add(item_id)
            batch_bytes += len(window)
    yield windows


class _ContaminationScanner:
    def __init__(self, windows: dict[str, set[str | None]]) -> None:
        self._windows = windows

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window, item_ids in self._windows.items():
            automaton.add_word(window, (window.count(" ") - 1, item_ids))
        automaton.make_automaton()
        return automaton

    def scan_all(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._scan(text) for text in texts.to_pylist()], _MATCHES_TYPE)

    def _scan(
        self, text: str
    ) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        words = _normalize_words(text)
        normalized = _join_with_boundaries(words)
        matched_ids, ranges, end_word, prev_end = set(), [], 0, 0
        for match_end, (length, item_ids) in (
            self._automaton.iter(normalized) if self._windows else ()
        ):
            end_word += normalized.count(" ", prev_end, match_end)
            prev_end = match_end
            first_word = end_word - length
            while ranges and ranges[-1][1] >= first_word:
                first_word = min(first_word, ranges.pop()[0])
            ranges.append((first_word, end_word))
            matched_ids |= item_ids
        offsets = [
            word.span()
            for word in itertools.islice(_WORD_PATTERN.finditer(text), end_word)
        ]
        spans = [
            (first, end, offsets[first][0], offsets[end - 1][1])
            for first, end in ranges
        ]
        return len(words), sorted(matched_ids - {None}), spans


def _merge_matches(left: Column, right: Column) -> Column:
    """Combine the matches of two automata, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged = merged.withField("end", greatest(last["end"], span["end"]))
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        appended = array_append(acc, span)
        return when(last.end_word >= span.first_word, extended).otherwise(appended)

    spans = array_sort(concat(left.spans, right.spans))
    return struct(
        left.n_words.alias("n_words"),
        array_sort(array_union(left.item_ids, right.item_ids)).alias("item_ids"),
        aggregate(spans, F.slice(left.spans, 1, 0), merge_span).alias("spans"),
    )
