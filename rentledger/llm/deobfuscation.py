"""Deobfuscate leetspeak, inserted separators and elongated words with a noisy-channel model.

An obfuscated word is treated as a lattice: ``1`` may be ``i``, ``l`` or itself, a separator may be
real or inserted, and a run of one character may represent a shorter run. The Viterbi algorithm finds
the lowest-cost decoding under the channel model and a character 4-gram model of the corpus. Costs
are in nats.
"""

import functools
import itertools
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rentledger.llm.arrays import lengths_to_offsets
from rentledger.llm.tasks import (
    make_batched_udf,
    split_batches,
    sum_vectors,
    whole_text,
)
from rentledger.llm.words import SPACE, to_code_points, folding

# Maps each digit or symbol to the letters it commonly replaces.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Punctuation and zero-width characters inserted between letters to break up a word.
SEPARATOR_CHARS = "._-*/~·\u00ad\u200b\u200c\u200d\u2060"

_HOMOGLYPH_COST = 3.0
_SYMBOL_INSIDE_WORD_COST = 7.0
# Cost of dropping a separator, or of keeping it in a word that has one after every character.
_SEPARATOR_COST = 3.0
_DOUBLED_CHAR_COST = 6.0
_ELONGATION_COST = 3.0

# Model alphabet: 0 for word boundaries, 1-26 for unaccented a-z, and five buckets for the rest.
_SYMBOLS, _ORDER = 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_BACKOFF_WEIGHT = 0.05
_WORD_CACHE_SIZE = 2**17
_LETTER = 1
_SIGN = 2
_FINAL_SIGN = 4
_GAP = 8
_BLANK = 16


class Deobfuscator:
    """Restores obfuscated text using within-word 4-gram counts, indexed as in ``_count_ngrams``."""

    def __init__(self, counts: np.ndarray) -> None:
        masked_ngrams = _mask_previous_words(np.arange(_SYMBOLS**_ORDER))
        counts = np.bincount(masked_ngrams, counts, len(masked_ngrams))
        counts[0] = 0
        counts = counts.reshape((_SYMBOLS,) * _ORDER)
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for backoff_level in reversed(range(_ORDER)):
            marginal_counts = counts.sum(axis=tuple(range(backoff_level)))
            total = marginal_counts.sum(axis=-1, keepdims=True)
            prior = 1 + _BACKOFF_WEIGHT * total
            probs = (marginal_counts + prior * probs) / (total + prior)
        costs = -np.log(probs).ravel()
        costs[0] = 0
        self._costs = costs[masked_ngrams].astype(np.float32)
        self._known: dict[str, str] = {}

    def restore_all(self, texts: list[str]) -> list[str]:
        joined = "\n".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        starts, ends = self._suspects(joined)
        span_offsets = starts.searchsorted(offsets).tolist()
        restored = []
        for text, cursor, first, last in zip(
            texts, offsets.tolist(), span_offsets, span_offsets[1:]
        ):
            parts, text_end = [], cursor + len(text)
            for start, end in zip(
                starts[first:last].tolist(), ends[first:last].tolist()
            ):
                decode = self._remembered if end - start <= 32 else self._decode
                parts += [joined[cursor:start], decode(joined[start:end])]
                cursor = end
            restored.append("".join([*parts, joined[cursor:text_end]]))
        return restored

    def restore_column(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.restore_all(texts.to_pylist()), pa.string())

    def _suspects(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of likely obfuscated words. Spaced-out letters form one word."""
        padding = "\n" * _ORDER
        codes = to_code_points(padding + text + padding)
        classes = _build_char_class_table().take(codes, mode="clip")
        letter = (classes & _LETTER) > 0
        whitespace = (classes & _BLANK) > 0
        word_char = (classes & (_LETTER | _SIGN)) > 0
        homoglyph, final_homoglyph, separator = (
            (classes & flag) > 0 for flag in (_SIGN, _FINAL_SIGN, _GAP)
        )

        suspicious = homoglyph & np.roll(letter, -1) | final_homoglyph & np.roll(
            letter, 1
        )
        suspicious |= separator & np.roll(word_char, 1) & np.roll(letter, -1)
        can_end_word = letter | final_homoglyph
        isolated = word_char & ~np.roll(word_char, 1) & ~np.roll(can_end_word, -1)
        inner_space = (codes == SPACE) & np.roll(isolated, 1) & np.roll(isolated, -1)
        inner_space &= np.roll(inner_space, 2) | np.roll(inner_space, -2)
        suspicious |= inner_space & (np.roll(letter, 1) | np.roll(letter, -1))

        repeats = np.flatnonzero(letter & (codes == np.roll(codes, 1)))
        ngrams = _build_symbol_table().take(
            codes[repeats[:, None] + np.arange(1 - _ORDER, 1)], mode="clip"
        )
        surprisal = self._costs[ngrams @ _SYMBOLS ** np.arange(_ORDER)[::-1]]
        suspicious[repeats] = (codes[repeats - 2] == codes[repeats]) | (
            surprisal > _DOUBLED_CHAR_COST / 2
        )

        boundaries = np.flatnonzero(whitespace & ~inner_space)
        end_indices = np.unique(boundaries.searchsorted(np.flatnonzero(suspicious)))
        return boundaries[end_indices - 1] + 1 - len(padding), boundaries[
            end_indices
        ] - len(padding)

    def _remembered(self, word: str) -> str:
        if word not in self._known:
            if len(self._known) >= _WORD_CACHE_SIZE:
                self._known.clear()
            self._known[word] = self._decode(word)
        return self._known[word]

    def _decode(self, word: str) -> str:
        """Viterbi-decode a word. Each state (the last three symbols) keeps its lowest-cost path."""
        costs = memoryview(self._costs)
        states = {0: (0.0, None)}
        runs = ["".join(run) for _, run in itertools.groupby(word, str.lower)]
        is_spelled_out = len(word) > 4 and all(
            char in SEPARATOR_CHARS + " " for char in word[1:-1:2]
        )
        for run, next_run in zip([*runs, "\n"], [*runs[1:], "\n", "\n"]):
            next_states = {}
            expects_gap = is_spelled_out and next_run != "\n"
            for decoding, symbols, channel_cost in _candidate_decodings(
                run[:4], next_run.isalpha(), expects_gap
            ):
                for state, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        state = state * _SYMBOLS + symbol
                        cost += costs[state]
                        state = state % _NUM_CONTEXTS if symbol else 0
                    if state not in next_states or cost < next_states[state][0]:
                        next_states[state] = cost, (
                            path,
                            run if decoding is None else decoding,
                        )
            states = next_states
        decodings, path = [], states[0][1][0]
        while path:
            path, decoding = path
            decodings.append(decoding)
        return "".join(reversed(decodings))


def fit_deobfuscator(corpus: DataFrame, text_column: str = "text") -> Deobfuscator:
    """Fit a character 4-gram model on the corpus. The model is 4 MB regardless of corpus size."""
    texts = corpus.select(whole_text(text_column).alias("text"))
    return Deobfuscator(sum_vectors(texts, _count_ngrams, _SYMBOLS**_ORDER))


def deobfuscate_text(
    docs: DataFrame, deobfuscator: Deobfuscator, text_column: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated text. Nulls are preserved."""
    restore_udf = make_batched_udf(
        docs.sparkSession, deobfuscator.restore_column, pa.string()
    )
    has_text = col(text_column).isNotNull()
    return docs.withColumn(
        "restored", when(has_text, restore_udf(whole_text(text_column)))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield 4-gram counts per batch, indexed by each 4-gram's symbols as base-``_SYMBOLS`` digits."""
    for batch in split_batches(batches, "text"):
        text = " ".join([" " * _ORDER, *batch["text"].to_pylist(), ""])
        symbols = _build_symbol_table().take(to_code_points(text), mode="clip")
        ngrams = np.zeros(len(symbols) - _ORDER + 1, np.int32)
        for offset in range(_ORDER):
            ngrams *= _SYMBOLS
            ngrams += symbols[offset : offset + len(ngrams)]
        yield np.bincount(ngrams, minlength=_SYMBOLS**_ORDER)


def _mask_previous_words(ngrams: np.ndarray) -> np.ndarray:
    """Zero out each n-gram's context before the word in which its last symbol is predicted."""
    for place_value in _SYMBOLS ** np.arange(1, _ORDER):
        ngrams = np.where(
            ngrams // place_value % _SYMBOLS == 0, ngrams % place_value, ngrams
        )
    return ngrams


@functools.lru_cache(2**12)
def _candidate_decodings(
    run: str, before_letter: bool, expects_gap: bool
) -> list[tuple[str | None, list[int], float]]:
    """Return (decoding, symbols, cost) candidates for a run of one character; None means unchanged."""
    char, count = run[0], len(run)
    shortening_cost = _DOUBLED_CHAR_COST if count == 2 else _ELONGATION_COST
    length_costs = [
        (n, 0.0 if n == count else shortening_cost) for n in range(1, min(count, 2) + 1)
    ]
    if char.isalpha():
        candidates = [(run[:n], cost) for n, cost in length_costs] + [(None, 0.0)] * (
            count == 3
        )
    else:
        is_misplaced = char in HOMOGLYPHS and (before_letter or char.isdigit())
        is_separator = char in SEPARATOR_CHARS + " "
        keep_cost = _SYMBOL_INSIDE_WORD_COST * is_misplaced + _SEPARATOR_COST * (
            is_separator and expects_gap
        )
        candidates = [(None, keep_cost)]
        for letter, (n, cost) in itertools.product(
            HOMOGLYPHS.get(char, ""), length_costs
        ):
            candidates.append((letter * n, _HOMOGLYPH_COST + cost))
        if is_separator:
            candidates.append(("", 0.0 if expects_gap else _SEPARATOR_COST))
    code_points = (
        to_code_points(char if decoding is None else decoding)
        for decoding, _ in candidates
    )
    candidate_symbols = [
        _build_symbol_table().take(codes, mode="clip").tolist() for codes in code_points
    ]
    return [
        (decoding, symbols * count if decoding is None else symbols, cost)
        for (decoding, cost), symbols in zip(candidates, candidate_symbols)
    ]


@functools.cache
def _build_symbol_table() -> np.ndarray:
    folded = folding()
    symbols = np.where(folded == SPACE, 0, 27 + folded % 5).astype(np.uint8)
    for code in np.flatnonzero(folded[:0x2000] != SPACE):
        base = unicodedata.normalize("NFKD", chr(folded[code]))[0]
        if base in string.ascii_lowercase:
            symbols[code] = 1 + string.ascii_lowercase.index(base)
    return symbols


@functools.cache
def _build_char_class_table() -> np.ndarray:
    classes = np.where(folding() == SPACE, 0, _LETTER).astype(np.uint8)
    chars_by_flag = {
        _SIGN: "".join(HOMOGLYPHS),
        _FINAL_SIGN: string.digits + "@$",
        _GAP: SEPARATOR_CHARS,
        _BLANK: string.whitespace,
    }
    for flag, characters in chars_by_flag.items():
        classes[to_code_points(characters)] |= flag
    return classes
