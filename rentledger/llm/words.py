"""Tokenize texts into lowercase runs of letters, dictionary-encoded per batch."""

import functools
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# All Unicode letters are in the first four planes.
NUM_CODE_POINTS = 0x40000


class WordOccurrences(NamedTuple):
    """Occurrence i is the word ``distinct[word[i]]`` in the text at index ``text[i]``."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@functools.cache
def folding() -> np.ndarray:
    """Return a code point table mapping letters and marks to lowercase, and all else to a space."""
    table = np.full(NUM_CODE_POINTS, SPACE, "<u4")
    for code_point in range(NUM_CODE_POINTS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def tokenize_words(texts: Sequence[str]) -> WordOccurrences:
    table = folding()
    normalized = [
        table.take(to_code_points(t), mode="clip").tobytes().decode("utf-32-le")
        for t in texts
    ]
    word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    text_idx = pc.list_parent_indices(word_lists).filter(is_word)
    return WordOccurrences(
        encoded.dictionary, encoded.indices.to_numpy(), text_idx.to_numpy()
    )
