"""Encode text to token ids with the ``tokenizers`` library, caching the ids of repeated words."""

import functools
import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentledger.errors import ConfigurationError
from rentledger.llm.arrays import from_binary, lengths_to_offsets, to_binary

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 600_000

# Indexed by a text's last two bytes: True if it may end in whitespace or a control character.
_ENDS_WITH_WHITESPACE = np.zeros((256, 256), bool)
_ENDS_WITH_WHITESPACE[:, : ord(" ") + 1] = True
for _blank in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_WITH_WHITESPACE[tuple(_blank.encode()[-2:])] = True

_SEPARATOR = " ^"
_WORDS_PER_CHAIN = 64
_CHAINABLE_PATTERN = r"^[ \n][^^]*[\pL\pN\pP]$"
_PROBE_TEXT = "It's 3.14,  isn't it?\n\n\tÉté\u00a0 chaud... OK.\r\n 東京, a.b (x) \n"


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encode each text to token ids, adding no special tokens except a trailing ``end_id``.

    BPE tokenizers merge only within words, so texts are split before whitespace and between a
    letter and a period or comma, and the ids of each piece are cached. If splitting changes the
    ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int, compact: bool = False) -> None:
        """Ids are little-endian uint32, or uint16 if ``compact`` is set and all ids fit."""
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        self.size = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2") if compact and self.size <= 2**16 else ID_TYPE

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._by_word(texts) if self._can_cut else self._by_library(texts)
        return pc.binary_join_element_wise(
            ids, np.array(self._end_id, self.dtype).tobytes(), b""
        )

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _can_cut(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" x ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        return self._by_word(probe) == self._by_library(probe)

    def _by_library(self, texts: pa.Array, at_once: int = 128) -> pa.Array:
        id_chunks, lengths = [np.empty(0, self.dtype)], []
        for start in range(0, len(texts), at_once):
            batch = texts[start : start + at_once].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    itertools.chain(*(enc.ids for enc in encodings)), self.dtype
                )
            )
            lengths += map(len, encodings)
        return to_binary(np.concatenate(id_chunks), lengths_to_offsets(lengths))

    def _by_word(self, texts: pa.Array) -> pa.Array:
        content, offsets = from_binary(texts)
        split_points = _find_split_points(content, offsets)
        words = to_binary(content, split_points).dictionary_encode()
        ids, word_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary(ids, word_offsets[split_points.searchsorted(offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words. If the cache is full, evict all other words."""
        keys = words.to_numpy(zero_copy_only=False)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {key: self._known[key] for key in keys if key in self._known}
        ids = pa.array(map(self._known.get, keys), pa.binary())
        words = words.cast(pa.string())
        is_chainable = pc.match_substring_regex(words, _CHAINABLE_PATTERN)
        for is_eligible, encode in (
            (is_chainable, self._in_chains),
            (True, self._by_library),
        ):
            is_cache_miss = pc.and_(ids.is_null(), is_eligible)
            new_ids = encode(words.filter(is_cache_miss))
            new_keys = keys[is_cache_miss.to_numpy(zero_copy_only=False)]
            self._known.update(zip(new_keys, new_ids.to_numpy(zero_copy_only=False)))
            ids = pc.replace_with_mask(ids, is_cache_miss, new_ids)
        return ids

    def _in_chains(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-joined chains to amortize the library's per-text overhead.

        Falls back to encoding each word unless the separator is a single id that no word contains.
        """
        separator_ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        content, offsets = from_binary(
            pc.binary_join_element_wise(words, _SEPARATOR, "")
        )
        chains = to_binary(
            content, np.append(offsets[:-1:_WORDS_PER_CHAIN], offsets[-1])
        )
        ids, _ = from_binary(
            self._by_library(chains.cast(pa.string()), at_once=1), self.dtype
        )
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self._by_library(words)
        return to_binary(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _find_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 texts that no token spans, including all text boundaries."""
    is_split = np.zeros(len(content) + 1, bool)
    space_idx = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    is_split[space_idx] = ~_ENDS_WITH_WHITESPACE[
        content.take(space_idx - 2, mode="clip"), content[space_idx - 1]
    ]
    punct_idx = np.flatnonzero((content == ord(".")) | (content == ord(",")))
    is_split[punct_idx] = (content[punct_idx - 1] >= ord("a")) & (
        content[punct_idx - 1] <= ord("z")
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
