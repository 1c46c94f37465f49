"""Length-limited canonical Huffman coding, vectorized over many runs (sequences) of ids."""

import functools
from typing import NamedTuple

import numpy as np

from rentledger.llm.arrays import lengths_to_offsets, explode_counts

# A code plus its bit offset within its first byte must fit in 32 bits.
MAX_CODE_LENGTH = 25


class EncodedRuns(NamedTuple):
    """Encoded runs. Run i starts at byte ``offsets[i]``; its checkpoints are relative bit offsets."""

    content: np.ndarray
    offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` with package-merge (Larmore and Hirschberg).

    Unused ids get length 0 (no code). If only one id is used, it gets one bit. When counts tie,
    the lower id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[used_ids]
    level_weights = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        merged = np.concatenate(
            [leaf_weights, level_weights[:-1:2] + level_weights[1::2]]
        )
        order = np.argsort(merged, kind="stable")
        level_weights = merged[order]
        leaf_masks.append(order < len(leaf_weights))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then id.

    Bits are written most significant first, and each run is byte-aligned. A checkpoint stores the
    bit offset of every ``block_ids``-th id, so that each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._block_ids = block_ids
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        self._spare = self._bits - lengths[self._ranked].astype(np.int64)

    @functools.cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._ranked] = lengths_to_offsets(1 << self._spare)[:-1]
        return codes << np.uint64(64 - self._bits)

    @functools.cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each maximum-length bit string to the id whose code prefixes it."""
        return np.resize(np.repeat(self._ranked, 1 << self._spare), 2**self._bits)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedRuns:
        counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self._lengths.take(ids))
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], counts
        )

        # OR together codes that start in the same 32-bit word; overflow bits go to the next word.
        word_index = bit_offsets >> 5
        group_starts = np.flatnonzero(np.diff(word_index, prepend=-1))
        shifted = self._codes.take(ids) >> (bit_offsets & 31).view(np.uint64)
        combined = np.bitwise_or.reduceat(shifted, group_starts)
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_index[group_starts]] = combined >> np.uint64(32)
        words[word_index[group_starts] + 1] |= combined.astype(np.uint32)

        block_counts = -(-counts // self._block_ids)
        run_index, block_index = explode_counts(block_counts)
        checkpoints = (
            bit_offsets[offsets[run_index] + block_index * self._block_ids]
            - 8 * byte_offsets[run_index]
        )
        content = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedRuns(
            content, byte_offsets, checkpoints, lengths_to_offsets(block_counts)
        )

    def decode(self, encoded: EncodedRuns, counts: np.ndarray) -> np.ndarray:
        """Decode runs of ``counts`` ids each. All blocks are decoded in lockstep, one id per step."""
        run_index, block_index = explode_counts(np.diff(encoded.checkpoint_offsets))
        block_sizes = np.minimum(
            counts[run_index] - block_index * self._block_ids, self._block_ids
        )
        num_steps = int(block_sizes.max(initial=0))
        padded = np.concatenate(
            [encoded.content, np.zeros(4 * num_steps + 4, np.uint8)]
        )
        sliding_words = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        bit_offsets = encoded.checkpoints + 8 * encoded.offsets[run_index]
        ids = np.empty((num_steps, len(bit_offsets)), np.uint32)
        for step in range(num_steps):
            lookahead = sliding_words.take(bit_offsets >> 3) << (
                bit_offsets & 7
            ).astype(np.uint32)
            ids[step] = self._table.take(lookahead >> np.uint32(32 - self._bits))
            bit_offsets += self._lengths.take(ids[step])
        return ids.T[np.arange(num_steps) < block_sizes[:, None]]
