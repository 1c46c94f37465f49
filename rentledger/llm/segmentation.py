"""Marginalize over all subword segmentations of a word using the forward algorithm."""

import base64
import functools
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rentledger.llm.arrays import from_binary, explode_counts

# Longer words are split into chunks of this many bytes so that probabilities cannot underflow.
CHUNK_BYTES = 32
_MAX_CELLS_PER_BATCH = 2**16


class _Edges(NamedTuple):
    """Lattice edges: in the chunks ``rows``, bytes ``start`` to ``end`` match ``pieces``."""

    start: int
    end: int
    rows: np.ndarray
    pieces: np.ndarray


class _Lattice(NamedTuple):
    """Each chunk's word index and length, longest first, and the edges sorted by start offset."""

    words: np.ndarray
    lengths: np.ndarray
    edges: list[_Edges]


class PieceVocabulary:
    """A vocabulary of subword pieces that includes every single byte. Words get a leading space."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceVocabulary":
        """Load a ``.tiktoken``-style file, where each line starts with a base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls(
            [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations.

        ``probabilities`` has one row per piece and one column per model.
        """
        totals = np.zeros((len(words), probabilities.shape[1]))
        for lattice in self._lattices(words, probabilities.shape[1]):
            forward = _forward_probabilities(lattice, probabilities)
            chunk_probs = forward[lattice.lengths, np.arange(len(lattice.words))]
            np.add.at(totals, lattice.words, np.log(chunk_probs))
        return totals

    def expected_counts(
        self, words: pa.Array, weights: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, given word frequencies ``weights``."""
        counts = np.zeros(len(self.pieces))
        for lattice in self._lattices(words, 1):
            final_states = lattice.lengths, np.arange(len(lattice.words))
            forward = _forward_probabilities(lattice, probabilities[:, None])[:, :, 0]
            backward = np.zeros_like(forward)
            backward[final_states] = weights[lattice.words] / forward[final_states]
            for start, end, rows, pieces in reversed(lattice.edges):
                outgoing = probabilities[pieces] * backward[end, rows]
                backward[start, rows] += outgoing
                np.add.at(counts, pieces, forward[start, rows] * outgoing)
        return counts

    @functools.cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie keys and each node's piece id. Key i is ``256 * (parent + 1) + byte`` for node i."""
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = -1
            for byte in piece:
                node = nodes.setdefault(256 * (node + 1) + byte, len(nodes))
            terminal_nodes.append(node)
        node_to_piece = np.full(len(nodes), -1)
        node_to_piece[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(list(nodes)), node_to_piece

    def _lattices(self, words: pa.Array, num_models: int) -> Iterator[_Lattice]:
        prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        content, offsets = from_binary(prefixed)
        word_idx, chunk_idx = explode_counts(-(-np.diff(offsets) // CHUNK_BYTES))
        starts = offsets[word_idx] + chunk_idx * CHUNK_BYTES
        lengths = np.minimum(offsets[word_idx + 1] - starts, CHUNK_BYTES)
        order = np.argsort(-lengths, kind="stable")
        batch_size = max(_MAX_CELLS_PER_BATCH // num_models, 1)
        for batch_start in range(0, len(order), batch_size):
            batch = order[batch_start : batch_start + batch_size]
            edges = self._edges(content, starts[batch], lengths[batch])
            yield _Lattice(word_idx[batch], lengths[batch], list(edges))

    def _edges(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_Edges]:
        keys, node_to_piece = self._trie
        columns = [
            content[starts[lengths > offset] + offset] for offset in range(lengths[0])
        ]
        for start, first_bytes in enumerate(columns):
            rows = np.arange(len(first_bytes))
            nodes = np.full(len(first_bytes), -1)
            for end, column in enumerate(columns[start:], start + 1):
                num_active = rows.searchsorted(len(column))
                if not num_active:
                    break
                rows = rows[:num_active]
                nodes = keys.get_indexer(256 * (nodes[:num_active] + 1) + column[rows])
                matched = np.flatnonzero(nodes >= 0)
                rows, nodes = rows[matched], nodes[matched]
                pieces = node_to_piece[nodes]
                terminal = np.flatnonzero(pieces >= 0)
                yield _Edges(start, end, rows[terminal], pieces[terminal])


def _forward_probabilities(lattice: _Lattice, probabilities: np.ndarray) -> np.ndarray:
    """Return each prefix's probability over all segmentations, by offset, chunk and model."""
    forward = np.zeros(
        (lattice.lengths[0] + 1, len(lattice.words), probabilities.shape[1])
    )
    forward[0] = 1
    for start, end, rows, pieces in lattice.edges:
        incoming = forward[start].take(rows, axis=0) * probabilities.take(
            pieces, axis=0
        )
        forward[end][rows] = incoming + forward[end].take(rows, axis=0)
    return forward
