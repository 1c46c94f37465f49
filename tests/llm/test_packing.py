import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentledger.llm.arrays import lengths_to_offsets
from rentledger.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack_documents,
)
from rentledger.llm.queries import packing_layout
from rentledger.llm.tokenizer import get_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, reference_token_ids

WORD_BPE_FILE = "word_bpe_49k.json"


def make_blank_pieces(*lengths):
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window] for window in windows]


def get_sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for seq in sequences.values():
        assert [p.offset for p in seq] == lengths_to_offsets([p.length for p in seq])[
            :-1
        ].tolist()
    return [sum(piece.length for piece in seq) for seq in sequences.values()]


def test_uses_best_fit_and_closes_fullest_window():
    windows = OpenWindows(capacity=10, limit=2, max_padding=10)
    assert get_piece_lengths(
        windows.place_all(make_blank_pieces(5, 7, 2, 6, 4, 23))
    ) == [[7, 2], [6, 4], [10], [10]]
    assert get_piece_lengths(windows.leftovers()) == [[5, 3]]


def test_fills_window_that_exceeds_max_padding():
    windows = OpenWindows(capacity=10, limit=2, max_padding=1)
    assert get_piece_lengths(windows.place_all(make_blank_pieces(6, 6, 9))) == [[6, 4]]
    assert get_piece_lengths(windows.drain()) == [[6, 4], [1]]


@pytest.mark.parametrize("longest", [5, 70, 400])
def test_open_windows_and_padding_stay_bounded(longest):
    rng = random.Random(longest)
    windows = OpenWindows(capacity=100, limit=4, max_padding=3)
    docs, closed = (
        make_blank_pieces(*(rng.randint(longest // 2, longest) for _ in range(500))),
        [],
    )
    for window in windows.place_all(docs):
        assert len(windows.leftovers()) <= 4
        closed.append(window)
    closed += windows.drain()
    assert all(97 <= sum(sizes) <= 100 for sizes in get_piece_lengths(closed)[:-1])
    positions = [
        (p.doc_id, p.start + i)
        for window in closed
        for p in window
        for i in range(p.length)
    ]
    assert sorted(positions) == [
        (doc.doc_id, i) for doc in docs for i in range(doc.length)
    ]


def test_packs_each_token_of_edge_case_rows_exactly_once(odd_docs, no_docs):
    options = {"end_id": 2, "sequence_length": 96, "open_windows": 2, "merged_tasks": 2}
    pieces = pack_documents(
        odd_docs, get_vocabulary_path(WORD_BPE_FILE), **options
    ).collect()
    assert max(get_sequence_sizes(pieces)) == 96

    def enumerate_tokens(doc_id, start, ids):
        return [
            (doc_id, *entry)
            for entry in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    expected = (
        t
        for doc_id, text in EDGE_CASE_ROWS
        for t in enumerate_tokens(
            doc_id, 0, reference_token_ids(WORD_BPE_FILE, text, 2)
        )
    )
    actual = (
        t
        for piece in pieces
        for t in enumerate_tokens(piece.doc_id, piece.start, piece.ids)
    )
    assert Counter(actual) == Counter(expected)
    assert pack_documents(
        no_docs, get_vocabulary_path(WORD_BPE_FILE), **options
    ).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    layout = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    rows = [
        (seq_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for seq_id, offset, ids in layout
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences_df = assemble_sequences(pieces_df, pad_id=9, sequence_length=6).orderBy(
        "sequence_id"
    )
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets)
        for row in sequences_df.collect()
    ]
    assert actual == [([5, 6, 7, 9, 9, 9], [0, 2]), ([1, 2, 3, 4], [0])]


def test_report_covers_all_documents_with_low_padding(spark, sample, sample_texts):
    ids = [reference_token_ids(WORD_BPE_FILE, text, 2) for text in sample_texts]
    pieces = packing_layout(spark, sample).collect()
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) // 4
        assert p.ids_crc32 == zlib.crc32(
            ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]
        )
    sizes = get_sequence_sizes(pieces)
    assert sum(sizes) == sum(map(len, ids)) // 4
    assert max(sizes) <= 4096
    assert sum(sizes) > 0.99 * 4096 * len(sizes)
