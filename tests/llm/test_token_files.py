import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from rentledger.llm.arrays import lengths_to_offsets
from rentledger.llm.huffman import CanonicalCode, EncodedRuns, compute_code_lengths
from rentledger.llm.queries import token_file_index
from rentledger.llm.token_files import read_token_files, write_token_files
from rentledger.llm.tokenizer import DocumentEncoder, get_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, reference_token_ids

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr("rentledger.llm.tokenizer.REMEMBERED_WORDS", 500)
    fragments = [
        *"   \n\n\t\r.,'<|7aZsΣ😀",
        *"\x1c\x85\xa0\u0301 \u3000",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    encoder = DocumentEncoder(get_vocabulary_path(name), end_id=7)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            reference_token_ids(name, t, 7) for t in texts
        ]
    assert encoder._can_cut
    assert (
        encoder.encode(pa.array(["", ""])).to_pylist()
        == [reference_token_ids(name, "", 7)] * 2
    )


def test_falls_back_to_full_text_when_word_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    (ids,) = DocumentEncoder(path, end_id=0).encode(pa.array(["one two"])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode("one two").ids, 0]


@pytest.mark.parametrize("max_bits", [3, 4, 6])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [1, 4, 16, 64, 256, 999], [5] * 6]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, c) for c in candidates if sum(0.5**length for length in c) <= 1
    )
    unused_symbol_length, *lengths = compute_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert (unused_symbol_length, np.dot(counts, lengths)) == (0, min_cost)
    assert max(lengths) <= max_bits
    assert sum(0.5**length for length in lengths) == 1


def test_raises_when_max_bits_is_too_small():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5), 2)


def test_canonical_codes_are_ordered_by_length_then_id():
    encoded = CanonicalCode(np.array([3, 1, 3, 2]), 2).encode(
        np.arange(4), np.array([0, 4])
    )
    bits = "".join(f"{byte:08b}" for byte in encoded.content)
    assert bits == "".join(["110", "0", "111", "10"]).ljust(16, "0")
    assert encoded.checkpoints.tolist() == [0, 4]


@pytest.mark.parametrize("spread", [1, 3000])
def test_runs_round_trip_and_blocks_decode_independently(spread):
    counts = np.array([1, 15, 16, 17, 0, 5000])
    ids = np.random.default_rng(0).zipf(1.3, counts.sum()) % spread
    code = CanonicalCode(compute_code_lengths(np.bincount(ids), 11), block_ids=16)
    encoded = code.encode(ids, lengths_to_offsets(counts))
    assert code.decode(encoded, counts).tolist() == ids.tolist()

    checkpoint = encoded.checkpoints[encoded.checkpoint_offsets[-2] + 9 :][:1]
    tenth_block = EncodedRuns(
        encoded.content, encoded.offsets[-2:], checkpoint, np.array([0, 1])
    )
    assert (
        code.decode(tenth_block, np.array([16])).tolist()
        == ids[-5000:][144:160].tolist()
    )


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, target):
    write_token_files(odd_docs, target, get_vocabulary_path(BYTE_BPE_FILE), end_id=0)
    rows = read_token_files(spark, target).orderBy("start").collect()
    expected = Counter(
        (doc_id, reference_token_ids(BYTE_BPE_FILE, text, 0))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    starts = lengths_to_offsets([len(row.ids) // 4 for row in rows])[:-1].tolist()
    assert [row.start for row in rows] == starts
    assert [row.doc_id for row in rows] == [None, None, -(2**40), *range(1, 9), 8, 8, 9]
    assert read_token_files(spark, target, where="doc_id = 8").count() == 3


def test_files_are_sorted_and_use_under_two_bytes_per_token(spark, tiny, target):
    docs_df = spark.read.parquet(f"{tiny}/documents.parquet").repartition(3)
    write_token_files(docs_df, target, get_vocabulary_path(BYTE_BPE_FILE), end_id=0)
    files = sorted(Path(target, "documents").glob("part-*"))
    stored = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 1
    assert stored["doc_id"] == sorted(stored["doc_id"])
    assert sum(map(len, stored["bits"])) < 1.25 * sum(stored["n_tokens"])


def test_empty_corpus_round_trips(spark, no_docs, target):
    write_token_files(no_docs, target, get_vocabulary_path(BYTE_BPE_FILE), end_id=0)
    assert read_token_files(spark, target).isEmpty()


def test_report_matches_reference_tokenizer(spark, sample, sample_texts):
    ids = [reference_token_ids(BYTE_BPE_FILE, text, 0) for text in sample_texts]
    counts = [len(token_bytes) // 4 for token_bytes in ids]
    expected = list(
        zip(itertools.count(), lengths_to_offsets(counts), counts, map(zlib.crc32, ids))
    )
    assert sorted(map(tuple, token_file_index(spark, sample).collect())) == expected
