import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from rentledger.llm import bktree, simhash
from rentledger.llm.queries import simhash_groups
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import find_connected_components, read_source_rows


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def find_near_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if hamming_distance(a, b) <= radius
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate fingerprints from random walks that flip a few bits per step.

    About a third of the values instead differ only within one shared 16-bit range.
    """
    rng, fingerprints = random.Random(seed), {0, -1}
    while len(fingerprints) < count:
        current = rng.getrandbits(64)
        for _ in range(4):
            current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(current - 2**63)
        fingerprints.update(rng.getrandbits(16) << 20 for _ in range(2))
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bktree_search_finds_all_neighbors_within_radius(radius):
    fingerprints = np.array(generate_clustered_fingerprints(1, 200))
    roots = np.where(np.arange(len(fingerprints)) < 80, 0, 80)
    parents = bktree.build_trees(fingerprints, roots)
    edge_counts = Counter(
        (p, hamming_distance(int(fingerprints[p]), int(v)))
        for p, v in zip(parents, fingerprints)
    )
    assert max(edge_counts.values()) == 1

    actual = [
        pair
        for batch in bktree.search(fingerprints, parents, fingerprints, roots, radius)
        for pair in zip(*batch)
    ]
    all_pairs = itertools.product(enumerate(fingerprints.tolist()), repeat=2)
    expected = [
        (i, j)
        for (i, a), (j, b) in all_pairs
        if roots[i] == roots[j] and hamming_distance(a, b) <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(("shard_size", "max_nodes"), [(512, 10**6), (2, 0)])
def test_edges_yield_same_components_as_brute_force(
    spark, settings, shard_size, max_nodes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fingerprints = generate_clustered_fingerprints(2, 900)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges_df = simhash.find_fingerprint_edges(
        fingerprints_df, shard_size=shard_size, max_broadcast_nodes=max_nodes
    )
    assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(max_nodes)
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, find_near_pairs(fingerprints))


def test_dense_cluster_yields_few_edges_per_node(spark):
    edges = simhash.find_fingerprint_edges(
        spark.range(4096).toDF("fingerprint")
    ).collect()
    assert len(edges) < 8 * 4096
    assert set(find_connected_components(range(4096), edges).values()) == {0}


@pytest.mark.parametrize("count", [10**3, 10**8, 10**11])
def test_block_masks_tolerate_any_three_bit_flips_at_any_scale(count):
    masks = simhash._build_block_masks(count, 3)
    for bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_groups_edge_case_rows_by_text(odd_docs, no_docs):
    groups = simhash.find_near_duplicate_groups(odd_docs).collect()
    group_ids = [1, 1, 1, 4, 5, 6, 7, 8, 8, 8, 8, None, 1, -(2**40)]
    expected = [
        (doc_id, reference_simhash(text), group_id)
        for (doc_id, text), group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == Counter(expected)
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    unique_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (3, LONG_TEXT),
        (5, None),
        (None, generate_text(3, 50)),
    ]
    duplicate_rows = [
        (2, generate_text(1, 50).upper()),
        (4, LONG_TEXT + " more"),
        (None, ""),
        *unique_rows[:1] * 40,
    ]
    docs_df = make_documents_df(spark, unique_rows + duplicate_rows + unique_rows[-1:])
    assert_rows_preserved(simhash.drop_near_duplicates(docs_df), rows=unique_rows)


def test_report_matches_brute_force_comparison(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_source_rows(sample, "documents")
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert edges
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in find_connected_components(fingerprints, edges).items()
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample).collect())) == sorted(
        expected
    )
