import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    transform,
)

from rentledger.llm.queries import shard_placement
from rentledger.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_index,
    write_shuffled_shards,
)
from tests.llm.support import (
    assert_rows_preserved,
    make_documents_df,
    get_executed_plan,
)


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert {s: sorted(slots) for s, slots in slots_by_shard.items()} == {
        s: list(range(n)) for s, n in enumerate(sizes)
    }


def test_fisher_yates_matches_in_place_shuffle(spark):
    n, seed = col("n"), col("id")
    cases_df = spark.range(12).withColumn("n", explode(lit([1, 2, 3, 7, 64, 3000])))
    swap_indices_col = transform(
        sequence(lit(0), n - 1), lambda step: swap_index(step, seed)
    )
    for swap_indices, positions in cases_df.select(
        swap_indices_col, fisher_yates(n, seed)
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [positions[item] for item in items] == list(range(len(items)))


def test_permutations_are_approximately_uniform(spark):
    permutations_df = (
        spark.range(24_000)
        .groupBy(fisher_yates(lit(4), col("id")).alias("order"))
        .count()
    )
    counts = [row["count"] for row in permutations_df.collect()]
    assert len(counts) == 24
    assert 880 < min(counts) <= max(counts) < 1120


@pytest.mark.parametrize("shards", [3, 20])
def test_assigns_all_edge_case_rows_to_shards(odd_docs, target, shards):
    sharded_df = write_shuffled_shards(odd_docs, target, shards, min_buckets=2)
    assert_rows_preserved(sharded_df, "shard", "slot")
    assert_balanced_and_contiguous(sharded_df, shards)


def test_shard_assignment_depends_only_on_rows_and_seed(spark):
    def collect_assignments(num_partitions, seed):
        docs_df = make_documents_df(
            spark, [(n % 250, str(n)) for n in range(300)], num_partitions
        )
        sharded_df = shuffle_into_shards(docs_df, 4, seed, min_buckets=3)
        return set(sharded_df.select("text", "shard", "slot").collect())

    baseline = collect_assignments(1, seed=1)
    assert baseline == collect_assignments(5, seed=1)
    assert len(baseline & collect_assignments(1, seed=2)) < 10


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs_df = make_documents_df(
        spark, [(n * bool(n % 3), "x" * 10) for n in range(3000)]
    )
    sharded_df = shuffle_into_shards(docs_df, 2, bucket_bytes=3000, min_buckets=1)
    partition_sizes = Counter(
        row[0] for row in sharded_df.select(spark_partition_id(), "slot").collect()
    )
    assert len(partition_sizes) == 10
    assert max(partition_sizes.values()) < 400
    assert not re.search("Python|Arrow", get_executed_plan(sharded_df))


def test_shard_files_are_sorted_by_slot(spark, target):
    docs_df = spark.range(500).selectExpr("id AS doc_id", "'x' AS text")
    write_shuffled_shards(docs_df, target, 2, min_buckets=12)
    files = sorted(Path(target, "shard=1").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(250))


def test_empty_corpus_produces_no_shards(no_docs, target):
    assert write_shuffled_shards(no_docs, target, 4).isEmpty()


def test_report_lists_document_sizes_and_shard_assignments(spark, sample, sample_texts):
    sharded_df = shard_placement(spark, sample)
    assert_balanced_and_contiguous(sharded_df, 16)
    sizes = dict(sharded_df.select("doc_id", "size").collect())
    assert sizes == {
        doc_id: len(text.encode()) + 1 for doc_id, text in enumerate(sample_texts)
    }
