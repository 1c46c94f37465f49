"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

1. Compute a 64-bit fingerprint for each text and deduplicate the fingerprints.
2. Fingerprints that differ in few bits agree on whole blocks of bits (Manku et al., 2007), so
   assign each to a few cells keyed by those blocks. Split oversized cells again in the same way.
3. Hash each cell into shards of bounded size, each with a BK-tree that the cell's members probe.
   The trees are broadcast if their measured size allows, and shuffle-joined to probes otherwise.
4. Reduce each task's matches to one edge per fingerprint, then compute connected components.

The search is exact: every pair within the Hamming distance ends up in the same group.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from rentledger.llm import bktree
from rentledger.llm.arrays import from_lists, to_list_array
from rentledger.llm.rows import filter_by_keys, with_unique_key
from rentledger.llm.tasks import (
    make_batched_udf,
    ship_library,
    slice_by_size,
    whole_text,
)
from rentledger.operators.graph import with_component
from rentledger.operators.joins import salted_lookup
from rentledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 512
SHARDS_PER_CELL = 8
MAX_BROADCAST_NODES = 250_000

_SEED = 42
_BATCH_SIZE = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    **search_options: int,
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    The component id is the minimum id in the connected component; see ``find_fingerprint_edges``
    for the options. Null and empty texts have fingerprint 0 and therefore form one group. Rows with
    duplicate or null ids are grouped by text like any others; a group with only null ids has a null
    component id. Texts are never truncated, a bit set in exactly half of the hashes is 0, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(
        docs, col(id_column), col(text_column), shingle_words
    )
    grouped = _with_group_min_key(fingerprints, search_options)
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    **search_options: int,
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Null ids sort last, and a hash of the row breaks ties.
    """
    keyed = with_unique_key(docs, id_column)
    fingerprints = _fingerprint_documents(
        keyed, col("key"), col("row")[text_column], shingle_words
    )
    grouped = _with_group_min_key(fingerprints, search_options)
    duplicate_keys = materialize(grouped.filter("key <> first").select("key"))
    return filter_by_keys(keyed, col("key"), duplicate_keys, "anti").select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts, and a text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while batch := b"".join(itertools.islice(hashes, _BATCH_SIZE - 1)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. Each tree has at most roughly ``shard_size`` nodes,
    and the trees are broadcast if they have at most ``max_broadcast_nodes`` nodes in total.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    spark = fingerprints.sparkSession
    ship_library(spark)
    members = _partition_into_cells(
        fingerprints, max_distance, SHARDS_PER_CELL * shard_size
    )
    shard = pmod(xxhash64("fingerprint"), ceil(col("size") / shard_size)).alias("shard")
    nodes = sort_array(collect_list("fingerprint")).alias("nodes")
    parents = arrow_udf(_build_bk_trees, "array<int>")("nodes")
    trees = materialize(
        members.groupBy("cell", shard).agg(nodes).withColumn("parents", parents)
    )

    # Distance is symmetric, so each shard only probes its own tree and those of earlier shards.
    target_shards = explode(sequence(lit(0), "shard")).alias("shard")
    probes = trees.select("cell", target_shards, col("nodes").alias("probes"))
    if (trees.select(F.sum(size("nodes"))).first()[0] or 0) <= max_broadcast_nodes:
        trees = broadcast(trees)
    joined = probes.join(trees, ["cell", "shard"]).select("probes", "nodes", "parents")
    return joined.mapInArrow(
        functools.partial(_search_bk_trees, max_distance), "a bigint, b bigint"
    )


def _fingerprint_documents(
    docs: DataFrame, key: Column, text: Column, shingle_words: int
) -> DataFrame:
    batch_fn = functools.partial(_fingerprint_batch, shingle_words)
    fingerprint = make_batched_udf(docs.sparkSession, batch_fn, pa.int64())(
        whole_text(text)
    )
    return materialize(docs.select(key.alias("key"), fingerprint.alias("fingerprint")))


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _with_group_min_key(
    fingerprints: DataFrame, search_options: dict[str, int]
) -> DataFrame:
    """Add ``first``, the minimum ``key`` in the row's group."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = find_fingerprint_edges(distinct.select("fingerprint"), **search_options)
    components = with_component(distinct, "fingerprint", edges)
    min_keys = components.groupBy("component").agg(F.min("key").alias("first"))
    lookup = salted_lookup(
        components.drop("key"), min_keys, "component", salt="fingerprint"
    ).drop("component")
    salted = fingerprints.withColumn("row", col("_metadata.row_index"))
    grouped = salted_lookup(salted, lookup, "fingerprint", salt=["key", "row"])
    return grouped.select("key", "fingerprint", "first")


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    """Assign fingerprints to cells so that every pair within ``max_distance`` shares a cell.

    Returns ``fingerprint``, ``cell`` and the cell's ``size``, from 2 to ``max_size``. Each split of
    an oversized cell fixes another subset of the bits that still vary, so the loop terminates.
    """
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in _build_block_masks(fingerprints.count(), max_distance)
        )
    )
    assigned = _assign_cells(fingerprints.withColumns({"cell": lit(0), "masks": masks}))
    is_oversized = col("size") > max(max_size, 2**max_distance)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    results = []
    while True:
        cells = (
            assigned.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter("size > 1")
        )
        split_masks = when(
            is_oversized, _split_bits_round_robin(col("varying"), max_distance + 1)
        )
        cells = materialize(cells.select("cell", "size", split_masks.alias("masks")))
        has_oversized = not cells.filter(is_oversized).isEmpty()
        members = salted_lookup(
            assigned,
            cells,
            "cell",
            salt="fingerprint",
            hot=None if has_oversized else {},
        )
        results.append(members.filter(~is_oversized).drop("masks"))
        if not has_oversized:
            return functools.reduce(DataFrame.unionByName, results)
        assigned = materialize(_assign_cells(members.filter(is_oversized)))


def _assign_cells(df: DataFrame) -> DataFrame:
    exploded = df.select("fingerprint", "cell", explode("masks").alias("mask"))
    cell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select("fingerprint", cell.alias("cell"))


def _build_block_masks(count: int, max_distance: int) -> list[int]:
    """Return all masks that omit ``max_distance`` blocks, so that any near pair matches on one.

    Larger inputs use more blocks, and therefore longer keys, to limit chance collisions.
    """
    key_blocks = 1
    while key_blocks < 3 and 64 * key_blocks / (key_blocks + max_distance) < math.log2(
        max(count, 1) / 64
    ):
        key_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(i, 64, key_blocks + max_distance))
        for i in range(key_blocks + max_distance)
    ]
    masks = [
        sum(combination) for combination in itertools.combinations(blocks, key_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_bits_round_robin(value: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``value`` round-robin across ``num_masks`` masks."""
    all_bits = expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(value) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _build_bk_trees(shards: pa.Array) -> pa.Array:
    nodes, offsets = from_lists(shards)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    return to_list_array(
        (bktree.build_trees(nodes, roots) - roots).astype(np.int32), offsets
    )


def _search_bk_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["nodes"].value_lengths().to_numpy(), _BATCH_SIZE
        ):
            columns = map(from_lists, batch[row_slice].columns)
            (probes, probe_offsets), (nodes, offsets), (parents, _) = columns
            parents = parents + np.repeat(offsets[:-1], np.diff(offsets))
            roots = np.repeat(offsets[:-1], np.diff(probe_offsets))
            values, inverse = np.unique(
                np.concatenate([nodes, probes]), return_inverse=True
            )
            labels = np.arange(len(values))
            for probe, node in bktree.search(nodes, parents, probes, roots, radius):
                labels = _union_components(
                    labels, inverse[len(nodes) + probe], inverse[node]
                )
            is_merged = labels != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[labels[is_merged]], "b": values[is_merged]}
            )


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a[i]`` with ``b[i]`` for every i and return each item's component label."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
