"""Shuffle a corpus into shards with a two-pass external shuffle in pure Spark SQL.

The first pass partitions rows by a seeded hash into buckets that each fit in one task's memory. The
second applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets are a
uniform permutation of the corpus (Sanders, 1998), which is split into equal contiguous shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    ceil,
    col,
    concat,
    count,
    element_at,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rentledger.llm.rows import let, with_unique_key
from rentledger.sources.scratch import materialize

SEED = 42
BUCKET_BYTES = 2**28
BUCKET_ROWS = 2**17
MIN_BUCKETS = 64


def write_shuffled_shards(
    docs: DataFrame, folder: str, num_shards: int, **options
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new folder and read it back.

    Files are written as ``shard=N/*.parquet``. Reading a shard's files in filename order yields
    its rows in ``slot`` order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, **options)
    shuffled.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(folder)


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position in the shard), both contiguous from 0.

    Shard row counts differ by at most one. The result depends only on the rows and arguments, not
    on input partitioning. Every row is assigned, even if its text or id is null or duplicated, and
    duplicates are distributed like any other rows. Texts of any length are shuffled once and left
    unchanged. If there are fewer rows than shards, some shards are absent. Existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    num_rows, total_bytes = docs.select(
        count("*"), F.sum(octet_length(text_column))
    ).first()
    num_buckets = max(
        min_buckets,
        math.ceil((total_bytes or 0) / bucket_bytes),
        math.ceil(num_rows / BUCKET_ROWS),
    )
    bucket_id = pmod(xxhash64(lit(seed), "key"), lit(num_buckets)).cast("int")
    bucketed = with_unique_key(docs, id_column).withColumn("bucket", bucket_id)

    # One row per bucket, holding its global row offset and the permutation of its rows.
    running_count = F.sum("count").over(Window.orderBy("bucket"))
    counts = materialize(
        bucketed.groupBy("bucket").count().withColumn("through", running_count)
    )
    permutations = counts.repartitionById(num_buckets, "bucket").select(
        "bucket",
        (col("through") - col("count")).alias("before"),
        fisher_yates(col("count").cast("int"), xxhash64(lit(seed), "bucket")).alias(
            "places"
        ),
    )
    rank = row_number().over(Window.partitionBy("bucket").orderBy("key"))
    ranked = bucketed.repartitionById(num_buckets, "bucket").withColumn("rank", rank)
    position = col("before") + element_at("places", col("rank"))
    positioned = ranked.join(permutations.hint("merge"), "bucket").select(
        "row", position.alias("position")
    )

    shard_expr = f"position * {num_shards} DIV {max(num_rows, 1)}"
    slot_expr = (
        f"position - (({shard_expr}) * {num_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    data_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return positioned.select(
        *(col("row")[name].alias(name) for name in data_columns),
        expr(slot_expr).alias("slot"),
        expr(shard_expr).cast("int").alias("shard"),
    ).sortWithinPartitions("shard", "slot")


def swap_index(step: Column, seed: Column) -> Column:
    """Return the index, from 0 to ``step`` inclusive, that is swapped with index ``step``."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(n: Column, seed: Column) -> Column:
    """Return each item's final position after ``for i in range(n): swap(i, swap_index(i))``.

    Requires ``n`` > 0. Spark arrays are immutable, so each swap would copy the whole array. The
    swaps are traced instead. Step i moves item i to its swap index. The item stays there until a
    later step t picks that index and moves it to index t, where it stays until a step picks index
    t, and so on. A sort finds each next step and pointer doubling resolves the chains, for a total
    cost of O(n log n).
    """
    steps = sequence(lit(0), n - 1)

    def make_event(index: Column, step: Column, is_pick: bool) -> Column:
        return struct(
            index.alias("place"), step.alias("step"), lit(not is_pick).alias("fill")
        )

    def build_pointers(events: Column) -> Column:
        def to_pointer(event: Column, i: Column) -> Column:
            next_event = get(events, i + 1)
            # An item that no later step moves is marked by the bitwise complement of its index.
            terminal = when(event.fill, event.place).otherwise(bitwise_not(event.place))
            target = when(next_event.place == event.place, next_event.step).otherwise(
                terminal
            )
            return struct(
                event.fill.alias("fill"), event.step.alias("step"), target.alias("to")
            )

        return sort_array(transform(events, to_pointer))["to"]

    def resolve_pointers(pointers: Column) -> Column:
        rounds = sequence(lit(0), ceil(log2(n)).cast("int"))
        successors = F.slice(pointers, n + 1, n)
        resolved = aggregate(
            rounds, successors, lambda acc, _: transform(acc, lambda i: acc[i])
        )
        first_moves = F.slice(pointers, 1, n)
        return let(
            resolved,
            lambda ends: transform(
                first_moves, lambda move: _resolve_final_position(move, ends)
            ),
        )

    picks = transform(
        steps, lambda step: make_event(swap_index(step, seed), step, is_pick=True)
    )
    fills = transform(steps, lambda step: make_event(step, step, is_pick=False))
    return let(let(sort_array(concat(picks, fills)), build_pointers), resolve_pointers)


def _resolve_final_position(move: Column, chain_ends: Column) -> Column:
    return when(move < 0, bitwise_not(move)).otherwise(chain_ends[move])
