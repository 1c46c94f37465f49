"""Exact-size random sampling and random assignment, deterministic for the same hash values."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, shiftright, xxhash64

from rentledger.functions.draws import sample_distinct_ints
from rentledger.operators.joins import MAX_BROADCAST_ROWS
from rentledger.operators.ordered import (
    row_number,
    with_random_row_number,
    with_window_columns,
)

_BUCKET_BITS = 10


def sample_n(
    df: DataFrame, n: int, random_hash: Column, key_cols: Sequence[str]
) -> DataFrame:
    """Return up to ``n`` rows with the lowest ``random_hash``, numbered in ``ordem``.

    Row counts per hash bucket locate the cutoff. Only rows up to that bucket are shuffled, and
    they are spread over many tasks, so ``n`` may be as large as the table.
    """
    num_buckets = 2**_BUCKET_BITS
    bucket = shiftright(random_hash, 64 - _BUCKET_BITS) + num_buckets // 2
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    cumulative_counts = list(
        accumulate(bucket_counts.get(i, 0) for i in range(num_buckets))
    )
    cutoff = min(bisect_left(cumulative_counts, n) + 1, num_buckets)
    ranked = with_random_row_number(
        df.filter(bucket < cutoff), "ordem", random_hash, key_cols, cutoff / num_buckets
    )
    return ranked.filter(col("ordem") <= n)


def sample_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    n: int,
    random_hash: Column,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return the ``n`` rows per group with the lowest ``random_hash``, numbered in ``ordem``.

    Up to the window group limit threshold, Spark keeps only each task's top ``n`` rows per group
    before the shuffle. Above it, each group is split into slices for ranking.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        window = Window.partitionBy(*group_cols).orderBy(random_hash, *key_cols)
        ranked = df.withColumn("ordem", F.row_number().over(window))
    else:
        ranked = with_window_columns(
            df, {"ordem": row_number()}, [random_hash, *key_cols], group_cols
        )
    return ranked.filter(col("ordem") <= n).withColumn(
        "ordem", col("ordem").cast("int")
    )


def sample_from_pool(
    df: DataFrame, pool: DataFrame, pool_key: str, random_hash: Column, picks: int = 1
) -> DataFrame:
    """Assign each row ``picks`` distinct rows of ``pool``, sampled uniformly.

    Returns one row per pick, numbered in ``ordem``, with the pool's columns; these are null if
    the pool is empty. The pool is indexed and joined on randomly sampled indices, so the cost
    grows with the sum of the input sizes rather than their product.
    """
    indexed_pool = with_random_row_number(pool, "_seat", xxhash64(pool_key), [pool_key])
    pool_size = pool.count()
    if pool_size <= MAX_BROADCAST_ROWS:
        indexed_pool = broadcast(indexed_pool)
    sampled_indices = sample_distinct_ints(random_hash, picks, max(pool_size, 1))
    return (
        df.select("*", posexplode(sampled_indices).alias("ordem", "_seat"))
        .withColumns({"ordem": col("ordem") + 1, "_seat": col("_seat") + 1})
        .join(indexed_pool, "_seat", "left")
        .drop("_seat")
    )
