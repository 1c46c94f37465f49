"""Join and union helpers that handle large tables and skewed keys."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, shiftright

from rentledger.operators.ordered import get_slice_count
from rentledger.sources.literals import create_literal_df

MAX_BROADCAST_ROWS = 50_000
_MAX_HOT_KEYS = 50
_MAX_SKETCH_ITEMS = 1000
_SALT_COLUMN = "_salt"
_MIN_PAIRS_PER_SALT = 2000
_MAX_RANGES = 32
_RANGE_BUCKETS = 4096

JoinKey = str | Sequence[str]


def is_broadcastable(rows: DataFrame, limit: int | None = None) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Stops reading once past the limit."""
    return rows.offset(MAX_BROADCAST_ROWS if limit is None else limit).isEmpty()


def broadcast_if_small(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the row limit; larger inputs use a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows, limit) else rows


def find_hot_keys(rows: DataFrame, *keys: JoinKey) -> dict[int, int]:
    """Map the hash of each key value that would overload a task to its number of salt buckets.

    Hot keys are found in one pass with a frequent-items sketch. The result affects only how work
    is distributed, so an estimate is enough. Milder skew is left to adaptive query execution.
    """
    num_slices = get_slice_count(rows.sparkSession)
    sketches = [
        f"approx_top_k({_hash_sql(_columns(k))}, {_MAX_HOT_KEYS}, {_MAX_SKETCH_ITEMS})"
        for k in keys
    ]
    # A single task merges all partial sketches, so cap their number regardless of input size.
    total, *frequent_items = (
        rows.coalesce(num_slices).selectExpr("count(*)", *sketches).first()
    )
    rows_per_salt = max(total / num_slices, 1)
    counts = sorted(
        (count, key_hash) for items in frequent_items for key_hash, count in items
    )
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for count, key_hash in counts
        if count > 2 * rows_per_salt
    }


def is_hot(rows: DataFrame, key: JoinKey) -> Column:
    """Return a filter for the hot keys of ``rows``, usable on any table with the same key type."""
    return expr(_hash_sql(_columns(key))).isin(list(find_hot_keys(rows, key)))


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    how: str = "inner",
    *,
    salt: JoinKey,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique join keys, salting hot keys to handle skew.

    Rows with a hot key are spread across salt buckets by a hash of their ``salt`` columns, and the
    matching lookup row is replicated to each bucket. Finding the hot keys takes an extra scan of
    ``rows``, unless they are passed in ``hot``.
    """
    on = _columns(on)
    hot = find_hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, on, how)

    key_hash_sql = _hash_sql(
        f"CAST({name} AS {rows.schema[name].dataType.simpleString()})" for name in on
    )
    map_entries = ", ".join(f"{key_hash}L, {count}L" for key_hash, count in hot.items())
    num_salts_sql = f"coalesce(try_element_at(map({map_entries}), {key_hash_sql}), 1)"
    salted_df = rows.withColumn(
        _SALT_COLUMN, expr(f"pmod({_hash_sql(_columns(salt))}, {num_salts_sql})")
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, expr(f"explode(sequence(0L, {num_salts_sql} - 1))")
    )
    return salted_df.join(replicated_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def broadcast_or_salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKey,
    how: str = "inner",
    *,
    salt: JoinKey,
    at_most: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a small lookup table, falling back to :func:`salted_lookup` if it is large.

    The table's size is checked unless ``at_most`` gives an upper bound on its row count. If
    ``rows`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    ``like`` for hot key detection.
    """
    is_small = (
        is_broadcastable(lookup_df)
        if at_most is None
        else at_most <= MAX_BROADCAST_ROWS
    )
    if is_small:
        return rows.join(broadcast(lookup_df), _columns(on), how)
    return salted_lookup(
        rows,
        lookup_df,
        on,
        how,
        salt=salt,
        hot=find_hot_keys(rows if like is None else like, on),
    )


def lookup_all(
    rows: DataFrame, lookup_dfs: Sequence[DataFrame], *, salt: JoinKey
) -> DataFrame:
    """Inner join several lookup tables, each on its first column, shuffling ``rows`` only once.

    If more than one table is too large to broadcast, each distinct combination of their join keys
    is looked up once and the result is joined back to ``rows``. This is efficient when many rows
    share a combination.
    """
    small_dfs, large_dfs = [], []
    for lookup_df in lookup_dfs:
        (small_dfs if is_broadcastable(lookup_df) else large_dfs).append(lookup_df)
    join_keys = [lookup_df.columns[0] for lookup_df in large_dfs]
    if len(large_dfs) == 1:
        rows = salted_lookup(rows, large_dfs[0], join_keys, salt=salt)
    elif large_dfs:
        hot_keys = find_hot_keys(rows, join_keys, *join_keys)
        combinations_df = rows.select(join_keys).distinct()
        for lookup_df in large_dfs:
            combinations_df = salted_lookup(
                combinations_df,
                lookup_df,
                lookup_df.columns[0],
                salt=join_keys,
                hot=hot_keys,
            )
        rows = salted_lookup(rows, combinations_df, join_keys, salt=salt, hot=hot_keys)
    for lookup_df in small_dfs:
        rows = rows.join(broadcast(lookup_df), lookup_df.columns[0])
    return rows


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKey,
    *,
    left_salt: JoinKey,
    right_salt: JoinKey,
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many rows on both sides.

    Small inputs can produce a large output, which adaptive query execution does not detect. Each
    key with many output pairs therefore gets a grid of salt buckets: every left row is replicated
    across one grid row and every right row across one grid column, so each pair matches in exactly
    one cell.
    """
    on, spark = _columns(on), left.sparkSession
    key_hash_sql = _hash_sql(
        f"CAST({name} AS {left.schema[name].dataType.simpleString()})" for name in on
    )
    grids = _plan_salt_grids(
        left.selectExpr(f"{key_hash_sql} AS key"),
        right.selectExpr(f"{key_hash_sql} AS key"),
    )
    if not grids:
        return left.join(right, on)
    grids_df = broadcast(
        create_literal_df(spark, grids, "_key bigint, _rows bigint, _columns bigint")
    )
    salted_key = [*on, "_rows", "_columns"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, salt: JoinKey, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            rows.join(grids_df, expr(f"{key_hash_sql} = _key"), "left")
            .withColumn(
                salt_axis,
                expr(f"pmod({_hash_sql(_columns(salt))}, coalesce({salt_axis}, 1))"),
            )
            .withColumn(
                replica_axis,
                expr(f"explode(sequence(0L, coalesce({replica_axis}, 1) - 1))"),
            )
            .drop("_key")
            .repartition(num_partitions, *salted_key)
        )

    joined_df = salt_and_replicate(left, left_salt, "_rows", "_columns").join(
        salt_and_replicate(right, right_salt, "_columns", "_rows"), salted_key
    )
    return joined_df.drop("_rows", "_columns")


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that covers every value of a bigint column in ``rows``.

    The predicate is pushed down to the scan of another table, which can then skip most of its
    files. Ranges are split at the widest gaps, so a few outliers do not widen them.
    """
    value = col(column)
    min_value, max_value = rows.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return lit(False)
    bucket = shiftright(value, ((max_value - min_value) // _RANGE_BUCKETS).bit_length())
    bucket_bounds_df = (
        rows.filter(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    ranges = sorted(row[1:] for row in bucket_bounds_df.collect())
    gaps = sorted(
        ((a[1], b[0]) for a, b in pairwise(ranges)), key=lambda gap: gap[0] - gap[1]
    )
    split_points = (
        bound for gap in gaps[: _MAX_RANGES - 1] if gap[1] - gap[0] > 1 for bound in gap
    )
    bounds = sorted([min_value, max_value, *split_points])
    return reduce(lambda a, b: a | b, map(value.between, bounds[::2], bounds[1::2]))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def _plan_salt_grids(left: DataFrame, right: DataFrame) -> list[tuple[int, int, int]]:
    """Return ``(key hash, grid rows, grid columns)`` for the keys with the most output pairs."""
    num_slices = get_slice_count(left.sparkSession)
    tagged_df = left.withColumn("is_left", lit(True)).union(
        right.withColumn("is_left", lit(False))
    )
    counts_df = tagged_df.groupBy("key").agg(
        count_if("is_left").alias("lefts"), count_if(~col("is_left")).alias("rights")
    )
    pair_count = col("lefts").cast("double") * col("rights")
    top_keys = (
        counts_df.filter(pair_count > _MIN_PAIRS_PER_SALT)
        .orderBy(pair_count.desc())
        .take(num_slices)
    )
    pairs_per_salt = max(
        sum(num_left * num_right for _, num_left, num_right in top_keys) / num_slices,
        _MIN_PAIRS_PER_SALT,
    )
    grids = []
    for key_hash, num_left, num_right in top_keys:
        num_salts = math.ceil(num_left * num_right / pairs_per_salt)
        grid_rows = min(
            math.ceil(math.sqrt(num_salts * num_left / num_right)), num_salts
        )
        grids.append((key_hash, grid_rows, math.ceil(num_salts / grid_rows)))
    return grids


def _columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hash_sql(expressions: Iterable[str]) -> str:
    return f"xxhash64({', '.join(expressions)})"
