"""Skew-resistant window functions: row numbers, running totals, lag and lead.

A standard window sends a whole group to one task. This module splits large groups into slices of
consecutive rows, evaluates the window within each slice, and combines the result with a carry-over
computed from one summary row per slice. A row's slice depends only on its values, so task retries
are deterministic.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rentledger.functions import ColumnOrName, as_column
from rentledger.functions.money import or_zero

MAX_SLICES = 2**14
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_KEY, _SLICE, _PART = "_key", "_slice", "_part"


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed so that it can be computed per slice.

    ``inside`` evaluates it within a slice, ``summary`` aggregates a slice, ``carried`` derives the
    carry-over from the other slices' summaries, and ``combine`` merges the within-slice result
    with that carry-over.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _sum_preceding_slices(summary: str, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _add_offset(inside: Column, carried: Column) -> Column:
    return inside + or_zero(carried)


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each group."""
    return SlicedWindowFunction(
        F.row_number().over, count("*"), _sum_preceding_slices, _add_offset
    )


def running_total(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum of ``value`` through the current row; nulls count as zero."""

    def sum_within_slice(window: WindowSpec) -> Column:
        return or_zero(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
        )

    return SlicedWindowFunction(
        sum_within_slice, F.sum(value), _sum_preceding_slices, _add_offset
    )


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for a group's first row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        lag(row).over, max_by(row, _KEY), lambda s, w: lag(s).over(w), coalesce
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of ``columns`` from the next row, or null for a group's last row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        lead(row).over, min_by(row, _KEY), lambda s, w: lead(s).over(w), coalesce
    )


def with_window_columns(
    df: DataFrame,
    window_functions: Mapping[str, SlicedWindowFunction],
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each window function, computed per group in ascending order, nulls first.

    ``order_by`` must be unique within each group. Large groups and their slice boundaries are found
    by sampling, which affects only how work is distributed, never the result. ``df`` is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    keyed_df = _with_sort_key(df, order_by, partition_by)
    boundaries = _sample_slice_boundaries(keyed_df)
    large_groups = ", ".join(sorted({f"{boundary.group}L" for boundary in boundaries}))
    is_split_group = (
        expr(f"{_KEY}.group IN ({large_groups})") if boundaries else lit(False)
    )
    return _apply_sliced_windows(
        _with_slice_id(keyed_df, boundaries),
        is_split_group,
        window_functions,
        order_by,
        partition_by,
    )


def sort_with_window_columns(
    df: DataFrame,
    window_functions: Mapping[str, SlicedWindowFunction],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Like :func:`with_window_columns` over one global group, but also sort in the same shuffle."""
    keyed_df = _with_sort_key(df, order_by, ())
    boundaries = _sample_slice_boundaries(keyed_df)
    sliced_df = _with_slice_id(keyed_df, boundaries)
    partitioned_df = sliced_df.repartitionById(len(boundaries) + 1, _SLICE)
    return _apply_sliced_windows(
        sliced_df, lit(True), window_functions, order_by, (), partitioned_df
    )


def with_random_row_number(
    df: DataFrame,
    output_column: str,
    random_value: Column,
    key: Sequence[str],
    sample_fraction: float = 1.0,
) -> DataFrame:
    """Add a 1-based row number ordered by a uniform 64-bit value, breaking ties by ``key``.

    The leading bits of ``random_value`` already give balanced slices, so no sampling is needed. If
    ``df`` was filtered to part of the value's range, ``sample_fraction`` is the fraction retained.
    """
    slice_bits = min(
        int(get_slice_count(df.sparkSession) / sample_fraction).bit_length() - 1, 63
    )
    sliced_df = df.withColumn(_SLICE, shiftright(random_value, 64 - slice_bits))
    return _apply_sliced_windows(
        sliced_df, lit(True), {output_column: row_number()}, [random_value, *key], ()
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to balance work across the shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * _SLICES_PER_TASK, MAX_SLICES)


def _with_sort_key(
    df: DataFrame, order_by: Sequence[ColumnOrName], partition_by: Sequence[str]
) -> DataFrame:
    sort_columns = [
        as_column(column).alias(f"order{i}") for i, column in enumerate(order_by)
    ]
    group_hash = xxhash64(lit(0), *partition_by).alias("group")
    return df.withColumn(_KEY, struct(group_hash, *sort_columns))


def _sample_slice_boundaries(keyed_df: DataFrame) -> list[Row]:
    """Sample evenly spaced sort keys, as JSON, for groups large enough to contain at least two."""
    sample_size = get_slice_count(keyed_df.sparkSession) * _SAMPLES_PER_SLICE
    keys_df = keyed_df.select(_KEY)
    sample_df = keys_df.sample(min(1.0, sample_size / max(keys_df.count(), 1)), seed=0)
    sorted_df = sample_df.orderBy(_KEY).limit(2 * sample_size)
    serialized_df = sorted_df.select(
        f"{_KEY}.group", to_json(_KEY, _JSON_TIMESTAMP_OPTIONS).alias("json")
    )
    boundaries = serialized_df.collect()[_SAMPLES_PER_SLICE // 2 :: _SAMPLES_PER_SLICE]
    counts_by_group = Counter(boundary.group for boundary in boundaries)
    return [boundary for boundary in boundaries if counts_by_group[boundary.group] > 1]


def _with_slice_id(keyed_df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Add the slice id: the number of boundaries at or before the row's sort key.

    Uses a binary search that resolves one bit per step. Each step is a projection, which Spark
    compiles; a loop in a higher-order function would be interpreted and ten times slower.
    """
    key_array_type = ArrayType(keyed_df.schema[_KEY].dataType)
    sliced_df = keyed_df.withColumn(_SLICE, lit(0))
    slice_prefix = col(_SLICE)
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary.json for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = get(
            from_json(lit(f"[{pivots_json}]"), key_array_type, _JSON_TIMESTAMP_OPTIONS),
            slice_prefix,
        )
        next_bit = when(pivot <= col(_KEY), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(_SLICE, 2 * slice_prefix + next_bit)
    # The optimizer inlines every expression behind a join key, which would double in size with each
    # step. A generator acts as an optimization barrier and prevents this.
    return sliced_df.withColumn(_SLICE, explode(array(_SLICE)))


def _apply_sliced_windows(
    sliced_df: DataFrame,
    is_split_group: Column,
    window_functions: Mapping[str, SlicedWindowFunction],
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str],
    partitioned_df: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the window functions per slice and combine them with each slice's carry-over.

    To control the output partitioning, pass a repartitioned ``sliced_df`` as ``partitioned_df``.
    """
    partitioned_df = sliced_df if partitioned_df is None else partitioned_df
    slice_window = Window.partitionBy(*partition_by, _SLICE).orderBy(*order_by)
    summary_window = Window.partitionBy(*partition_by).orderBy(_SLICE)
    # A struct makes the join null-safe, so a null group key still matches its summary.
    join_key = struct(*partition_by, _SLICE)

    # One row per slice of a split group: at most a small multiple of MAX_SLICES at any data size.
    carry_df = (
        sliced_df.filter(is_split_group)
        .groupBy(*partition_by, _SLICE)
        .agg(
            *(func.summary.alias(f"_{name}") for name, func in window_functions.items())
        )
        .select(
            join_key.alias(_PART),
            *(
                func.carried(f"_{name}", summary_window).alias(f"_{name}")
                for name, func in window_functions.items()
            ),
        )
    )
    return (
        partitioned_df.withColumns(
            {name: func.inside(slice_window) for name, func in window_functions.items()}
        )
        .withColumn(_PART, join_key)
        .join(broadcast(carry_df), _PART, "left")
        .withColumns(
            {
                name: func.combine(col(name), col(f"_{name}"))
                for name, func in window_functions.items()
            }
        )
        .drop(_KEY, _SLICE, *carry_df.columns)
    )
