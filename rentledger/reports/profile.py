"""Column-level data profiling of the ERP tables, for review before building models on them."""

import math
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    row_number,
    rpad,
    split_part,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

from rentledger.functions.money import or_zero
from rentledger.operators.joins import union_all
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.schema import Table
from rentledger.sources.tables import ERP_TABLES

_COLUMNS = [(table.name, name) for table in ERP_TABLES for name in table.columns]
# Each data type has its own struct field (slot), so values are compared in their native type.
_TYPES = dict.fromkeys(field.type for table in ERP_TABLES for field in table.fields)
_TYPE_SLOTS = {f"slot{index}": data_type for index, data_type in enumerate(_TYPES)}
_KEYS_PER_TASK = 1_000_000
# At or above this ratio of distinct values to rows, map-side aggregation saves little.
_NEAR_UNIQUE_RATIO = 0.8


def profile_erp_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count, exact distinct count, min, max and mode of every ERP column.

    Min, max and mode are returned as strings, and ties for the mode resolve to the smallest value.
    Columns of the same type are read and counted together, so each value uses only the task memory
    its type requires.
    """
    frequencies = union_all(
        map(_summarize_frequencies, _compute_value_counts(Erp(spark, source)))
    )
    mode_sort_key = struct("rarity", col("least").alias("value"))
    profiles = frequencies.groupBy("column").agg(
        *(F.sum(name).alias(name) for name in ("linhas", "nulos", "distintos")),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.min(when(isnotnull("least"), mode_sort_key)).alias("mode"),
    )
    indexed_columns = [
        (index, *qualified_name) for index, qualified_name in enumerate(_COLUMNS)
    ]
    column_lookup = create_literal_df(
        spark, indexed_columns, "column int, tabela string, coluna string"
    )
    return column_lookup.join(broadcast(profiles), "column", "left").select(
        "tabela",
        "coluna",
        *(or_zero(name).alias(name) for name in ("linhas", "nulos", "distintos")),
        _slot_to_string(col("least")).alias("minimo"),
        _slot_to_string(col("greatest")).alias("maximo"),
        _slot_to_string(col("mode.value")).alias("moda"),
        or_zero(-col("mode.rarity")).alias("frequencia"),
    )


def _compute_value_counts(erp: Erp) -> list[DataFrame]:
    """Compute value counts for every ERP column, batched into DataFrames of one data type each.

    Most columns benefit from map-side aggregation. For near-unique keys it would only fill task
    memory, so they are repartitioned first, with the partition count scaled to the number of keys.
    """
    tables = list(zip(ERP_TABLES, erp.read(*ERP_TABLES), strict=True))
    key_counts = run_in_parallel(
        erp.spark, *(partial(_count_keys_to_repartition, *pair) for pair in tables)
    )
    key_dfs, dfs_by_type = [], defaultdict(list)
    for (table, rows), key_count in zip(tables, key_counts, strict=True):
        if key_count:
            key_dfs.append(_unpivot_columns(table, rows, [table.key]))
        remaining_fields = table.fields[1:] if key_count else table.fields
        for data_type in dict.fromkeys(field.type for field in remaining_fields):
            dfs_by_type[data_type].append(
                _unpivot_columns(
                    table,
                    rows,
                    [f.name for f in remaining_fields if f.type == data_type],
                )
            )
    value_counts = [
        union_all(dfs).groupBy("column", "value").count()
        for dfs in dfs_by_type.values()
    ]
    if key_dfs:
        min_partitions = math.ceil(sum(key_counts) / _KEYS_PER_TASK)
        num_partitions = max(min_partitions, erp.spark.sparkContext.defaultParallelism)
        value_counts.append(_count_by_sorting(union_all(key_dfs), num_partitions))
    return value_counts


def _count_by_sorting(unpivoted: DataFrame, num_partitions: int) -> DataFrame:
    """Count values with a window, as a groupBy after repartitioning would build two hash maps."""
    value_window = Window.partitionBy("value", "column").orderBy("value")
    window_columns = {
        "count": F.count("*").over(value_window),
        "copy": row_number().over(value_window),
    }
    repartitioned = unpivoted.repartition(num_partitions, "value", "column")
    return (
        repartitioned.withColumns(window_columns).filter(col("copy") == 1).drop("copy")
    )


def _count_keys_to_repartition(table: Table, rows: DataFrame) -> int:
    """Return the table's row count, or 0 if duplicate or null keys could skew a partition.

    The approximate distinct count only selects the counting strategy; results are exact either way.
    """
    row_count, distinct_count = rows.agg(
        F.count("*"), approx_count_distinct(table.key)
    ).first()
    return row_count if distinct_count >= row_count * _NEAR_UNIQUE_RATIO else 0


def _unpivot_columns(
    table: Table, rows: DataFrame, column_names: list[str]
) -> DataFrame:
    """Unpivot columns of the same type into (column index, value) rows."""
    stack_args = ", ".join(
        f"{_COLUMNS.index((table.name, name))}, {name}" for name in column_names
    )
    return rows.selectExpr(
        f"stack({len(column_names)}, {stack_args}) AS (column, value)"
    )


def _summarize_frequencies(counted: DataFrame) -> DataFrame:
    """Aggregate value counts by column and frequency, giving few rows even at high cardinality."""
    data_type = counted.schema["value"].dataType
    count = col("count")
    summary = counted.groupBy("column", count).agg(
        F.sum(count).alias("linhas"),
        F.sum(when(isnull("value"), count)).alias("nulos"),
        F.count("value").alias("distintos"),
        _wrap_in_type_slot(F.min("value"), data_type).alias("least"),
        _wrap_in_type_slot(F.max("value"), data_type).alias("greatest"),
    )
    # Keeping both grouping columns would make the union run all final aggregations in one task.
    return summary.withColumn("rarity", -count).drop("count")


def _wrap_in_type_slot(value: Column, data_type: DataType) -> Column:
    slots = [
        (value if slot_type == data_type else lit(None).cast(slot_type)).alias(slot)
        for slot, slot_type in _TYPE_SLOTS.items()
    ]
    return when(value.isNotNull(), struct(*slots))


def _slot_to_string(value: Column) -> Column:
    string_cols = []
    for slot, data_type in _TYPE_SLOTS.items():
        string_col = value[slot].cast("string")
        if data_type == TimestampNTZType():
            fraction = rpad(split_part(string_col, lit("."), lit(2)), 6, "0")
            string_col = concat(substring_index(string_col, ".", 1), lit("."), fraction)
        string_cols.append(string_col)
    return coalesce(*string_cols)
