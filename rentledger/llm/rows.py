"""DataFrame helpers shared by the operators. None of them runs Python on an executor."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    to_json,
    transform,
    xxhash64,
)

from rentledger.operators.joins import broadcast_if_small
from rentledger.operators.ordered import row_number, with_window_columns
from rentledger.sources.scratch import materialize

MAX_BROADCAST_KEYS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_temp_column(df: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """Add ``value`` under an unused name, evaluated once per row regardless of downstream use.

    Unlike the body of ``let``, an expression with no loop of its own is compiled by codegen.
    """
    name = "_step"
    while name in map(str.lower, df.columns):
        name += "_"
    # The generator stops the optimizer from inlining the expensive expression in a loop or filter.
    return df.withColumn(name, explode(array(value))), name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of a struct into columns, replacing existing columns of the same name."""
    temp_df, name = with_temp_column(df, struct)
    fields = temp_df.schema[name].dataType.names
    return temp_df.withColumns({field: temp_df[name][field] for field in fields}).drop(
        name
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep rows whose ``key`` is (``semi``) or is not (``anti``) in the single-column ``keys``.

    The join is null-safe. A small key set is broadcast to avoid shuffling the texts.
    """
    keys = broadcast_if_small(keys.toDF("_wanted"), MAX_BROADCAST_KEYS)
    return df.join(keys, key.eqNullSafe(keys["_wanted"]), how)


def with_unique_key(df: DataFrame, id_column: str) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique ``key`` that sorts by id.

    Null ids sort last. Rows with duplicate ids are numbered in content hash order, so the keys do
    not depend on partitioning. Only those rows are shuffled.
    """
    packed = df.select(col(id_column).alias("id"), F.struct("*").alias("row"))
    duplicate_ids = materialize(
        packed.groupBy("id").count().filter("count > 1").select("id")
    )
    numbered = packed.withColumn("copy", lit(1).cast("bigint"))
    if not duplicate_ids.isEmpty():
        order = {
            "content": xxhash64(to_json("row")),
            "stored": monotonically_increasing_id(),
        }
        duplicates = materialize(
            filter_by_keys(packed, col("id"), duplicate_ids).withColumns(order)
        )
        duplicates = with_window_columns(
            duplicates, {"copy": row_number()}, list(order), ["id"]
        ).drop(*order)
        numbered = filter_by_keys(
            numbered, col("id"), duplicate_ids, "anti"
        ).unionByName(duplicates)
    key = F.struct(isnull("id").alias("missing"), "id", "copy")
    return numbered.select(key.alias("key"), "row")
