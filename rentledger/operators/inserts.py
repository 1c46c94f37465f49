"""Prepare new rows for insertion into a declared table: sequential ids, types and defaults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rentledger.errors import SourceError
from rentledger.operators.ordered import (
    row_number,
    with_random_row_number,
    with_window_columns,
)
from rentledger.sources.schema import Table


def last_id(df: DataFrame, table: Table) -> int:
    """Return the maximum primary key in ``df``, or 0 if there is none."""
    return df.agg(F.max(table.key)).first()[0] or 0


def assign_ids(
    df: DataFrame,
    table: Table,
    id_offset: int,
    key: Sequence[str],
    in_key_order: bool = True,
) -> DataFrame:
    """Assign consecutive ids, starting at ``id_offset + 1``, to rows that are unique by ``key``.

    The assignment is deterministic. If ids need not follow key order, ordering by the key's hash
    saves two passes over the data.
    """
    if in_key_order:
        numbered_df = with_window_columns(df, {table.key: row_number()}, key)
    else:
        numbered_df = with_random_row_number(df, table.key, xxhash64(*key), key)
    return numbered_df.withColumn(table.key, col(table.key) + id_offset)


def apply_defaults(df: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
    """Cast columns to the table's schema by name and fill missing columns with their defaults.

    Explicit nulls are preserved. Extra columns listed in ``keep`` are appended after the table's
    columns; any other unknown column is treated as a typo and raises ``SourceError``.
    """
    input_columns = set(df.columns)
    if unknown_columns := input_columns - {*table.columns, *keep}:
        raise SourceError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    cast_exprs = [
        f"CAST({field.name if field.name in input_columns else field.default}"
        f" AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields
    ]
    return df.selectExpr(
        *cast_exprs, *(name for name in keep if name not in table.columns)
    )
