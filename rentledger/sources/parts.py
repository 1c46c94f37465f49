"""Distributed validation that every part file of a table contains the declared columns.

Spark infers a table's schema from one file and fills columns missing from other files with nulls.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rentledger.errors import SourceError
from rentledger.sources.schema import Table

# Per-type values that are unlikely in real data, so Parquet statistics can usually rule them out.
_SENTINEL_VALUES = {
    LongType: "-9223372036854775807L",
    IntegerType: "-2147483647",
    DecimalType: "-99.99",
    StringType: r"'\U0010FFFF'",
    DateType: "DATE '1600-01-01'",
    TimestampNTZType: "TIMESTAMP_NTZ '1600-01-01 00:00:00'",
    BooleanType: "true",
}


def validate_file_schemas(spark: SparkSession, table: Table, folder: str) -> None:
    """Raise if a declared column has the wrong type in any file or is missing from a non-empty one.

    Each column is read with a sentinel default, which Spark applies only to files that lack the
    column. With predicate pushdown, filtering for sentinels usually reads only the footers. A match
    could be a real value, so it is confirmed by comparing non-null counts with and without defaults.
    """
    try:
        spark.read.option("mergeSchema", True).parquet(folder)
    except (Py4JJavaError, PySparkException) as error:
        raise SourceError(
            f"the files of {table.name} are unreadable or differ in their types"
        ) from error

    def with_default(field: StructField) -> StructField:
        metadata = dict.fromkeys(
            ("EXISTS_DEFAULT", "CURRENT_DEFAULT"), _sentinel_sql(field)
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    raw_df = spark.read.schema(table.schema).parquet(folder)
    filled_df = spark.read.schema(
        StructType([*map(with_default, table.schema)])
    ).parquet(folder)
    if _suspects(table, raw_df, filled_df).isEmpty():
        return
    counts = (
        df.select(*map(count, table.columns)).first() for df in (raw_df, filled_df)
    )
    if missing := [
        name
        for name, raw_count, filled_count in zip(table.columns, *counts)
        if raw_count != filled_count
    ]:
        raise SourceError(
            f"{', '.join(missing)} is missing from some files of {table.name}"
        )


def _sentinel_sql(field: StructField) -> str:
    return f"CAST({_SENTINEL_VALUES[type(field.dataType)]} AS {field.dataType.simpleString()})"


def _suspects(table: Table, raw_df: DataFrame, filled_df: DataFrame) -> DataFrame:
    """Return a DataFrame that is non-empty if any file may be missing a column.

    Booleans have no usable sentinel, so they are checked for nulls. Timestamps are filtered
    separately because they would prevent pushdown of the combined predicate.
    """
    predicates, separate_dfs = [], []
    for field in table.schema:
        if field.dataType == BooleanType():
            separate_dfs.append(raw_df.filter(isnull(field.name)))
        elif field.dataType == TimestampNTZType():
            separate_dfs.append(
                filled_df.filter(f"{field.name} = {_sentinel_sql(field)}")
            )
        else:
            predicates.append(f"{field.name} = {_sentinel_sql(field)}")
    candidates_df = filled_df.filter(" OR ".join(predicates)).select()
    for df in separate_dfs:
        candidates_df = candidates_df.union(df.select())
    return candidates_df
