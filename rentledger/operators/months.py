"""Explode rows into one row per calendar month, without a join or shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence

from rentledger.functions.dates import month_index, month_from_index
from rentledger.period import Period


def explode_range(
    df: DataFrame, output_column: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row over the integers ``start`` to ``end`` inclusive, dropping empty ranges."""
    return df.filter(start <= end).withColumn(
        output_column, explode(sequence(start, end))
    )


def explode_month_range(
    df: DataFrame, start_index: Column, end_index: Column
) -> DataFrame:
    """Explode each row into one row per month (``mes``) over an inclusive range of month indexes."""
    return explode_range(df, "mes", start_index, end_index).withColumn(
        "mes", month_from_index("mes")
    )


def explode_period_months(df: DataFrame, period: Period) -> DataFrame:
    """Explode each row into one row per month (``mes``) of the period."""
    return explode_month_range(df, month_index(period.start), month_index(period.end))


def build_month_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return a date spine with one row per month (``mes``) of the period."""
    return explode_period_months(spark.range(1, numPartitions=1), period).select("mes")
