"""Approximate distinct counts of billed people and properties, using monthly HLL sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from rentledger.functions.dates import month_start
from rentledger.functions.money import or_zero
from rentledger.operators.ordered import get_slice_count
from rentledger.sources.erp import Erp, Source
from rentledger.sources.store import Store
from rentledger.sources.tables import RECEIVABLES

SKETCHES = "resumo_mensal_pagadores"
# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_COLUMNS = {"pessoas": "id_pessoa", "imoveis": "id_imovel"}


def approx_distinct_payers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write monthly sketches of billed people and properties, and estimate distinct counts.

    Returns the counts for each month, each year and all time, using only the stored sketches.
    """
    # A single task merges each month's partial sketches, so coalesce to keep their number bounded.
    monthly_sketches = (
        Erp(spark, source)[RECEIVABLES]
        .coalesce(get_slice_count(spark))
        .groupBy(month_start("data_emissao").alias("mes"))
        .agg(
            count("*").alias("titulos"),
            *(
                hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
                for name, key in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    store = Store(spark, target)
    sketches = store.replace(SKETCHES, monthly_sketches)
    store.publish()
    return merge_sketches(sketches)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Return title, people and property counts per ``periodo``: a month, a year or ``total``."""
    aggregations = [
        or_zero(F.sum("titulos")).alias("titulos"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    ]
    periods = array(date_format("mes", "yyyy-MM"), date_format("mes", "yyyy"))
    by_period = (
        sketches.withColumn("periodo", explode(periods))
        .groupBy("periodo")
        .agg(*aggregations)
    )
    return by_period.unionByName(
        sketches.agg(lit("total").alias("periodo"), *aggregations)
    )
