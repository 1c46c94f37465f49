"""Models for late payment, lease cancellation and payer segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    last_day,
    lit,
    log,
    month,
    stddev_pop,
    when,
)

from rentledger.functions.dates import month_index, within
from rentledger.functions.draws import DEFAULT_SEED
from rentledger.functions.money import or_zero, safe_divide, total
from rentledger.models.linear import assemble_features, fit_logistic_regression, one_hot
from rentledger.operators.accounts import RENT_FEE_CODE, filter_by_account_code
from rentledger.operators.joins import salted_lookup
from rentledger.operators.ledger import is_not_cancelled, is_unpaid_on
from rentledger.period import LAST_CLOSED_HALF_YEAR, LAST_CLOSED_YEAR, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import (
    ACCOUNTS,
    LEASES,
    PROPERTIES,
    PROPERTY_TYPES,
    RECEIVABLES,
)

# Smoothing prior: each payer's history is padded with this many fees at the overall late rate.
_PRIOR_FEES = 5


def late_payment_model(
    spark: SparkSession, source: Source, *, period: Period = LAST_CLOSED_HALF_YEAR
) -> DataFrame:
    """Return each rent fee's probability of being unpaid at month end, with the actual outcome.

    Scores the fees issued in ``period`` from the payer's history and the calendar month. Earlier
    time is split into terms as long as the period, and each training fee uses the history as of the
    start of its term. This keeps training consistent with scoring and avoids leaking later payments.
    """
    receivables, accounts = Erp(spark, source).read(RECEIVABLES, ACCOUNTS)
    term = floor(
        (month_index("data_emissao") - month_index(period.start)) / len(period.months)
    )
    fees = (
        filter_by_account_code(receivables, accounts, RENT_FEE_CODE)
        .filter(is_not_cancelled())
        .withColumn("atrasado", is_unpaid_on(last_day("data_emissao")))
        .withColumn("month", month("data_emissao"))
    )

    # One row per payer and month, so window partition size is bounded by the number of months.
    history_window = Window.partitionBy("id_pessoa").orderBy("term")
    history_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
    monthly_counts = materialize(
        fees.filter(col("data_emissao") < period.start)
        .groupBy("id_pessoa", term.alias("term"), "month")
        .agg(count("*").alias("fees"), count_if("atrasado").alias("late"))
    )
    count_columns = {"past_fees": "fees", "past_late": "late"}
    history_aggs = {
        name: F.sum(when(col("id_pessoa").isNotNull(), col(count_column)))
        for name, count_column in count_columns.items()
    }
    training_df = (
        monthly_counts.withColumns(
            {name: agg.over(history_window) for name, agg in history_aggs.items()}
        )
        .groupBy(*history_aggs, "month")
        .agg(F.sum("fees").alias("fees"), F.sum("late").alias("late"))
    )

    base_rate = monthly_counts.agg(
        (or_zero(F.sum("late")) + 1) / (or_zero(F.sum("fees")) + 2)
    ).first()[0]
    late_count = or_zero("past_late") + _PRIOR_FEES * base_rate
    on_time_count = or_zero("past_fees") + _PRIOR_FEES - late_count
    features = [log(late_count / on_time_count), *one_hot(col("month"), range(2, 13))]
    probability = fit_logistic_regression(
        training_df, features, safe_divide("late", "fees"), col("fees")
    )

    payer_history = monthly_counts.groupBy("id_pessoa").agg(
        *(agg.alias(name) for name, agg in history_aggs.items())
    )
    period_fees = fees.filter(within("data_emissao", period))
    scored = salted_lookup(
        period_fees, payer_history, "id_pessoa", "left", salt="id_titulo"
    )
    return scored.select("id_titulo", "atrasado", probability.alias("probabilidade"))


def lease_cancellation_model(
    spark: SparkSession, source: Source, *, scored_from: date = LAST_CLOSED_YEAR.start
) -> DataFrame:
    """Predict cancellation probability for leases from ``scored_from`` on, training on older ones.

    Uses only features known at signing: the ratio of rent to list rent, the fee rate and the
    property type. A waived fee gets its own indicator rather than counting as a very low rate.
    """
    leases, properties = Erp(spark, source).read(LEASES, PROPERTIES)
    listings = properties.selectExpr("id_imovel", "tipo", "valor_aluguel AS list_rent")
    enriched_leases = salted_lookup(
        leases, listings, "id_imovel", "left", salt="id_contrato"
    )
    is_cancelled = col("status").eqNullSafe("cancelado")
    fee_rate = or_zero("taxa_administracao")
    features = [
        or_zero(log(safe_divide("valor_aluguel", "list_rent"))),
        fee_rate,
        fee_rate == 0,
        *one_hot(col("tipo"), PROPERTY_TYPES[1:]),
    ]
    probability = fit_logistic_regression(
        enriched_leases.filter(col("data_inicio") < scored_from), features, is_cancelled
    )
    return enriched_leases.filter(col("data_inicio") >= scored_from).select(
        "id_contrato",
        is_cancelled.alias("cancelado"),
        probability.alias("probabilidade"),
    )


def payer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster payers with k-means on standardized billing volume and payment behaviour."""
    payers = materialize(
        Erp(spark, source)[RECEIVABLES]
        .filter(col("id_pessoa").isNotNull() & (col("valor") > 0) & is_not_cancelled())
        .groupBy("id_pessoa")
        .agg(
            count("*").alias("titulos"),
            total("valor").alias("valor"),
            _fraction_where(is_unpaid_on(col("data_vencimento"))).alias(
                "parcela_atrasada"
            ),
            _fraction_where(col("data_pagamento").isNull()).alias("parcela_aberta"),
        )
    )
    features = [
        log("titulos"),
        log("valor"),
        col("parcela_atrasada"),
        col("parcela_aberta"),
    ]
    moments = payers.agg(*(array(avg(f), stddev_pop(f)) for f in features)).first()
    scaled_features = [
        (f - mean) / sd for f, (mean, sd) in zip(features, moments, strict=True) if sd
    ]
    if not scaled_features:
        return payers.withColumn("segmento", lit(0))

    features_df = assemble_features(payers, scaled_features, col("*"))
    model = KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segmento").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")
