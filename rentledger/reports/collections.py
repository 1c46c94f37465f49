"""Collections reports on outstanding balances, aging and payment behavior."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    last_day,
    least,
    lit,
    try_divide,
    when,
    year,
)

from rentledger.functions.dates import month_index, month_from_index, month_start
from rentledger.functions.money import RATE, TOTAL, safe_divide, rounded_product, total
from rentledger.operators.accounts import RENT_FEE_CODE, filter_by_account_code
from rentledger.operators.ledger import (
    union_titles,
    is_not_cancelled,
    is_unpaid_on,
    select_receivable_titles,
)
from rentledger.operators.months import explode_month_range, explode_range
from rentledger.operators.ordered import row_number, running_total, with_window_columns
from rentledger.period import CLOSED_YEARS, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.tables import ACCOUNTS, PAYABLES, RECEIVABLES

# Aging buckets indexed by arrears level. All but the first and last span 30 days past due.
AGING_BUCKETS = ("a_vencer", "1_30", "31_60", "61_90", "91_mais")
DAYS_PER_LEVEL = 30
DELAY_PERCENTILES = (50, 90, 99)


def titles_aging(
    spark: SparkSession, source: Source, *, period: Period = CLOSED_YEARS
) -> DataFrame:
    """Summarize open receivables and payables by aging bucket as of each month end."""
    titles = union_titles(*Erp(spark, source).read(RECEIVABLES, PAYABLES))
    return (
        _compute_month_end_aging(titles, period)
        .groupBy(last_day("mes").alias("data_base"), "origem_sistema", "faixa")
        .agg(F.sum("titulos").alias("titulos"), total("valor").alias("valor"))
    )


def doubtful_debt_allowance(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = CLOSED_YEARS,
    horizon_months: int = 12,
) -> DataFrame:
    """Compute the allowance for receivables that are open at period end, by aging bucket.

    A bucket's loss rate is the share of its earlier month-end balances that was still unpaid
    ``horizon_months`` later. It is null for a bucket with no such history.
    """
    receivables = select_receivable_titles(
        Erp(spark, source)[RECEIVABLES].filter("valor > 0")
    )
    closing_month = month_index(period.end)
    horizon_month = month_index("mes") + horizon_months
    is_closing_month = month_index("mes") == closing_month
    has_full_horizon = horizon_month <= closing_month
    loss_amount = total("valor", where=horizon_month <= col("last"))
    return (
        _compute_month_end_aging(receivables, period)
        .groupBy("faixa")
        .agg(
            F.sum(when(is_closing_month, col("titulos"))).alias("titulos"),
            total("valor", where=is_closing_month).alias("valor"),
            try_divide(loss_amount, total("valor", where=has_full_horizon))
            .cast(RATE)
            .alias("taxa_perda"),
        )
        .filter("titulos > 0")
        .withColumn("provisao", rounded_product("valor", "taxa_perda").cast(TOTAL))
    )


def person_statement(spark: SparkSession, source: Source) -> DataFrame:
    """List each person's charges and payments in chronological order, with a running balance."""
    titles = Erp(spark, source)[RECEIVABLES]
    events = (
        titles.filter(col("id_pessoa").isNotNull() & is_not_cancelled())
        .selectExpr(
            "id_pessoa",
            "id_titulo",
            "stack(2, false, data_emissao, valor, true, data_pagamento, -valor)"
            " AS (is_payment, data_evento, valor)",
        )
        .filter(col("data_evento").isNotNull())
    )
    return with_window_columns(
        events,
        {"ordem": row_number(), "saldo": running_total("valor")},
        order_by=["data_evento", "is_payment", "id_titulo"],
        partition_by=["id_pessoa"],
    ).select(
        "id_pessoa",
        "ordem",
        "id_titulo",
        when(col("is_payment"), "pagamento").otherwise("cobranca").alias("evento"),
        "data_evento",
        "valor",
        col("saldo").cast(TOTAL),
    )


def collection_curves(
    spark: SparkSession,
    source: Source,
    *,
    observed: Period = CLOSED_YEARS,
    max_age: int = 12,
) -> DataFrame:
    """Compute the share of each month's billing paid within 0 to ``max_age`` months, by origin.

    Ages that end after the ``observed`` period are not yet known and are excluded.
    """
    issue_month = month_index("data_emissao")
    by_age_at_payment = (
        Erp(spark, source)[RECEIVABLES]
        .filter(is_not_cancelled() & (col("data_emissao") <= observed.end))
        .groupBy(
            month_start("data_emissao").alias("mes"),
            "origem",
            (month_index("data_pagamento") - issue_month).alias("paid_at_age"),
        )
        .agg(F.sum("valor").alias("valor"))
    )
    max_observed_age = least(
        lit(max_age), month_index(observed.end) - month_index("mes")
    )
    return (
        explode_range(by_age_at_payment, "meses", lit(0), max_observed_age)
        .groupBy("mes", "origem", "meses")
        .agg(
            total("valor").alias("emitido"),
            total("valor", where=col("paid_at_age") <= col("meses")).alias("recebido"),
        )
        .withColumn("parcela", safe_divide("recebido", "emitido"))
    )


def arrears_roll_rates(
    spark: SparkSession, source: Source, *, period: Period = CLOSED_YEARS
) -> DataFrame:
    """Count debtor transitions between arrears levels from each month end to the next.

    A person's level is that of their most overdue title. Each title's level is computed at both
    month ends, so one aggregation per person and month finds the transition without a self-join.
    """
    titles = Erp(spark, source)[RECEIVABLES]
    overdue_from = greatest("data_emissao", date_add("data_vencimento", 1))
    overdue_titles = titles.filter(
        col("id_pessoa").isNotNull()
        & is_not_cancelled()
        & is_unpaid_on(last_day(overdue_from))
    )

    def get_level(as_of: Column) -> Column:
        return when(
            (overdue_from <= as_of) & is_unpaid_on(as_of), _arrears_level(as_of)
        ).otherwise(0)

    return (
        explode_month_range(
            overdue_titles,
            greatest(month_index(overdue_from), month_index(period.start) + 1),
            least(month_index("data_pagamento"), month_index(period.end)),
        )
        .withColumn("nivel", get_level(last_day("mes")))
        .groupBy("id_pessoa", "mes")
        .agg(
            F.max(get_level(date_sub("mes", 1))).alias("nivel_anterior"),
            F.max("nivel").alias("nivel"),
            total("valor", where=col("nivel") > 0).alias("valor"),
        )
        .groupBy("mes", "nivel_anterior", "nivel")
        .agg(count("*").alias("pessoas"), total("valor").alias("valor"))
    )


def late_payment_streaks(
    spark: SparkSession, source: Source, *, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive months in which a lease's rent fee was unpaid at month end."""
    receivables, accounts = Erp(spark, source).read(RECEIVABLES, ACCOUNTS)
    late_months = (
        filter_by_account_code(receivables, accounts, RENT_FEE_CODE)
        .filter(col("id_referencia").isNotNull() & is_not_cancelled())
        .filter(is_unpaid_on(last_day("data_emissao")))
        .withColumnRenamed("id_referencia", "id_contrato")
        .groupBy("id_contrato", month_index("data_emissao").alias("month"))
        .agg(
            total("valor").alias("valor"),
            total("valor", where=col("data_pagamento").isNull()).alias("unpaid"),
        )
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = col("month") - F.row_number().over(
        Window.partitionBy("id_contrato").orderBy("month")
    )
    return (
        late_months.withColumn("run", streak_id)
        .groupBy("id_contrato", "run")
        .agg(
            month_from_index(F.min("month")).alias("inicio"),
            month_from_index(F.max("month")).alias("fim"),
            count("*").cast("int").alias("meses"),
            total("valor").alias("valor"),
            total("unpaid").alias("valor_em_aberto"),
        )
        .filter(col("meses") >= min_months)
        .drop("run")
    )


def approx_payment_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentiles of days from due date to payment, by AR/AP, origin and issue year.

    Delays are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    group_cols = ["origem_sistema", "origem", "ano"]
    group_window = Window.partitionBy(group_cols)
    histogram = (
        union_titles(*Erp(spark, source).read(RECEIVABLES, PAYABLES))
        .filter(col("data_pagamento").isNotNull() & is_not_cancelled())
        .withColumn("ano", year("data_emissao"))
        .groupBy(
            *group_cols, datediff("data_pagamento", "data_vencimento").alias("delay")
        )
        .count()
        .withColumn("so_far", F.sum("count").over(group_window.orderBy("delay")))
        .withColumn("titulos", F.sum("count").over(group_window))
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("titulos") * percent
        return F.min(when(meets_threshold, col("delay"))).alias(f"p{percent}")

    return histogram.groupBy(*group_cols, "titulos").agg(
        *map(compute_percentile, DELAY_PERCENTILES)
    )


def _compute_month_end_aging(titles: DataFrame, period: Period) -> DataFrame:
    """Return the ``titulos`` and ``valor`` open at the end of each ``mes``, with the aging bucket.

    Titles with the same due date and the same ``first`` and ``last`` open month are pre-aggregated
    before being exploded into one row per month.
    """
    open_intervals = (
        titles.filter(is_not_cancelled())
        .withColumn(
            "first", greatest(month_index("data_emissao"), month_index(period.start))
        )
        .withColumn(
            "last", least(month_index("data_pagamento") - 1, month_index(period.end))
        )
        .filter("first <= last")
        .groupBy("origem_sistema", "data_vencimento", "first", "last")
        .agg(count("*").alias("titulos"), F.sum("valor_face").alias("valor"))
    )
    bucket = get(lit(list(AGING_BUCKETS)), _arrears_level(last_day("mes")))
    return explode_month_range(open_intervals, col("first"), col("last")).withColumn(
        "faixa", bucket
    )


def _arrears_level(as_of: Column) -> Column:
    """Return the 30-day periods past due on ``as_of``, rounded up and clamped to a bucket index."""
    periods_past_due = ceil(datediff(as_of, "data_vencimento") / DAYS_PER_LEVEL)
    return least(greatest(periods_past_due, lit(0)), lit(len(AGING_BUCKETS) - 1)).cast(
        "int"
    )
