"""Forecast monthly amounts per account."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, expr, greatest, lit, month, regr_slope, when

from rentledger.functions.dates import month_index, within
from rentledger.functions.money import or_zero, safe_divide, total
from rentledger.operators.ledger import aggregate_by_account_month, union_titles
from rentledger.operators.months import explode_period_months
from rentledger.period import EARLIER_CLOSED_YEARS, LAST_CLOSED_YEAR, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.tables import ACCOUNTING_TABLES


def dre_forecast(
    spark: SparkSession,
    source: Source,
    *,
    training: Period = EARLIER_CLOSED_YEARS,
    period: Period = LAST_CLOSED_YEAR,
) -> DataFrame:
    """Return forecast and actual amounts for each account and month of the period.

    Fits a linear trend and a seasonal effect per calendar month for each account, using only the
    training months. A few years give few observations per calendar month, so seasonal effects are
    shrunk by the fraction of the account's seasonal variance that could be noise.
    """
    if training.end >= period.start:
        raise ValueError("training must end before the forecast period starts")
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    full_period = Period(training.start, period.end)
    titles = union_titles(receivables, payables).filter(
        within("data_emissao", full_period)
    )

    account_window = Window.partitionBy("codigo")
    month_window = Window.partitionBy("codigo", month("mes"))
    # Amount and time are null outside the training months, so the averages below ignore those rows.
    is_training = within("mes", training)
    amount = when(is_training, col("realizado").cast("double"))
    time_index = when(is_training, month_index("mes"))
    centered_amount, centered_time, slope, season = (
        col(name) for name in ("rise", "run", "slope", "season")
    )
    sampling_variance = safe_divide("noise", lit(max(len(training.months) / 12 - 1, 0)))
    seasonal_weight = greatest(
        1 - safe_divide(sampling_variance, "seasonal_spread"), lit(0.0)
    )

    return (
        aggregate_by_account_month(titles, accounts)
        .unionByName(
            explode_period_months(accounts, full_period), allowMissingColumns=True
        )
        .groupBy("codigo", "mes")
        .agg(total("valor").alias("realizado"))
        .withColumns(
            {
                "mean": avg(amount).over(account_window),
                "middle": avg(time_index).over(account_window),
                "month_mean": avg(amount).over(month_window),
                "month_middle": avg(time_index).over(month_window),
            }
        )
        .withColumns(
            {
                "rise": amount - col("month_mean"),
                "run": time_index - col("month_middle"),
            }
        )
        .withColumn(
            "slope",
            or_zero(regr_slope(centered_amount, centered_time).over(account_window)),
        )
        .withColumn(
            "season", expr("month_mean - mean - slope * (month_middle - middle)")
        )
        .withColumns(
            {
                "noise": avg((centered_amount - slope * centered_time) ** 2).over(
                    account_window
                ),
                "seasonal_spread": avg(when(is_training, season**2)).over(
                    account_window
                ),
                "trend": col("mean") + slope * (month_index("mes") - col("middle")),
            }
        )
        .filter(within("mes", period))
        .withColumn("previsto", col("trend") + seasonal_weight * or_zero(season))
        .select("codigo", "mes", "realizado", "previsto")
    )
