"""Default fixed costs for an agency that does not provide its own cost schedule."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from rentledger.functions.dates import month_start
from rentledger.functions.money import MONEY
from rentledger.operators import postings
from rentledger.operators.accounts import resolve_account_ids
from rentledger.operators.months import explode_period_months
from rentledger.period import OPEN_YEAR, Period
from rentledger.plans.payables import LAST_STANDARD_ID, post_costs
from rentledger.plans.steps import require_open_period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTS, PAYABLES, PEOPLE

# Standard monthly costs: account code, supplier, days from the 1st to the due date, unit amount,
# role whose headcount multiplies the amount, and minimum multiplier. The number of managers is a
# proxy for the number of offices, and an agency with no manager still has one office.
STANDARD_COSTS = (
    ("4.1.01", "Folha - Consultores", 5, Decimal("3500.00"), "consultor", 0),
    ("4.1.02", "Folha - Gerente", 5, Decimal("6500.00"), "gerente", 0),
    ("4.1.03", "Pró-labore Sócios", 5, Decimal("8000.00"), "socio", 0),
    ("4.2.01", "Locador Escritório", 3, Decimal("4500.00"), "gerente", 1),
    ("4.2.02", "SaaS / Sistemas", 10, Decimal("1200.00"), "gerente", 1),
    ("4.2.03", "Escritório Contábil", 12, Decimal("1500.00"), "gerente", 1),
)


def standard_payables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    reopen: bool = False,
) -> DataFrame:
    """Post monthly payroll and office costs at standard amounts, based on headcount.

    Each person is counted starting in their registration month. The job is idempotent: a rerun
    posts only missing payables. Returns the period's standard payables.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    posted = post_costs(
        erp,
        store,
        build_standard_cost_payables(*erp.read(PEOPLE, ACCOUNTS), period),
        period,
    )
    store.publish()
    return posted.filter(col("id_despesa") <= LAST_STANDARD_ID).select(
        PAYABLES.columns[1:]
    )


def build_standard_cost_payables(
    people: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Build one recurring payable per standard cost for each month in which it is due."""
    account_ids = resolve_account_ids(accounts, *(code for code, *_ in STANDARD_COSTS))
    cost_schedule = create_literal_df(
        people.sparkSession,
        [
            (LAST_STANDARD_ID - i, account_ids[i], *cost[1:])
            for i, cost in enumerate(STANDARD_COSTS)
        ],
        "id_despesa bigint, id_conta bigint, fornecedor string, dias_vencimento int,"
        " valor decimal(14,2), tipo string, at_least bigint",
    )
    hire_cohorts = people.groupBy(
        "tipo", month_start(col("criado_em").cast("date")).alias("since")
    )
    headcount = (
        explode_period_months(hire_cohorts.count(), period)
        .filter("since <= mes")
        .groupBy("tipo", col("mes").alias("competencia"))
        .agg(F.sum("count").alias("heads"))
    )
    unit_payables = postings.build_fixed_cost_payables(
        cost_schedule.withColumn("origem", lit("despesa_fixa")), period
    )
    return (
        unit_payables.join(
            cost_schedule.select("id_despesa", "tipo", "at_least"), "id_despesa"
        )
        .join(headcount, ["tipo", "competencia"], "left")
        .withColumn("valor", (col("valor") * greatest("heads", "at_least")).cast(MONEY))
        .filter("valor > 0")
        .select(unit_payables.columns)
    )
