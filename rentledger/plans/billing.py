"""Jobs that post receivables: rent fees and sales commissions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rentledger.functions.dates import within
from rentledger.functions.draws import DEFAULT_SEED
from rentledger.functions.money import total
from rentledger.operators import postings
from rentledger.operators.accounts import (
    COMMISSION_CODE,
    RENT_FEE_CODE,
    resolve_account_ids,
)
from rentledger.period import OPEN_YEAR, Period
from rentledger.plans.journal import Journal
from rentledger.plans.steps import require_open_period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTS, LEASES, RECEIVABLES, SALES


def bill_rent_fees(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    reopen: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Post the administration fee of every active or cancelled lease for each month it overlaps.

    Idempotent: a rerun posts only missing fees. Returns the period's fees.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    leases, accounts, _ = erp.read(LEASES, ACCOUNTS, RECEIVABLES)
    fees = postings.build_rent_receivables(
        leases, *resolve_account_ids(accounts, RENT_FEE_CODE), period, seed
    )
    posted = post_receivables(erp, store, fees, period)
    store.publish()
    return posted.filter(col("origem") == "aluguel").select(RECEIVABLES.columns[1:])


def commission_installments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    reopen: bool = False,
) -> DataFrame:
    """Post each sale's commission in two equal installments: on the sale date and a month later.

    Idempotent: a rerun posts only missing installments. Returns those of the period's sales.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    sales, accounts, _ = erp.read(SALES, ACCOUNTS, RECEIVABLES)
    installments = postings.build_commission_receivables(
        sales, *resolve_account_ids(accounts, COMMISSION_CODE), period
    )
    posted = post_receivables(erp, store, installments, period)
    store.publish()
    commissions = posted.filter(col("origem") == "comissao_venda")
    return commissions.select("parcela", *RECEIVABLES.columns[1:])


def resume_monthly_billing(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    reopen: bool = False,
    seed: int = DEFAULT_SEED,
    approve: Callable[[date, DataFrame], None] | None = None,
) -> DataFrame:
    """Bill the period's unbilled months in order, checkpointing after each one.

    Titles for all pending months are computed in one pass. Each month is then appended and
    published together with its completion marker, so a restart resumes from the first unfinished
    month. ``approve`` is called with each month's written titles before they are published and
    can abort the job by raising. Returns totals and the id range per month, with both commission
    installments counted under the month of the sale.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    leases, sales, accounts, _ = erp.read(LEASES, SALES, ACCOUNTS, RECEIVABLES)
    journal = Journal(erp, store, RECEIVABLES, postings.RECEIVABLE_KEY)
    billed_months = store.notes(RECEIVABLES.name).setdefault("billed_months", [])

    if pending_months := [
        month for month in period.months if month.isoformat() not in billed_months
    ]:
        account_ids = resolve_account_ids(accounts, RENT_FEE_CODE, COMMISSION_CODE)
        is_pending = col("competencia").isin(pending_months)
        receivables = postings.build_receivables(
            leases, sales, *account_ids, period, seed
        ).filter(is_pending)
        new_titles = materialize(journal.number_new(receivables, is_pending))
        for month in pending_months:
            month_titles = journal.append(
                new_titles.filter(col("competencia") == month)
            )
            if approve:
                approve(month, month_titles)
            billed_months.append(month.isoformat())
            store.publish()

    posted = journal.read().filter(within("competencia", period))
    return posted.groupBy(col("competencia").alias("mes")).agg(
        count("*").alias("titulos"),
        total("valor").alias("valor"),
        F.min("id_titulo").alias("primeiro_id"),
        F.max("id_titulo").alias("ultimo_id"),
    )


def post_receivables(
    erp: Erp, store: Store, titles: DataFrame, period: Period
) -> DataFrame:
    """Append the titles that are not yet posted, and return all titles posted for the period."""
    journal = Journal(erp, store, RECEIVABLES, postings.RECEIVABLE_KEY)
    return journal.enter(titles, within("competencia", period), in_key_order=False)
