"""Period close: run the posting rules, validate the result and build the income statement."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rentledger.functions.draws import DEFAULT_SEED
from rentledger.operators import postings
from rentledger.operators.accounts import (
    COMMISSION_CODE,
    RENT_FEE_CODE,
    REVENUE_TAX_CODE,
    resolve_account_ids,
)
from rentledger.operators.ledger import build_income_statement
from rentledger.period import OPEN_YEAR, Period
from rentledger.plans import lifecycle
from rentledger.plans.billing import post_receivables
from rentledger.plans.journal import reset_to_source
from rentledger.plans.payables import ingest_costs, post_costs, post_taxes
from rentledger.plans.steps import define_views, publish_if_valid, require_open_period
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.store import Store
from rentledger.sources.tables import (
    ACCOUNTS,
    ACCOUNTING_TABLES,
    COSTS,
    LEASES,
    NOTICES,
    PAYABLES,
    PEOPLE,
    PROPERTIES,
    PROPOSALS,
    RECEIVABLES,
    RENEWALS,
    SALES,
)


def close_books(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    tax_rate: Decimal = postings.TAX_RATE,
    seed: int = DEFAULT_SEED,
    reopen: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Post a period's fees, commissions, costs and tax to the stored receivables and payables.

    Both tables are published atomically, and only if every new title satisfies the ERP
    constraints. Otherwise the violations are written to the target's ``violacoes`` table, and an
    error is raised if ``strict`` is set. A rerun adds only missing titles and recomputes the tax.
    Returns the income statement of the written tables, whether or not they were published.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    parent_tables = [table for table in (ACCOUNTS, PEOPLE, PROPERTIES) if table in erp]
    erp.read(LEASES, SALES, COSTS, RECEIVABLES, PAYABLES, *parent_tables)
    posted = _post_period(erp, store, period, tax_rate, seed)

    statement = _build_stored_statement(store, erp[ACCOUNTS])
    dfs = posted | {table.name: erp[table] for table in parent_tables}
    publish_if_valid(store, dfs, (RECEIVABLES, PAYABLES), strict)
    return statement


def run_business_year(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    tax_rate: Decimal = postings.TAX_RATE,
    seed: int = DEFAULT_SEED,
    database: str = "exercicio",
    strict: bool = False,
) -> DataFrame:
    """Run a full period from empty receivables and payables: ingest the feeds, post and publish.

    Leases are created, renewed and cancelled, and sales recorded, before billing. The tables
    atomically replace those of an earlier run if valid, as in :func:`close_books`, and are
    registered in ``database`` with the ledger and statement views. Returns the income statement
    of the written tables.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    erp.read(
        PROPOSALS, NOTICES, COSTS, PEOPLE, PROPERTIES, LEASES, RENEWALS, SALES, ACCOUNTS
    )
    leases, sales = _write_leases_and_sales(erp, store)

    empty_titles = {
        table: create_literal_df(spark, [], table.schema)
        for table in (RECEIVABLES, PAYABLES)
    }
    for table in empty_titles:
        store.forget(table.name)
    updated_erp = erp.replacing({LEASES: leases, SALES: sales, **empty_titles})
    run_in_parallel(
        spark,
        lambda: _post_period(updated_erp, store, period, tax_rate, seed),
        lambda: lifecycle.write_property_snapshot(erp, store, leases, sales, period),
        lambda: store.replace(ACCOUNTS.name, erp[ACCOUNTS]),
    )

    statement = _build_stored_statement(store, erp[ACCOUNTS])
    output_tables = (PROPERTIES, LEASES, SALES, *ACCOUNTING_TABLES)
    dfs = {table.name: store.read(table.name) for table in output_tables} | {
        PEOPLE.name: erp[PEOPLE]
    }
    if publish_if_valid(store, dfs, output_tables, strict):
        define_views(store, database, output_tables)
    return statement


def _write_leases_and_sales(erp: Erp, store: Store) -> tuple[DataFrame, DataFrame]:
    """Ingest the proposal and notice feeds, then write and return all leases and sales."""
    proposals, notices = run_in_parallel(
        erp.spark,
        lambda: lifecycle.ingest_proposals(erp, store),
        lambda: lifecycle.ingest_notices(erp, store),
    )
    reset_to_source(erp, store, SALES)
    leases, _ = run_in_parallel(
        erp.spark,
        lambda: lifecycle.write_lease_snapshot(erp, store, proposals, notices),
        lambda: lifecycle.append_sales(erp, store, proposals),
    )
    return leases, store.read(SALES.name)


def _post_period(
    erp: Erp, store: Store, period: Period, tax_rate: Decimal, seed: int
) -> dict[str, DataFrame]:
    """Post fees, commissions and costs, then tax, and return the period's titles by table name.

    Tax is posted last because its base is all of a month's revenue, both existing and new.
    """
    accounts = erp[ACCOUNTS]
    *revenue_account_ids, tax_account_id = resolve_account_ids(
        accounts, RENT_FEE_CODE, COMMISSION_CODE, REVENUE_TAX_CODE
    )

    def post_revenue() -> DataFrame:
        revenue_titles = postings.build_receivables(
            erp[LEASES], erp[SALES], *revenue_account_ids, period, seed
        )
        return post_receivables(erp, store, revenue_titles, period)

    def post_expenses() -> DataFrame:
        costs = ingest_costs(erp, store)
        expense_titles = postings.build_fixed_cost_payables(costs, period).unionByName(
            postings.build_variable_cost_payables(costs, period)
        )
        return post_costs(erp, store, expense_titles, period)

    receivables, payables = run_in_parallel(erp.spark, post_revenue, post_expenses)
    issued_receivables = store.read_months(RECEIVABLES.name, period.start, period.end)
    tax_base = postings.compute_tax_base(issued_receivables, accounts, period)
    taxes = post_taxes(
        erp,
        store,
        postings.build_tax_payables(tax_base, tax_account_id, tax_rate),
        period,
    )
    return {
        RECEIVABLES.name: receivables,
        PAYABLES.name: payables.select(PAYABLES.columns).unionByName(taxes),
    }


def _build_stored_statement(store: Store, accounts: DataFrame) -> DataFrame:
    title_dfs = store.read(RECEIVABLES.name), store.read(PAYABLES.name)
    return build_income_statement(*title_dfs, accounts).orderBy("mes")
