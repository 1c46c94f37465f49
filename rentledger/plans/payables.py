"""Jobs that post payables: fixed costs, variable costs and revenue tax."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, coalesce, col, count_if, date_add

from rentledger.functions.dates import month_start, within
from rentledger.operators import postings
from rentledger.operators.accounts import REVENUE_TAX_CODE, resolve_account_ids
from rentledger.operators.inserts import last_id
from rentledger.operators.screening import validate_costs
from rentledger.period import ALL_YEARS, OPEN_YEAR, Period
from rentledger.plans.journal import TAX_JOURNAL, Journal, overwrite_table
from rentledger.plans.steps import write_accepted_and_quarantined, require_open_period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTS, COSTS, PAYABLES, RECEIVABLES

TAXES_DUE = "impostos_apurados"
# Upper bound of the journal ids reserved for standard costs, far from the ids of reported costs.
LAST_STANDARD_ID = -(2**62)
_TAX_SEGMENT = "impostos"


def recurring_payables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    reopen: bool = False,
) -> DataFrame:
    """Post every valid line of the fixed-cost schedule in each month of the period.

    A rerun posts only missing titles. Returns the period's recurring payables.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    titles = postings.build_fixed_cost_payables(
        ingest_costs(erp, store, "despesa_fixa"), period
    )
    posted = post_costs(erp, store, titles, period)
    store.publish()
    reported_costs = posted.filter(
        col("recorrente") & (col("id_despesa") > LAST_STANDARD_ID)
    )
    return reported_costs.select("id_despesa", *PAYABLES.columns[1:])


def variable_payables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    reopen: bool = False,
) -> DataFrame:
    """Post each of the period's valid variable costs, such as marketing, in the month incurred.

    A rerun posts only missing titles. Returns the period's variable costs as payables, excluding
    those that were inserted as unpaid bills instead.
    """
    require_open_period(period, reopen)
    erp = Erp(spark, source)
    store = Store(spark, target)
    titles = postings.build_variable_cost_payables(
        ingest_costs(erp, store, "despesa_variavel"), period
    )
    posted = post_costs(erp, store, titles, period)
    store.publish()
    paid_costs = posted.filter("NOT recorrente AND status = 'pago'")
    return paid_costs.select("id_despesa", *PAYABLES.columns[1:])


def append_payables_with_defaults(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append each valid variable cost as an unpaid bill, using table defaults for other columns.

    Ids are assigned in the order the bills were reported, and bills already in the table are
    skipped. Returns the full payables table.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    bills = ingest_costs(erp, store, "despesa_variavel").select(
        "id_despesa",
        "id_conta",
        "origem",
        "fornecedor",
        "valor",
        month_start("data_despesa").alias("competencia"),
        col("data_despesa").alias("data_emissao"),
        date_add("data_despesa", postings.VARIABLE_COST_DUE_DAYS).alias(
            "data_vencimento"
        ),
    )
    Journal(erp, store, PAYABLES, postings.COST_KEY).enter(bills)
    store.publish()
    return store.read(PAYABLES.name)


def revenue_tax(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = ALL_YEARS,
    tax_rate: Decimal = postings.TAX_RATE,
) -> DataFrame:
    """Compute the tax on the revenue issued in each month, as a payable with its tax base.

    The titles are written to ``impostos_apurados``, overwriting earlier ones for the same months.
    They are not posted to the payables table, which may already contain tax for those months.
    """
    erp = Erp(spark, source)
    receivables = erp.issued_in(RECEIVABLES, period)
    accounts = erp[ACCOUNTS]
    (tax_account_id,) = resolve_account_ids(accounts, REVENUE_TAX_CODE)
    taxes_due = postings.build_tax_payables(
        postings.compute_tax_base(receivables, accounts, period),
        tax_account_id,
        tax_rate,
    )
    taxes_due = taxes_due.select(*PAYABLES.columns[1:], "base")

    store = Store(spark, target)
    in_period = within("data_emissao", period)
    if TAXES_DUE in store:
        taxes_due = taxes_due.unionByName(store.read(TAXES_DUE).filter(~in_period))
    written = store.replace(TAXES_DUE, taxes_due)
    store.publish()
    return written.filter(in_period)


def ingest_costs(erp: Erp, store: Store, cost_type: str | None = None) -> DataFrame:
    """Return the valid reported costs and quarantine the rest, optionally for one ``cost_type``."""
    costs, accounts = erp.read(COSTS, ACCOUNTS)
    if cost_type:
        costs = costs.filter(col("origem") == cost_type)
    return write_accepted_and_quarantined(
        store, cost_type or COSTS.name, validate_costs(costs, accounts)
    )


def post_costs(erp: Erp, store: Store, titles: DataFrame, period: Period) -> DataFrame:
    """Append the period's unposted costs and return all costs posted for the period."""
    journal = Journal(erp, store, PAYABLES, postings.COST_KEY)
    return journal.enter(titles, within("competencia", period), in_key_order=False)


def post_taxes(
    erp: Erp, store: Store, taxes_due: DataFrame, period: Period
) -> DataFrame:
    """Post the period's taxes to the payables, replacing those posted by an earlier run.

    Taxes are overwritten because more revenue may have been posted since. Each month's title keeps
    its id. There is only one row per month, so an unpartitioned window can assign the new ids.
    """
    journal = Journal(erp, store, PAYABLES, postings.COST_KEY)
    max_id = journal.last_id
    in_period = within("data_emissao", period)
    existing_taxes = _extract_journaled_taxes(store)
    taxes_due = taxes_due.join(
        existing_taxes.select("data_emissao", "id_titulo"), "data_emissao", "left"
    )
    id_offset = count_if(col("id_titulo").isNull()).over(Window.orderBy("data_emissao"))
    taxes_with_ids = taxes_due.withColumn(
        "id_titulo", coalesce("id_titulo", id_offset + max_id)
    )
    taxes = existing_taxes.filter(~in_period).unionByName(
        taxes_with_ids.select(PAYABLES.columns)
    )

    written = store.write(PAYABLES.name, _TAX_SEGMENT, taxes)
    store.create(TAX_JOURNAL, PAYABLES.schema)
    store.share(PAYABLES.name, _TAX_SEGMENT, TAX_JOURNAL)
    journal.last_id = max(max_id, last_id(written, PAYABLES))
    return written.filter(in_period)


def _extract_journaled_taxes(store: Store) -> DataFrame:
    """Return the journaled taxes.

    If a snapshot mixed them with other titles, the payables table is rewritten once without them.
    """
    if TAX_JOURNAL not in store:
        return store.read(PAYABLES.name, [_TAX_SEGMENT])
    taxes = store.read(TAX_JOURNAL)
    if _TAX_SEGMENT not in store.segments(PAYABLES.name):
        other_payables = store.read(PAYABLES.name).join(
            broadcast(taxes), "id_titulo", "left_anti"
        )
        overwrite_table(store, PAYABLES, other_payables)
    return taxes
