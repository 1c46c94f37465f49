"""Posting rules that turn leases, sales and costs into receivables and payables (titles).

Titles are generated without ids and marked as paid on their planned dates. Amounts that round to
less than a cent produce no title. Only the tax rule needs an aggregation; the others are
row-level, so they also work on streaming DataFrames.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_add, explode, lit, when

from rentledger.functions import ColumnOrName
from rentledger.functions.dates import month_start, within
from rentledger.functions.draws import DEFAULT_SEED, seeded_hash, bernoulli
from rentledger.functions.money import MONEY, rounded_product, total
from rentledger.operators.accounts import filter_by_account_type
from rentledger.operators.months import explode_period_months, build_month_spine
from rentledger.operators.portfolio import is_billable, explode_lease_months
from rentledger.period import Period

# The agency's billing terms. Day offsets are relative to a title's issue date.
TAX_RATE = Decimal("0.08")
ON_TIME_SHARE = 0.8
FEE_DUE_DAYS = 5
FEE_PAID_DAYS = 10
COMMISSION_INSTALLMENTS = 2
COMMISSION_DUE_DAYS = 7
COMMISSION_PAID_DAYS = 12
VARIABLE_COST_DUE_DAYS = 15
TAX_DUE_DAYS = 20

# Idempotency keys that identify a posting across reruns. ``competencia`` is the title's accrual
# month, which for a commission is the month of the sale.
RECEIVABLE_KEY = ("competencia", "origem", "id_referencia", "parcela")
COST_KEY = ("id_despesa", "competencia")


def monthly_fee() -> Column:
    """Return the agency's share of a lease's rent, which is never prorated."""
    return rounded_product("valor_aluguel", "taxa_administracao").cast(MONEY)


def commission_installment() -> Column:
    """Return one installment of a sale's commission. Installments are rounded independently."""
    share = Decimal(1) / COMMISSION_INSTALLMENTS
    return rounded_product("valor_venda", "percentual_comissao", share).cast(MONEY)


def planned_payment_date(
    issue_date: ColumnOrName, random_hash: Column, on_time_rate: float = ON_TIME_SHARE
) -> Column:
    """Return the 11th of the issue month with probability ``on_time_rate``, else the next 11th."""
    months_late = when(bernoulli(random_hash, on_time_rate), 0).otherwise(1)
    return date_add(add_months(month_start(issue_date), months_late), FEE_PAID_DAYS)


def compute_fees_due(leases: DataFrame, period: Period) -> DataFrame:
    """Return one row per lease and month (``mes``) with a fee (``valor``), regardless of status."""
    return explode_lease_months(
        leases.withColumn("valor", monthly_fee()).filter("valor > 0"), period
    )


def compute_installments_due(sales: DataFrame, period: Period) -> DataFrame:
    """Return one row per sale and installment (``parcela``), with ``data_emissao`` and ``valor``.

    The period filters sales, not installments, so the last installment may fall after it.
    """
    installment_numbers = lit(list(range(1, COMMISSION_INSTALLMENTS + 1)))
    return (
        sales.filter(within("data_venda", period))
        .withColumn("valor", commission_installment())
        .filter("valor > 0")
        .withColumn("parcela", explode(installment_numbers))
        .withColumn("data_emissao", add_months("data_venda", col("parcela") - 1))
    )


def build_rent_receivables(
    leases: DataFrame, account_id: int, period: Period, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a receivable from the tenant for each month of each active or cancelled lease."""
    fees_due = compute_fees_due(leases.filter(is_billable()), period)
    return _select_title_columns(
        fees_due,
        id_conta=lit(account_id).cast("long"),
        origem=lit("aluguel"),
        id_referencia=col("id_contrato"),
        data_emissao=col("mes"),
        data_vencimento=date_add("mes", FEE_DUE_DAYS),
        data_pagamento=planned_payment_date(
            "mes", seeded_hash(seed, "fee payment", "id_contrato", "mes")
        ),
        id_pessoa=col("id_cliente"),
        id_imovel=col("id_imovel"),
        competencia=col("mes"),
        parcela=lit(1),
    )


def build_commission_receivables(
    sales: DataFrame, account_id: int, period: Period
) -> DataFrame:
    """Build a receivable for each commission installment, assigned to the sale's agent."""
    return _select_title_columns(
        compute_installments_due(sales, period),
        id_conta=lit(account_id).cast("long"),
        origem=lit("comissao_venda"),
        id_referencia=col("id_venda"),
        data_emissao=col("data_emissao"),
        data_vencimento=date_add("data_emissao", COMMISSION_DUE_DAYS),
        data_pagamento=date_add("data_emissao", COMMISSION_PAID_DAYS),
        id_pessoa=col("id_consultor"),
        id_imovel=col("id_imovel"),
        competencia=month_start("data_venda"),
        parcela=col("parcela"),
    )


def build_receivables(
    leases: DataFrame,
    sales: DataFrame,
    fee_account_id: int,
    commission_account_id: int,
    period: Period,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build all receivables accrued in the period: rent fees and commissions."""
    fees = build_rent_receivables(leases, fee_account_id, period, seed)
    return fees.unionByName(
        build_commission_receivables(sales, commission_account_id, period)
    )


def build_fixed_cost_payables(costs: DataFrame, period: Period) -> DataFrame:
    """Build a recurring payable for each accepted fixed cost in every month of the period."""
    schedule = explode_period_months(
        costs.filter(col("origem") == "despesa_fixa"), period
    )
    return _build_payables(
        schedule, col("dias_vencimento"), recurring=True, keep="id_despesa"
    )


def build_variable_cost_payables(costs: DataFrame, period: Period) -> DataFrame:
    """Build a payable for each accepted variable cost in the month incurred, even if sent late."""
    expenses = costs.filter(
        (col("origem") == "despesa_variavel") & within("data_despesa", period)
    )
    expenses = expenses.withColumn("mes", month_start("data_despesa"))
    return _build_payables(
        expenses, lit(VARIABLE_COST_DUE_DAYS), recurring=False, keep="id_despesa"
    )


def compute_tax_base(
    receivables: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Sum receivables on revenue accounts into a monthly tax base, ``receita_mes``.

    Unlike income statement revenue, it is never reduced by payables. Empty months get 0.
    """
    revenue = filter_by_account_type(receivables, accounts, "receita")
    period_revenue = revenue.filter(within("data_emissao", period))
    return (
        period_revenue.select(month_start("data_emissao").alias("mes"), "valor")
        .unionByName(
            build_month_spine(receivables.sparkSession, period),
            allowMissingColumns=True,
        )
        .groupBy("mes")
        .agg(total("valor").alias("receita_mes"))
    )


def build_tax_payables(
    tax_base: DataFrame, account_id: int, rate: Decimal = TAX_RATE
) -> DataFrame:
    """Build a payable for each month of :func:`compute_tax_base`, including its ``base``.

    The tax is rounded once, on the monthly total.
    """
    tax_due = tax_base.select(
        "mes",
        col("receita_mes").alias("base"),
        lit(account_id).cast("long").alias("id_conta"),
        lit("imposto").alias("origem"),
        lit("Impostos").alias("fornecedor"),
        rounded_product("receita_mes", rate).cast(MONEY).alias("valor"),
    )
    return _build_payables(
        tax_due.filter("valor > 0"), lit(TAX_DUE_DAYS), recurring=False, keep="base"
    )


def _select_title_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(*aliased_cols, "valor", lit("pago").alias("status"))


def _build_payables(
    rows: DataFrame, due_days: Column, recurring: bool, keep: str
) -> DataFrame:
    """Build payables issued on the first day of ``mes`` and paid on their due date."""
    return _select_title_columns(
        rows,
        **{name: col(name) for name in (keep, "id_conta", "origem", "fornecedor")},
        data_emissao=col("mes"),
        data_vencimento=date_add("mes", due_days),
        data_pagamento=date_add("mes", due_days),
        recorrente=lit(recurring),
        competencia=col("mes"),
    )
