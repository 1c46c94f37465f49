"""Build the signed ledger and the monthly income statement (DRE).

Accounting is on an accrual basis: a title is recognized in its issue month, regardless of status
or payment. Its source table determines its sign and its account determines its statement line, so
a payable on a revenue account reduces revenue. Expressions are SQL strings because DataFrames and
catalog views share them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from rentledger.functions.dates import month_start
from rentledger.functions.money import TOTAL

_COMMON_COLUMNS = (
    "id_titulo",
    "id_conta",
    "origem",
    "data_emissao",
    "data_vencimento",
    "data_pagamento",
    "status",
)
_RECEIVABLE_EXPRS = (
    *_COMMON_COLUMNS,
    "'AR' AS origem_sistema",
    "valor AS valor_face",
    "valor",
    "id_pessoa",
    "id_imovel",
    "CAST(NULL AS string) AS fornecedor",
)
_PAYABLE_EXPRS = (
    *_COMMON_COLUMNS,
    "'AP' AS origem_sistema",
    "valor AS valor_face",
    "-valor AS valor",
    "CAST(NULL AS bigint) AS id_pessoa",
    "CAST(NULL AS bigint) AS id_imovel",
    "fornecedor",
)
_LEDGER_EXPRS = (
    "data_emissao AS data_lancamento",
    "data_pagamento AS data_baixa",
    "valor",
    "tipo",
    "categoria",
    "codigo",
    "descricao",
    "origem_sistema",
    "origem AS origem_negocio",
    "id_pessoa",
    "id_imovel",
)
_MEASURE_AGGREGATES = {
    "receita": "sum(valor) FILTER (WHERE tipo = 'receita')",
    "despesa": "-sum(valor) FILTER (WHERE tipo = 'despesa')",
    "resultado_liquido": "sum(valor)",
}
MEASURES = tuple(_MEASURE_AGGREGATES)
_STATEMENT_EXPRS = tuple(
    f"CAST(coalesce({aggregate_sql}, 0) AS {TOTAL.simpleString()}) AS {name}"
    for name, aggregate_sql in _MEASURE_AGGREGATES.items()
)


def is_receivable() -> Column:
    """Return a condition that is true for the receivable rows of :func:`union_titles`."""
    return col("origem_sistema") == "AR"


def is_unpaid() -> Column:
    """Return a condition that is true for titles with an open or overdue status."""
    return col("status").isin("aberto", "vencido")


def is_not_cancelled() -> Column:
    """Return a condition that is true for any status other than ``cancelado``, including null."""
    return ~col("status").eqNullSafe("cancelado")


def is_unpaid_on(as_of_date: Column) -> Column:
    """Return a condition for titles unpaid at the end of ``as_of_date``, ignoring their status."""
    return col("data_pagamento").isNull() | (col("data_pagamento") > as_of_date)


def select_receivable_titles(receivables: DataFrame) -> DataFrame:
    """Project receivables to the schema of :func:`union_titles`."""
    return receivables.selectExpr(*_RECEIVABLE_EXPRS)


def union_titles(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Union receivables and payables. ``valor`` is negated for payables; ``valor_face`` is not."""
    return select_receivable_titles(receivables).unionByName(
        payables.selectExpr(*_PAYABLE_EXPRS)
    )


def build_ledger_entries(classified_titles: DataFrame) -> DataFrame:
    """Project titles already joined to their accounts to ledger entries, keeping the title id."""
    return classified_titles.selectExpr("id_titulo", *_LEDGER_EXPRS)


def aggregate_by_account_month(titles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate ``titulos`` and signed ``valor`` by month, source system and account.

    The result includes the account columns and excludes unknown accounts. Titles are aggregated
    before the join to the chart of accounts, so only partial sums are shuffled and a dominant
    account causes no skew.
    """
    return (
        titles.groupBy(
            month_start("data_emissao").alias("mes"), "origem_sistema", "id_conta"
        )
        .agg(count("*").alias("titulos"), F.sum("valor").alias("valor"))
        .join(accounts, "id_conta")
    )


def aggregate_income_statement(
    amounts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate the statement from rows at any grain with ``mes``, ``tipo`` and signed ``valor``."""
    return amounts.groupBy("mes").agg(*map(expr, _STATEMENT_EXPRS), *extra_aggregates)


def build_income_statement(
    receivables: DataFrame, payables: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return revenue, expenses and net income for each month with titles on known accounts."""
    return aggregate_income_statement(
        aggregate_by_account_month(union_titles(receivables, payables), accounts)
    )


def build_ledger_sql(
    receivables: str, payables: str, accounts: str, small_chart: bool
) -> str:
    """Return the SQL for the ledger view over the named relations."""
    return f"""
        WITH titles AS (
            SELECT {", ".join(_RECEIVABLE_EXPRS)} FROM {receivables}
            UNION ALL
            SELECT {", ".join(_PAYABLE_EXPRS)} FROM {payables})
        SELECT {"/*+ BROADCAST(chart) */" if small_chart else ""} {", ".join(_LEDGER_EXPRS)}
        FROM titles JOIN {accounts} AS chart USING (id_conta)"""


def build_statement_sql(ledger: str) -> str:
    """Return the SQL for the income statement view over the named ledger.

    Pre-aggregating by account type costs one decimal addition per entry instead of three.
    """
    return f"""
        WITH by_type AS (
            SELECT trunc(data_lancamento, 'month') AS mes, tipo, sum(valor) AS valor
            FROM {ledger} GROUP BY ALL)
        SELECT mes, {", ".join(_STATEMENT_EXPRS)} FROM by_type GROUP BY mes ORDER BY mes"""
