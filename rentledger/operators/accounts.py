"""The standard chart of accounts and helpers to classify and filter titles by account."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rentledger.errors import AccountError
from rentledger.operators.joins import broadcast_or_salted_lookup
from rentledger.sources.literals import create_literal_df
from rentledger.sources.tables import ACCOUNTS

RENT_FEE_CODE = "3.1.01"
COMMISSION_CODE = "3.1.02"
REVENUE_TAX_CODE = "4.9.01"

MAX_LISTED_ACCOUNTS = 200


class Account(NamedTuple):
    codigo: str
    descricao: str
    tipo: str
    categoria: str


# Accounts an agency must have before it can post a year's entries.
STANDARD_ACCOUNTS = (
    Account("3.1.01", "Receita de administração de aluguel", "receita", "operacional"),
    Account("3.1.02", "Receita de comissão de venda", "receita", "operacional"),
    Account("4.1.01", "Salários (consultores)", "despesa", "administrativa"),
    Account("4.1.02", "Salário (gerente)", "despesa", "administrativa"),
    Account("4.1.03", "Pró-labore (sócios)", "despesa", "administrativa"),
    Account("4.2.01", "Aluguel do escritório", "despesa", "administrativa"),
    Account("4.2.02", "Sistemas e ferramentas", "despesa", "administrativa"),
    Account("4.2.03", "Contabilidade", "despesa", "administrativa"),
    Account("4.3.01", "Marketing", "despesa", "operacional"),
    Account("4.9.01", "Impostos sobre receita (simulado)", "despesa", "tributaria"),
)


def build_chart_of_accounts(spark: SparkSession) -> DataFrame:
    """Return the standard accounts as a ``plano_contas`` table, with ids starting at 1."""
    rows = [
        (account_id, *account)
        for account_id, account in enumerate(STANDARD_ACCOUNTS, start=1)
    ]
    return create_literal_df(spark, rows, ACCOUNTS.schema)


def resolve_account_ids(accounts: DataFrame, *codes: str) -> list[int]:
    """Return each code's account id. Raise on missing or duplicate codes to avoid misposting."""
    matches = accounts.filter(col("codigo").isin(*codes)).select("codigo", "id_conta")
    rows = matches.take(len(codes) + 1)
    if sorted(row.codigo for row in rows) != sorted(codes):
        found_codes = ", ".join(sorted(row.codigo for row in rows)) or "none"
        raise AccountError(
            f"the chart must have {', '.join(codes)} once each, but has {found_codes}"
        )
    id_by_code = dict(rows)
    return [id_by_code[code] for code in codes]


def classify_titles(titles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each title's account code, description, type and category, dropping unmatched titles."""
    return broadcast_or_salted_lookup(titles, accounts, "id_conta", salt="id_titulo")


def filter_by_account_code(
    titles: DataFrame, accounts: DataFrame, code: str
) -> DataFrame:
    """Return the titles posted to the account with the given code."""
    return _filter_by_accounts(titles, accounts, col("codigo") == code)


def filter_by_account_type(
    titles: DataFrame, accounts: DataFrame, account_type: str
) -> DataFrame:
    """Return the titles posted to accounts of the given type (``receita`` or ``despesa``)."""
    return _filter_by_accounts(titles, accounts, col("tipo") == account_type)


def _filter_by_accounts(
    titles: DataFrame, accounts: DataFrame, condition: Column
) -> DataFrame:
    """Filter with ``isin`` for predicate pushdown if few accounts match, otherwise semi-join."""
    account_ids = accounts.filter(condition).select("id_conta")
    rows = account_ids.take(MAX_LISTED_ACCOUNTS + 1)
    if len(rows) > MAX_LISTED_ACCOUNTS:
        return broadcast_or_salted_lookup(
            titles, account_ids, "id_conta", "left_semi", salt="id_titulo"
        )
    return titles.filter(col("id_conta").isin([row.id_conta for row in rows]))
