"""Jobs that load the ERP tables and the chart of accounts into a target."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from rentledger.functions.money import MONEY, or_zero, total
from rentledger.operators.accounts import build_chart_of_accounts
from rentledger.operators.joins import union_all
from rentledger.operators.ledger import union_titles
from rentledger.plans.journal import write_snapshot
from rentledger.plans.steps import VIOLATIONS, define_views, publish_if_valid
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.schema import Table
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTING_TABLES, ERP_TABLES


def load_erp_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str = "erp",
    strict: bool = False,
) -> DataFrame:
    """Load the eight ERP tables and publish them all, or none if any row violates a constraint.

    Validation runs on the written copies rather than the source, so readers get exactly the data
    that passed. A valid load replaces the previous one and is registered in ``database`` with the
    ledger and statement views. Otherwise the violations are written to the target's ``violacoes``
    table, and an error is raised if ``strict`` is set. The source is read once. Returns control
    totals for each table, computed from the written data.
    """
    erp = Erp(spark, source, every_file=True)
    store = Store(spark, target)
    table_df_pairs = zip(ERP_TABLES, erp.read(*ERP_TABLES), strict=True)
    written = run_in_parallel(
        spark, *(partial(write_snapshot, erp, store, *pair) for pair in table_df_pairs)
    )
    dfs = {table.name: df for table, df in zip(ERP_TABLES, written, strict=True)}

    if is_published := publish_if_valid(store, dfs, ERP_TABLES, strict):
        views = define_views(store, database, ERP_TABLES)
        dfs = {name: spark.table(views[name]) for name in dfs}
    table_names = create_literal_df(spark, [[name] for name in dfs], "tabela string")
    violations = store.read(VIOLATIONS).select("tabela", lit(1).alias("invalida"))
    summary_inputs = [
        table_names,
        violations,
        *(_sum_money_columns(dfs[table.name], table) for table in ERP_TABLES),
    ]
    return (
        union_all(summary_inputs, fill_missing=True)
        .groupBy("tabela")
        .agg(
            count("soma").alias("linhas"),
            count("invalida").alias("linhas_invalidas"),
            total("soma").alias("soma"),
            (count("soma") * int(is_published)).alias("linhas_publicadas"),
        )
    )


def load_standard_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the ten standard accounts and report each one's match and usage in the source chart."""
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    store = Store(spark, target)
    standard_accounts = store.replace(
        "plano_contas_padrao", build_chart_of_accounts(spark)
    )
    store.publish()

    classification = struct("tipo", "categoria")
    stored_accounts = accounts.select(
        "codigo", "id_conta", classification.alias("stored")
    )
    title_counts = union_titles(receivables, payables).groupBy("id_conta").count()
    return (
        standard_accounts.withColumnRenamed("id_conta", "id_padrao")
        .join(stored_accounts, "codigo", "left")
        .join(title_counts, "id_conta", "left")
        .select(
            "codigo",
            col("id_padrao").cast("int"),
            "tipo",
            "categoria",
            "id_conta",
            classification.eqNullSafe(col("stored")).alias("confere"),
            or_zero("count").alias("titulos"),
        )
    )


def _sum_money_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return the sum of each row's money columns, treating nulls as zero."""
    money_columns = [
        or_zero(field.name).cast(MONEY) for field in table.fields if field.type == MONEY
    ]
    row_total = sum(money_columns, lit(0).cast(MONEY))
    return df.select(lit(table.name).alias("tabela"), row_total.alias("soma"))
