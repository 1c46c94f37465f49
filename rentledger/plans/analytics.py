"""The analytics layer: staging models, the ledger, the mart and the dashboard datasets.

Models are persistent views in one catalog database, so they always reflect current source data.
Each job builds the models it needs in dependency order and reads its result from the catalog.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rentledger.errors import QualityError
from rentledger.functions.dates import month_start
from rentledger.functions.money import total
from rentledger.operators.accounts import classify_titles
from rentledger.operators.constraints import count_key_violations
from rentledger.operators.joins import is_broadcastable, union_all
from rentledger.operators.ledger import (
    MEASURES,
    is_unpaid,
    build_ledger_sql,
    build_statement_sql,
)
from rentledger.period import LAST_CLOSED_YEAR, Period
from rentledger.session import run_in_parallel
from rentledger.sources.catalog import publish_view, qualified_name
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.schema import Table
from rentledger.sources.store import Store
from rentledger.sources.tables import (
    ACCOUNTS,
    ACCOUNTING_TABLES,
    CHANGES,
    LEASES,
    PAYABLES,
    RECEIVABLES,
)

DATABASE = "analytics"

# The primary key of each model, which must be unique and non-null.
MODEL_KEYS = {
    "stg_conta_receber": "id_titulo",
    "stg_conta_pagar": "id_titulo",
    "stg_contrato_locacao": "id_contrato",
    "stg_titulos_novos": "id_titulo",
    "mart_dre_mensal": "mes",
}

# The date and amount columns used for each model's control totals.
CONTROL_COLUMNS = {
    "stg_conta_receber": ("data_emissao", "valor"),
    "stg_conta_pagar": ("data_emissao", "valor"),
    "stg_contrato_locacao": ("data_inicio", "valor_aluguel"),
    "mart_dre_mensal": ("mes", "resultado_liquido"),
}

# Maps each mart measure to its single-measure dashboard dataset.
SERIES = {
    "receita": "painel_receita_mensal",
    "despesa": "painel_despesas_mensais",
    "resultado_liquido": "painel_lucro_liquido",
}


class ModelPublisher:
    """Publishes models over one source. Each method returns the name of the view it built."""

    def __init__(self, spark: SparkSession, source: Source, database: str) -> None:
        self._erp = Erp(spark, source, every_file=True)
        self._publish = partial(publish_view, spark, database)

    def staging(self, table: Table) -> str:
        """Publish the table's declared columns unchanged. Only staging models read a source."""
        return self._publish(f"stg_{table.name}", self._erp.declare(table))

    def new_titles(self) -> str:
        """Publish the pending inserts in the change feed, including duplicates."""
        query = (
            f"SELECT * FROM ({self._erp.declare(CHANGES)}) WHERE operacao = 'inclusao'"
        )
        return self._publish("stg_titulos_novos", query)

    def ledger(self) -> str:
        *_, accounts = self._erp.read(*ACCOUNTING_TABLES)
        query = build_ledger_sql(
            *map(self.staging, ACCOUNTING_TABLES), is_broadcastable(accounts)
        )
        return self._publish("fato_financeiro", query)

    def mart(self) -> str:
        statement_view = self._publish("dre_mensal", build_statement_sql(self.ledger()))
        return self._publish("mart_dre_mensal", f"SELECT * FROM {statement_view}")

    def series(self, measure: str, mart_view: str) -> str:
        return self._publish(SERIES[measure], f"SELECT mes, {measure} FROM {mart_view}")

    def dashboards(self) -> str:
        """Publish one dataset per measure plus an unpivoted one, and return the latter's name."""
        mart_view = self.mart()
        for measure in SERIES:
            self.series(measure, mart_view)
        query = f"SELECT * FROM {mart_view} UNPIVOT (valor FOR medida IN ({', '.join(MEASURES)}))"
        return self._publish("painel_evolucao_financeira", query)


def stg_conta_receber(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the receivables staging model."""
    return spark.table(ModelPublisher(spark, source, database).staging(RECEIVABLES))


def stg_conta_pagar(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the payables staging model."""
    return spark.table(ModelPublisher(spark, source, database).staging(PAYABLES))


def stg_contrato_locacao(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the leases staging model."""
    return spark.table(ModelPublisher(spark, source, database).staging(LEASES))


def fato_financeiro(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the signed ledger: every title on a known account, with payables negative."""
    return spark.table(ModelPublisher(spark, source, database).ledger())


def dre_mensal(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the mart of monthly revenue, expenses and net income, ordered by month."""
    return spark.table(ModelPublisher(spark, source, database).mart())


def dashboard_series(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the four dashboard datasets and return the one that combines all three measures."""
    return spark.table(ModelPublisher(spark, source, database).dashboards())


def monthly_revenue(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the dashboard dataset of revenue by month."""
    publisher = ModelPublisher(spark, source, database)
    return spark.table(publisher.series("receita", publisher.mart()))


def monthly_expenses(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the dashboard dataset of expenses by month, shown as positive amounts."""
    publisher = ModelPublisher(spark, source, database)
    return spark.table(publisher.series("despesa", publisher.mart()))


def net_profit(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Publish the dashboard dataset of net income by month."""
    publisher = ModelPublisher(spark, source, database)
    return spark.table(publisher.series("resultado_liquido", publisher.mart()))


def build_analytics_models(
    spark: SparkSession, source: Source, *, database: str = DATABASE
) -> DataFrame:
    """Build the staging models and the mart, and return monthly row counts and totals for each."""
    publisher = ModelPublisher(spark, source, database)
    publisher.staging(LEASES)
    publisher.mart()
    amount_dfs = (
        spark.table(qualified_name(database, model)).select(
            lit(model).alias("modelo"),
            month_start(date_col).alias("mes"),
            col(amount_col).alias("soma"),
        )
        for model, (date_col, amount_col) in CONTROL_COLUMNS.items()
    )
    return union_all(
        df.groupBy("modelo", "mes").agg(
            F.count("*").alias("linhas"), total("soma").alias("soma")
        )
        for df in amount_dfs
    )


def check_analytics_models(
    spark: SparkSession,
    source: Source,
    *,
    database: str = DATABASE,
    keys: Mapping[str, str] = MODEL_KEYS,
    strict: bool = False,
) -> DataFrame:
    """Build the models and test that each one's key is unique and non-null.

    Returns the result of every test. With ``strict``, any failure raises ``QualityError`` after
    all tests have run.
    """
    publisher = ModelPublisher(spark, source, database)
    publisher.staging(LEASES)
    publisher.new_titles()
    publisher.mart()
    tests = (
        partial(_run_key_tests, spark, database, model, key)
        for model, key in keys.items()
    )
    results = [
        result
        for model_results in run_in_parallel(spark, *tests)
        for result in model_results
    ]
    failed = [
        f"{test} on {model}.{key}"
        for model, key, test, *_, passed in results
        if not passed
    ]
    if strict and failed:
        raise QualityError(f"model tests failed: {', '.join(failed)}")
    columns_ddl = (
        "modelo string, coluna string, teste string, linhas bigint, falhas bigint"
    )
    return create_literal_df(spark, results, f"{columns_ddl}, aprovado boolean")


def open_titles_model_chain(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = LAST_CLOSED_YEAR,
    database: str = DATABASE,
) -> DataFrame:
    """Write the unpaid receivables to a table, and publish a collection list as a view over it.

    The table is a small subset of all titles and is fully overwritten. Returns the collection
    list: the titles due in the period that have a debtor (``id_pessoa``).
    """
    receivables, accounts = Erp(spark, source).read(RECEIVABLES, ACCOUNTS)
    store = Store(spark, target)
    table_name = "titulos_em_aberto"
    unpaid = classify_titles(receivables.filter(is_unpaid()), accounts)
    store.replace(
        table_name, unpaid.select(*RECEIVABLES.columns, "codigo", "tipo", "categoria")
    )
    store.publish()

    collection_query = f"""
        SELECT id_titulo, id_pessoa, data_vencimento, valor, status, codigo, tipo, categoria
        FROM {publish_view(spark, database, table_name, *store.declare(table_name))}
        WHERE data_vencimento BETWEEN DATE '{period.start}' AND DATE '{period.end}'
          AND id_pessoa IS NOT NULL"""
    return spark.table(
        publish_view(spark, database, "lista_de_cobranca", collection_query)
    )


def _run_key_tests(
    spark: SparkSession, database: str, model: str, key: str
) -> list[tuple]:
    row_count, duplicate_count, null_count = count_key_violations(
        spark.table(qualified_name(database, model)), key
    )
    failures = {"unique": duplicate_count, "not_null": null_count}
    return [
        (model, key, test, row_count, count, not count)
        for test, count in failures.items()
    ]
