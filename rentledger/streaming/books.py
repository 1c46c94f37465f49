"""Streaming jobs that incrementally update the income statement and post receivables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rentledger.functions.dates import month_start
from rentledger.operators.accounts import (
    COMMISSION_CODE,
    RENT_FEE_CODE,
    resolve_account_ids,
)
from rentledger.operators.ledger import union_titles, aggregate_income_statement
from rentledger.operators.postings import build_receivables
from rentledger.period import OPEN_YEAR, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTS, LEASES, PAYABLES, RECEIVABLES, SALES
from rentledger.streaming.deliveries import AVAILABLE_NOW, Pace, publish_micro_batches

LIVE_STATEMENT = "dre_corrente"
POSTED_TITLES = "titulos_lancados"


def stream_dre_mensal(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the stored income statement as receivables and payables arrive.

    The streaming state holds one aggregate per month and account, which is small enough not to
    need a watermark. A title therefore updates its month no matter how late it arrives. Returns
    the statement, including title counts.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    monthly_totals = (
        union_titles(pace.read(erp, RECEIVABLES), pace.read(erp, PAYABLES))
        .groupBy(month_start("data_emissao").alias("mes"), "id_conta")
        .agg(count("*").alias("titulos"), F.sum("valor").alias("valor"))
    )

    def build_statement(totals_df: DataFrame) -> DataFrame:
        enriched_df = totals_df.join(erp[ACCOUNTS], "id_conta")
        return aggregate_income_statement(
            enriched_df, F.sum("titulos").alias("titulos")
        )

    def overwrite_statement(totals_df: DataFrame, _: str) -> None:
        store.replace(LIVE_STATEMENT, build_statement(totals_df))

    store.ensure(LIVE_STATEMENT, build_statement(monthly_totals).schema)
    publish_micro_batches(
        monthly_totals,
        store,
        LIVE_STATEMENT,
        overwrite_statement,
        pace,
        mode="complete",
    )
    return store.read(LIVE_STATEMENT)


def stream_post_receivables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Post the period's fees and commissions as leases and sales arrive; return all postings."""
    erp = Erp(spark, source)
    store = Store(spark, target)
    account_ids = resolve_account_ids(erp[ACCOUNTS], RENT_FEE_CODE, COMMISSION_CODE)
    titles = build_receivables(
        pace.read(erp, LEASES), pace.read(erp, SALES), *account_ids, period
    ).select(
        "origem",
        "id_referencia",
        "data_emissao",
        "data_vencimento",
        "id_conta",
        "valor",
        "id_pessoa",
        "id_imovel",
    )

    def append_batch(batch_df: DataFrame, label: str) -> None:
        store.write(POSTED_TITLES, label, batch_df)

    store.ensure(POSTED_TITLES, titles.schema)
    publish_micro_batches(
        titles, store, POSTED_TITLES, append_batch, pace, stateful=False
    )
    return store.read(POSTED_TITLES)
