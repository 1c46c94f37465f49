"""Streaming alerts for proposals that compete for the same property."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from rentledger.operators.joins import build_range_filter, salted_many_to_many_join
from rentledger.operators.screening import deduplicate_feed
from rentledger.sources.erp import Erp, Source
from rentledger.sources.store import Store
from rentledger.sources.tables import DEAL_KINDS, PROPOSALS
from rentledger.streaming.deliveries import AVAILABLE_NOW, Pace, publish_micro_batches

SEEN_PROPOSALS = "propostas_recebidas"
ALERTS = "propostas_concorrentes"
CONFLICT_WINDOW_DAYS = 7

_ALERT_SCHEMA = (
    "id_locacao bigint, id_compra bigint, id_imovel bigint, alerta_em timestamp_ntz,"
    " mesmo_cliente boolean"
)


def stream_competing_proposals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per pair of lease and sale proposals received for a property within a week.

    Proposals can arrive in any order, so a stream-stream join could never evict its state. Instead,
    previously seen proposals are stored in a table, and each micro-batch reads only its own and
    adjacent weeks. Returns all alerts.
    """
    store = Store(spark, target)
    epoch_day = unix_date(col("recebido_em").cast("date"))
    proposals = (
        pace.read(Erp(spark, source), PROPOSALS)
        .filter(col("negocio").isin(*DEAL_KINDS) & col("id_imovel").isNotNull())
        .select("id_proposta", "negocio", "id_cliente", "id_imovel", "recebido_em")
        .withColumn("semana", floor(epoch_day / CONFLICT_WINDOW_DAYS))
    )

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        seen_df = store.read(SEEN_PROPOSALS).filter(
            build_range_filter(batch_df.select(_explode_adjacent_weeks()), "semana")
        )
        unseen_df = deduplicate_feed(batch_df).join(seen_df, "id_proposta", "left_anti")
        new_df = store.write(
            SEEN_PROPOSALS, label, unseen_df.sortWithinPartitions("semana")
        )
        store.write(
            ALERTS,
            label,
            find_competing_proposals(new_df, seen_df.union(new_df)).union(
                find_competing_proposals(seen_df, new_df)
            ),
        )

    store.ensure(SEEN_PROPOSALS, proposals.schema)
    store.ensure(ALERTS, StructType.fromDDL(_ALERT_SCHEMA))
    compactions = {SEEN_PROPOSALS: lambda df: df.orderBy("semana", "id_proposta")}
    publish_micro_batches(
        proposals,
        store,
        ALERTS,
        write_alerts,
        pace,
        stateful=False,
        compact=compactions,
    )
    return store.read(ALERTS)


def find_competing_proposals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join lease proposals in ``left_df`` to sale proposals in ``right_df`` received within a week.

    The join key is property and week, so proposals far apart in time are never compared.
    """
    lease_proposals = left_df.filter(col("negocio") == "locacao").select(
        "id_imovel",
        "semana",
        struct("id_proposta", "id_cliente", "recebido_em").alias("rent"),
    )
    sale_proposals = right_df.filter(col("negocio") == "venda").select(
        "id_imovel",
        _explode_adjacent_weeks(),
        struct("id_proposta", "id_cliente", "recebido_em").alias("buy"),
    )
    timestamp_cols = "rent.recebido_em", "buy.recebido_em"
    is_same_client = col("rent.id_cliente") == col("buy.id_cliente")
    return (
        salted_many_to_many_join(
            lease_proposals,
            sale_proposals,
            ["id_imovel", "semana"],
            left_salt="rent",
            right_salt="buy",
        )
        .filter(
            greatest(*timestamp_cols)
            <= least(*timestamp_cols) + expr(f"INTERVAL {CONFLICT_WINDOW_DAYS} DAYS")
        )
        .select(
            col("rent.id_proposta").alias("id_locacao"),
            col("buy.id_proposta").alias("id_compra"),
            "id_imovel",
            greatest(*timestamp_cols).alias("alerta_em"),
            is_same_client.eqNullSafe(True).alias("mesmo_cliente"),
        )
    )


def _explode_adjacent_weeks() -> Column:
    return explode(sequence(col("semana") - 1, col("semana") + 1)).alias("semana")
