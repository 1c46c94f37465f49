"""Streaming jobs that consume the receivables change data capture (CDC) feed.

Events can arrive or be redelivered arbitrarily late, so no watermark would be safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from rentledger.functions.money import total
from rentledger.operators.changes import (
    as_baseline_changes,
    get_latest_changes,
    filter_newer_changes,
    get_upserted_titles,
)
from rentledger.operators.constraints import REASON_COLUMN
from rentledger.operators.joins import build_range_filter
from rentledger.operators.ledger import is_unpaid
from rentledger.operators.screening import validate_changes, deduplicate_feed
from rentledger.plans.steps import (
    write_accepted_and_quarantined,
    get_validation_table_names,
)
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialized
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTS, CHANGES, PEOPLE, PROPERTIES, RECEIVABLES
from rentledger.streaming.deliveries import AVAILABLE_NOW, Pace, publish_micro_batches

VALIDATED_FEED = "fluxo_movimento_receber"
TITLE_VERSIONS = "saldos_titulos"
BALANCES = "saldos"


def stream_validate_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route each change exactly once to the accepted or quarantine table; return daily counts.

    A change counts as late if it was received more than 24 hours after its event time. The stream
    is stateless: each micro-batch is deduplicated against the two output tables, reading only the
    ID ranges relevant to that batch.
    """
    store = Store(spark, target)
    feed = pace.read(Erp(spark, source), CHANGES)
    accepted_table, quarantine_table = get_validation_table_names(VALIDATED_FEED)

    def route_batch(batch_df: DataFrame, label: str) -> None:
        processed_df = store.read(accepted_table).unionByName(
            store.read(quarantine_table), allowMissingColumns=True
        )
        seen_ids = processed_df.filter(
            build_range_filter(batch_df, CHANGES.key)
        ).select(CHANGES.key)
        unseen_df = deduplicate_feed(batch_df).join(seen_ids, CHANGES.key, "left_anti")
        with materialized(spark, unseen_df) as new_df:
            write_accepted_and_quarantined(
                store,
                VALIDATED_FEED,
                _validate_micro_batch(spark, source, new_df),
                label,
            )

    store.ensure(accepted_table, CHANGES.schema)
    store.ensure(quarantine_table, CHANGES.schema.add(REASON_COLUMN, "string"))
    compactions = dict.fromkeys(
        (accepted_table, quarantine_table), lambda df: df.orderBy(CHANGES.key)
    )
    publish_micro_batches(
        feed,
        store,
        accepted_table,
        route_batch,
        pace,
        stateful=False,
        compact=compactions,
    )

    is_late = col("recebido_em") > col("ocorrido_em") + expr("INTERVAL 24 HOURS")
    return (
        store.read(accepted_table)
        .unionByName(store.read(quarantine_table), allowMissingColumns=True)
        .groupBy(col("ocorrido_em").cast("date").alias("dia"))
        .agg(
            count_if(col(REASON_COLUMN).isNull()).alias("aceitos"),
            count(REASON_COLUMN).alias("rejeitados"),
            count_if(is_late).alias("atrasados"),
        )
    )


def stream_open_balances(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain each person's open balance from inserts, updates and deletes.

    The receivables table is read once to bootstrap the open titles. After that, each micro-batch
    reads only the versions of the titles it references, appends the changes that supersede them,
    and writes the resulting balance deltas. Returns :func:`read_current_balances`.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    if BALANCES not in store:
        baseline_df = as_baseline_changes(
            _filter_outstanding(erp[RECEIVABLES])
        ).orderBy("id_titulo")
        store.replace(
            BALANCES,
            _aggregate_balances(
                _to_balance_deltas(store.replace(TITLE_VERSIONS, baseline_df), +1)
            ),
        )
        store.publish()

    def update_balances(batch_df: DataFrame, label: str) -> None:
        valid_df = _validate_micro_batch(spark, source, batch_df).filter(
            col(REASON_COLUMN).isNull()
        )
        with (
            materialized(spark, get_latest_changes(valid_df)) as latest_df,
            materialized(spark, _get_current_versions(store, latest_df)) as current_df,
        ):
            newer_df = filter_newer_changes(latest_df, current_df).sortWithinPartitions(
                "id_titulo"
            )
            applied_df = store.write(TITLE_VERSIONS, label, newer_df)
            superseded_df = current_df.join(applied_df, "id_titulo", "left_semi")
            store.write(
                BALANCES,
                label,
                _aggregate_balances(
                    _to_balance_deltas(applied_df, +1).union(
                        _to_balance_deltas(superseded_df, -1)
                    )
                ),
            )

    compactions = {
        TITLE_VERSIONS: lambda versions: get_latest_changes(versions).orderBy(
            "id_titulo"
        ),
        BALANCES: _aggregate_balances,
    }
    feed = pace.read(erp, CHANGES)
    publish_micro_batches(
        feed,
        store,
        BALANCES,
        update_balances,
        pace,
        stateful=False,
        compact=compactions,
    )
    return read_current_balances(store)


def read_current_balances(store: Store) -> DataFrame:
    """Return the stored balance for each person with open titles."""
    return (
        _aggregate_balances(store.read(BALANCES))
        .groupBy("id_pessoa")
        .agg(
            F.sum("titulos").alias("titulos"),
            total("saldo").alias("saldo"),
            F.min("data_vencimento").alias("vencimento_mais_antigo"),
        )
    )


def _validate_micro_batch(
    spark: SparkSession, source: Source, batch_df: DataFrame
) -> DataFrame:
    """Validate a batch of changes, reloading the ERP to pick up new people and properties."""
    return validate_changes(
        batch_df, *Erp(spark, source).read(ACCOUNTS, PEOPLE, PROPERTIES)
    )


def _filter_outstanding(titles: DataFrame) -> DataFrame:
    return titles.filter(is_unpaid() & col("id_pessoa").isNotNull())


def _get_current_versions(store: Store, titles: DataFrame) -> DataFrame:
    candidates_df = store.read(TITLE_VERSIONS).filter(
        build_range_filter(titles, "id_titulo")
    )
    return get_latest_changes(
        candidates_df.join(titles.select("id_titulo"), "id_titulo", "left_semi")
    )


def _to_balance_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Convert title versions to balance deltas; ``sign`` is +1 to add them or -1 to retract."""
    delta_cols = lit(sign).alias("titulos"), (sign * col("valor")).alias("saldo")
    return _filter_outstanding(get_upserted_titles(versions)).select(
        "id_pessoa", "data_vencimento", *delta_cols
    )


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    """Sum by person and due date, so the oldest due date can be recomputed after a retraction."""
    return (
        entries.groupBy("id_pessoa", "data_vencimento")
        .agg(F.sum("titulos").alias("titulos"), total("saldo").alias("saldo"))
        .filter("titulos <> 0 OR saldo <> 0")
    )
