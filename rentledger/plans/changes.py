"""Jobs that process the receivables change data capture (CDC) feed: inserts, updates, deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from rentledger.functions.money import or_zero
from rentledger.operators.changes import build_version_history, merge_changes
from rentledger.operators.constraints import REASON_COLUMN
from rentledger.operators.joins import salted_lookup
from rentledger.operators.screening import validate_changes
from rentledger.plans.journal import write_snapshot
from rentledger.plans.steps import write_accepted_and_quarantined
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTS, CHANGES, PEOPLE, PROPERTIES, RECEIVABLES

HISTORY = "historico_conta_receber"
PUBLISHED_BATCHES = "lotes_publicados"
QUARANTINED_BATCHES = "quarentena_lotes"


def merge_receivable_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge each title's latest valid change into the receivables and write a snapshot.

    Invalid changes are quarantined with their rejection reasons. Returns the merged table.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    changes = write_accepted_and_quarantined(
        store, CHANGES.name, _validate_change_feed(erp)
    )
    merged = write_snapshot(
        erp, store, RECEIVABLES, merge_changes(erp[RECEIVABLES], changes)
    )
    store.publish()
    return merged


def receivable_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the audit trail of changed receivables: each version and its validity interval."""
    erp = Erp(spark, source)
    store = Store(spark, target)
    changes = write_accepted_and_quarantined(
        store, CHANGES.name, _validate_change_feed(erp)
    )
    versions = store.replace(HISTORY, build_version_history(erp[RECEIVABLES], changes))
    store.publish()
    return versions


def commit_receivable_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each batch of changes, or quarantine the entire batch if any change is invalid.

    In the quarantine table, only invalid changes have a rejection reason. Both tables are replaced
    atomically, so readers never see a duplicate or partial batch. Returns validation statistics
    for each batch, with its row count as read back from the published table.
    """
    store = Store(spark, target)
    changes = materialize(_validate_change_feed(Erp(spark, source)))
    is_invalid = col(REASON_COLUMN).isNotNull()
    batch_stats = materialize(
        changes.groupBy("id_lote").agg(
            count("*").alias("movimentos"),
            count_if(is_invalid).alias("invalidos"),
            F.min(when(is_invalid, col("id_movimento"))).alias("primeiro_invalido"),
        )
    )

    rejected_batches = batch_stats.filter("invalidos > 0").select(
        "id_lote", "primeiro_invalido"
    )
    flagged = salted_lookup(
        changes, rejected_batches, "id_lote", "left", salt="id_movimento"
    )
    destination = when(isnull("primeiro_invalido"), PUBLISHED_BATCHES).otherwise(
        QUARANTINED_BATCHES
    )
    store.route(
        flagged,
        destination,
        {PUBLISHED_BATCHES: CHANGES.schema, QUARANTINED_BATCHES: flagged.schema},
    )
    store.publish()

    published_counts = store.read(PUBLISHED_BATCHES).groupBy("id_lote").count()
    return batch_stats.join(published_counts, "id_lote", "left").select(
        *batch_stats.columns, or_zero("count").alias("publicados")
    )


def _validate_change_feed(erp: Erp) -> DataFrame:
    return validate_changes(*erp.read(CHANGES, ACCOUNTS, PEOPLE, PROPERTIES))
