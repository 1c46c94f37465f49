"""Stage point-in-time releases of the accounting tables and expire old releases."""

import logging
from collections import defaultdict
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rentledger.errors import ConfigurationError, SourceError
from rentledger.functions.money import total
from rentledger.operators.joins import union_all
from rentledger.operators.ledger import aggregate_by_account_month, union_titles
from rentledger.plans.journal import write_snapshot
from rentledger.session import run_in_parallel
from rentledger.sources.catalog import ReleasePointer
from rentledger.sources.erp import Erp, Source
from rentledger.sources.store import Store
from rentledger.sources.tables import ACCOUNTING_TABLES, PAYABLES, RECEIVABLES

_log = logging.getLogger(__name__)


class CleanupResult(NamedTuple):
    """Unreferenced folders that a cleanup removed, and those from earlier runs left in place."""

    removed: list[str]
    left: list[str]


def stage_accounting_tables(
    spark: SparkSession, source: Source, target: str, cutoff_date: date | None = None
) -> Store:
    """Write the chart of accounts and the titles without validating or publishing them.

    If ``cutoff_date`` is set, only titles issued on or before that date are written.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    table_dfs = dict(zip(ACCOUNTING_TABLES, erp.read(*ACCOUNTING_TABLES), strict=True))
    for table in (RECEIVABLES, PAYABLES) if cutoff_date else ():
        table_dfs[table] = table_dfs[table].filter(col("data_emissao") <= cutoff_date)
    run_in_parallel(
        spark,
        *(partial(write_snapshot, erp, store, *item) for item in table_dfs.items()),
    )
    return store


def expire_releases(spark: SparkSession, target: str, keep: int) -> CleanupResult:
    """Retain the latest ``keep`` releases and clean up data that none of them references.

    This includes data from interrupted loads, so no other job may be writing to the target.
    Catalog entries are dropped. Folders are deleted only if this application wrote them; folders
    from earlier runs are returned and logged so they can be deleted with storage tooling. Retained
    releases stay readable at every step, and a rerun completes an interrupted cleanup.
    """
    if keep < 1:
        raise ConfigurationError("at least one release must be kept")
    store = Store(spark, target)
    store.publish()
    releases = store.offered_releases()
    expired_paths, retained_paths = (
        _collect_segment_paths(store, versions)
        for versions in (releases[:-keep], releases[-keep:])
    )
    for pointer in ReleasePointer.ever_at(spark, store.folder):
        pointer.forget(
            {
                table: paths - retained_paths[table]
                for table, paths in expired_paths.items()
            }
        )
    if len(releases) > keep:
        store.offer_from(releases[-keep])

    unused_folders = store.unused_folders(set().union(*retained_paths.values()))
    removed_folders = store.remove_own(unused_folders)
    remaining_folders = sorted(set(unused_folders) - set(removed_folders))
    for folder in remaining_folders:
        _log.warning("no kept release uses %s; it may be deleted", folder)
    return CleanupResult(removed_folders, remaining_folders)


def read_release_statements(spark: SparkSession, target: str) -> DataFrame:
    """Return the monthly title count and net income for every available release in the target."""
    latest_store = Store(spark, target)
    if not latest_store.release:
        raise SourceError(f"nothing was published to {latest_store.folder}")

    def build_statement(version: int) -> DataFrame:
        receivables, payables, accounts = map(
            Store(spark, target, version).read, (t.name for t in ACCOUNTING_TABLES)
        )
        is_latest = lit(version == latest_store.release).alias("atual")
        return (
            aggregate_by_account_month(union_titles(receivables, payables), accounts)
            .select(lit(version).alias("versao"), is_latest, "mes", "titulos", "valor")
            .groupBy("versao", "mes", "atual")
            .agg(
                F.sum("titulos").alias("titulos"),
                total("valor").alias("resultado_liquido"),
            )
        )

    return union_all(map(build_statement, latest_store.offered_releases()))


def _collect_segment_paths(store: Store, releases: range) -> dict[str, set[str]]:
    paths = defaultdict(set)
    for version in releases:
        release_store = Store(store.spark, store.folder, version)
        for table in release_store:
            paths[table].update(release_store.segments(table).values())
    return paths
