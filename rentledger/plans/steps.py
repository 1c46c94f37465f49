"""Steps shared by several jobs. They write to a store and leave publishing to the job."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rentledger.errors import ClosedPeriodError, QualityError
from rentledger.operators.changes import get_latest_changes, filter_newer_changes
from rentledger.operators.constraints import (
    VIOLATIONS_SCHEMA,
    REASON_COLUMN,
    find_invalid_rows,
)
from rentledger.operators.joins import build_range_filter, is_broadcastable
from rentledger.operators.ledger import build_ledger_sql, build_statement_sql
from rentledger.period import CLOSED_YEARS, Period
from rentledger.session import run_in_parallel
from rentledger.sources.catalog import ReleasePointer, publish_view
from rentledger.sources.schema import Table
from rentledger.sources.scratch import materialized
from rentledger.sources.store import DEFAULT_SEGMENT, Store
from rentledger.sources.tables import ACCOUNTS, ACCOUNTING_TABLES

_log = logging.getLogger(__name__)

VIOLATIONS = "violacoes"


def require_open_period(period: Period, reopen: bool) -> None:
    """Raise if the period includes closed months, unless ``reopen`` is set.

    Titles in closed months are not recorded in any journal, so posting could duplicate them.
    """
    if period.start <= CLOSED_YEARS.end and not reopen:
        raise ClosedPeriodError(
            f"the books are closed through {CLOSED_YEARS.end}; posting {period} may double titles"
        )


def get_validation_table_names(feed: str) -> tuple[str, str]:
    """Return the names of a feed's accepted and quarantine tables."""
    return f"aceitos_{feed}", f"quarentena_{feed}"


def write_accepted_and_quarantined(
    store: Store, feed: str, validated_df: DataFrame, segment: str = DEFAULT_SEGMENT
) -> DataFrame:
    """Route validated messages to the accepted table or, with a rejection reason, to quarantine.

    Both tables are overwritten unless ``segment`` identifies one batch of a stream. Returns the
    accepted messages read back from storage, so downstream steps do not recompute the validation.
    """
    accepted_table, quarantine_table = get_validation_table_names(feed)
    schemas = {
        accepted_table: validated_df.drop(REASON_COLUMN).schema,
        quarantine_table: validated_df.schema,
    }
    target_table = when(col(REASON_COLUMN).isNull(), accepted_table).otherwise(
        quarantine_table
    )
    store.route(validated_df, target_table, schemas, segment)
    return store.read(accepted_table, [segment])


def record_latest_changes(
    store: Store, log_table: str, changes: DataFrame, segment: str
) -> DataFrame:
    """Append and return each title's latest valid change, if newer than its logged changes.

    Deletes are logged as tombstones, so a late-arriving older change cannot restore a title.
    """
    if log_table not in store:
        return store.write(log_table, segment, get_latest_changes(changes))
    with materialized(store.spark, get_latest_changes(changes)) as latest_changes:
        logged_changes = store.read(log_table).filter(
            build_range_filter(latest_changes, "id_titulo")
        )
        return store.write(
            log_table, segment, filter_newer_changes(latest_changes, logged_changes)
        )


def publish_if_valid(
    store: Store,
    table_dfs: Mapping[str, DataFrame],
    tables: Iterable[Table],
    strict: bool,
) -> bool:
    """Publish the store's changes if ``tables`` in ``table_dfs`` satisfy the ERP constraints.

    Otherwise discard the changes and publish only the ``violacoes`` table with the invalid rows,
    then raise if ``strict`` is set. Returns whether the changes were published.
    """
    violations = find_invalid_rows(table_dfs, tables)
    store.create(VIOLATIONS, VIOLATIONS_SCHEMA)
    violation_count = (
        0 if violations is None else store.replace(VIOLATIONS, violations).count()
    )
    if violation_count:
        store.discard(keep=[VIOLATIONS])
    store.publish()
    if violation_count:
        message = f"{violation_count} rows break the ERP rules; see {VIOLATIONS} in {store.folder}"
        if strict:
            raise QualityError(message)
        _log.warning("not published: %s", message)
    return not violation_count


def get_accounting_view_sql(store: Store) -> dict[str, str]:
    """Return SQL templates for the ledger and statement views, with ``{relation}`` placeholders."""
    placeholders = (f"{{{table.name}}}" for table in ACCOUNTING_TABLES)
    ledger_sql = build_ledger_sql(
        *placeholders, small_chart=is_broadcastable(store.read(ACCOUNTS.name))
    )
    return {
        "fato_financeiro": ledger_sql,
        "dre_mensal": build_statement_sql("{fato_financeiro}"),
    }


def define_views(
    store: Store,
    database: str,
    tables: Iterable[Table],
    derived_views: Iterable[tuple[str, str, str]] | None = None,
) -> dict[str, str]:
    """Register published tables and derived views in a catalog database; return them by name.

    ``derived_views`` holds each view's database, name and SQL, and defaults to the views from
    :func:`get_accounting_view_sql`. All views read through the database's single release pointer.
    The pointer is updated last, so until then they serve the previous load, whichever target it
    came from.
    """
    spark = store.spark
    table_names = [table.name for table in tables]
    pointer = ReleasePointer.of(spark, database.lower())
    queries = zip(table_names, store.declare_under(pointer, table_names), strict=True)
    published_views = run_in_parallel(
        spark, *(partial(publish_view, spark, database, *q) for q in queries)
    )
    views = dict(zip(table_names, published_views, strict=True))
    for view_database, name, sql in derived_views or [
        (database, *view) for view in get_accounting_view_sql(store).items()
    ]:
        views[name] = publish_view(spark, view_database, name, sql.format(**views))
    store.show_through(pointer)
    return views
