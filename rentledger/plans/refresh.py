"""Incremental refresh of the month-partitioned ledger and income statement from the change feed."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit

from rentledger.functions.dates import month_start
from rentledger.functions.money import TOTAL, or_zero
from rentledger.operators import ledger
from rentledger.operators.accounts import classify_titles
from rentledger.operators.changes import get_upserted_titles, in_changed_id_range
from rentledger.operators.constraints import REASON_COLUMN
from rentledger.operators.joins import broadcast_or_salted_lookup
from rentledger.operators.screening import validate_changes
from rentledger.period import OPEN_YEAR
from rentledger.plans.steps import record_latest_changes
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.store import Store
from rentledger.sources.tables import (
    ACCOUNTS,
    ACCOUNTING_TABLES,
    CHANGES,
    PEOPLE,
    PROPERTIES,
)

_log = logging.getLogger(__name__)

LEDGER = "fato_financeiro"
STATEMENT = "dre_mensal"
OPENING_STATEMENT = "dre_inicial"
APPLIED_CHANGES = "movimentos_aplicados"
SEEN_CHANGES = "movimentos_lidos"
MID_YEAR = datetime(OPEN_YEAR.start.year, 7, 1)


def refresh_dre_incrementally(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cutoffs: Sequence[datetime | None] = (MID_YEAR, None),
) -> DataFrame:
    """Apply new changes to the stored ledger and statement, rewriting only the affected months.

    The first call initializes both tables from the source's titles. Each cutoff then triggers one
    separately published run over the changes received before it; ``None`` processes all remaining
    changes. Processed messages are tracked by id, so the feed may deliver messages late and delete
    old files. A run with no new messages writes nothing. Returns the statement, with ``ajuste`` as
    the change in each month's net income since the initial snapshot.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    if LEDGER not in store:
        _write_initial_snapshot(erp, store)
    for cutoff in cutoffs:
        _apply_new_changes(erp, store, cutoff)

    opening = store.read(OPENING_STATEMENT).selectExpr(
        "mes", "resultado_liquido AS opening"
    )
    adjustment = (col("resultado_liquido") - or_zero("opening")).cast(TOTAL)
    statement = store.read(STATEMENT).join(opening, "mes", "left")
    return statement.withColumn("ajuste", adjustment).drop("opening")


def _write_initial_snapshot(erp: Erp, store: Store) -> None:
    receivables, payables, accounts = erp.read(*ACCOUNTING_TABLES)

    def write_ledger() -> None:
        titles = classify_titles(ledger.union_titles(receivables, payables), accounts)
        store.write_partitioned(
            LEDGER,
            ledger.build_ledger_entries(titles),
            _month_partition_value("data_lancamento"),
        )

    def write_statement() -> None:
        statement = ledger.build_income_statement(receivables, payables, accounts)
        opening = store.replace(OPENING_STATEMENT, statement)
        store.write_partitioned(STATEMENT, opening, _month_partition_value("mes"))

    run_in_parallel(erp.spark, write_ledger, write_statement)
    store.publish()


def _apply_new_changes(erp: Erp, store: Store, cutoff: datetime | None) -> None:
    feed, accounts, *parent_dfs = erp.read(CHANGES, ACCOUNTS, PEOPLE, PROPERTIES)
    if cutoff:
        feed = feed.filter(
            col("recebido_em") < _timestamp_ntz_literal(cutoff.isoformat())
        )
    store.ensure(SEEN_CHANGES, _build_id_bitmaps(feed).schema)
    new_bitmaps = materialize(
        _subtract_bitmaps(_build_id_bitmaps(feed), store.read(SEEN_CHANGES))
    )
    bucket_count, min_bucket, max_bucket = new_bitmaps.agg(
        count("*"), F.min("bloco"), F.max("bloco")
    ).first()
    if not bucket_count:
        return
    label = f"release-{store.release + 1}"
    store.write(SEEN_CHANGES, label, new_bitmaps)
    candidates = feed.filter(
        col(CHANGES.key).between(64 * min_bucket, 64 * max_bucket + 63)
    )
    with_bitmaps = broadcast_or_salted_lookup(
        candidates.withColumn("bloco", _bitmap_bucket()),
        new_bitmaps,
        "bloco",
        salt=CHANGES.key,
        at_most=bucket_count,
    )
    new_changes = with_bitmaps.filter(
        col("bits").bitwiseAND(_bitmap_mask()) != 0
    ).select(CHANGES.columns)
    valid_changes = validate_changes(new_changes, accounts, *parent_dfs).filter(
        col(REASON_COLUMN).isNull()
    )
    latest_changes = record_latest_changes(store, APPLIED_CHANGES, valid_changes, label)
    months = _rewrite_affected_months(store, latest_changes, accounts)
    store.publish()
    _log.info("rewrote the months %s", ", ".join(sorted(months)))


def _bitmap_bucket() -> Column:
    return expr(f"{CHANGES.key} >> 6")


def _bitmap_mask() -> Column:
    return expr(f"1L << int({CHANGES.key} & 63)")


def _build_id_bitmaps(feed: DataFrame) -> DataFrame:
    """Encode the feed's ids as one bitmap (``bits``) per bucket (``bloco``) of 64 ids."""
    return feed.groupBy(_bitmap_bucket().alias("bloco")).agg(
        bit_or(_bitmap_mask()).alias("bits")
    )


def _subtract_bitmaps(bitmaps: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
    combined = bitmaps.unionByName(
        seen_bitmaps.withColumnRenamed("bits", "seen"), allowMissingColumns=True
    )
    unseen_bits = expr("bit_or(bits) & ~coalesce(bit_or(seen), 0)").alias("bits")
    return combined.groupBy("bloco").agg(unseen_bits).filter("bits <> 0")


def _rewrite_affected_months(
    store: Store, latest_changes: DataFrame, accounts: DataFrame
) -> list[str]:
    """Overwrite the affected month partitions of the ledger and statement, and return the months.

    A month is affected if it contains the old or the new version of a changed title.
    """
    month = _month_partition_value("data_lancamento")
    titles = classify_titles(
        ledger.select_receivable_titles(get_upserted_titles(latest_changes)), accounts
    )
    new_entries = ledger.build_ledger_entries(titles)
    changed_keys = latest_changes.select("id_titulo", lit("AR").alias("origem_sistema"))
    candidates = store.read(LEDGER).filter(in_changed_id_range(latest_changes))
    stale_entries = candidates.join(changed_keys, changed_keys.columns, "left_semi")
    months = [
        row[0]
        for row in new_entries.unionByName(stale_entries)
        .select(month)
        .distinct()
        .collect()
    ]

    unchanged_entries = store.read(LEDGER, months).join(
        changed_keys, changed_keys.columns, "left_anti"
    )
    store.write_partitioned(
        LEDGER, new_entries.unionByName(unchanged_entries), month, replacing=months
    )
    entries = store.read(LEDGER, months).withColumn(
        "mes", month_start("data_lancamento")
    )
    updated_statement = ledger.aggregate_income_statement(entries)
    store.write_partitioned(
        STATEMENT, updated_statement, _month_partition_value("mes"), replacing=months
    )
    return months


def _month_partition_value(date_column: str) -> Column:
    return month_start(date_column).cast("string")


def _timestamp_ntz_literal(iso_timestamp: str | None) -> Column:
    """Return a timestamp literal that is unaffected by the session time zone."""
    return lit(iso_timestamp).cast("timestamp_ntz")
