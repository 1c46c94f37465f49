"""Month-partitioned storage of titles, with partition pruning by issue date or due date."""

from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rentledger.functions.dates import month_start
from rentledger.functions.money import total
from rentledger.operators.ledger import union_titles
from rentledger.plans.journal import write_snapshot
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.schema import Table
from rentledger.sources.store import DEFAULT_SEGMENT, Store, month_label
from rentledger.sources.tables import PAYABLES, RECEIVABLES

_DUE_DATES = "due_dates"


def store_titles_by_month(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all receivables and payables partitioned by issue month, with min/max due date stats.

    Both tables are overwritten in one commit; :func:`read_titles` reads them by date range.
    Returns a summary of the target by side (receivable or payable), issue month and due month.
    """
    erp = Erp(spark, source, every_file=True)
    store = Store(spark, target)
    archived_dfs = run_in_parallel(
        spark,
        *(partial(_archive_table, erp, store, t) for t in (RECEIVABLES, PAYABLES)),
    )
    store.publish()
    month_cols = (
        month_start(f"data_{suffix}").alias(f"mes_{suffix}")
        for suffix in ("emissao", "vencimento")
    )
    return (
        union_titles(*archived_dfs)
        .groupBy("origem_sistema", *month_cols)
        .agg(
            count("*").alias("titulos"),
            total("valor_face").alias("valor"),
            F.min("data_vencimento").alias("primeiro_vencimento"),
            F.max("data_vencimento").alias("ultimo_vencimento"),
        )
    )


def read_titles(
    store: Store,
    table: str,
    start_date: date,
    end_date: date,
    date_col: Literal["data_emissao", "data_vencimento"] = "data_emissao",
) -> DataFrame:
    """Read the titles issued, or due, in an inclusive date range, pruning partitions outside it.

    Segments appended later by other jobs have no due date stats, so due date reads scan them all.
    """
    if date_col == "data_emissao":
        df = store.read_months(table, start_date, end_date)
    else:
        due_date_stats = store.notes(table).get(_DUE_DATES, {})
        pruned = {
            label
            for label, (lo, hi) in due_date_stats.items()
            if hi < str(start_date) or str(end_date) < lo
        }
        df = store.read(table, store.segments(table).keys() - pruned)
    return df.filter(col(date_col).between(start_date, end_date))


def _archive_table(erp: Erp, store: Store, table: Table) -> DataFrame:
    df = write_snapshot(erp, store, table, erp[table])
    due_date = col("data_vencimento")
    ranges = (
        df.filter(due_date.isNotNull())
        .groupBy(month_label("data_emissao"))
        .agg(F.min(due_date), F.max(due_date))
    )
    due_date_stats = {
        f"{DEFAULT_SEGMENT}/{month}": [str(lo), str(hi)]
        for month, lo, hi in ranges.collect()
    }
    store.notes(table.name)[_DUE_DATES] = due_date_stats
    return df
