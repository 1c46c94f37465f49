"""Idempotent table appends: rerunning a job never inserts a row twice."""

import copy
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from rentledger.operators.inserts import apply_defaults, assign_ids, last_id
from rentledger.period import CLOSED_YEARS
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp
from rentledger.sources.schema import Table
from rentledger.sources.store import DEFAULT_SEGMENT, Store, month_label
from rentledger.sources.tables import PAYABLES

_log = logging.getLogger(__name__)

TAX_JOURNAL = "diario_impostos"


def get_journal_name(table: Table) -> str:
    """Return the name of the journal that tracks the rows appended to ``table``."""
    return f"diario_{table.name}"


class Journal:
    """Tracks the rows appended to a target's copy of a table, using ``key`` as the idempotency key.

    Appended rows are written once and shared by the table and its journal, which also exposes key
    columns that are not in the table's schema. If the target lacks the table, it is copied from
    the source on the first append. The source's journal is also copied if the source is another
    target. After that, the source table is no longer read.
    """

    def __init__(
        self, erp: Erp, store: Store, table: Table, key: Sequence[str]
    ) -> None:
        self.store = store
        self.table = table
        self._key = list(key)
        self._name = get_journal_name(table)
        self._to_copy = None
        if table.name not in store:
            reset_to_source(erp, store, table)
            store.create(table.name, table.schema)
            self._to_copy = erp[table]
            if source_store := erp.store_of(table):
                store.notes(table.name).update(
                    copy.deepcopy(source_store.notes(table.name))
                )

    @property
    def last_id(self) -> int:
        """The id high-water mark, including deleted rows. Computed once and cached in metadata."""
        metadata = self.store.notes(self.table.name)
        if "last_id" not in metadata:
            rows = (
                self.store.read(self.table.name)
                if self._to_copy is None
                else self._to_copy
            )
            if self._name in self.store:
                rows = rows.unionByName(self.read(), allowMissingColumns=True)
            metadata["last_id"] = last_id(rows, self.table)
        return metadata["last_id"]

    @last_id.setter
    def last_id(self, value: int) -> None:
        self.store.notes(self.table.name)["last_id"] = value

    def read(self) -> DataFrame:
        """Return all rows appended so far, with their key columns."""
        return self.store.read(self._name)

    def enter(
        self,
        rows: DataFrame,
        predicate: Column | str = "true",
        in_key_order: bool = True,
    ) -> DataFrame:
        """Append the new rows with assigned ids; return all journal rows matching ``predicate``."""
        self.append(self.number_new(rows, predicate, in_key_order))
        return self.read().filter(predicate)

    def number_new(
        self,
        rows: DataFrame,
        predicate: Column | str = "true",
        in_key_order: bool = True,
    ) -> DataFrame:
        """Return rows whose key is not in the journal, with the next ids and the table's defaults.

        ``predicate`` limits the anti-join to journal rows that could match, such as those in the
        same period.
        """
        if self._name in self.store:
            rows = rows.join(self.read().filter(predicate), self._key, "left_anti")
        rows_with_ids = assign_ids(
            rows, self.table, self.last_id, self._key, in_key_order
        )
        return apply_defaults(rows_with_ids, self.table, keep=self._key)

    def append(self, rows_with_ids: DataFrame) -> DataFrame:
        """Append rows from :meth:`number_new`, or their next contiguous id range.

        Returns the rows as written.
        """
        label = f"from-{self.last_id + 1}"

        def write_new_rows() -> DataFrame:
            labels = self._file(self._name, label, rows_with_ids, rebalance=True)
            for segment_label in labels:
                self.store.share(self._name, segment_label, self.table.name)
            written = self.store.read(self._name, labels)
            row_count = written.count()
            self.last_id += row_count
            _log.info("appended %d rows to %s", row_count, self.table.name)
            return written

        write_tasks = [write_new_rows]
        if self._to_copy is not None:
            write_tasks.append(
                partial(self._file, self.table.name, DEFAULT_SEGMENT, self._to_copy)
            )
        written, *_ = run_in_parallel(self.store.spark, *write_tasks)
        self._to_copy = None
        return written

    def _file(
        self, name: str, label: str, rows: DataFrame, rebalance: bool = False
    ) -> list[str]:
        """Write rows and return their segment labels.

        Titles are partitioned by month. Closed years are partitioned by year instead, so copying
        the source table needs no shuffle.
        """
        if not self.table.filed_by:
            self.store.write(name, label, rows)
            return [label]
        partition_value = month_label(
            self.table.filed_by, years_through=CLOSED_YEARS.end
        )
        return self.store.write_by_month(name, label, rows, partition_value, rebalance)


def read_source_journal(erp: Erp, table: Table) -> DataFrame | None:
    """Return the source table's journal, or ``None`` unless it comes from a target that has one."""
    source_store = erp.store_of(table)
    journal_name = get_journal_name(table)
    return (
        source_store.read(journal_name)
        if source_store and journal_name in source_store
        else None
    )


def reset_to_source(erp: Erp, store: Store, table: Table) -> None:
    """Drop the target's version of a table, unless that version is also the source.

    Its journals are replaced with the source's, since they must describe the source table.
    """
    source_store = erp.store_of(table)
    if source_store and source_store.folder == store.folder:
        return
    store.forget(table.name)
    for journal_name in [get_journal_name(table), *[TAX_JOURNAL] * (table == PAYABLES)]:
        store.forget(journal_name)
        if source_store and journal_name in source_store:
            store.replace(journal_name, source_store.read(journal_name))


def write_snapshot(erp: Erp, store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Write ``rows``, the updated source table, to the target and return them as written."""
    reset_to_source(erp, store, table)
    return overwrite_table(store, table, rows)


def overwrite_table(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite the table with ``rows``, by month if partitioned, and return them as written."""
    if not table.filed_by:
        return store.replace(table.name, rows)
    store.forget(table.name)
    store.write_by_month(
        table.name, DEFAULT_SEGMENT, rows, month_label(table.filed_by), rebalance=True
    )
    return store.read(table.name)
