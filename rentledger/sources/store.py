"""Atomic commits across multiple Parquet tables, using the write-audit-publish pattern.

A job's target is a folder. Data is always written to new subfolders, called segments, and a
numbered JSON manifest, called a release, lists the segments that make up each table. Changes become
visible only when the next release is created, so a job that fails earlier does not affect readers.
Files are never overwritten, and earlier releases stay readable until they are expired.
A target does not support concurrent writers.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring, when
from pyspark.sql.types import StructType

from rentledger.errors import PublishError, SourceError
from rentledger.functions.dates import month_start
from rentledger.sources import scratch
from rentledger.sources.catalog import ReleasePointer
from rentledger.sources.files import OwnedFolder, Location
from rentledger.sources.literals import create_literal_df

_log = logging.getLogger(__name__)

DEFAULT_SEGMENT = "whole"
_RELEASES_FOLDER = "_releases"
_LABEL_COLUMN = "segmento"
_GENERATED_NAME_PATTERN = re.compile("[0-9a-f]{32}")

# Data folders written by this application. Only these are ever deleted.
_owned_folders: dict[str, OwnedFolder] = {}


def month_label(date_col: str, years_through: date | None = None) -> Column:
    """Return a date's partition label: its month, or its year if on or before ``years_through``."""
    month = coalesce(month_start(date_col).cast("string"), lit("undated"))
    return when(col(date_col) <= years_through, substring(month, 1, 4)).otherwise(month)


class Store:
    """The latest release of a target folder, plus this job's unpublished changes.

    If ``target`` is omitted, a new one is created in the scratch folder. Pass ``release`` to read
    an earlier release that has not expired.
    """

    def __init__(
        self, spark: SparkSession, target: str | None = None, release: int | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, str(target or scratch.new_target_path(spark)))
        if release is not None and release not in self.offered_releases():
            raise SourceError(f"{self.folder} does not offer release {release}")
        self.release = release or self._last_number(".json")
        self._tables = self._published_tables()

    @property
    def folder(self) -> str:
        return self._root.uri

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def notes(self, table: str) -> dict[str, Any]:
        """Return progress metadata that is published with the table and reset when it is replaced."""
        return self._entry(table)["notes"]

    def segments(self, table: str) -> dict[str, str]:
        """Return the table's segment paths, keyed by label."""
        paths = self._entry(table)["segments"]
        return {label: f"{self.folder}/{path}" for label, path in paths.items()}

    def read(self, table: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read the table, including unpublished changes, optionally limited to the given labels."""
        segments = self.segments(table)
        paths = [
            path
            for label, path in segments.items()
            if labels is None or label in labels
        ]
        return self._scan(self._schema(table), paths)

    def read_months(self, table: str, start_date: date, end_date: date) -> DataFrame:
        """Read the table, pruning segments whose month or year is outside the date range."""
        lower_bound = start_date.replace(day=1).isoformat()
        upper_bound = end_date.isoformat()
        periods = {label: label.partition("/")[2] for label in self.segments(table)}
        return self.read(
            table,
            [
                label
                for label, period in periods.items()
                if lower_bound[: len(period)] <= period <= upper_bound
            ],
        )

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "segments": {},
            "notes": {},
        }

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self.create(table, schema)

    def forget(self, table: str) -> None:
        """Drop the table from the next release without deleting its files."""
        self._tables.pop(table, None)

    def write(self, table: str, label: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a segment, replacing any with the same label, and read it back."""
        self._link(table, rows.schema, {label: self._write_files(table, rows.write)})
        return self.read(table, [label])

    def write_by_month(
        self,
        table: str,
        label: str,
        rows: DataFrame,
        month_col: Column,
        rebalance: bool = False,
    ) -> list[str]:
        """Write one ``label/month`` segment per :func:`month_label` value and return the labels.

        Setting ``rebalance`` adds a shuffle. Without it, each task writes one file for every month
        in its partition.
        """
        labelled_df = rows.withColumn(_LABEL_COLUMN, month_col)
        output_df = (
            labelled_df.hint("rebalance", _LABEL_COLUMN) if rebalance else labelled_df
        )
        written_paths = self._write_by_label(table, output_df)
        paths = {f"{label}/{month}": path for month, path in written_paths.items()}
        self._link(table, rows.schema, paths)
        return list(paths)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and read it back."""
        path = self._write_files(table, rows.write)
        self.forget(table)
        self._link(table, rows.schema, {DEFAULT_SEGMENT: path})
        return self.read(table)

    def merge_segments(
        self,
        table: str,
        source_labels: Collection[str],
        target_label: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the given segments into one, applying ``transform`` first if provided."""
        df = self.read(table, source_labels)
        for label in source_labels:
            del self._entry(table)["segments"][label]
        self.write(table, target_label, transform(df) if transform else df)

    def share(self, table: str, label: str, other_table: str) -> None:
        """Add a segment to ``other_table`` by reference. That table reads only its own columns."""
        self._entry(other_table)["segments"][label] = self._entry(table)["segments"][
            label
        ]

    def write_partitioned(
        self,
        table: str,
        rows: DataFrame,
        label_col: Column,
        replacing: Iterable[str] = (),
    ) -> None:
        """Write one segment per value of ``label_col``, dropping the old segments in ``replacing``.

        Labels must be low-cardinality and valid as folder names, such as months. Rebalancing keeps
        a small segment in one file and splits a large one across many tasks.
        """
        labelled_df = rows.withColumn(_LABEL_COLUMN, label_col).hint(
            "rebalance", _LABEL_COLUMN
        )
        written_paths = self._write_by_label(table, labelled_df)
        self._link(table, rows.schema, written_paths)
        for stale_label in set(replacing) - set(written_paths):
            self._entry(table)["segments"].pop(stale_label, None)

    def route(
        self,
        rows: DataFrame,
        table_col: Column,
        schemas: Mapping[str, StructType],
        label: str = DEFAULT_SEGMENT,
    ) -> None:
        """Write each row to the table in ``schemas`` named by ``table_col``, in a single pass.

        The tables are replaced by default. With a custom ``label``, the rows are added as segments.
        """
        written_paths = self._write_by_label(
            next(iter(schemas)), rows.withColumn(_LABEL_COLUMN, table_col)
        )
        for name, schema in schemas.items():
            if label == DEFAULT_SEGMENT:
                self.create(name, schema)
            self._link(
                name,
                schema,
                {label: written_paths[name]} if name in written_paths else {},
            )

    def discard(self, keep: Iterable[str] = ()) -> None:
        """Roll back unpublished changes to tables not in ``keep``. Existing DataFrames stay valid."""
        self._tables = self._published_tables() | {
            table: self._tables[table] for table in keep
        }

    def publish(self) -> None:
        """Atomically commit all changes as a new release. None is created if nothing changed."""
        if self._tables != self._published_tables():
            if not self._release_file(self.release + 1).create_text(
                json.dumps(self._tables)
            ):
                raise PublishError(
                    f"another job published to {self.folder} first; run again"
                )
            self.release += 1
            _log.info("published release %d of %s", self.release, self.folder)
        for pointer in ReleasePointer.ever_at(self.spark, self.folder):
            if pointer.folder == self.folder:
                self.show_through(pointer)

    def declare(self, *tables: str) -> list[str]:
        """Register ``tables`` in the catalog and return queries that track this and later releases."""
        pointer = ReleasePointer.of(self.spark, self.folder)
        queries = self.declare_under(pointer, tables)
        self.show_through(pointer)
        return queries

    def declare_under(
        self, pointer: ReleasePointer, tables: Iterable[str]
    ) -> list[str]:
        """Register ``tables`` under the pointer and return queries that track its current release."""
        return pointer.declare(
            self.folder, {table: self._schema(table) for table in tables}
        )

    def show_through(self, pointer: ReleasePointer) -> None:
        """Atomically switch all tables registered under the pointer to this release."""
        pointer.move_to(
            self.folder, {table: self.segments(table).values() for table in self}
        )

    def offered_releases(self) -> range:
        """Return the numbers of the published releases that have not expired."""
        return range(self._last_number(".oldest") or 1, self._last_number(".json") + 1)

    def offer_from(self, release: int) -> None:
        """Expire all releases older than ``release``."""
        (self._root / f"{_RELEASES_FOLDER}/{release:010d}.oldest").create_text("")

    def unused_folders(self, used_paths: Iterable[str]) -> list[str]:
        """Return the target's data folders that contain none of the segments in ``used_paths``."""
        used_folders = {path.partition(f"/{_LABEL_COLUMN}=")[0] for path in used_paths}
        table_dirs = (
            self._root / name for name in self._root.names() if not name.startswith("_")
        )
        folders = (
            f"{table_dir.uri}/{name}"
            for table_dir in table_dirs
            for name in table_dir.names()
            if _GENERATED_NAME_PATTERN.fullmatch(name)
        )
        return sorted(set(folders) - used_folders)

    def remove_own(self, folders: Collection[str]) -> list[str]:
        """Delete only those ``folders`` that this application wrote, and return their URIs."""
        owned_uris = sorted(_owned_folders.keys() & set(folders))
        for uri in owned_uris:
            _owned_folders[uri].remove()
            del _owned_folders[uri]
        return owned_uris

    def _last_number(self, suffix: str) -> int:
        latest_file = (self._root / _RELEASES_FOLDER).last_name(f"*{suffix}")
        return int(latest_file.removesuffix(suffix)) if latest_file else 0

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._tables:
            raise SourceError(f"{self.folder} has no table {table}")
        return self._tables[table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def _link(self, table: str, schema: StructType, paths: Mapping[str, str]) -> None:
        self.ensure(table, schema)
        self._entry(table)["segments"].update(paths)

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_files(self, table: str, writer: DataFrameWriter) -> str:
        folder = OwnedFolder(self.spark, f"{self.folder}/{table}")
        _owned_folders[folder.uri] = folder
        # The release manifest records which folders are complete, so no _SUCCESS marker is needed.
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder.uri)
        return folder.uri.removeprefix(f"{self.folder}/")

    def _write_by_label(self, table: str, labelled_df: DataFrame) -> dict[str, str]:
        path = self._write_files(table, labelled_df.write.partitionBy(_LABEL_COLUMN))
        prefix = f"{_LABEL_COLUMN}="
        names = sorted(
            name for name in (self._root / path).names() if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{path}/{name}" for name in names}

    def _release_file(self, release: int) -> Location:
        return self._root / f"{_RELEASES_FOLDER}/{release:010d}.json"

    def _published_tables(self) -> dict[str, dict[str, Any]]:
        return (
            json.loads(self._release_file(self.release).read_text())
            if self.release
            else {}
        )
