"""Persistent views in the session catalog, which expose results to BI tools.

A persistent view cannot reference a DataFrame, so the underlying files are registered as external
tables in a dedicated database. Dropping such a table or partition does not delete the files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rentledger.sources.schema import Table

FILES_DATABASE = "rentledger_files"


def qualified_name(database: str, name: str) -> str:
    """Return the backtick-quoted ``database.name`` identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in (database, name))


def publish_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """Create or update the view, creating its database if needed, and return its qualified name.

    An existing view is altered rather than dropped, so it stays available to readers.
    """
    view = qualified_name(database, name)
    _create_database(spark, database)
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE OR REPLACE"
    spark.sql(f"{command} VIEW {view} AS {query}")
    return view


def register_external_table(spark: SparkSession, table: Table, path: str) -> str:
    """Register the Parquet files at ``path`` as an external table and return its qualified name."""
    name = _external_table_name(table.name, _short_hash(path), table.schema)
    _create_database(spark, FILES_DATABASE)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_schema_to_ddl(table.schema)})"
        f" USING parquet LOCATION {_sql_string_literal(path)}"
    )
    spark.catalog.refreshTable(name)
    return name


class ReleasePointer:
    """A view that selects the target and release exposed by a group of external tables.

    Segments are registered as partitions, and queries read only those listed in the view, so
    redefining it switches all tables atomically. Spark constant-folds the list into the plan, so
    other partitions are pruned before any file is opened.
    """

    def __init__(self, spark: SparkSession, key: str) -> None:
        self._spark, self._key = spark, key
        self._view = qualified_name(FILES_DATABASE, f"release_{key}")

    @classmethod
    def of(cls, spark: SparkSession, owner: str) -> ReleasePointer:
        """Return the pointer for a catalog database or a target folder."""
        return cls(spark, _short_hash(owner))

    @classmethod
    def ever_at(cls, spark: SparkSession, folder: str) -> list[ReleasePointer]:
        """Return all pointers that have ever referenced a release of this target."""
        prefix = f"visit_{_short_hash(folder)}"
        return [
            cls(spark, name.removeprefix(prefix))
            for name in _list_table_names(spark, f"{prefix}*")
        ]

    @property
    def folder(self) -> str:
        return self._spark.table(self._view).first().pasta

    def declare(self, folder: str, schemas: Mapping[str, StructType]) -> list[str]:
        """Register tables and return a query for each. New tables are empty until ``move_to``."""
        if not self._spark.catalog.tableExists(self._view):
            self._show("", [])
        names = [
            _external_table_name(table, self._key, schema)
            for table, schema in schemas.items()
        ]
        for name, schema in zip(names, schemas.values(), strict=True):
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_schema_to_ddl(schema)}, segmento string)"
                f" USING parquet PARTITIONED BY (segmento) LOCATION {_sql_string_literal(folder)}"
            )
        is_current = f"array_contains((SELECT atuais FROM {self._view}), segmento)"
        return [
            f"SELECT * EXCEPT (segmento) FROM {name} WHERE {is_current}"
            for name in names
        ]

    def move_to(self, folder: str, segments: Mapping[str, Collection[str]]) -> None:
        """Atomically switch all tables to the given segments."""
        active_partitions = []
        for name, table in self._tables().items():
            partitions = {
                _partition_id(table, path): path for path in segments.get(table, [])
            }
            specs = [
                f"PARTITION (segmento = '{partition_id}') LOCATION {_sql_string_literal(path)}"
                for partition_id, path in partitions.items()
            ]
            if specs:
                self._spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}"
                )
            active_partitions += partitions
        publish_view(
            self._spark,
            FILES_DATABASE,
            f"visit_{_short_hash(folder)}{self._key}",
            "SELECT 1 AS n",
        )
        self._show(folder, active_partitions)

    def forget(self, segments: Mapping[str, Collection[str]]) -> None:
        """Drop the catalog partitions for the given segments of each table."""
        for name, table in self._tables().items():
            specs = [
                f"PARTITION (segmento = '{_partition_id(table, path)}')"
                for path in segments.get(table, [])
            ]
            if specs:
                self._spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")

    def _tables(self) -> dict[str, str]:
        names = _list_table_names(self._spark, f"*_{self._key}_*")
        return {
            qualified_name(FILES_DATABASE, name): name.rsplit("_", 2)[0]
            for name in names
        }

    def _show(self, folder: str, partitions: list[str]) -> None:
        partitions_sql = f"split({_sql_string_literal(','.join(partitions))}, ',')"
        query = (
            f"SELECT {partitions_sql} AS atuais, {_sql_string_literal(folder)} AS pasta"
        )
        publish_view(self._spark, FILES_DATABASE, f"release_{self._key}", query)


def _list_table_names(spark: SparkSession, pattern: str) -> list[str]:
    if not spark.catalog.databaseExists(FILES_DATABASE):
        return []
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {FILES_DATABASE} '{pattern}'").collect()
    ]


def _create_database(spark: SparkSession, database: str) -> None:
    if not spark.catalog.databaseExists(database):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def _external_table_name(table: str, key: str, schema: StructType) -> str:
    return qualified_name(
        FILES_DATABASE, f"{table}_{key}_{_short_hash(_schema_to_ddl(schema))}"
    )


def _partition_id(table: str, path: str) -> str:
    return _short_hash(f"{table} {path}")


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
