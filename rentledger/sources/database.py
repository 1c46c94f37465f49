"""Read from and write to a relational database over JDBC."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rentledger.errors import ConfigurationError, PublishError
from rentledger.sources.schema import Table

_FETCH_SIZE = "10000"
# Minimum fraction of the key range that must be in use for range partitioning to avoid skew.
_MIN_KEY_DENSITY = 0.25


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and credentials are excluded from ``repr``.

    Attributes:
        schema: the database schema that contains the ERP tables.
        connections: the maximum number of concurrent connections per read or write.
    """

    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "erp"
    connections: int = 8

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Database:
        """Load settings from the ``RENTLEDGER_DB_*`` environment variables.

        ``URL`` accepts any JDBC URL. If it is unset, ``HOST``, ``NAME`` and ``PORT`` are used to
        build a PostgreSQL URL that requires TLS. ``USER``, ``PASSWORD``, ``SCHEMA`` and
        ``CONNECTIONS`` are optional.
        """
        prefix = "RENTLEDGER_DB_"
        settings = {
            name.removeprefix(prefix).lower(): value
            for name, value in environment.items()
            if name.startswith(prefix)
        }
        if "url" in settings:
            url = settings["url"]
        elif "host" in settings and "name" in settings:
            address = (
                f"{settings['host']}:{settings.get('port', 5432)}/{settings['name']}"
            )
            url = f"jdbc:postgresql://{address}?sslmode=require"
        else:
            raise ConfigurationError(
                f"set {prefix}URL, or {prefix}HOST and {prefix}NAME"
            )
        credentials = {
            name: settings[name] for name in ("user", "password") if name in settings
        }
        connections = int(settings.get("connections", cls.connections))
        return cls(url, credentials, settings.get("schema", cls.schema), connections)

    def has(self, spark: SparkSession, schema: str, table: str) -> bool:
        """Return whether the table exists."""
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            return metadata.getTables(
                None,
                _normalize_identifier(metadata, schema),
                _normalize_identifier(metadata, table),
                None,
            ).next()

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read an ERP table over parallel connections, returning each row exactly once.

        Dense keys are partitioned by range, which can use the key's index. Sparse keys would
        produce skewed ranges, so they are partitioned by modulo instead.
        """
        name = f"{self.schema}.{table.name}"
        key = f'"{table.key}"'
        bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT(*) AS n FROM {name}) bounds"
        min_key, max_key, row_count = self.read_small(spark, bounds_query).first()
        if min_key is not None and row_count >= (max_key - min_key) * _MIN_KEY_DENSITY:
            partition_options = {
                "column": table.key,
                "lowerBound": min_key,
                "upperBound": max_key,
                "numPartitions": self.connections,
            }
        else:
            bucket_sql = f"COALESCE(ABS(MOD({key}, {self.connections})), 0)"
            partition_options = {
                "predicates": [
                    f"{bucket_sql} = {bucket}" for bucket in range(self.connections)
                ]
            }
        df = spark.read.jdbc(
            self.url, name, properties=self._options, **partition_options
        )
        return table.declared_columns(df)

    def read_small(self, spark: SparkSession, relation: str) -> DataFrame:
        """Read a small table or an aliased subquery over a single connection."""
        return spark.read.jdbc(self.url, relation, properties=self._options)

    def create(
        self, df: DataFrame, schema: str, table: str, column_types: str = ""
    ) -> None:
        """Write ``df`` to a new table in parallel, failing if the table already exists.

        ``column_types``, such as ``"status VARCHAR(20)"``, overrides Spark's default type mapping.
        A task retried after committing writes duplicates, so the final row count is verified.
        """
        spark, name = df.sparkSession, f"{schema}.{table}"
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            if not metadata.getSchemas(
                None, _normalize_identifier(metadata, schema)
            ).next():
                connection.createStatement().execute(f"CREATE SCHEMA {schema}")
        writer = df.write.option("numPartitions", self.connections)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, name, properties=self._options)
        (written_count,) = self.read_small(
            spark, f"(SELECT COUNT(*) AS n FROM {name}) total"
        ).first()
        if written_count != df.count():
            raise PublishError(f"the rows of {name} were not written exactly once")

    def replace(self, df: DataFrame, schema: str, table: str) -> None:
        """Overwrite the table with ``df`` in one transaction, preserving its views and grants.

        Tasks write to a staging table first, so a failure leaves the existing data intact.
        """
        spark = df.sparkSession
        columns = ", ".join(f'"{name}"' for name in df.columns)
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        if not self.has(spark, schema, table):
            self.create(df.limit(0), schema, table)
        try:
            self.create(df, schema, staging_table)
            self._execute(
                spark,
                f"DELETE FROM {schema}.{table}",
                f"INSERT INTO {schema}.{table} ({columns}) SELECT * FROM {schema}.{staging_table}",
            )
        finally:
            if self.has(spark, schema, staging_table):
                self._execute(spark, f"DROP TABLE {schema}.{staging_table}")

    @property
    def _options(self) -> dict[str, str]:
        return {
            **self.credentials,
            "fetchsize": _FETCH_SIZE,
            "batchsize": _FETCH_SIZE,
            "preferTimestampNTZ": "true",
        }

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _normalize_identifier(metadata: Any, name: str) -> str:
    """Convert an unquoted identifier to the case in which the database stores it."""
    return name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
