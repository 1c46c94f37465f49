"""Load ERP tables and feeds as DataFrames from any supported source."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from rentledger.errors import SourceError
from rentledger.functions.dates import within
from rentledger.period import Period
from rentledger.session import run_in_parallel
from rentledger.sources import catalog
from rentledger.sources.database import Database
from rentledger.sources.files import Location
from rentledger.sources.parts import validate_file_schemas
from rentledger.sources.schema import Table
from rentledger.sources.store import Store

_TIMESTAMP_LTZ = TimestampType()
_SingleSource = str | Database | Mapping[str, DataFrame]
Source = _SingleSource | Sequence[_SingleSource]


class Erp:
    """Reads declared tables from a job's ``source``.

    A source is a folder with a ``<table>.parquet`` file or folder per table, the target of an
    upstream job, a :class:`Database`, or a mapping of table names to DataFrames. Given a list, each
    table is read from the first source that contains it, which allows jobs to be chained.

    A table's schema is validated against one of its files, or all of them if ``every_file`` is set.
    """

    def __init__(
        self, spark: SparkSession, source: Source, every_file: bool = False
    ) -> None:
        self.spark, self._every_file = spark, every_file
        self._places = list(source) if isinstance(source, list | tuple) else [source]
        folders = [
            src for src in self._places if not isinstance(src, Database | Mapping)
        ]
        # Open each store once so that all of its tables are read from the same release.
        self._stores = {folder: Store(spark, folder) for folder in folders}
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, table: Table) -> bool:
        return self._find(table) is not None

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the table's declared columns. Schema mismatches fail here, not in a task."""
        if table.name not in self._opened:
            match self._find(table):
                case Location() as location:
                    df = table.declared_columns(self._read_files(location))
                    if self._every_file and location.is_folder():
                        validate_file_schemas(self.spark, table, location.uri)
                case Store() as store:
                    df = store.read(table.name)
                case Database() as database:
                    df = database.read(self.spark, table)
                case DataFrame() as source_df:
                    df = source_df
                case _:
                    raise SourceError(f"no table {table.name} in {self._places}")
            self._opened[table.name] = table.declared_columns(df)
        return self._opened[table.name]

    def read(self, *tables: Table) -> list[DataFrame]:
        """Read several tables, listing and validating their files in parallel."""
        return run_in_parallel(
            self.spark, *(partial(self.__getitem__, table) for table in tables)
        )

    def issued_in(self, table: Table, period: Period) -> DataFrame:
        """Return the rows issued in the period, pruning by month when reading from a store."""
        store = self.store_of(table)
        df = (
            store.read_months(table.name, period.start, period.end)
            if store
            else self[table]
        )
        return table.declared_columns(df).filter(within(table.filed_by, period))

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> "Erp":
        """Return a new reader with the given tables overridden by DataFrames."""
        dfs_by_name = self._opened | {table.name: df for table, df in overrides.items()}
        return Erp(self.spark, [dfs_by_name, *self._places])

    def declare(self, table: Table) -> str:
        """Validate the table, register it in the catalog and return a query for use in a view.

        A view cannot reference a DataFrame and should not embed database credentials. Tables from
        those sources are staged in a new target in the scratch folder, so their views are snapshots.
        """
        columns = ", ".join(self[table].columns)
        match self._find(table):
            case Location() as location:
                relation = catalog.register_external_table(
                    self.spark, table, location.uri
                )
            case Store() as store:
                relation = f"({store.declare(table.name)[0]})"
            case _:
                self._staged.replace(table.name, self[table])
                self._staged.publish()
                relation = f"({self._staged.declare(table.name)[0]})"
        return f"SELECT {columns} FROM {relation}"

    def store_of(self, table: Table) -> Store | None:
        """Return the upstream store that the table is read from, or None for other sources."""
        source = self._find(table)
        return source if isinstance(source, Store) else None

    def files(self, table: Table) -> str:
        """Return the table's landing path, validating the schema if it already has data files."""
        source = self._find(table)
        if not isinstance(source, Location):
            raise SourceError(
                f"a stream needs a file or folder named {table.name}.parquet"
            )
        if any(not name.startswith(("_", ".")) for name in source.names()):
            self.read(table)
        return source.uri

    @cached_property
    def _staged(self) -> Store:
        return Store(self.spark)

    def _read_files(self, location: Location) -> DataFrame:
        """Read with the inferred schema, since the declared one would mask missing columns."""
        df = self.spark.read.parquet(location.uri)
        if (
            self.spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled").lower()
            == "true"
        ):
            return df
        # With NTZ inference disabled, timestamps are read as LTZ unless the schema specifies NTZ.
        fields = [
            (
                StructField(field.name, TimestampNTZType())
                if field.dataType == _TIMESTAMP_LTZ
                else field
            )
            for field in df.schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(location.uri)

    def _find(self, table: Table) -> Location | Store | Database | DataFrame | None:
        for source in self._places:
            if isinstance(source, Database):
                if source.has(self.spark, source.schema, table.name):
                    return source
            elif isinstance(source, Mapping):
                if table.name in source:
                    return source[table.name]
            elif table.name in self._stores[source]:
                return self._stores[source]
            elif (
                location := Location(self.spark, f"{source}/{table.name}.parquet")
            ).exists():
                return location
        return None
