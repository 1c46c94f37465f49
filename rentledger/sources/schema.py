"""The terms in which tables and their integrity rules are declared."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from rentledger.errors import SourceError


@dataclass(frozen=True)
class Field:
    """A column and the rules on its values.

    Attributes:
        required: whether nulls are refused, or the SQL condition under which they are.
        unique: no value may occur twice.
        values: the closed vocabulary, if there is one.
        parent: the table and column that every non-null value must exist in.
        default: SQL for the value that an append fills in when it omits the column.
    """

    name: str
    type: DataType
    required: bool | str = True
    unique: bool = False
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    default: str = "NULL"


@dataclass(frozen=True)
class DateOrder:
    """Two dates of a row that must follow each other; ``strict`` also refuses the same day."""

    earlier: str
    later: str
    strict: bool


@dataclass(frozen=True)
class Table:
    """A declared table or feed. Its first column is its key.

    A target stores it in a folder for each month of ``filed_by``, if that names a date.
    """

    name: str
    fields: tuple[Field, ...]
    date_order: DateOrder | None = None
    filed_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Every column is nullable here: files enforce nothing, so checks must see the nulls."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def declared_columns(self, rows: DataFrame) -> DataFrame:
        """Just the declared columns of ``rows``, in order; fails if one is missing or mistyped."""
        found = {field.name: field.dataType for field in rows.schema}
        faults = [
            (
                f"{field.name} is {found[field.name].simpleString()}, not {field.type.simpleString()}"
                if field.name in found
                else f"{field.name} is missing"
            )
            for field in self.fields
            if found.get(field.name) != field.type
        ]
        if faults:
            raise SourceError(
                f"{self.name} does not match its declaration: {'; '.join(faults)}"
            )
        return rows if rows.columns == self.columns else rows.select(self.columns)
