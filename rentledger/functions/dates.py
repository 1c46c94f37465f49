"""Date helpers. Months are represented by their first day, or by an integer index for arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, month, trunc, year

from rentledger.functions import ColumnOrName, as_column
from rentledger.period import Period

_EPOCH_MONTH = date(1970, 1, 1)


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def month_index(day: ColumnOrName | date) -> Column:
    """Return the month of ``day`` as the number of months since January 1970."""
    if isinstance(day, date):
        return lit((day.year - _EPOCH_MONTH.year) * 12 + day.month - 1)
    return (year(day) - _EPOCH_MONTH.year) * 12 + month(day) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Return the first day of the month at ``index``; the inverse of :func:`month_index`."""
    return add_months(lit(_EPOCH_MONTH), as_column(index))


def within(day: ColumnOrName, period: Period) -> Column:
    """Check whether ``day`` is in the period. Compares the raw date to allow predicate pushdown."""
    return as_column(day).between(period.start, period.end)
