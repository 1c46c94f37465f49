"""Exact decimal arithmetic. Amounts are cast to floating point only to compute ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

from rentledger.functions import ColumnOrName, as_column

MONEY = DecimalType(14, 2)
RATE = DecimalType(6, 4)
TOTAL = DecimalType(24, 2)


def rounded_product(amount: ColumnOrName, *factors: ColumnOrName | Decimal) -> Column:
    """Multiply exactly, then round once to cents, with ties rounded away from zero."""
    product = as_column(amount)
    for factor in factors:
        product *= lit(factor) if isinstance(factor, Decimal) else as_column(factor)
    return F.round(product, 2)


def or_zero(value: ColumnOrName) -> Column:
    """Return ``value``, replacing nulls with zero."""
    return coalesce(value, lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` exactly over the rows matching ``where``, returning 0 if there are none."""
    filtered_amount = (
        as_column(amount) if where is None else when(where, as_column(amount))
    )
    return or_zero(F.sum(filtered_amount)).cast(TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is zero or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
