"""Normalization of user-entered names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    lit,
    lower,
    regexp_replace,
    trim,
)

from rentledger.functions import ColumnOrName


def normalize_name(name: ColumnOrName) -> Column:
    """Strip accents, lowercase, and collapse whitespace. Null becomes an empty string.

    Spark has no built-in for canonical Unicode decomposition, but it bundles ICU, which does.
    Calling ICU in the JVM avoids serializing rows to Python. Spark allows such calls only in
    projections, filters and aggregates, so project the result to a column before using it as a
    join or sort key.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        coalesce(name, lit("")),
        lit(False),
    )
    unaccented = regexp_replace(decomposed, r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"\p{IsWhite_Space}+", " "))
