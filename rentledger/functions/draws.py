"""Deterministic, hash-based random sampling.

Each random value is a hash of a seed, a salt and the row key. Unlike ``rand``, it is unaffected by
row order, partitioning, the presence of other rows, or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from rentledger.functions import ColumnOrName

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_columns: ColumnOrName) -> Column:
    """Return a uniform 64-bit hash per key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def uniform_int(hash_value: Column, limit: Column | int) -> Column:
    """Map a hash to an integer from 0 to ``limit - 1``."""
    return pmod(hash_value, lit(limit))


def bernoulli(hash_value: Column, probability: float) -> Column:
    """Map a hash to a boolean that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"{probability} is not a probability")
    return shiftrightunsigned(hash_value, 11) < int(probability * 2**53)


def sample_distinct_ints(hash_value: Column, count: int, limit: int) -> Column:
    """Sample an array of ``min(count, limit)`` integers below ``limit``, without replacement.

    Each step picks a rank among the remaining integers, then shifts it past those already sampled.
    """

    def sample_next(sampled: Column, step: Column) -> Column:
        rank = uniform_int(xxhash64(hash_value, step), lit(limit) - step)
        value = aggregate(
            sort_array(sampled), rank, lambda acc, x: acc + (acc >= x).cast("long")
        )
        return array_append(sampled, value)

    steps = lit(list(range(min(count, limit)))).cast("array<int>")
    return aggregate(steps, array().cast("array<long>"), sample_next)
