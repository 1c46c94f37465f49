"""Exact matching of strings at edit distance 1, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    sqrt,
    struct,
    substring,
    xxhash64,
)

from rentledger.functions import ColumnOrName
from rentledger.operators.joins import salted_lookup
from rentledger.operators.months import explode_range
from rentledger.sources.scratch import materialize

_MIN_BLOCKS = 3
_LONG_BLOCK_LENGTH = 64


def find_typo_edges(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct strings at edit distance 1.

    If ``within`` names columns, which must not be null, only rows that match on them are linked.

    Strings that share a pattern are all one edit apart, so linking each to the smallest node is
    enough. They differ in one character, so the alphabet size bounds each window partition.
    """
    min_node = F.min(node_col).over(Window.partitionBy("pattern"))
    patterns = generate_wildcard_patterns(df, node_col, text_col, within)
    return patterns.select(min_node.alias("a"), col(node_col).alias("b")).filter(
        "a <> b"
    )


def generate_wildcard_patterns(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per node and hashed ``pattern`` that its string could share with another.

    A pattern is the string with a wildcard replacing one character, or inserted at any position.
    Two strings share one if and only if they differ by one insertion, deletion or substitution.

    Patterns are split into blocks. Strings can share a pattern with the wildcard in a given block
    only if they match outside that block. Few do, so only those blocks are expanded.
    """
    blocks = materialize(_split_into_blocks(df, node_col, text_col, within))
    shared_keys = blocks.groupBy("outside").count().filter("count > 1")
    candidates = salted_lookup(
        blocks, shared_keys, "outside", "left_semi", salt=node_col
    )
    block_text, pos = col("inside"), col("at")
    pattern = _hash_128(
        "outside", pos, left(block_text, pos), right(block_text, col("span") - pos - 1)
    )
    wildcard_positions = explode_range(candidates, "at", lit(0), col("span") - 1)
    return wildcard_positions.select(node_col, pattern.alias("pattern"))


def _split_into_blocks(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return each block's text and a hash of the rest of the string, for both pattern lengths.

    For very long strings, the block size grows with the square root of the length, which keeps
    the cost well below quadratic.
    """
    full_text = col("text")
    num_inserted = col("inserted")
    pattern_length = col("size")
    variants = df.select(
        node_col,
        *within,
        col(text_col).alias("text"),
        explode(lit([0, 1])).alias("inserted")
    ).withColumn("size", length(full_text) + num_inserted)

    max_block_size = greatest(lit(_LONG_BLOCK_LENGTH), sqrt(pattern_length))
    block_size = least(pattern_length / _MIN_BLOCKS + 1, max_block_size).cast("int")
    start = col("block") * block_size
    span = least(block_size, pattern_length - start)
    prefix = left(full_text, start)
    suffix = right(full_text, pattern_length - start - span)
    return explode_range(
        variants, "block", lit(0), floor((pattern_length - 1) / block_size).cast("int")
    ).select(
        node_col,
        _hash_128(*within, pattern_length, start, prefix, suffix).alias("outside"),
        substring(full_text, start + 1, span - num_inserted).alias("inside"),
        span.alias("span"),
    )


def _hash_128(*cols: ColumnOrName) -> Column:
    """Return a 128-bit hash, since 64 bits would collide across billions of patterns."""
    return struct(*(xxhash64(lit(half), *cols).alias(half) for half in ("high", "low")))
