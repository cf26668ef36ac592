"""Bloom prefiltering to reduce a join's shuffle when the set of join keys is too large to broadcast.

Uses a blocked Bloom filter, in which each key sets a few bits of one 64-bit word; see Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters" (2007). The filter table has a bounded size and is always broadcast.
There are no false negatives. False positives increase as the filter fills, and the exact join has to drop them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The false positive rate is about 1% with two million keys and 20% with ten million.
FILTER_WORDS = 2**19


def _bloom_word_and_mask(column: str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(column)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (20, 26, 32)
    ]
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), mask1.bitwiseOR(mask2).bitwiseOR(
        mask3
    )


def bloom_prefilter(
    df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose ``column`` is in ``keys``, plus possible false positives, without shuffling ``df``.

    ``keys`` must have a single column of the same type as ``column``. ``how`` is the join type used against
    the filter; "left_anti" returns the exact complement.
    """
    word_index, mask = _bloom_word_and_mask(keys.columns[0])
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(column)
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how).drop("_word", "_bits")


def bloom_semi_join(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Perform an exact semi join, prefiltering on the first of ``key_cols`` to reduce the shuffle."""
    return bloom_prefilter(df, key_cols[0], keys.select(key_cols[0])).join(
        keys, list(key_cols), "left_semi"
    )


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Perform an exact anti join that shuffles keys but few full rows. Both inputs are scanned several times."""
    first_col, key_cols = key_cols[0], list(key_cols)
    candidates = bloom_prefilter(df, first_col, keys.select(first_col))
    if len(key_cols) == 1:
        candidates = bloom_prefilter(
            candidates,
            first_col,
            candidates.select(first_col).join(keys, key_cols, "left_anti"),
        )
    unmatched = candidates.join(
        bloom_prefilter(keys, first_col, candidates.select(first_col)),
        key_cols,
        "left_anti",
    )
    return unmatched.unionByName(
        bloom_prefilter(df, first_col, keys.select(first_col), "left_anti")
    )
