"""Bloom filter pruning: identify the rows that cannot match a set of keys, without shuffling them.

The keys are hashed into a fixed-size Bloom filter, which is broadcast as a table of 64-bit words. It has false
positives but no false negatives, so an exact match must follow. More keys only raise the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.session import is_broadcastable

_WORD_BITS = 19
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that may match ``keys`` on its columns and the rest. Matching is null-safe."""
    return split_by_key_hashes(df, keys.columns, keys.select(F.xxhash64(*keys.columns)))


def split_by_key_hashes(
    df: DataFrame, columns: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_by_bloom_filter``, but take the keys as a single column of ``xxhash64`` hashes.

    If ``df`` is small enough to broadcast, all of its rows are returned as possible matches.
    """
    if is_broadcastable(df):
        return df, df.limit(0)
    word_index, bitmask = _get_bloom_position(F.col("_hash"))
    bloom_filter = F.broadcast(
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    word_index, bitmask = _get_bloom_position(F.xxhash64(*columns))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _get_bloom_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the word index (from the hash's high bits) and bitmask (one bit per 6-bit chunk of its low bits)."""
    one = F.lit(1).cast("bigint")
    bitmask = F.lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", one, position))
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS), bitmask
