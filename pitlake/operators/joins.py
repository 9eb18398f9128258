"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COL = "_key_hash"


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator
    relies on its partitioning. A side that was just aggregated by the join key breaks the first condition,
    so a hot key ends up in a single task. Adding the key's hash to the join keys forces a separate shuffle
    on both sides. Spark still broadcasts a side that is below the broadcast threshold.
    """
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn(_KEY_HASH_COL, key_hash)
    right = table.withColumn(_KEY_HASH_COL, key_hash)
    return left.join(right, [_KEY_HASH_COL, *keys], how).drop(_KEY_HASH_COL)


def null_safe_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` in which null keys match each other. Supports only inner and left join types."""
    key_struct = F.struct(*keys)
    left = rows.withColumn("_key", key_struct)
    right = table.withColumn("_key", key_struct).drop(*keys)
    return lookup(left, right, ["_key"], how).drop("_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
