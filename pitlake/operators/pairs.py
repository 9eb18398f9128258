"""Pair generation within groups, for reports whose output is the pairs themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.operators.joins import lookup
from pitlake.scratch import materialize


def generate_pairs_within_groups(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_rows: int = 500
) -> DataFrame:
    """Return the keys and each pair of rows in a group as structs ``a`` and ``b``, with ``a < b`` on ``member_col``.

    Groups with more than ``tile_rows`` rows are hashed into tiles, and each pair of tiles gets its own
    self-join key, so no single task has to hold a large group or generate all of its pairs.
    """
    df = materialize(df)
    value_columns = [name for name in df.columns if name not in keys]
    large_groups = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    tiled = lookup(df, large_groups, keys, "left").select(
        *keys,
        F.struct(*value_columns).alias("row"),
        F.pmod(F.xxhash64(member_col), num_tiles).alias("own_tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other_tile"),
    )
    left = tiled.toDF(*keys, "a", "_tile_a", "_tile_b")
    right = tiled.toDF(*keys, "b", "_tile_b", "_tile_a")
    pairs = left.join(right, [*keys, "_tile_a", "_tile_b"])
    return pairs.filter(F.col("a")[member_col] < F.col("b")[member_col]).select(
        *keys, "a", "b"
    )
