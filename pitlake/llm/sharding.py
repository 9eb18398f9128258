"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing its id with the record's key, and the record goes to the highest-scoring shard. Scores
are independent across shards, so adding a shard or raising its weight only moves records into that shard, and removing
a shard only moves its own records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.operators.running import ordered_groups, running_sum


def compute_shard_id(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard id. Shard ``i`` gets keys in proportion to ``weights[i]``; weight 0 disables it.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a valid key.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard_id: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard_id), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (weight / -F.ln(uniform)).alias("score"), shard_id.alias("shard")
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. ``slot`` is the zero-based row number in the shard, by key.

    Null keys sort first, ties are broken by a content hash, and duplicate rows get consecutive slots.
    Numbering a large shard is split across multiple tasks.
    """
    keyed_df = _with_shard_keys(df, weights, key_col).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = ordered_groups(keyed_df, ["shard"], ["key", "content", "copy"]).scan(
        count=running_sum(F.lit(1))
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("count") - 1)
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, weights: Sequence[float], output_dir: str, key_col: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Each file holds a sorted key range."""
    partitioned_df = _with_shard_keys(df, weights, key_col).repartitionByRange(
        "shard", "key", "content"
    )
    output_df = partitioned_df.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")
    output_df.sortWithinPartitions("shard", key_col).write.partitionBy("shard").parquet(
        output_dir
    )


def find_shard_reassignments(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key_col: str = "doc_id",
) -> DataFrame:
    """Return the keys that move to another shard under the new weights, with ``from_shard`` and ``to_shard``."""
    shard_cols = compute_shard_id(F.col(key_col), old_weights).alias(
        "from_shard"
    ), compute_shard_id(F.col(key_col), new_weights).alias("to_shard")
    return df.select(key_col, *shard_cols).filter("from_shard != to_shard")


def _with_shard_keys(
    df: DataFrame, weights: Sequence[float], key_col: str
) -> DataFrame:
    return df.select(
        F.struct("*").alias("row"),
        compute_shard_id(F.col(key_col), weights).alias("shard"),
        F.col(key_col).alias("key"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
    )
