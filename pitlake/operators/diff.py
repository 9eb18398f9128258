"""Compute the row-level diff between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key that was inserted, deleted or updated in ``value_cols``. Comparisons are null-safe.

    The output has the keys, ``change_type`` and each value column prefixed with ``old_`` and ``new_``.
    """

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*value_cols).alias(side)
        )

    changed_df = (
        pack_structs(old_df, "old")
        .join(pack_structs(new_df, "new"), "key", "full")
        .filter("NOT old <=> new")
    )
    return changed_df.selectExpr(
        "key.*",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        *[
            f"{side}.`{name}` AS `{side}_{name}`"
            for name in value_cols
            for side in ("old", "new")
        ],
    )
