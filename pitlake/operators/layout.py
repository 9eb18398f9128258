"""Clustering data before a write so that readers can skip files and row groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``columns`` and sort within each partition, nulls first.

    A row hash is appended to the range key so that a skewed value can span adjacent partitions.
    If ``num_files`` is omitted, adaptive query execution sizes the partitions.
    """
    range_keys = [*columns, F.xxhash64(*df.columns)]
    partitioned = (
        df.repartitionByRange(num_files, *range_keys)
        if num_files
        else df.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*columns)
