"""Data profiling for flat tables: per-column statistics and heavy hitters."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitlake.operators.joins import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus empty, padded and length statistics for strings.

    Columns of the same type are unpivoted together and counted by value, so each column is read once,
    no casts are needed, and string checks run once per distinct value.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)

    def compute_statistics(columns: list[str], is_string: bool) -> DataFrame:
        counts = (
            df.unpivot([], columns, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        # Add a zero count for each column so that it appears in the profile even if the table is empty.
        zero_counts = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(columns)).alias("column_name"), F.lit(0).alias("count")
        )
        statistics = [
            "sum(count) AS row_count",
            "sum(IF(value IS NULL, count, 0)) AS null_count",
            "count(value) AS distinct_count",
        ]
        if is_string:
            statistics += [
                "sum(IF(value = '', count, 0)) AS empty_count",
                "sum(IF(value != trim(value), count, 0)) AS padded_count",
                "max(length(value)) AS max_length",
            ]
        return (
            union_all([counts, zero_counts])
            .groupBy("column_name")
            .agg(*map(F.expr, statistics))
        )

    return union_all(
        compute_statistics(columns, dtype == StringType())
        for dtype, columns in columns_by_type.items()
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the non-null values of each string column that occur in at least a ``min_support`` fraction of rows.

    The first pass keeps ``1 / min_support`` counters per column (Karp, Shenker and Papadimitriou, 2003) and
    has no false negatives. The second pass counts only those candidates. Neither pass shuffles more than
    the counters, regardless of cardinality.
    """
    frequent_items = df.stat.freqItems(list(columns), min_support).first()
    candidates = df.select(
        *[
            F.when(
                F.col(name).isin([value for value in values if value is not None]),
                F.col(name),
            ).alias(name)
            for name, values in zip(columns, frequent_items)
        ]
    )
    # Non-candidate values are counted under null, so each column's counts sum to the table's row count.
    grouped = candidates.unpivot([], list(columns), "column_name", "key_value").groupBy(
        "column_name", "key_value"
    )
    total_rows = F.sum("rows_estimate").over(Window.partitionBy("column_name"))
    return (
        grouped.agg(F.count("*").alias("rows_estimate"))
        .withColumn("is_frequent", F.col("rows_estimate") / total_rows >= min_support)
        .filter("is_frequent AND key_value IS NOT NULL")
        .drop("is_frequent")
    )
