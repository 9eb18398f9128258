"""DataFrame helpers shared by the corpus operators.

Operators reduce texts to narrow intermediate results, shuffle only those, and join them back to the texts at the end.
The document key is ``doc_id`` plus ``text_hash``, so null or duplicate ids cannot cause documents to be mismatched.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlake.scratch import materialize

# Session config: tables larger than this are shuffled instead of broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.pitlake.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
_MAX_COMPRESSION, _ROW_OVERHEAD = 64, 32

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


def doc_key_exprs() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at about ``TEXT_BATCH_BYTES``, unless its limit is already lower.

    A task holds several off-heap copies of a batch, and Spark's default allows 64 MB for each. The previous value
    cannot be restored here, because Spark only reads the setting when a job runs.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > TEXT_BATCH_BYTES
    ):
        spark.conf.set(BATCH_BYTES_SETTING, TEXT_BATCH_BYTES)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small enough.

    Otherwise the join reads it directly from a shuffle, which lets adaptive query execution split skewed partitions.
    """
    return broadcast_if_small(materialize(df))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to an already materialized DataFrame if it is within the broadcast size limit."""
    max_bytes = get_max_broadcast_bytes(materialized_df.sparkSession)
    size_bytes = int(
        str(materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    # Use the file size, unless compression could hide that the data exceeds the limit.
    if size_bytes <= max_bytes < size_bytes * _MAX_COMPRESSION:
        size_bytes = materialized_df.agg(
            F.zeroifnull(
                F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD)
            )
        ).first()[0]
    return F.broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df


def join_on_doc_key(
    df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, which must have at most one row per document key, to ``df``. Null ids match each other."""
    right_df = prepare_join_side(
        results_df.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("_id")) & (
        F.col("text_hash") == F.col("_hash")
    )
    return df.join(right_df, join_condition, how).drop("_id", "_hash")


def filter_by_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the rows of ``docs`` whose document key is (``left_semi``) or is not (``left_anti``) in ``keys_df``."""
    keyed_df = docs.select(F.struct("*").alias("row"), *doc_key_exprs())
    return join_on_doc_key(keyed_df, keys_df.select(DOC_KEY_COLUMNS), how).select(
        "row.*"
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent or overlapping ``[start, end)`` spans. Each ``keys`` group must lie within one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = spans.distinct().withColumn(
        "_island", F.count_if(F.col("start") > max_previous_end).over(window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return islands.groupBy(*keys, "_island").agg(*bounds, *aggregates).drop("_island")


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return each document key with its merged, sorted ``spans`` and the number of words ``covered`` by them."""
    return (
        merge_spans(spans.select(*DOC_KEY_COLUMNS, "start", "end"), DOC_KEY_COLUMNS)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("covered"),
        )
    )
