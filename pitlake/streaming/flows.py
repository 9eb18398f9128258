"""Flows: streaming queries that write to tables, each with its own checkpoint.

Structured Streaming replays the last micro-batch after an interruption. Every flow here is idempotent,
so each input row takes effect exactly once.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlake.locations import Location
from pitlake.operators.change_capture import (
    END_AT,
    ChangeOrdering,
    get_valid_changes,
    build_full_history,
    get_latest_state,
)
from pitlake.operators.conform import conform_to_schema
from pitlake.operators.joins import lookup, null_safe_lookup
from pitlake.operators.sieve import split_by_bloom_filter
from pitlake.scratch import materialize
from pitlake.session import releasing_shuffles, session_settings
from pitlake.sources.tables import Table


@dataclass(frozen=True)
class Flow:
    """A streaming source, the target table that holds its checkpoint, and a micro-batch handler.

    ``apply`` receives the micro-batch and a load ID that is stable across replays. Flows with the same
    target table need distinct names. ``settings`` apply to this stream only.
    """

    source: DataFrame
    target: Table
    apply: Callable[[DataFrame, str], None]
    name: str = "main"
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self) -> StreamingQuery:
        """Start a query that processes all currently available data and then stops."""
        writer = (
            self.source.writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, f"{self.name}-{batch_id:08d}"
                )
            )
            .option("checkpointLocation", self.target.checkpoint(self.name))
            .queryName(f"{self.target.name}:{self.name}")
            .trigger(availableNow=True)
        )
        # A query copies the session's settings when it starts.
        with session_settings(self.source.sparkSession, self.settings):
            return writer.start()


def run_until_caught_up(*flows: Flow) -> None:
    """Run flows concurrently until all have caught up. A failed flow does not block the others."""
    spark = flows[0].source.sparkSession
    queries = []
    errors = []
    with session_settings(spark, _get_file_stream_settings(spark)), releasing_shuffles(
        spark
    ), ExitStack() as stack:
        for flow in flows:
            queries.append(flow.start())
            stack.callback(queries[-1].stop)
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                errors.append(error)
    if errors:
        raise errors[0]


def build_append_flow(
    source: DataFrame, target: Table, name: str = Flow.name, **options
) -> Flow:
    """Build a flow that appends every row of ``source``. ``options`` are passed through to ``Flow``."""
    state_dir = Location(target.spark, target.checkpoint(name)) / "state"

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if not target.append(batch_df, load_id) and state_dir.exists():
            # Force evaluation: a stateful source commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return Flow(source, target, process_batch, name, **options)


def build_deduplication_flow(
    source: DataFrame, target: Table, load_time_col: str, **options
) -> Flow:
    """Build a flow that appends each distinct row of ``source`` once, however late its duplicates arrive.

    Batches are deduplicated against the target table, so there is no growing streaming state and no
    watermark to drop late rows. Only existing rows within the batch's ``load_time_col`` range can be
    duplicates, and Parquet statistics let the scan skip the rest.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        incoming_df = conform_to_schema(batch_df, target.spec.schema)
        new_df = incoming_df.distinct()
        if not target.is_empty():
            existing_df = target.read().filter(
                build_time_range_filter(batch_df, load_time_col)
                | F.isnull(load_time_col)
            )
            new_df = null_safe_lookup(
                new_df,
                split_by_bloom_filter(existing_df, incoming_df)[0],
                new_df.columns,
                "left_anti",
            )
        target.append(new_df, load_id)

    return Flow(source, target, process_batch, **options)


def build_time_range_filter(batch_df: DataFrame, timestamp_col: str) -> Column:
    """Build a predicate, eligible for pushdown, covering the min/max range of ``timestamp_col`` in ``batch_df``."""
    micros = F.unix_micros(timestamp_col)
    bounds = batch_df.agg(F.min(micros), F.max(micros)).first()
    return F.col(timestamp_col).between(
        *[F.timestamp_micros(F.lit(bound)) for bound in bounds]
    )


def build_upsert_flow(
    source: DataFrame, target: Table, ordering: ChangeOrdering, **options
) -> Flow:
    """Build a flow that upserts the latest record for each key in ``source``."""
    return Flow(
        source,
        target,
        lambda batch_df, _: merge_latest(target, batch_df, ordering),
        **options,
    )


def merge_latest(
    target: Table, changes_df: DataFrame, ordering: ChangeOrdering
) -> None:
    """Upsert ``changes_df`` into a latest-state table. An older row never overwrites a newer one."""
    changes_df = conform_to_schema(changes_df, target.spec.schema)
    keys_df = get_valid_changes(changes_df, ordering).select(*ordering.keys)
    target.merge_keys(
        keys_df,
        lambda existing_df: get_latest_state(
            changes_df.unionByName(existing_df), ordering, gather=True
        ),
    )


def merge_history(
    target: Table, changes_df: DataFrame, ordering: ChangeOrdering
) -> None:
    """Merge ``changes_df`` into an SCD Type 2 history table, inserting late-arriving changes in sequence order.

    A version that ended before its key's earliest incoming change cannot be affected. Parquet statistics
    let the scan skip files whose versions all ended before the earliest change in the batch.
    """

    def get_affected_versions() -> DataFrame:
        first_changes_df = (
            get_valid_changes(changes_df, ordering)
            .groupBy(*ordering.keys)
            .agg(F.min(ordering.sequence_by).alias("_first"))
        )
        first_changes_df = materialize(first_changes_df)
        min_sequence = first_changes_df.agg(F.min("_first")).scalar()
        candidates_df, _ = split_by_bloom_filter(
            target.read().filter(F.isnull(END_AT) | (F.col(END_AT) > min_sequence)),
            first_changes_df.drop("_first"),
        )
        return (
            lookup(candidates_df, first_changes_df, ordering.keys)
            .filter(f"{END_AT} IS NULL OR {END_AT} > _first")
            .drop("_first")
        )

    target.merge(
        get_affected_versions,
        lambda existing_df: build_full_history(
            changes_df.union(existing_df.select(changes_df.columns)), ordering
        ),
    )


def _get_file_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults tuned for streaming many small files, omitting any the session already sets."""
    defaults = {
        # By default, Spark lists each file of a batch in a separate task, up to 10,000 tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # The default open cost of 4 MB per file would limit each task to 32 small documents.
        "spark.sql.files.openCostInBytes": "65536",
        # Feed rows take over ten times their on-disk size in memory, so sorting the default 128 MB would spill.
        "spark.sql.files.maxPartitionBytes": "16m",
        # Parquet keeps no min/max statistics for the default INT96 timestamps.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
