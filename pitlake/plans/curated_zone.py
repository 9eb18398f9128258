"""Stage three: merge the change feeds into the stored star schema."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame

from pitlake.operators.change_capture import get_current_versions, get_rejected_changes
from pitlake.plans.star import STAR_TABLES, StarTable
from pitlake.session import map_concurrently
from pitlake.sources.zones import StreamSource, Zone
from pitlake.streaming.flows import (
    Flow,
    run_until_caught_up,
    merge_history,
    merge_latest,
)


def load_curated_zone(raw: StreamSource, curated: Zone) -> None:
    """Apply all unprocessed feed rows to the dimension and fact tables, then stop."""
    run_until_caught_up(
        *(
            build_star_flow(raw.stream(target.feed), curated, target)
            for target in STAR_TABLES
        )
    )


def build_star_flow(feed: DataFrame, curated: Zone, target: StarTable) -> Flow:
    """Build the streaming flow that keeps one star schema table up to date with its change feed."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        merge_feed_batch(batch, curated, target, load_id)

    return Flow(feed, curated.table(target.table), process_batch)


def merge_feed_batch(
    feed_rows: DataFrame, curated: Zone, target: StarTable, load_id: str | None = None
) -> None:
    """Upsert a batch of feed rows, routing those without a key or sequence value to the rejects table.

    Nothing is deleted, and late-arriving rows are always accepted. The resulting table is the same
    regardless of how the feed is batched, ordered or replayed.
    """
    merge = merge_history if target.keeps_history else merge_latest
    writes = [
        partial(
            merge, curated.table(target.table), target.changes(feed_rows), target.order
        ),
        partial(set_aside_rejects, feed_rows, curated, target, load_id),
    ]
    map_concurrently(curated.spark, call, writes)


def set_aside_rejects(
    feed_rows: DataFrame, curated: Zone, target: StarTable, load_id: str | None = None
) -> None:
    """Append rows that cannot be merged to the target's rejects table, with all columns and the rejection reason."""
    rejects = get_rejected_changes(target.changes(feed_rows), target.order)
    curated.table(target.rejects).append(
        rejects.withColumnRenamed(target.loaded_at, "load_date_time"), load_id
    )


def read_current(curated: Zone, target: StarTable) -> DataFrame:
    """Read all rows of a fact table, or the current versions of a dimension table."""
    table = curated.table(target.table)
    table.require_settled()
    return get_current_versions(table.read()) if target.keeps_history else table.read()
