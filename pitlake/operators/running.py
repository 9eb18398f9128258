"""Running aggregates over ordered groups of any size.

A window function processes an entire group in one task. To handle skew, oversized (hot) groups are
range-partitioned into slices. Each slice is scanned independently, and the accumulated state of the
preceding slices is then merged into its rows. All other groups use a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitlake.scratch import materialize
from pitlake.session import releasing_shuffles, session_settings, get_shuffle_partitions

# Session config: groups with at most this many rows are never split.
MIN_HOT_ROWS_SETTING = "spark.pitlake.minHotGroupRows"
_DEFAULT_MIN_HOT_ROWS = "20000"
_MAX_HOT_GROUPS = 10_000
_BLOCKS_PER_PARTITION = 8

_SLICE = "_slice"
_BLOCK = "_block"
_GROUP = "_group"
_STATE = "_state"
_EARLIER = "_earlier"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per slice and then merged.

    ``within`` computes the state at each row of a window. ``combine`` merges the final state of a range of
    rows with a state from the range immediately after it. ``finish`` converts a state to the output value.
    """

    within: Callable[[WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda state: state


def running_sum(value: Column) -> RunningAggregate:
    """Sum ``value`` up to and including the current row. ``value`` must not be null."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_with_cumulative_frame(window)),
        lambda earlier, later: earlier + later,
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(
        lambda window: F.max(value).over(_with_cumulative_frame(window)), F.greatest
    )


def trailing_values(value: Column, count: int) -> RunningAggregate:
    """Collect ``value`` from the last ``count`` rows, including the current row. ``value`` must not be null."""

    def combine(earlier: Column, later: Column) -> Column:
        combined = F.concat(earlier, later)
        return F.slice(
            combined, F.greatest(F.size(combined) - count + 1, F.lit(1)), count
        )

    return RunningAggregate(
        lambda window: F.collect_list(value).over(window.rowsBetween(1 - count, 0)),
        combine,
    )


def previous_value(value: Column) -> RunningAggregate:
    """Return ``value`` from the previous row, or null for the first row of a group."""

    def compute_state(window: WindowSpec) -> Column:
        value_struct = F.struct(value.alias("value"))
        return F.struct(
            value_struct.alias("last"), F.lag(value_struct).over(window).alias("before")
        )

    def combine(earlier: Column, later: Column) -> Column:
        return later.withField("before", F.coalesce(later["before"], earlier["last"]))

    return RunningAggregate(
        compute_state, combine, lambda state: state["before"]["value"]
    )


def run_number(value: Column) -> RunningAggregate:
    """Number each run of consecutive equal values, starting at 1. The comparison is null-safe."""

    def compute_state(window: WindowSpec) -> Column:
        value_struct = F.struct(value.alias("value"))
        is_run_start = ~value_struct.eqNullSafe(F.lag(value_struct).over(window))
        return F.struct(
            F.first(value_struct).over(_with_cumulative_frame(window)).alias("first"),
            value_struct.alias("last"),
            F.sum(is_run_start.cast("bigint"))
            .over(_with_cumulative_frame(window))
            .alias("runs"),
        )

    def combine(earlier: Column, later: Column) -> Column:
        spans_boundary = (earlier["last"] == later["first"]).cast("bigint")
        run_count = earlier["runs"] + later["runs"] - spans_boundary
        return later.withField("first", earlier["first"]).withField("runs", run_count)

    return RunningAggregate(compute_state, combine, lambda state: state["runs"])


def sum_preceding(weight: Column, rank_by: Column) -> RunningAggregate:
    """Sum ``weight`` over the preceding rows, excluding those tied with the current row on ``rank_by``.

    ``rank_by`` must be the first sort key. With a weight of 1, the result is the row's rank minus one.
    """

    def compute_state(window: WindowSpec) -> Column:
        rank_struct = F.struct(rank_by.alias("value"))
        preceding_sum = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sum_at_rank_start = F.when(
            rank_struct != F.lag(rank_struct).over(window), preceding_sum
        )
        return F.struct(
            rank_struct.alias("last"),
            F.sum(weight).over(_with_cumulative_frame(window)).alias("total"),
            F.zeroifnull(
                F.last(sum_at_rank_start, ignorenulls=True).over(
                    _with_cumulative_frame(window)
                )
            ).alias("ahead"),
        )

    def combine(earlier: Column, later: Column) -> Column:
        is_tied = earlier["last"] == later["last"]
        preceding_sum = F.when(is_tied, earlier["ahead"]).otherwise(
            earlier["total"] + later["ahead"]
        )
        return later.withField("total", earlier["total"] + later["total"]).withField(
            "ahead", preceding_sum
        )

    return RunningAggregate(compute_state, combine, lambda state: state["ahead"])


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must have no ties within a group.

    Instantiate directly only when group sizes are bounded; otherwise use ``ordered_groups``.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    def reversed(self) -> OrderedGroups:
        """Return the same groups and slices in reverse sort order."""
        rows = (
            self.rows.withColumn(_SLICE, -F.col(_SLICE))
            if _SLICE in self.rows.columns
            else self.rows
        )
        return replace(self, rows=rows, descending=not self.descending)

    @contextmanager
    def pinned(self, member_col: str) -> Iterator[Callable[[DataFrame], OrderedGroups]]:
        """Cache the rows with a fixed partitioning for repeated scans with updated per-member values.

        Yields a function that joins a DataFrame, unique on ``member_col``, to the rows. Groups that share
        members are co-located in the same blocks, so only one value per member and block is shuffled.
        """
        spark = self.rows.sparkSession
        columns = [name for name in (*self.keys, _SLICE) if name in self.rows.columns]
        # Adaptive query execution does not coalesce the small partitions of a cached plan.
        num_partitions = min(
            get_shuffle_partitions(spark),
            1 + self.rows.count() // get_min_hot_rows(spark),
        )
        with_min_hash = self.rows.withColumn(
            _BLOCK, F.min(F.xxhash64(member_col)).over(Window.partitionBy(*columns))
        )
        partitioned = with_min_hash.repartitionByRange(
            _BLOCKS_PER_PARTITION * num_partitions, _BLOCK, *columns
        )
        blocks = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
        member_blocks = materialize(
            blocks.select(member_col, _BLOCK).distinct()
        ).repartition(num_partitions, member_col)
        member_blocks = member_blocks.sortWithinPartitions(_BLOCK, member_col).persist()
        # The hash join preserves this order, so scans do not need to sort.
        rows = blocks.repartition(num_partitions, _BLOCK).sortWithinPartitions(
            _BLOCK, *columns, *self._ordering()
        )
        rows = rows.persist()

        def join_values(values: DataFrame) -> OrderedGroups:
            block_values = member_blocks.join(
                values.repartition(num_partitions, member_col).hint("shuffle_hash"),
                member_col,
            )
            block_values = block_values.repartition(num_partitions, _BLOCK)
            return replace(
                self,
                rows=rows.join(
                    block_values.hint("shuffle_hash"), [_BLOCK, member_col], "left"
                ),
            )

        settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        try:
            with session_settings(spark, settings), releasing_shuffles(spark):
                yield join_values
        finally:
            rows.unpersist()
            member_blocks.unpersist()

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        if _SLICE not in self.rows.columns:
            window = self._window()
            return self.rows.withColumns(
                {
                    name: agg.finish(agg.within(window))
                    for name, agg in aggregates.items()
                }
            )

        def combine(earlier: Column, later: Column) -> Column:
            states = [
                agg.combine(earlier[name], later[name]).alias(name)
                for name, agg in aggregates.items()
            ]
            return F.when(earlier.isNull(), later).otherwise(F.struct(*states))

        window = self._window(_SLICE)
        states = F.struct(
            *[agg.within(window).alias(name) for name, agg in aggregates.items()]
        )
        local_states = self.rows.withColumns(
            {_STATE: states, _GROUP: F.struct(_SLICE, *self.keys)}
        )
        slice_ends = (
            local_states.filter(F.col(_SLICE).isNotNull())
            .withColumn("_is_last", F.lead(_SLICE).over(window).isNull())
            .filter("_is_last")
        )
        # Safe to broadcast: one row per slice of a hot group, and ``ordered_groups`` bounds the number of both.
        prefix_states = F.broadcast(self._states_before(slice_ends, combine))
        merged = local_states.join(prefix_states, _GROUP, "left").withColumn(
            _STATE, combine(F.col(_EARLIER), F.col(_STATE))
        )
        output_columns = {
            name: agg.finish(F.col(_STATE)[name]) for name, agg in aggregates.items()
        }
        return merged.withColumns(output_columns).drop(_SLICE, _GROUP, _STATE, _EARLIER)

    def _ordering(self) -> list[Column]:
        return [F.desc(name) if self.descending else F.asc(name) for name in self.order]

    def _sliced(self, num_slices: float) -> OrderedGroups:
        """Assign slice IDs by range partition, materializing them because the bounds come from a random sample."""
        partitioned = self.rows.repartitionByRange(
            max(1, math.ceil(num_slices)), *self.keys, *self._ordering()
        )
        return replace(
            self,
            rows=materialize(partitioned.withColumn(_SLICE, F.spark_partition_id())),
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        block_keys = [_BLOCK] if _BLOCK in self.rows.columns else []
        return Window.partitionBy(*block_keys, *self.keys, *extra_keys).orderBy(
            *self._ordering()
        )

    def _states_before(
        self, slice_ends: DataFrame, combine: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Return, for each slice of a group, the combined state of all preceding slices."""
        null_state = F.lit(None).cast(slice_ends.schema[_STATE].dataType.simpleString())
        end_states = F.collect_list(F.struct(_SLICE, _GROUP, _STATE))
        groups = slice_ends.groupBy(*self.keys).agg(
            F.array_sort(
                end_states, lambda left, right: left[_SLICE] - right[_SLICE]
            ).alias("ends")
        )
        prefix_states = F.aggregate(
            F.col("ends")[_STATE],
            F.array(null_state),
            lambda acc, state: F.array_append(
                acc, combine(F.element_at(acc, -1), state)
            ),
        )
        group_prefixes = groups.select(
            F.col("ends")[_GROUP].alias(_GROUP), prefix_states.alias(_EARLIER)
        )
        return group_prefixes.select(F.inline(F.arrays_zip(_GROUP, _EARLIER)))


def ordered_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False
) -> OrderedGroups:
    """Materialize ``rows`` and split every group larger than half a shuffle partition into slices.

    Regardless of input size, there are at most ``_MAX_HOT_GROUPS`` such groups and twice as many slices.
    If ``keys`` is empty, all rows form one group.
    """
    spark = rows.sparkSession
    groups = OrderedGroups(materialize(rows), keys, order, descending)
    sizes = groups.rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total_rows, max_group_size = sizes.selectExpr(
        "zeroifnull(sum(_rows))", "zeroifnull(max(_rows))"
    ).first()
    threshold = max(
        get_min_hot_rows(spark),
        total_rows / min(2 * get_shuffle_partitions(spark), _MAX_HOT_GROUPS),
    )
    if not keys:
        return groups._sliced(2 * total_rows / threshold)
    if max_group_size <= threshold:
        return groups

    hot_groups = materialize(sizes.filter(F.col("_rows") > threshold))
    hot_keys = F.broadcast(hot_groups.select(F.struct(*keys).alias(_GROUP)))
    keyed = groups.rows.withColumn(_GROUP, F.struct(*keys))
    hot_rows, regular_rows = (
        keyed.join(hot_keys, _GROUP, how).drop(_GROUP)
        for how in ("left_semi", "left_anti")
    )
    sliced = replace(groups, rows=hot_rows)._sliced(
        2 * hot_groups.agg(F.sum("_rows")).first()[0] / threshold
    )
    return replace(
        groups, rows=regular_rows.unionByName(sliced.rows, allowMissingColumns=True)
    )


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` whose row count exceeds the ``get_min_hot_rows`` threshold."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    return sizes.filter(F.col("_rows") > get_min_hot_rows(rows.sparkSession)).drop(
        "_rows"
    )


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group can always be processed in a single task."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, _DEFAULT_MIN_HOT_ROWS))


def _with_cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
