"""Build the latest state (SCD type 1) or history (SCD type 2) from a full-row change data capture feed.

Conflicting rows are ranked by a total order, so every result depends only on the *set* of changes and is
unaffected by arrival order, batch boundaries or duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pitlake.operators.joins import lookup
from pitlake.operators.running import (
    OrderedGroups,
    find_hot_keys,
    ordered_groups,
    previous_value,
    run_number,
)
from pitlake.operators.sieve import split_by_bloom_filter
from pitlake.operators.top import get_first_per_group
from pitlake.session import is_broadcastable

START_AT = "__start_at"
END_AT = "__end_at"


@dataclass(frozen=True)
class ChangeOrdering:
    """The key columns that identify a record and the sort order that determines its latest change.

    The highest ``sequence_by`` value takes precedence. Ties are broken by the ``tie_break`` columns, then by
    the remaining columns in table order, highest first. Nulls rank lowest.
    """

    keys: tuple[str, ...]
    sequence_by: str
    tie_break: tuple[str, ...] = ()

    def ranking(self, columns: Sequence[str]) -> list[str]:
        leading_cols = [self.sequence_by, *self.tie_break]
        excluded_cols = {name.lower() for name in (*self.keys, *leading_cols)}
        return leading_cols + [
            name for name in columns if name.lower() not in excluded_cols
        ]


def reject_reason(ordering: ChangeOrdering) -> Column:
    """Return the reason a change cannot be merged (``null_key`` or ``null_sequence``), or null if it is valid."""
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in ordering.keys))
    return F.when(has_null_key, "null_key").when(
        F.isnull(ordering.sequence_by), "null_sequence"
    )


def get_rejected_changes(changes: DataFrame, ordering: ChangeOrdering) -> DataFrame:
    """Return the changes excluded from every merge, with a ``reason`` column."""
    return changes.filter(f"NOT ({_is_mergeable_sql(ordering)})").withColumn(
        "reason", reject_reason(ordering)
    )


def get_valid_changes(changes: DataFrame, ordering: ChangeOrdering) -> DataFrame:
    """Return the changes with non-null key and sequence values."""
    return changes.filter(_is_mergeable_sql(ordering))


def get_latest_state(
    changes: DataFrame,
    ordering: ChangeOrdering,
    keep: Sequence[str] | None = None,
    gather: bool = False,
) -> DataFrame:
    """Return the latest row for each key. Rows are replaced in full, so a newer null overwrites an older value.

    With ``keep``, only the keys and those columns are returned. Columns ranked after the last of them
    cannot affect the result, so they are pruned from the scan and the shuffle.

    With ``gather``, rows are co-located by the first key column, which greatly improves compression in this
    shuffle and downstream. ``changes`` is then read three times in order to deduplicate hot keys first.
    """
    return _get_latest_per_group(changes, ordering, ordering.keys, keep, gather)


def deduplicate_by_sequence(
    changes: DataFrame,
    ordering: ChangeOrdering,
    keep: Sequence[str] | None = None,
    gather: bool = False,
) -> DataFrame:
    """Return the top-ranked row per key and sequence value. See ``get_latest_state`` for ``keep`` and ``gather``."""
    return _get_latest_per_group(
        changes, ordering, (*ordering.keys, ordering.sequence_by), keep, gather
    )


def build_full_history(
    changes: DataFrame, ordering: ChangeOrdering, keep: Sequence[str] | None = None
) -> DataFrame:
    """Build one version per key and sequence value, valid from ``__start_at`` until ``__end_at`` (exclusive)."""
    return _group_newest_first(changes, ordering, keep).scan(
        **{END_AT: previous_value(F.col(START_AT))}
    )


def build_scd2_history(
    changes: DataFrame,
    ordering: ChangeOrdering,
    tracked_cols: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Build an SCD type 2 history that starts a new version only when a column in ``tracked_cols`` changes.

    Untracked columns take their values from the version's first row. ``count_col`` names an optional column for
    the number of sequence values each version spans. ``changes`` must contain every change for a key: a
    late-arriving change can split a version, which cannot be determined from the collapsed history alone.
    """
    states = _group_newest_first(changes, ordering).scan(
        _run=run_number(F.struct(*tracked_cols)), _next=previous_value(F.col(START_AT))
    )
    versions = states.groupBy(*ordering.keys, "_run").agg(
        F.min_by(
            F.struct(START_AT, *ordering.ranking(changes.columns)), START_AT
        ).alias("_first"),
        F.max_by("_next", START_AT).alias(END_AT),
        F.count("*").alias("_count"),
    )
    extra_cols = [F.col("_count").alias(count_col)] if count_col else []
    return versions.select("*", "_first.*").select(
        *changes.columns, START_AT, END_AT, *extra_cols
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(F.isnull(END_AT))


def get_versions_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the version of ``history`` valid for each distinct key and ``date_col`` value in ``df``.

    Join the result back with an equi-join. A range join would compare every row of a key with each of its
    versions; here dates and versions are sorted together, with at most two rows per key and calendar day.
    """
    key_dates = df.select(*keys, date_col).dropna().distinct()
    return _join_as_of_by_window(key_dates, history, keys, date_col).filter(
        F.isnotnull(START_AT)
    )


def join_as_of(df: DataFrame, history: DataFrame, key: str, date_col: str) -> DataFrame:
    """Left join each row to the version of ``history`` valid on its ``date_col``, with nulls if there is none.

    Rows with regular keys are sorted together with their versions in a single shuffle. Rows with hot keys
    are joined to the output of ``get_versions_as_of``. ``df`` is read several times.
    """

    def join_versions(left_df: DataFrame, versions: DataFrame) -> DataFrame:
        return lookup(
            left_df,
            get_versions_as_of(left_df, versions, [key], date_col),
            [key, date_col],
            "left",
        )

    if is_broadcastable(df):
        return join_versions(df, history)
    hot_keys = find_hot_keys(df, key)
    hot_df, regular_df = split_by_bloom_filter(df, hot_keys)
    return _join_as_of_by_window(regular_df, history, [key], date_col).unionByName(
        join_versions(hot_df, split_by_bloom_filter(history, hot_keys)[0])
    )


def _join_as_of_by_window(
    df: DataFrame, history: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    version_struct = F.struct(
        *[name for name in history.columns if name not in keys]
    ).alias("_opened")
    version_starts = history.dropna(subset=list(keys)).select(
        *keys, F.col(START_AT).alias(date_col), version_struct
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, F.isnull("_opened"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_at = F.col("_version")[END_AT]
    return (
        df.sortWithinPartitions(*keys, date_col)
        .unionByName(version_starts, allowMissingColumns=True)
        .withColumn(
            "_version", F.last("_opened", ignorenulls=True).over(running_window)
        )
        .filter("_opened IS NULL")
        .withColumn(
            "_version",
            F.when(end_at.isNull() | (F.col(date_col) < end_at), F.col("_version")),
        )
        .select(*df.columns, "_version.*")
    )


def _is_mergeable_sql(ordering: ChangeOrdering) -> str:
    return " AND ".join(
        f"`{name}` IS NOT NULL" for name in (*ordering.keys, ordering.sequence_by)
    )


def _get_latest_per_group(
    changes: DataFrame,
    ordering: ChangeOrdering,
    group_cols: Sequence[str],
    keep: Sequence[str] | None,
    gather: bool,
) -> DataFrame:
    ranking_cols = ordering.ranking(changes.columns)
    if keep is not None:
        keep = [name for name in keep if name not in group_cols]
        ranking_cols = ranking_cols[: max(map(ranking_cols.index, keep), default=0) + 1]
    valid_df = get_valid_changes(changes, ordering)
    sort_order = [F.desc(name) for name in ranking_cols]
    if gather and len(group_cols) > 1 and not is_broadcastable(valid_df):
        hot_df, regular_df = split_by_bloom_filter(
            valid_df, find_hot_keys(valid_df, group_cols[0])
        )
        valid_df = regular_df.sortWithinPartitions(*group_cols).union(
            get_first_per_group(hot_df, group_cols, sort_order)
        )
        valid_df = valid_df.repartition(group_cols[0])
    latest_df = get_first_per_group(valid_df, group_cols, sort_order)
    return latest_df if keep is None else latest_df.select(*group_cols, *keep)


def _group_newest_first(
    changes: DataFrame, ordering: ChangeOrdering, keep: Sequence[str] | None = None
) -> OrderedGroups:
    """Group states by key, newest first. A date sequence allows one row per key per day; others may have hot keys."""
    is_date_sequence = (
        changes.select(ordering.sequence_by).schema[0].dataType == DateType()
    )
    states = deduplicate_by_sequence(
        changes, ordering, keep, gather=is_date_sequence
    ).withColumn(START_AT, F.col(ordering.sequence_by))
    group_factory = OrderedGroups if is_date_sequence else ordered_groups
    return group_factory(states, ordering.keys, [START_AT], descending=True)
