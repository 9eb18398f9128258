"""Data quality checks on the change feeds, showing per-load effects that the star schema does not retain.

Window functions here run over one row per key and load (or day), which bounds partition size even for skewed keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.conversions import normalize_text, utc_date
from pitlake.functions.results import POINTS_COL, POSITION_COL
from pitlake.operators.change_capture import get_valid_changes, deduplicate_by_sequence
from pitlake.operators.joins import null_safe_lookup
from pitlake.operators.running import ordered_groups, running_sum
from pitlake.plans.star import RESULTS, StarTable

_LINEAGE_COLUMNS = ("load_date_time", "refreshed_at", "source_file_load_date")
_CORRECTABLE_COLUMNS = {
    "position": POSITION_COL,
    "points": POINTS_COL,
    "team_id": "team_id",
    "race_date": "race_date",
}


def count_rejects_per_load(feed_df: DataFrame, rejects_df: DataFrame) -> DataFrame:
    """Count rows with a missing key or sequence value per load and reason, along with the load's total row count."""
    reject_counts_df = rejects_df.groupBy("load_date_time", "reason").agg(
        F.count("*").alias("rejected_rows")
    )
    load_counts_df = feed_df.groupBy("load_date_time").agg(
        F.count("*").alias("load_rows")
    )
    return null_safe_lookup(reject_counts_df, load_counts_df, ["load_date_time"])


def find_sequence_conflicts(feed_df: DataFrame, target: StarTable) -> DataFrame:
    """Return keys with conflicting rows at the same sequence value, where the merge relies on a tie-breaker."""
    changes_df = get_valid_changes(target.changes(feed_df), target.order)
    group_cols = [*target.order.keys, target.order.sequence_by]
    value_cols = [
        name
        for name in changes_df.columns
        if name not in (*group_cols, *_LINEAGE_COLUMNS)
    ]
    return (
        changes_df.groupBy(*group_cols, *value_cols)
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter("variant_count > 1")
        .withColumnRenamed(target.loaded_at, "load_date_time")
    )


def late_arrivals(feed_df: DataFrame, dimension: StarTable) -> DataFrame:
    """Report, per load, the new versions dated before one already loaded for their key, and the maximum days late."""
    keys = dimension.order.keys
    versions_df = (
        get_valid_changes(feed_df, dimension.order)
        .select(*keys, "race_date", "load_date_time")
        .distinct()
    )
    first_load = F.min("load_date_time").over(Window.partitionBy(*keys, "race_date"))
    # A key has at most one new date per calendar day, which bounds the size of the collected list.
    per_key_df = (
        versions_df.withColumn(
            "new_date",
            F.when(F.col("load_date_time") == first_load, F.col("race_date")),
        )
        .groupBy(*keys, "load_date_time")
        .agg(
            F.count("*").alias("versions"),
            F.collect_list("new_date").alias("new_dates"),
            F.max("race_date").alias("latest_date"),
        )
    )
    prior_loads_window = (
        Window.partitionBy(*keys)
        .orderBy("load_date_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_dates_df = per_key_df.withColumn(
        "known_until", F.max("latest_date").over(prior_loads_window)
    ).selectExpr("*", "filter(new_dates, day -> day < known_until) AS late_dates")
    return late_dates_df.groupBy("load_date_time").agg(
        F.sum("versions").alias("version_count"),
        F.expr("sum(versions - size(new_dates)) AS repeated_versions"),
        F.expr("sum(size(late_dates)) AS late_versions"),
        F.expr("count_if(size(late_dates) > 0) AS late_ids"),
        F.expr("max(datediff(known_until, array_min(late_dates))) AS max_days_late"),
    )


def flickers(feed_df: DataFrame, dimension: StarTable) -> DataFrame:
    """Return attribute values that change on one race date and revert on the next, which suggests a data error.

    Each one adds two spurious versions to a change-only SCD Type 2 history. ``kind`` is ``missing``,
    ``case_or_padding`` or ``other_value``. The window runs over one row per key and calendar day.
    """
    (key,) = dimension.order.keys
    attributes = [
        name
        for name in feed_df.columns
        if name not in (key, "race_date", *_LINEAGE_COLUMNS)
    ]
    date_window = Window.partitionBy(key).orderBy("race_date")
    state = F.struct(*attributes)
    adjacent_states_df = deduplicate_by_sequence(feed_df, dimension.order).select(
        F.col(key).alias("entity_id"),
        "race_date",
        state.alias("own"),
        F.lag(state).over(date_window).alias("before"),
        F.lead(state).over(date_window).alias("after"),
    )
    comparison_sql = ", ".join(
        f"""struct('{name}' AS attribute, string(own.{name}) AS value, string(before.{name}) AS usual_value,
                   before.{name} = after.{name} AS is_back)"""
        for name in attributes
    )
    kind = (
        F.when(F.isnull("value"), "missing")
        .when(
            normalize_text(F.col("value")) == normalize_text(F.col("usual_value")),
            "case_or_padding",
        )
        .otherwise("other_value")
    )
    return (
        adjacent_states_df.filter("own != before AND own != after")
        .selectExpr("entity_id", "race_date", f"inline(array({comparison_sql}))")
        .filter("is_back AND NOT value <=> usual_value")
        .withColumn("kind", kind)
        .drop("is_back")
    )


def compute_load_latency(result_feed_df: DataFrame, target_days: int = 7) -> DataFrame:
    """Report, per calendar year, the days from race date to first load and the number of reloaded races."""
    races_df = (
        result_feed_df.filter("race_id IS NOT NULL")
        .groupBy("race_id")
        .agg(
            F.min("race_date").alias("race_date"),
            F.min("load_date_time").alias("first_load"),
            F.max("load_date_time").alias("last_load"),
        )
        .filter("race_date IS NOT NULL")
    )
    latency_days = F.datediff(utc_date(F.col("first_load")), "race_date")
    return races_df.groupBy(F.year("race_date").alias("race_year")).agg(
        F.count("*").alias("races"),
        F.count_if(latency_days <= target_days).alias("races_on_time"),
        F.avg(latency_days).alias("avg_days_to_load"),
        F.max(latency_days).alias("max_days_to_load"),
        F.expr("count_if(last_load > first_load) AS races_loaded_again"),
    )


def find_corrections(result_feed_df: DataFrame) -> DataFrame:
    """Return the old and new values of each result whose position, points, team or date changed in a later load."""
    changed_df = _get_states_by_load(
        result_feed_df, list(_CORRECTABLE_COLUMNS.values())
    ).filter("old != new")
    return changed_df.selectExpr(
        *RESULTS.order.keys,
        "load_date_time",
        "previous_load",
        *[
            f"{side}.{column} AS {side}_{name}"
            for name, column in _CORRECTABLE_COLUMNS.items()
            for side in ("old", "new")
        ],
    )


def compute_load_metrics(result_feed_df: DataFrame) -> DataFrame:
    """Break down each load's row count into rejected, superseded, inserted, updated and unchanged rows."""
    value_cols = [
        name
        for name in result_feed_df.columns
        if name not in (*RESULTS.order.keys, *_LINEAGE_COLUMNS)
    ]
    source_counts_df = result_feed_df.groupBy("load_date_time").agg(
        F.count("*").alias("source_rows"),
        F.expr("count_if(race_id IS NULL OR driver_id IS NULL) AS rejected_rows"),
    )
    merge_counts_df = (
        _get_states_by_load(result_feed_df, value_cols)
        .groupBy("load_date_time")
        .agg(
            F.expr("count_if(old IS NULL) AS inserted_rows"),
            F.expr("count_if(old != new) AS updated_rows"),
            F.expr("count_if(old = new) AS unchanged_rows"),
        )
    )
    loads_df = source_counts_df.join(merge_counts_df, "load_date_time", "left").fillna(
        0
    )
    metrics_df = loads_df.selectExpr(
        *source_counts_df.columns,
        "source_rows - rejected_rows - inserted_rows - updated_rows - unchanged_rows AS superseded_rows",
        "inserted_rows",
        "updated_rows",
        "unchanged_rows",
    )
    ordered_loads = ordered_groups(metrics_df, [], ["load_date_time"])
    return ordered_loads.scan(fact_rows_after=running_sum(F.col("inserted_rows")))


def _get_states_by_load(result_feed_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each result's ``columns`` per load as ``new``, with the values from its previous load as ``old``."""
    states_df = deduplicate_by_sequence(
        RESULTS.changes(result_feed_df), RESULTS.order, columns
    ).select(
        *RESULTS.order.keys,
        F.col("refreshed_at").alias("load_date_time"),
        F.struct(*columns).alias("new"),
    )
    load_window = Window.partitionBy(*RESULTS.order.keys).orderBy("load_date_time")
    return states_df.withColumns(
        {
            "old": F.lag("new").over(load_window),
            "previous_load": F.lag("load_date_time").over(load_window),
        }
    )
