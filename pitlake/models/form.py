"""Pre-race features for each race entry: grid position and recent driver and team form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.results import (
    PODIUM_PLACES,
    null_if_unclassified,
    grid_place,
    place,
)
from pitlake.operators.joins import lookup
from pitlake.operators.running import find_hot_keys, get_min_hot_rows
from pitlake.operators.sieve import split_by_bloom_filter
from pitlake.scratch import Scratch, materialize
from pitlake.session import releasing_shuffles, session_settings

DEFAULT_FORM_DAYS = 730

# Form is a rolling mean over earlier races, smoothed towards these priors with _PRIOR_WEIGHT pseudo-observations.
_FORM_PRIORS = {"podium": 0.15, "place_share": 0.45, "grid_share": 0.5}
_PRIOR_WEIGHT = 2

_RACE_KEYS = ["race_id", "race_date"]
_CHECKPOINT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_FORM_COLUMNS = [
    f"{entity}_{metric}" for entity in ("driver", "team") for metric in _FORM_PRIORS
]
FEATURES = [
    "start_share",
    "start_log",
    "start_inverse",
    "start_unknown",
    "field_log",
    *_FORM_COLUMNS,
    *[f"field_{name}" for name in _FORM_COLUMNS],
]


def build_pre_race_features(
    facts: DataFrame, form_days: int = DEFAULT_FORM_DAYS
) -> DataFrame:
    """Return each fact that has a race date, with ``grid_place``, ``final_place``, ``field_size`` and ``FEATURES``.

    Form uses a lookback window of ``form_days``. Features are never null and do not leak outcomes from the
    race date or later. The result is backed by a materialized table, so it is cheap to reuse.
    """
    spark = facts.sparkSession
    outer_scratch = Scratch.current()
    with session_settings(spark, _CHECKPOINT_COMPRESSION_CONF), releasing_shuffles(
        spark
    ), Scratch():
        entries = materialize(
            facts.filter("race_date IS NOT NULL").select(
                *_RACE_KEYS,
                "driver_id",
                "team_id",
                null_if_unclassified(grid_place()).alias("grid_place"),
                null_if_unclassified(place()).alias("final_place"),
            )
        )
        field_sizes = materialize(
            entries.groupBy(*_RACE_KEYS).agg(F.count("*").alias("field_size"))
        )
        form_df = materialize(lookup(entries, field_sizes, _RACE_KEYS))
        for entity in ("team", "driver"):
            form_df = materialize(_with_rolling_form(form_df, entity, form_days))
        form_df = form_df.fillna(
            {f"team_{name}": value for name, value in _FORM_PRIORS.items()}
        )
        features_df = outer_scratch.store(_with_field_mean_form(form_df, field_sizes))
    return features_df.withColumns(_build_form_metrics()).selectExpr(
        "*",
        "coalesce(grid_share, 1) AS start_share",
        "ln(coalesce(grid_place, field_size)) AS start_log",
        "1 / coalesce(grid_place, field_size) AS start_inverse",
        "double(grid_place IS NULL) AS start_unknown",
        "ln(field_size) AS field_log",
    )


def _normalize_position_sql(position_col: str) -> str:
    """Return SQL that scales a position by field size. Positions beyond it grow logarithmically, preserving order."""
    ratio_sql = f"{position_col} / field_size"
    return f"IF({ratio_sql} > 1, 1 + ln({ratio_sql}), {ratio_sql})"


def _build_form_metrics() -> dict[str, Column]:
    return {
        "podium": F.expr(f"double((final_place <= {PODIUM_PLACES}) IS TRUE)"),
        "place_share": F.expr(_normalize_position_sql("final_place")),
        "grid_share": F.expr(_normalize_position_sql("grid_place")),
    }


def _with_field_mean_form(entries: DataFrame, field_sizes: DataFrame) -> DataFrame:
    """Add each race's mean form, using a window for regular races and an aggregate and join for hot keys."""
    mean_exprs = {f"field_{name}": F.avg(name) for name in _FORM_COLUMNS}
    hot_df, regular_df = split_by_bloom_filter(
        entries,
        field_sizes.filter(
            F.col("field_size") > get_min_hot_rows(entries.sparkSession)
        ).select(_RACE_KEYS),
    )
    hot_means = hot_df.groupBy(*_RACE_KEYS).agg(
        *[mean.alias(name) for name, mean in mean_exprs.items()]
    )
    window_cols = [
        mean.over(Window.partitionBy(*_RACE_KEYS)).alias(name)
        for name, mean in mean_exprs.items()
    ]
    repartitioned_df = regular_df.sortWithinPartitions(*_RACE_KEYS).repartition(
        *_RACE_KEYS
    )
    return repartitioned_df.select("*", *window_cols).unionByName(
        lookup(hot_df, hot_means, _RACE_KEYS)
    )


def _with_rolling_form(entries: DataFrame, entity: str, form_days: int) -> DataFrame:
    """Add the rolling form of each entry's driver or team as of the day before the race.

    Regular keys use a single window. Hot keys are pre-aggregated by day and joined back, so the window
    partition has at most one row per date, even for a team that enters every race.
    """
    key = f"{entity}_id"
    metrics = _build_form_metrics()
    lookback_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("race_date"))
        .rangeBetween(-form_days, -1)
    )

    def smoothed_mean(name: str, total: Column, count: Column) -> Column:
        total = F.zeroifnull(total.over(lookback_window))
        count = F.zeroifnull(count.over(lookback_window))
        mean = (total + _FORM_PRIORS[name] * _PRIOR_WEIGHT) / (count + _PRIOR_WEIGHT)
        return F.when(F.isnotnull(key), mean).alias(f"{entity}_{name}")

    hot_df, regular_df = split_by_bloom_filter(entries, find_hot_keys(entries, key))
    daily_totals = hot_df.groupBy(key, "race_date").agg(
        *[F.sum(value).alias(f"sum_{name}") for name, value in metrics.items()],
        *[F.count(value).alias(f"count_{name}") for name, value in metrics.items()],
    )
    daily_form_cols = [
        smoothed_mean(name, F.sum(f"sum_{name}"), F.sum(f"count_{name}"))
        for name in metrics
    ]
    entry_form_cols = [
        smoothed_mean(name, F.sum(value), F.count(value))
        for name, value in metrics.items()
    ]
    hot_form_df = lookup(
        hot_df,
        daily_totals.select(key, "race_date", *daily_form_cols),
        [key, "race_date"],
        "left",
    )
    # Sorted rows compress better in the shuffle.
    return (
        regular_df.sortWithinPartitions(key, "race_date")
        .repartition(key)
        .select("*", *entry_form_cols)
        .unionByName(hot_form_df)
    )
