"""Team reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.conversions import normalize_text, utc_year
from pitlake.functions.results import POINTS_COL, place, build_result_aggregates
from pitlake.operators.joins import lookup, null_safe_lookup
from pitlake.operators.running import ordered_groups, run_number
from pitlake.scratch import materialize
from pitlake.sources.tables import TableSpec

TEAM_SKETCHES = TableSpec(
    "team_distinct_sketches",
    "HyperLogLog sketches of the races and drivers of each team and load year",
    "team_id string, load_year int, feed_rows bigint, races binary, drivers binary",
)
# 2^13 registers give a standard error of about 1.1% and use at most about 4 KB per sketch.
_HLL_PRECISION = 13
_GROUPING_SETS = (("team_id", "season_year"), ("team_id",), ("season_year",), ())


def build_season_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate results by team and season, with subtotals per team and per season and a grand total.

    A cube with two distinct counts would expand every fact into twelve rows. Instead, the facts are
    pre-aggregated to one row per driver and one per race for each team and season before expansion.
    """
    group_keys = ("team_id", "season_year")
    distinct_cols = ("driver_id", "race_id")
    pre_aggregated = (
        facts.withColumn("place", place())
        .groupingSets(
            [(*group_keys, name) for name in distinct_cols], *group_keys, *distinct_cols
        )
        .agg(F.count("*").alias("result_count"), *build_result_aggregates())
    )
    # Each fact contributes to one driver row and one race row, so sum only driver rows to avoid double counting.
    result_count, *other_aggs = [
        F.expr(f"sum({name}) FILTER (WHERE driver_id IS NOT NULL) AS {name}")
        for name in ("result_count", "wins", "podiums", "total_points")
    ]
    grain = """CASE grouping(team_id) * 2 + grouping(season_year)
               WHEN 0 THEN 'team_season' WHEN 1 THEN 'team' WHEN 2 THEN 'season' ELSE 'total' END AS grain"""
    return (
        pre_aggregated.groupingSets(
            [(*keys, *distinct_cols) for keys in _GROUPING_SETS],
            *group_keys,
            *distinct_cols,
        )
        .agg(F.expr(grain), result_count, *other_aggs)
        .groupBy("grain", *group_keys)
        .agg(
            result_count,
            F.count("race_id").alias("races_entered"),
            F.count("driver_id").alias("drivers_used"),
            *other_aggs,
        )
    )


def compute_scoring_streaks(facts: DataFrame) -> DataFrame:
    """Compute each team's longest and current streak of points-scoring races. Ties go to the earliest streak."""
    team_races = (
        facts.filter("team_id IS NOT NULL AND race_date IS NOT NULL")
        .groupBy("team_id", "race_id")
        .agg(
            F.min("race_date").alias("race_date"),
            F.expr(f"count_if({POINTS_COL} > 0) > 0 AS scored"),
        )
    )
    race_sort_key = F.struct("race_date", "race_id")
    streaks = (
        ordered_groups(team_races, ["team_id"], ["race_date", "race_id"])
        .scan(run=run_number(F.col("scored")))
        .groupBy("team_id", "run", "scored")
        .agg(
            F.count("*").alias("races"),
            F.min(race_sort_key).alias("first"),
            F.max(race_sort_key).alias("last"),
        )
    )
    team_stats = streaks.groupBy("team_id").agg(
        F.sum("races").alias("races_entered"),
        F.expr("sum(IF(scored, races, 0)) AS scoring_races"),
        F.expr(
            "max(IF(scored, struct(races, -run AS earliness, first, last), NULL)) AS longest"
        ),
        F.expr("max_by(IF(scored, races, 0), run) AS current_streak"),
    )
    return team_stats.selectExpr(
        "team_id",
        "races_entered",
        "scoring_races",
        "coalesce(longest.races, 0) AS longest_streak",
        "longest.first.race_id AS first_race_id",
        "longest.last.race_id AS last_race_id",
        "current_streak",
    )


def count_retirements(raw_df: DataFrame) -> DataFrame:
    """Count retirements per season, team and cause, using the latest valid documents for each race.

    Reads raw documents because no flattened table includes the cause.
    """
    documents = raw_df.filter(
        "rescued_data IS NULL AND races.raceId IS NOT NULL"
    ).selectExpr(
        "races.raceId AS race_id",
        "struct(load_date_time, source_file_load_date) AS delivery",
        "season",
        "arrays_zip(races.results.driver.driverId, races.results.team.teamId, races.results.retired) AS cars",
    )
    latest_loads = documents.groupBy("race_id").agg(F.max("delivery").alias("delivery"))
    entries = (
        lookup(documents, latest_loads, ["race_id", "delivery"])
        .selectExpr("season", "race_id", "inline(cars) AS (driver_id, team_id, cause)")
        .filter("driver_id IS NOT NULL AND team_id IS NOT NULL")
    )
    # Count every entry under a null cause to get the team total; retirements also count under their own cause.
    causes = F.array_distinct(F.array(F.lit(None), normalize_text(F.col("cause"))))
    team_keys = ["season", "team_id"]
    counts = materialize(
        entries.withColumn("cause", F.explode(causes))
        .groupBy(*team_keys, "cause")
        .agg(F.count_distinct("race_id", "driver_id").alias("entries"))
    )
    retirement_counts = counts.filter("cause IS NOT NULL").withColumnRenamed(
        "entries", "retirements"
    )
    entry_counts = counts.filter("cause IS NULL").selectExpr(
        *team_keys, "entries AS team_entries"
    )
    return null_safe_lookup(retirement_counts, entry_counts, team_keys).selectExpr(
        "*", "retirements / team_entries AS retirement_rate"
    )


def build_team_sketches(result_feed: DataFrame) -> DataFrame:
    """Build ``TEAM_SKETCHES`` rows. They can be appended per load, as merged sketches count repeated IDs once."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs.
    return (
        result_feed.dropna(subset=["team_id", "race_id", "driver_id"])
        .groupBy("team_id", utc_year(F.col("load_date_time")).alias("load_year"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.hll_sketch_agg(F.xxhash64("race_id"), _HLL_PRECISION).alias("races"),
            F.hll_sketch_agg(F.xxhash64("driver_id"), _HLL_PRECISION).alias("drivers"),
        )
    )


def estimate_team_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct races and drivers per team by merging the stored sketches."""
    return sketches.groupBy("team_id").agg(
        F.sum("feed_rows").alias("feed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("races")).alias("races_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers_estimate"),
    )
