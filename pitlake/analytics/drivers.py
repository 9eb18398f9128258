"""Driver season and career reports. Input facts have one row per race and driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.results import place, points_or_zero, build_result_aggregates
from pitlake.operators.running import (
    ordered_groups,
    previous_value,
    run_number,
    running_max,
    running_sum,
    sum_preceding,
    trailing_values,
)
from pitlake.operators.top import get_top_n_per_group


def get_top_drivers(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` drivers per season across all series and teams."""
    totals = (
        facts.filter("season_year IS NOT NULL")
        .withColumn("place", place())
        .groupBy("season_year", "driver_id")
        .agg(F.count("*").alias("races_entered"), *build_result_aggregates())
        .withColumn("total_points", F.zeroifnull("total_points"))
    )
    order_by = [F.desc("total_points"), F.desc("wins"), F.desc("podiums"), "driver_id"]
    leader_points = F.max("total_points").over(Window.partitionBy("season_year"))
    return get_top_n_per_group(
        totals, ["season_year"], order_by, count, "standing"
    ).select(
        "season_year",
        "standing",
        *totals.columns[1:],
        (leader_points - F.col("total_points")).alias("points_behind"),
    )


def summarize_careers(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return career totals for each driver that has facts and a current version in ``drivers``."""
    season_totals = (
        facts.withColumn("place", place())
        .groupBy("driver_id", "season_year", "team_id")
        .agg(
            F.count("*").alias("races_entered"),
            *build_result_aggregates(),
            F.min("race_date").alias("first_race_date"),
            F.max("race_date").alias("last_race_date"),
            F.expr("min(IF(place = 1, race_date, NULL)) AS first_win_date"),
        )
    )
    career_totals = season_totals.groupBy("driver_id").agg(
        F.sum("races_entered").alias("races_entered"),
        F.count_distinct("season_year").alias("seasons"),
        F.count_distinct("team_id").alias("teams"),
        *[F.sum(name).alias(name) for name in ("wins", "podiums", "total_points")],
        F.min("first_race_date").alias("first_race_date"),
        F.max("last_race_date").alias("last_race_date"),
        F.min("first_win_date").alias("first_win_date"),
    )
    enriched = drivers.select("driver_id", "name", "surname", "birthday").join(
        career_totals, "driver_id"
    )
    return enriched.withColumn(
        "debut_age_days", F.datediff("first_race_date", "birthday")
    ).drop("birthday")


def compute_points_progression(
    facts: DataFrame, num_recent_races: int = 5
) -> DataFrame:
    """Compute each driver's cumulative season points, rolling average and rank among the entrants after every race."""
    dated_results = facts.filter(
        "season_year IS NOT NULL AND race_date IS NOT NULL"
    ).select(
        "race_id",
        "driver_id",
        "season_year",
        "race_date",
        points_or_zero().alias("points"),
    )
    running_totals = ordered_groups(
        dated_results, ["driver_id", "season_year"], ["race_date", "race_id"]
    ).scan(
        race_number=running_sum(F.lit(1)),
        season_points=running_sum(F.col("points")),
        recent=trailing_values(F.col("points"), num_recent_races),
    )
    progression = running_totals.selectExpr(
        "race_id",
        "driver_id",
        "season_year",
        "race_date",
        "int(race_number) AS race_number",
        "season_points",
        "reduce(recent, 0D, (total, points) -> total + points) / size(recent) AS recent_points",
    )
    ranked = ordered_groups(
        progression, ["race_id"], ["season_points", "driver_id"], descending=True
    ).scan(
        ahead=sum_preceding(F.lit(1), F.col("season_points")),
        leader_points=running_max(F.col("season_points")),
    )
    return ranked.selectExpr(
        *progression.columns,
        "int(ahead + 1) AS standing",
        "leader_points - season_points AS points_behind",
    )


def compute_team_stints(facts: DataFrame) -> DataFrame:
    """Group each driver's consecutive races with one team into stints, recording the previous team for each."""
    dated_results = facts.filter(
        "race_date IS NOT NULL AND team_id IS NOT NULL"
    ).select(
        "driver_id", "race_date", "race_id", "team_id", points_or_zero().alias("points")
    )
    with_stints = ordered_groups(
        dated_results, ["driver_id"], ["race_date", "race_id"]
    ).scan(
        stint=run_number(F.col("team_id")), team_before=previous_value(F.col("team_id"))
    )
    return with_stints.groupBy(
        "driver_id", F.col("stint").cast("int").alias("stint_number"), "team_id"
    ).agg(
        F.min("race_date").alias("first_race_date"),
        F.max("race_date").alias("last_race_date"),
        F.count("*").alias("races_entered"),
        F.sum("points").alias("total_points"),
        F.max(F.nullif("team_before", "team_id")).alias("previous_team_id"),
    )
