"""Racing report entry points. Each runs on a lakehouse or an export as ``report(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from pitlake.analytics import circuits, drivers, history, teammates, teams
from pitlake.functions.results import (
    FAST_LAP_COL,
    GAP_COL,
    GRID_COL,
    POINTS_COL,
    POSITION_COL,
)
from pitlake.operators.change_capture import build_full_history
from pitlake.plans.inputs import open_inputs
from pitlake.plans.schemas import DRIVER_FEED, RAW_RACE, RESULT_FEED, TEAM_FEED
from pitlake.plans.star import CIRCUITS, DRIVERS, TEAMS
from pitlake.scratch import materialize


def current_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each driver, with first-seen date and version count."""
    return history.get_current_with_version_stats(
        open_inputs(spark, data_dir).read(DRIVER_FEED), DRIVERS
    )


def results_with_dimensions_as_of_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to its driver, team and circuit as of the race date."""
    inputs = open_inputs(spark, data_dir)
    dimension_cols = {
        DRIVERS: ["surname", "number"],
        TEAMS: ["name"],
        CIRCUITS: ["name", "lap_record"],
    }
    histories = [
        build_full_history(inputs.read(dim.feed), dim.order, cols)
        for dim, cols in dimension_cols.items()
    ]
    facts = materialize(inputs.facts("race_date", "team_id", "circuit_id"))
    return history.join_dimensions_as_of_race(facts, *histories)


def team_year_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's year-end state, as known at the time and as restated by late-arriving data."""
    return history.build_year_end_snapshots(
        open_inputs(spark, data_dir).read(TEAM_FEED)
    )


def season_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers per season."""
    return drivers.get_top_drivers(
        open_inputs(spark, data_dir).facts("season_year", POSITION_COL, POINTS_COL)
    )


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each driver's career across seasons and teams."""
    inputs = open_inputs(spark, data_dir)
    facts = inputs.facts(
        "season_year", "team_id", "race_date", POSITION_COL, POINTS_COL
    )
    return drivers.summarize_careers(
        facts, inputs.current(DRIVERS, "name", "surname", "birthday")
    )


def season_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's cumulative season points, rolling average and standing after every race."""
    return drivers.compute_points_progression(
        open_inputs(spark, data_dir).facts("season_year", "race_date", POINTS_COL)
    )


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's stints of consecutive races with one team."""
    return drivers.compute_team_stints(
        open_inputs(spark, data_dir).facts("team_id", "race_date", POINTS_COL)
    )


def team_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by team and season, with subtotals and a grand total."""
    return teams.build_season_rollup(
        open_inputs(spark, data_dir).facts(
            "season_year", "team_id", POSITION_COL, POINTS_COL
        )
    )


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest and current streak of points-scoring races."""
    return teams.compute_scoring_streaks(
        open_inputs(spark, data_dir).facts("team_id", "race_date", POINTS_COL)
    )


def retirement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retirements per season, team and cause."""
    return teams.count_retirements(open_inputs(spark, data_dir).read(RAW_RACE))


def approx_team_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per team and load year, then estimate distinct races and drivers per team."""
    inputs = open_inputs(spark, data_dir)
    sketch_table = inputs.output_zone().table(teams.TEAM_SKETCHES)
    sketch_table.replace(teams.build_team_sketches(inputs.read(RESULT_FEED)))
    return teams.estimate_team_counts(sketch_table.read())


def grid_conversion_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pole win rate and grid-to-finish position changes for each circuit."""
    return circuits.compute_grid_conversion(
        open_inputs(spark, data_dir).facts("circuit_id", GRID_COL, POSITION_COL)
    )


def parse_result_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's lap, gap and race times into milliseconds."""
    return circuits.result_times(
        open_inputs(spark, data_dir).facts(FAST_LAP_COL, GAP_COL)
    )


def lap_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each circuit's stated lap record with the fastest lap in the results."""
    inputs = open_inputs(spark, data_dir)
    facts = inputs.facts("circuit_id", "race_date", FAST_LAP_COL)
    return circuits.check_lap_records(facts, inputs.current(CIRCUITS, "lap_record"))


def lap_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's successive lap records."""
    return circuits.compute_lap_record_progression(
        open_inputs(spark, data_dir).facts("circuit_id", "race_date", FAST_LAP_COL)
    )


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fastest-lap quantiles per circuit and season."""
    return circuits.compute_lap_time_quantiles(
        open_inputs(spark, data_dir).facts("circuit_id", "season_year", FAST_LAP_COL)
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates race by race within each season and team."""
    return teammates.compute_head_to_head(
        open_inputs(spark, data_dir).facts(
            "season_year", "team_id", POSITION_COL, POINTS_COL
        )
    )


def teammate_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return teammates.find_teammate_components(
        open_inputs(spark, data_dir).facts("team_id")
    )


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's distance in the teammate graph from the driver with the most races."""
    return teammates.compute_teammate_distances(
        open_inputs(spark, data_dir).facts("team_id")
    )
