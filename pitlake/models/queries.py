"""Model entry points, each called as ``model(spark, data_dir)`` on a lakehouse or an export."""

from pyspark.sql import DataFrame, SparkSession

from pitlake.functions.results import FAST_LAP_COL, GRID_COL, POINTS_COL, POSITION_COL
from pitlake.models.circuit_kinds import cluster_circuits
from pitlake.models.effects import fit_driver_and_team_effects
from pitlake.models.predictions import predict_finish_positions, predict_podiums
from pitlake.models.strength import compute_strength_ratings
from pitlake.models.suspect_laps import detect_lap_outliers
from pitlake.plans.inputs import open_inputs
from pitlake.plans.star import CIRCUITS


def driver_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by head-to-head results, giving more weight to wins over strong drivers."""
    return compute_strength_ratings(open_inputs(spark, data_dir).facts(POSITION_COL))


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's and team's effect on points per race, relative to the mean."""
    return fit_driver_and_team_effects(
        open_inputs(spark, data_dir).facts("team_id", POINTS_COL)
    )


def podium_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a podium probability model on grid position and recent form, and score the held-out races."""
    inputs = open_inputs(spark, data_dir)
    facts = inputs.facts_by_race("team_id", "race_date", GRID_COL, POSITION_COL)
    return predict_podiums(facts, inputs.output_zone(), allow_rule_of_thumb=True)


def finish_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a finishing position model on classified cars, and score the held-out races."""
    inputs = open_inputs(spark, data_dir)
    facts = inputs.facts_by_race("team_id", "race_date", GRID_COL, POSITION_COL)
    return predict_finish_positions(
        facts, inputs.output_zone(), allow_rule_of_thumb=True
    )


def circuit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group circuits into four clusters."""
    inputs = open_inputs(spark, data_dir)
    facts = inputs.facts("circuit_id", GRID_COL, POSITION_COL)
    return cluster_circuits(facts, inputs.current(CIRCUITS, "length", "corners"))


def suspect_lap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected pace per circuit and race, and flag outlier lap times."""
    inputs = open_inputs(spark, data_dir)
    return detect_lap_outliers(
        inputs.facts("circuit_id", FAST_LAP_COL), inputs.current(CIRCUITS, "length")
    )
