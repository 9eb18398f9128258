"""Flattening valid documents into the four change feeds.

Each feed explodes only the nested fields it needs. Exploding the whole results array would prevent nested
column pruning in Parquet. Values that overflow a 32-bit integer become null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.conversions import text_to_date


def result_rows(valid_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per car and document, using the document's first circuit, with ``extra_columns`` first."""
    results_expr = """arrays_zip(
        results_nested.driver.driverId, results_nested.team.teamId, results_nested.grid,
        results_nested.position, results_nested.points, results_nested.fastLap, results_nested.time)"""
    races = valid_df.withColumn("circuit_id", F.get("circuit_nested.circuitId", 0))
    return races.selectExpr("*", f"explode({results_expr}) AS car").selectExpr(
        *extra_columns,
        "try_cast(season_year AS int) AS season_year",
        "race_id",
        "car.driverId AS driver_id",
        "car.teamId AS team_id",
        "circuit_id",
        "race_name",
        "race_round",
        "race_date",
        "race_time",
        "car.grid AS driver_race_grid_position",
        "car.position AS driver_race_final_position",
        "float(car.points) AS driver_race_points",
        "car.fastLap AS driver_race_fast_lap",
        "car.time AS driver_race_gap_with_win_time",
        "source_file_load_date",
        "load_date_time",
    )


def driver_rows(valid_df: DataFrame) -> DataFrame:
    """Return each result's driver attributes as of the race, without deduplication."""
    drivers = valid_df.select(
        F.inline("results_nested.driver"), "race_date", "load_date_time"
    )
    return drivers.withColumn("birthday", text_to_date(F.col("birthday"))).selectExpr(
        "driverId AS driver_id",
        "name",
        "surname",
        "shortName AS shortname",
        "nationality",
        "birthday",
        "try_cast(number AS int) AS number",
        "race_date",
        "load_date_time",
    )


def team_rows(valid_df: DataFrame) -> DataFrame:
    """Return each result's team attributes as of the race. The team feed deduplicates these rows."""
    teams = valid_df.select(
        F.inline("results_nested.team"), "race_date", "load_date_time"
    )
    return teams.selectExpr(
        "teamId AS team_id",
        "teamName AS name",
        "nationality",
        "try_cast(firstAppareance AS int) AS first_appearance",
        "try_cast(constructorsChampionships AS int) AS constructors_championships",
        "try_cast(driversChampionships AS int) AS drivers_championships",
        "race_date",
        "load_date_time",
    )


def circuit_rows(valid_df: DataFrame) -> DataFrame:
    """Return each document's first circuit, or nulls if it has none."""
    circuits = valid_df.select(
        F.get("circuit_nested", 0).alias("circuit"), "race_date", "load_date_time"
    )
    return circuits.selectExpr(
        "circuit.circuitId AS circuit_id",
        "circuit.circuitName AS name",
        "circuit.city",
        "circuit.country",
        "circuit.circuitLength AS length",
        "try_cast(circuit.corners AS int) AS corners",
        "try_cast(circuit.firstParticipationYear AS int) AS first_participation_year",
        "circuit.lapRecord AS lap_record",
        "circuit.fastestLapDriverId AS fastest_lap_driver_id",
        "circuit.fastestLapTeamId AS fastest_lap_team_id",
        "try_cast(circuit.fastestLapYear AS int) AS fastest_lap_year",
        "race_date",
        "load_date_time",
    )
