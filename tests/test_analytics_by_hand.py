"""Tests for each racing report on three synthetic races, with hand-computed expected values."""

from datetime import date

import pytest

from pitlake.analytics import circuits, drivers, history, teammates, teams
from pitlake.functions.results import (
    FAST_LAP_COL,
    GAP_COL,
    GRID_COL,
    POINTS_COL,
    POSITION_COL,
)
from pitlake.operators.change_capture import build_full_history
from pitlake.plans.schemas import CIRCUIT_FEED, DRIVER_FEED, RAW_RACE, TEAM_FEED
from pitlake.plans.star import CIRCUITS, DRIVERS, TEAMS
from pitlake.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.races import make_feed_df, make_utc_timestamp, result, make_results_df

NOVEMBER = date(2023, 11, 5)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 2)
APRIL = date(2024, 4, 7)
RACES = {"r1": (NOVEMBER, "c1"), "r2": (MARCH, "c2"), "r3": (APRIL, "c1")}
CAR_COLUMNS = ["team_id", GRID_COL, POSITION_COL, POINTS_COL, FAST_LAP_COL, GAP_COL]
CAR_ROWS = [
    ("r1", "ann", "red", "2", "1", 25.0, "1:31.000", "1:30:00.000"),
    ("r1", "bo", "red", "1", "2", 18.0, "1:32.000", "+4.500"),
    ("r1", "cy", "blue", "3", "3", 15.0, "no time", "+1 lap"),
    ("r2", "ann", "red", "1", "2", 18.0, "1:20:500", "+1:02.000"),
    ("r2", "bo", "red", "PL", "NC", 0.0, None, "DNF"),
    ("r2", "cy", "blue", "2", "1", 25.0, "1:20.000", "58:00.000"),
    ("r3", "ann", "red", "3", "10", 1.0, "1:30.500", "+2 laps"),
    ("r3", "bo", "blue", "1", "1", 25.0, "1:30.500", "1:31:00.000"),
    ("r3", "cy", "blue", "2", "3", 15.0, "1:33.000", "+9.000"),
]


@pytest.fixture(scope="module")
def facts(spark):
    def make_fact_row(race_id: str, driver_id: str, *car_values: object) -> dict:
        race_date, circuit_id = RACES[race_id]
        race_fields = {
            "season_year": race_date.year,
            "race_date": race_date,
            "circuit_id": circuit_id,
        }
        return result(
            race_id, driver_id, **race_fields, **dict(zip(CAR_COLUMNS, car_values))
        )

    return materialize(
        make_results_df(spark, *(make_fact_row(*row) for row in CAR_ROWS)).coalesce(1)
    )


def test_top_drivers(facts):
    assert_rows_equal(
        drivers.get_top_drivers(facts, count=2),
        (2023, 1, "ann", 1, 1, 1, 25, 0),
        (2023, 2, "bo", 1, 0, 1, 18, 7),
        (2024, 1, "cy", 2, 1, 2, 40, 0),
        (2024, 2, "bo", 2, 1, 1, 25, 15),
    )


def test_career_summaries(spark, facts):
    driver_rows = [
        {"driver_id": "ann", "name": "Ann", "birthday": date(2000, 11, 5)},
        {"driver_id": "bo", "surname": "Li"},
    ]
    assert_rows_equal(
        drivers.summarize_careers(
            facts, make_feed_df(spark, DRIVER_FEED, *driver_rows)
        ),
        (
            "ann",
            "Ann",
            None,
            3,
            2,
            1,
            1,
            2,
            44,
            NOVEMBER,
            APRIL,
            NOVEMBER,
            23 * 365 + 5,
        ),
        ("bo", None, "Li", 3, 2, 2, 1, 2, 43, NOVEMBER, APRIL, APRIL, None),
    )


def test_points_progression_resets_each_season(facts):
    assert_rows_equal(
        drivers.compute_points_progression(facts).filter("race_id = 'r3'"),
        ("r3", "ann", 2024, APRIL, 2, 19, 9.5, 3, 21),
        ("r3", "bo", 2024, APRIL, 2, 25, 12.5, 2, 15),
        ("r3", "cy", 2024, APRIL, 2, 40, 20, 1, 0),
    )


def test_team_stints_span_seasons(facts):
    assert_rows_equal(
        drivers.compute_team_stints(facts).filter("driver_id = 'bo'"),
        ("bo", 1, "red", NOVEMBER, MARCH, 2, 18, None),
        ("bo", 2, "blue", APRIL, APRIL, 1, 25, "red"),
    )


def test_rollup_counts_distinct_ids_at_each_grain(facts):
    assert_rows_equal(
        teams.build_season_rollup(facts),
        ("team_season", "red", 2023, 2, 1, 2, 1, 2, 43),
        ("team_season", "red", 2024, 3, 2, 2, 0, 1, 19),
        ("team_season", "blue", 2023, 1, 1, 1, 0, 1, 15),
        ("team_season", "blue", 2024, 3, 2, 2, 2, 3, 65),
        ("team", "red", None, 5, 3, 2, 1, 3, 62),
        ("team", "blue", None, 4, 3, 2, 2, 4, 80),
        ("season", None, 2023, 3, 1, 3, 1, 3, 58),
        ("season", None, 2024, 6, 2, 3, 2, 4, 84),
        ("total", None, None, 9, 3, 3, 3, 7, 142),
    )


def test_scoring_streak_ties_resolve_to_earliest(spark):
    race_points = enumerate([1.0, 1.0, 0.0, 1.0, 1.0, None, 4.0], 1)
    rows = [
        result(
            f"r{n}",
            "ann",
            team_id="red",
            race_date=date(2024, 1, n),
            **{POINTS_COL: points},
        )
        for n, points in race_points
    ]
    assert_rows_equal(
        teams.compute_scoring_streaks(make_results_df(spark, *rows)),
        ("red", 7, 5, 2, "r1", "r2", 1),
    )


def test_retirement_counts_use_latest_document(spark):
    def make_document(load_day: int, *causes: str | None) -> dict:
        results = [
            {
                "driver": {"driverId": f"d{i}"},
                "team": {"teamId": "red"},
                "retired": cause,
            }
            for i, cause in enumerate(causes)
        ]
        return {
            "season": 2024,
            "races": {"raceId": "r1", "results": results},
            "load_date_time": make_utc_timestamp(load_day),
        }

    raw_df = make_feed_df(
        spark,
        RAW_RACE,
        make_document(1, "Crash"),
        *[make_document(2, " Engine", "ENGINE", " ", None)] * 2,
    )
    assert_rows_equal(
        teams.count_retirements(raw_df), (2024, "red", "engine", 2, 4, 0.5)
    )


def test_team_counts_from_sketches(facts):
    sketches_df = teams.build_team_sketches(facts.union(facts))
    assert_rows_equal(
        teams.estimate_team_counts(sketches_df), ("red", 10, 3, 2), ("blue", 8, 3, 2)
    )


def test_grid_conversion_excludes_pit_lane_starts(facts):
    assert_rows_equal(
        circuits.compute_grid_conversion(facts),
        ("c1", 6, 2, 1, 0.5, 6, 10 / 6, 1),
        ("c2", 2, 1, 0, 0, 2, 1, 1),
    )


def test_result_times(facts):
    assert_rows_equal(
        circuits.result_times(facts).filter("race_id = 'r2' OR laps_behind = 2"),
        ("r2", "ann", 80_500, "gap", 62_000, None, 3_542_000),
        ("r2", "bo", None, "other", None, None, None),
        ("r2", "cy", 80_000, "total", 0, None, 3_480_000),
        ("r3", "ann", 90_500, "laps", None, 2, None),
    )


def test_lap_record_check(spark, facts):
    records = [("c1", "1:31.000"), ("c2", "1:19:999"), ("c3", "1:00.000")]
    lap_records_df = spark.createDataFrame(records, ["circuit_id", "lap_record"])
    assert_rows_equal(
        circuits.check_lap_records(facts, lap_records_df),
        ("c1", 91_000, 90_500, "r3", "ann", "beaten"),
        ("c2", 79_999, 80_000, "r2", "cy", "standing"),
        ("c3", 60_000, None, None, None, "unknown"),
    )


def test_lap_record_progression(facts):
    assert_rows_equal(
        circuits.compute_lap_record_progression(facts),
        ("c1", NOVEMBER, 91_000, "r1", "ann", None, APRIL),
        ("c1", APRIL, 90_500, "r3", "ann", 500, None),
        ("c2", MARCH, 80_000, "r2", "cy", None, None),
    )


def test_lap_quantiles(facts):
    assert_rows_equal(
        circuits.compute_lap_time_quantiles(facts).filter("lap_count > 2"),
        ("c1", 2024, 3, 90_500, 90_500, 90_500, 93_000),
    )


def test_head_to_head_ranks_classified_driver_above_retired_teammate(facts):
    assert_rows_equal(
        teammates.compute_head_to_head(facts),
        (2023, "red", "ann", "bo", 1, 1, 0, 25, 18),
        (2024, "red", "ann", "bo", 1, 1, 0, 18, 0),
        (2024, "blue", "bo", "cy", 1, 1, 0, 25, 15),
    )


def test_driver_transfer_connects_teams_in_teammate_graph(facts):
    assert_rows_equal(
        teammates.find_teammate_components(facts),
        ("ann", "ann", 3, 1),
        ("bo", "ann", 3, 2),
        ("cy", "ann", 3, 1),
    )
    distances_df = teammates.compute_teammate_distances(facts)
    assert_rows_equal(
        distances_df,
        ("ann", "ann", 0, None),
        ("bo", "ann", 1, "ann"),
        ("cy", "ann", 2, "bo"),
    )


def test_late_arriving_version_is_not_current_and_joins_only_within_its_validity_interval(
    spark, facts
):
    driver_feed_df = make_feed_df(
        spark,
        DRIVER_FEED,
        {"driver_id": "ann", "surname": "Ito", "race_date": APRIL},
        {
            "driver_id": "ann",
            "surname": "Abe",
            "number": 7,
            "race_date": JANUARY,
            "load_date_time": make_utc_timestamp(9),
        },
    )
    current_df = history.get_current_with_version_stats(driver_feed_df, DRIVERS)
    assert_rows_equal(
        current_df.select("surname", "number", *current_df.columns[-3:]),
        ("Ito", None, APRIL, JANUARY, 2),
    )
    feeds = {
        DRIVERS: driver_feed_df,
        TEAMS: make_feed_df(spark, TEAM_FEED),
        CIRCUITS: make_feed_df(spark, CIRCUIT_FEED),
    }
    joined_df = history.join_dimensions_as_of_race(
        facts,
        *(
            build_full_history(feed_df, dimension.order)
            for dimension, feed_df in feeds.items()
        ),
    )
    ann_df = joined_df.filter("driver_id = 'ann'").select(
        "race_id", "driver_surname", "driver_since"
    )
    assert_rows_equal(
        ann_df, ("r1", None, None), ("r2", "Abe", JANUARY), ("r3", "Ito", APRIL)
    )


def test_late_arriving_data_restates_earlier_year_end_snapshots(spark):
    def make_team_row(name: str, race_date: date, load_year: int) -> dict:
        return {
            "team_id": "red",
            "name": name,
            "race_date": race_date,
            "load_date_time": make_utc_timestamp(9).replace(load_year, 12),
        }

    team_rows = (
        make_team_row("Red", date(2021, 5, 1), 2021),
        make_team_row("Rose", date(2021, 9, 1), 2023),
        make_team_row("Ruby", NOVEMBER, 2023),
    )
    snapshots_df = history.build_year_end_snapshots(
        make_feed_df(spark, TEAM_FEED, *team_rows)
    )
    assert_rows_equal(
        snapshots_df.select("snapshot_year", "name", "known_name", "is_restated"),
        (2021, "Rose", "Red", True),
        (2022, "Rose", "Red", True),
        (2023, "Ruby", "Ruby", False),
    )
