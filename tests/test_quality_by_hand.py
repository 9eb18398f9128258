"""Test each data quality report on small synthetic inputs with known defects and hand-computed expected results."""

import json
from datetime import date

from pitlake.functions.results import POSITION_COL
from pitlake.operators.change_capture import get_rejected_changes
from pitlake.operators.profile import profile_columns
from pitlake.plans.schemas import RAW_RACE, TEAM_FEED
from pitlake.plans.star import TEAMS
from pitlake.quality import documents, feeds, files
from tests.comparing import assert_rows_equal
from tests.races import (
    FIRST_RACE,
    make_feed_df,
    make_utc_timestamp,
    make_race_document,
    result,
    make_results_df,
)


def make_landed_files_df(spark, *contents: str):
    rows = [
        (f"{day}.json", make_utc_timestamp(day), content)
        for day, content in enumerate(contents, 1)
    ]
    return spark.createDataFrame(
        rows, "file_path string, modified_at timestamp, content string"
    )


def team_feed(spark, *rows: tuple):
    """Build a team feed DataFrame from ``(team_id, race_day, load_day, name)`` tuples."""
    records = (
        {
            "team_id": team_id,
            "race_date": race_day and date(2024, 1, race_day),
            "load_date_time": make_utc_timestamp(load_day),
            "name": name,
        }
        for team_id, race_day, load_day, name in rows
    )
    return make_feed_df(spark, TEAM_FEED, *records)


def test_schema_drift(spark):
    fractional_points = '"races": {"results": [{"points": 0.5}, {"points": 1.5}]}'
    assert_rows_equal(
        files.summarize_schema_drift(
            make_landed_files_df(
                spark,
                f"{{{fractional_points}}}",
                f'{{{fractional_points}, "Season": 1}}',
                "{}",
                "<html>",
            )
        ),
        (
            "$.races.results[*].points",
            "wrong_kind",
            4,
            2,
            1,
            make_utc_timestamp(1),
            make_utc_timestamp(2),
            0.5,
        ),
        (
            "$.Season",
            "unknown_key",
            1,
            1,
            0,
            make_utc_timestamp(2),
            make_utc_timestamp(2),
            0.25,
        ),
        ("$", "malformed", 1, 1, 1, make_utc_timestamp(4), make_utc_timestamp(4), 0.25),
    )


def test_redeliveries(spark):
    cars = [
        ("ann", "red", "Red", 1, 25),
        ("bo", "red", "Red", "02", 18),
        ("dee", "red", "Red", "3", 15),
    ]
    contents = map(
        json.dumps,
        (
            FIRST_RACE,
            FIRST_RACE,
            make_race_document("r1", "2023-11-05", "c1", "", cars),
        ),
    )
    assert_rows_equal(
        files.compare_redeliveries(make_landed_files_df(spark, *contents)),
        ("2.json", "r1", "1.json", True, 0, 0, 0),
        ("3.json", "r1", "2.json", False, 1, 1, 1),
    )


def test_cast_losses(spark):
    cars = [
        {"driver": {"birthday": birthday}}
        for birthday in ("1990-02-30", "", "1990-02-03", None)
    ]
    lossy_document = {"season": 2**31, "races": {"round": "05", "results": cars}}
    raw_df = make_feed_df(
        spark,
        RAW_RACE,
        lossy_document,
        {"races": {"round": "R5"}},
        lossy_document | {"rescued_data": "{}"},
    )
    assert_rows_equal(
        documents.count_cast_losses(raw_df).filter("present_values > 0"),
        ("season", 1, 1, 1, "2147483648"),
        ("round", 2, 1, 1, "R5"),
        ("birthday", 3, 2, 1, ""),
    )


def test_quarantined_round_is_reported_as_missing(spark):
    rescued_data_by_round = {"2": None, "4": "{}", " 6": None, "07": None}
    rows = [
        {"api": "a", "season": 2024, "races": {"round": n}, "rescued_data": data}
        for n, data in rescued_data_by_round.items()
    ]
    missing_df = documents.find_missing_rounds(make_feed_df(spark, RAW_RACE, *rows))
    assert_rows_equal(
        missing_df,
        ("a", 2024, 1, 1, 1, "a/2024/1/race"),
        ("a", 2024, 3, 5, 3, "a/2024/3/race"),
    )


def test_count_mismatches(spark):
    counts = [(2, 2), (5, 3), (5, 2), (1, 2)]
    rows = [
        {"total": total, "page_limit": 3, "races": {"results": [{}] * result_count}}
        for total, result_count in counts
    ]
    mismatches_df = documents.find_count_mismatches(
        make_feed_df(spark, RAW_RACE, *rows)
    )
    assert_rows_equal(
        mismatches_df.select(mismatches_df.columns[-3:]),
        (5, 3, "page_cut"),
        (5, 2, "fewer"),
        (1, 2, "more"),
    )


def test_rejects_and_conflicts(spark):
    rows = [
        (None, None, 1, "x"),
        ("a", None, 1, "x"),
        ("a", 1, 1, "x"),
        ("a", 1, 2, "x"),
        ("a", 1, 2, "X"),
    ]
    feed_df = team_feed(spark, *rows, ("b", 1, 2, "x"), ("b", 1, 3, "x"))
    reject_counts_df = feeds.count_rejects_per_load(
        feed_df, get_rejected_changes(feed_df, TEAMS.order)
    )
    assert_rows_equal(
        reject_counts_df,
        (make_utc_timestamp(1), "null_key", 1, 3),
        (make_utc_timestamp(1), "null_sequence", 1, 3),
    )
    assert_rows_equal(
        feeds.find_sequence_conflicts(feed_df, TEAMS), ("a", date(2024, 1, 1), 3, 2)
    )


def test_late_arrivals(spark):
    first_load = [("a", 20), ("a", 10)]
    second_load = [("a", 10), ("a", 5), ("a", 15), ("a", 25), ("b", 1)]
    feed_df = team_feed(
        spark,
        *((*row, 1, "x") for row in first_load),
        *((*row, 2, "x") for row in second_load),
    )
    assert_rows_equal(
        feeds.late_arrivals(feed_df, TEAMS),
        (make_utc_timestamp(1), 2, 0, 0, 0, None),
        (make_utc_timestamp(2), 5, 1, 2, 1, 15),
    )


def test_flags_transient_changes_but_not_permanent_renames(spark):
    names = [
        "Red",
        "RED ",
        "Red",
        "Red",
        None,
        "Red",
        "Red",
        "Blue",
        "Red",
        "Ruby",
        "Ruby",
    ]
    transient_df = feeds.flickers(
        team_feed(spark, *(("a", day, 1, name) for day, name in enumerate(names, 1))),
        TEAMS,
    )
    assert_rows_equal(
        transient_df.selectExpr("day(race_date)", "kind"),
        (2, "case_or_padding"),
        (5, "missing"),
        (8, "other_value"),
    )


def test_corrections_load_metrics_and_latency(spark):
    def make_result(
        driver_id: str | None, load_day: int, position: str, race_id: str = "r1"
    ) -> dict:
        return result(
            race_id,
            driver_id,
            load_day,
            race_date=date(2024, 12, 30),
            **{POSITION_COL: position},
        )

    first_load = (
        make_result("ann", 1, "1"),
        make_result("ann", 1, "1"),
        make_result("bo", 1, "2"),
        make_result(None, 1, "3"),
    )
    feed_df = make_results_df(
        spark,
        *first_load,
        make_result("ann", 9, "DQ"),
        make_result("bo", 9, "2"),
        make_result("bo", 9, "1", "r2"),
    )
    corrections_df = feeds.find_corrections(feed_df)
    assert_rows_equal(
        corrections_df.select(corrections_df.columns[:6]),
        ("r1", "ann", make_utc_timestamp(9), make_utc_timestamp(1), "1", "DQ"),
    )
    assert_rows_equal(
        feeds.compute_load_metrics(feed_df),
        (make_utc_timestamp(1), 4, 1, 1, 2, 0, 0, 2),
        (make_utc_timestamp(9), 3, 0, 0, 1, 1, 1, 3),
    )
    assert_rows_equal(feeds.compute_load_latency(feed_df), (2024, 2, 1, 6, 10, 1))


def test_column_profile(spark):
    df = spark.createDataFrame(
        [("", 1), (" é", 1), ("a", None), ("A", 2), (None, 2)],
        "text string, number int",
    )
    assert_rows_equal(
        profile_columns(df),
        ("text", 5, 1, 4, 1, 1, 2),
        ("number", 5, 1, 2, None, None, None),
    )
