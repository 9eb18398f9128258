"""Three synthetic races small enough to verify by hand, plus helpers to build variants and write landing files.

The races cover a team rename, a mid-season transfer, an unclassified car and a two-digit position.
"""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitlake.locations import Location
from pitlake.plans.schemas import RESULT_FEED
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Lakehouse


def make_race_document(
    race_id: str, race_date: str, circuit_id: str, lap_record: str, entries: list[tuple]
) -> dict:
    """Build a race document. Each entry is (driver ID, team ID, team name, position, points)."""
    results = [
        {
            "position": position,
            "points": points,
            "driver": {"driverId": driver_id, "name": driver_id.title()},
            "team": {"teamId": team_id, "teamName": team_name},
        }
        for driver_id, team_id, team_name, position, points in entries
    ]
    circuits = [{"circuitId": circuit_id, "lapRecord": lap_record}]
    return {
        "season": int(race_date[:4]),
        "races": {
            "raceId": race_id,
            "date": race_date,
            "circuit": circuits,
            "results": results,
        },
    }


FIRST_RACE = make_race_document(
    "r1",
    "2023-11-05",
    "c1",
    "1:31.000",
    [
        ("ann", "red", "Red", "1", 25),
        ("bo", "red", "Red", "2", 18),
        ("cy", "blue", "Blue", "3", 15),
    ],
)
SECOND_RACE = make_race_document(
    "r2",
    "2024-03-02",
    "c2",
    "1:20.000",
    [
        ("ann", "red", "Red", "2", 18),
        ("bo", "red", "Red", "NC", 0),
        ("cy", "blue", "Blue", "1", 25),
    ],
)
THIRD_RACE = make_race_document(
    "r3",
    "2024-04-07",
    "c1",
    "1:30.500",
    [
        ("ann", "red", "Crimson", "10", 1),
        ("bo", "blue", "Blue", "1", 25),
        ("cy", "blue", "Blue", "3", 15),
    ],
)
HALF_POINTS_RACE = make_race_document(
    "r4", "2024-05-05", "c2", "1:20.000", [("dee", "green", "Green", "1", 12.5)]
)


def make_utc_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=UTC)


def to_local_path(location: Location) -> Path:
    return Path(str(location).removeprefix("file:"))


def land_document(
    lake: Lakehouse,
    file_path: str,
    document: dict | str,
    modified_at: datetime = make_utc_timestamp(1),
) -> None:
    path = to_local_path(lake.landing) / file_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        document if isinstance(document, str) else json.dumps(document, indent=2),
        encoding="utf-8",
    )
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


def make_feed_df(spark: SparkSession, spec: TableSpec, *rows: dict) -> DataFrame:
    """Build a DataFrame with the spec's schema. Load timestamps default to a fixed value and other columns to null."""
    defaults = {
        "load_date_time": make_utc_timestamp(1),
        "source_file_load_date": make_utc_timestamp(1),
    }
    return spark.createDataFrame([defaults | row for row in rows], spec.schema)


def result(
    race_id: str | None,
    driver_id: str | None,
    load_day: int = 1,
    **extra_columns: object
) -> dict:
    return {
        "race_id": race_id,
        "driver_id": driver_id,
        "load_date_time": make_utc_timestamp(load_day),
        **extra_columns,
    }


def make_results_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_feed_df(spark, RESULT_FEED, *rows)
