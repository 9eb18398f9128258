"""Tests for lakehouse corrections: refetches, withdrawals, partial refreshes, audits and compaction."""

import json

import pytest

from pitlake.plans.compaction import compact_files, compact_landing, read_archive
from pitlake.sources.landing import read_files, read_landing
from tests.comparing import rows_of
from tests.failures import Stopped
from tests.races import (
    FIRST_RACE,
    HALF_POINTS_RACE,
    SECOND_RACE,
    land_document,
    make_race_document,
)

# Derive the load timestamp from the file's top-level folder name, which is the day of the month.
FOLDER_TIMESTAMP_EXPR = (
    "make_timestamp(2025, 1, int(substring_index(file_path, '/', 1)), 0, 0, 0, 'UTC')"
)


def make_single_winner_race(points: int, race_date: str = "2023-11-05") -> dict:
    return make_race_document(
        "r1", race_date, "c1", "1:31.000", [("ann", "red", "Red", "1", points)]
    )


def test_compaction_reads_only_new_files_and_resumes_after_failure(spark, lake):
    def read_files_failing_once(files_df):
        read_paths.extend(row.file_path for row in files_df.collect())
        if len(read_paths) == 1:
            raise Stopped
        return read_files(files_df, lake.landing)

    archive, read_paths = lake.root / "archive", []
    land_document(lake, "r1.json", FIRST_RACE)
    land_document(lake, "half.json", HALF_POINTS_RACE)
    compact_landing(lake.landing, archive)
    land_document(lake, "r2.json", SECOND_RACE)
    with pytest.raises(Stopped):
        compact_files(
            read_landing(spark, lake.landing), read_files_failing_once, archive
        )
    compact_files(read_landing(spark, lake.landing), read_files_failing_once, archive)
    assert read_paths == ["r2.json", "r2.json"]
    assert rows_of(read_archive(spark, archive), "file_path", "season") == {
        ("r1.json", 2023): 1,
        ("r2.json", 2024): 1,
    }
