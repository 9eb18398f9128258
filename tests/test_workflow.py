"""End-to-end pipeline tests on a real filesystem, checked against hand-computed expected values."""

import gzip
import json
import os
from datetime import UTC, date

import pytest
from pitlake.sources import landing
from pitlake.sources.landing import discover_files
from pitlake.sources.zones import Lakehouse
from tests.races import (
    FIRST_RACE,
    HALF_POINTS_RACE,
    SECOND_RACE,
    THIRD_RACE,
    make_utc_timestamp,
    land_document,
    result,
)


def land_all_documents(lake: Lakehouse) -> None:
    for name, document in {
        "r1": FIRST_RACE,
        "r2": SECOND_RACE,
        "r3": THIRD_RACE,
        "half": HALF_POINTS_RACE,
        "empty": {},
    }.items():
        land_document(lake, f"{name}.json", document)


def test_discovery_skips_hidden_empty_and_non_matching_files(spark, lake):
    for skipped_path in (
        "notes.txt",
        "a.JSON",
        "_a.json",
        ".a.json",
        "_work/a.json",
        "_k=v/a.json",
    ):
        land_document(lake, skipped_path, FIRST_RACE)
    land_document(lake, "empty.json", "")
    land_document(lake, "a b/100%.json", "é, not JSON", make_utc_timestamp(4))
    (discovered_file,) = discover_files(spark, lake.landing).collect()
    assert (
        discovered_file.file_path,
        discovered_file.source_file_name,
        discovered_file.size_bytes,
    ) == ("a b/100%.json", "100%.json", 12)
    assert discovered_file.source_file_load_date.astimezone(UTC) == make_utc_timestamp(
        4
    )
