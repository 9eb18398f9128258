"""Test that operations on large tables stay correct while limiting shuffle volume and leftover shuffle files."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from pitlake.functions.results import GRID_COL, POSITION_COL
from pitlake.models.form import FEATURES, build_pre_race_features
from pitlake.models.strength import compute_strength_ratings
from pitlake.operators.change_capture import (
    ChangeOrdering,
    build_full_history,
    get_latest_state,
    join_as_of,
)
from pitlake.operators.graph import compute_bfs_distances
from pitlake.operators.running import MIN_HOT_ROWS_SETTING
from pitlake.operators.sieve import split_by_bloom_filter
from pitlake.scratch import materialize
from pitlake.session import session_settings
from pitlake.sources.landing import list_all_files
from pitlake.sources.tables import TableSpec
from pitlake.streaming.flows import (
    build_append_flow,
    run_until_caught_up,
    build_deduplication_flow,
    merge_history,
    merge_latest,
)
from tests.comparing import rows_of, stored_steps
from tests.failures import stopping
from tests.races import make_utc_timestamp, land_document, result, make_results_df

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NOTES_SPEC = TableSpec(
    "notes", "Made-up notes", "id bigint, version bigint, text string"
)
CHANGE_ORDER = ChangeOrdering(("id",), "version")
ROW_COUNT = 400
# The payload is incompressible, so shuffle size shows how many times it was shuffled.
PAYLOAD_EXPR = (
    "array_join(transform(sequence(1, 32), n -> sha2(concat(id, '/', n), 512)), '')"
)
TOTAL_PAYLOAD_BYTES = ROW_COUNT * 4096


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@contextmanager
def shuffle_sizes(spark, keep: bool = True) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the sizes of the shuffle files written inside the block.

    With ``keep=False``, shuffle cleanup is not disabled, so only leftover files are measured.
    """

    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    sizes, existing_files = [], list_shuffle_files()
    with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "false"} if keep else {}):
        yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)


def make_notes_df(spark, row_count: int, version: int) -> DataFrame:
    return spark.range(row_count).selectExpr(
        "id", f"{version}L AS version", f"{PAYLOAD_EXPR} AS text"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    candidates, non_matches = map(
        rows_of, split_by_bloom_filter(df, df.filter("key IS NULL OR key < 100"))
    )
    assert candidates + non_matches == rows_of(df)
    assert {(None,), *zip(range(1, 100))} <= candidates.keys() and len(candidates) < 110


@pytest.mark.parametrize("word_bits", [1, 19])
def test_merge_is_correct_and_shuffles_few_unchanged_rows(spark, lake, word_bits):
    table = lake.curated.table(NOTES_SPEC)
    merge_latest(table, make_notes_df(spark, ROW_COUNT, 1), CHANGE_ORDER)
    with patch("pitlake.operators.sieve._WORD_BITS", word_bits), shuffle_sizes(
        spark
    ) as sizes:
        merge_latest(table, make_notes_df(spark, 20, 2), CHANGE_ORDER)
    assert rows_of(table.read(), "version") == {(1,): ROW_COUNT - 20, (2,): 20}
    assert sum(sizes) < TOTAL_PAYLOAD_BYTES * 0.75


def test_stream_cleans_up_shuffle_files_and_restores_session_config(spark, lake):
    source = lake.raw.table(NOTES_SPEC)
    target = lake.curated.table(NOTES_SPEC)
    source.append(make_notes_df(spark, ROW_COUNT, 1))
    with shuffle_sizes(spark, keep=False) as sizes:
        run_until_caught_up(
            build_deduplication_flow(source.stream(), target, "version")
        )
        assert target.read().count() == ROW_COUNT
    assert (
        sum(sizes) < TOTAL_PAYLOAD_BYTES / 10
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_replayed_stateless_batch_is_not_recomputed(spark, lake):
    source = lake.raw.table(NOTES_SPEC)
    target = lake.curated.table(NOTES_SPEC)
    source.append(make_notes_df(spark, 3, 1))
    with stopping(target, "append"):
        run_until_caught_up(build_append_flow(source.stream(), target))
    with patch.object(DataFrameWriter, "save") as mock_save:
        run_until_caught_up(build_append_flow(source.stream(), target))
    assert target.read().count() == 3 and not mock_save.called


def test_latest_state_with_gather_matches_default_and_limits_shuffle_size(spark):
    races_df = make_notes_df(spark, 50, 1).selectExpr(
        "*", "explode(sequence(0, IF(id = 0, 99, 15))) AS row"
    )
    changes_df = materialize(
        races_df.selectExpr("id", "row % 12 AS car", "row AS version", "text")
    )
    ordering = ChangeOrdering(("id", "car"), "version")
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: "50"}), shuffle_sizes(
        spark
    ) as sizes:
        actual = rows_of(get_latest_state(changes_df, ordering, gather=True))
    assert (
        actual == rows_of(get_latest_state(changes_df, ordering))
        and sum(sizes) < TOTAL_PAYLOAD_BYTES * 0.6
    )


def make_daily_notes_df(spark) -> DataFrame:
    """Return notes with ten daily versions per ID."""
    columns = [
        "id DIV 10 AS id",
        "date_add(date'2024-01-01', int(id % 10)) AS version",
        "text",
    ]
    return materialize(make_notes_df(spark, ROW_COUNT, 1).selectExpr(*columns))


def test_history_sequenced_by_date_shuffles_rows_once(spark):
    history_df = build_full_history(make_daily_notes_df(spark), CHANGE_ORDER)
    with shuffle_sizes(spark) as sizes:
        versions = history_df.collect()
    assert sum(version["__end_at"] is None for version in versions) == ROW_COUNT / 10
    assert len(versions) == ROW_COUNT and sum(sizes) < TOTAL_PAYLOAD_BYTES * 1.5


def test_late_arriving_version_does_not_shuffle_unaffected_keys(spark, lake):
    changes_df = make_daily_notes_df(spark)
    table = lake.curated.table(
        TableSpec.like(
            build_full_history(changes_df, CHANGE_ORDER),
            "note_history",
            "Made-up notes",
        )
    )
    is_late = "id = 0 AND version = date'2024-01-02'"
    merge_history(table, changes_df.filter(f"NOT ({is_late})"), CHANGE_ORDER)
    with shuffle_sizes(spark) as sizes:
        merge_history(table, changes_df.filter(is_late), CHANGE_ORDER)
    assert (
        rows_of(table.read()) == rows_of(build_full_history(changes_df, CHANGE_ORDER))
        and sum(sizes) < TOTAL_PAYLOAD_BYTES / 2
    )


def test_rating_iteration_reads_float_step_history_and_no_string_ids(spark):
    facts_df = make_results_df(
        spark,
        *(result("r1", driver_id, **{POSITION_COL: driver_id}) for driver_id in "123"),
    )
    with stored_steps() as steps:
        ratings_df = compute_strength_ratings(facts_df, tolerance=0.2)
    assert rows_of(ratings_df, "driver_id", "victories") == {
        ("1", 2): 1,
        ("2", 1): 1,
        ("3", 0): 1,
    }
    assert (
        "driver_id:string" not in steps[-1][0] and "_steps:array<float>" in steps[-1][0]
    )


def test_bfs_does_not_shuffle_unreachable_memberships(spark):
    reachable_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (-2, "b"), (-2, "c")], "group bigint, node string"
    )
    memberships_df = materialize(
        reachable_df.union(
            make_notes_df(spark, ROW_COUNT, 1).selectExpr("id DIV 2", "text")
        )
    )
    with shuffle_sizes(spark) as sizes:
        distances_df = compute_bfs_distances(
            spark.sql("SELECT 'a' AS node"), memberships_df
        )
    assert rows_of(distances_df) == {
        ("a", 0, None): 1,
        ("b", 1, "a"): 1,
        ("c", 2, "b"): 1,
    }
    assert sum(sizes) < TOTAL_PAYLOAD_BYTES / 4


def test_recursive_listing_returns_size_and_mtime_across_arrow_batches(lake):
    paths = ["_hidden.json", "a.json", "b.json", "x/y/z/deep/c.json"]
    for path in paths:
        land_document(lake, path, "{}", make_utc_timestamp(4))
    with patch("pitlake.sources.landing._ENTRIES_PER_ARROW_BATCH", 2):
        files_df = list_all_files(lake.landing).selectExpr(
            "file_path", "size_bytes", "unix_seconds(modified_at)"
        )
    assert rows_of(files_df) == {
        (path, 2, make_utc_timestamp(4).timestamp()): 1 for path in paths
    }


def make_skewed_results_df(spark, race_id_expr: str) -> DataFrame:
    """Return results for races a month apart, with one hot driver, one hot team and some null team IDs."""
    return spark.range(ROW_COUNT).selectExpr(
        f"{race_id_expr} AS race_id",
        "date_add(date'2018-01-01', int(id DIV 5) * 30) AS race_date",
        "string(IF(id % 5 = 0, 0, id % 40)) AS driver_id",
        "string(nullif(IF(id % 5 < 2, 0, id % 15), 3)) AS team_id",
        f"string(id % 7) AS {GRID_COL}",
        f"string(id % 6) AS {POSITION_COL}",
    )


def test_form_features_match_across_skew_thresholds_and_join_only_hot_keys(spark):
    features = []
    for threshold in ("0", "50"):
        with session_settings(
            spark, {MIN_HOT_ROWS_SETTING: threshold}
        ), stored_steps() as steps:
            df = build_pre_race_features(
                make_skewed_results_df(spark, "string(id DIV 5)")
            ).select("race_id", "driver_id", *FEATURES)
            features.append(
                [value for row in sorted(df.collect()) for value in row[2:]]
            )
    assert features[0] == pytest.approx(features[1], rel=1e-12) and len(
        features[0]
    ) == ROW_COUNT * len(FEATURES)
    assert max(plan.count("SortMergeJoin") for plan, _ in steps) == 1


def test_race_field_sizes_are_aggregated_once(spark):
    with stored_steps() as steps:
        build_pre_race_features(make_skewed_results_df(spark, "string(id DIV 5)"))
    count_aggregates = [
        line
        for plan, _ in steps
        for line in plan.splitlines()
        if "partial_count" in line
    ]
    assert sum("keys=[race_id" in line for line in count_aggregates) == 1


@pytest.mark.parametrize("limit", ["0", "50"])
def test_as_of_join_matches_effective_version_with_and_without_hot_keys(spark, limit):
    def make_date(day: int | None):
        return day and make_utc_timestamp(day).date()

    versions = [
        ("a", "old", make_date(2), make_date(4)),
        ("a", "new", make_date(5), None),
        (None, "stray", make_date(1), None),
    ]
    history_df = spark.createDataFrame(
        versions, "key string, label string, __start_at date, __end_at date"
    )
    expected_labels = {
        ("a", None): None,
        ("a", 1): None,
        ("a", 2): "old",
        ("a", 4): None,
        ("a", 9): "new",
        (None, 3): None,
    }
    df = spark.createDataFrame(
        [(key, make_date(day)) for key, day in expected_labels] * 2,
        "key string, day date",
    )
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: limit}):
        actual = rows_of(
            join_as_of(materialize(df), materialize(history_df), "key", "day"),
            "key",
            "day",
            "label",
        )
    assert actual == {
        (key, make_date(day), label): 2 for (key, day), label in expected_labels.items()
    }
