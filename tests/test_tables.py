"""Stored tables: declared schemas, repeatable writes, layout and recovery."""

import os
import time
from dataclasses import replace
from datetime import date
from itertools import pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitlake.locations import Location
from pitlake.operators.change_capture import ChangeOrdering, build_full_history
from pitlake.plans.curated_zone import merge_feed_batch
from pitlake.plans.inputs import Exports
from pitlake.plans.queries import clustered_fact_write
from pitlake.plans.star import STAR_TABLES
from pitlake.scratch import Scratch, materialize, create_scratch_folder
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Zone
from pitlake.sql_definitions import SqlDefinitions
from pitlake.streaming.flows import merge_latest
from tests.comparing import assert_matches_sql, rows_of
from tests.failures import stopping
from tests.races import to_local_path

UNPARTITIONED_SPEC = TableSpec(
    "readings", "Made-up readings", "id bigint, version bigint"
)
CLUSTERED_SPEC = replace(UNPARTITIONED_SPEC, period_of="version", cluster_by=("id",))
CHANGE_ORDER = ChangeOrdering(("id",), "version")


def make_readings_df(spark, count: int, version: int | str):
    return spark.range(count).selectExpr("id", f"{version} AS version")


def get_partition_values(paths: set[str]) -> set[str]:
    return {os.path.dirname(path).rpartition("=")[2] for path in paths}


def test_append_matches_columns_ignoring_case_and_order(spark, lake):
    table = lake.raw.table(UNPARTITIONED_SPEC)
    table.append(spark.sql("SELECT 2 AS VERSION, 1 AS Id"))
    assert table.read().dtypes == [("id", "bigint"), ("version", "bigint")]
    assert rows_of(table.read()) == {(1, 2): 1}


@pytest.mark.parametrize(
    "columns",
    ["1 AS id", "1 AS id, 2 AS version, 3 AS other", "1 AS id, 2 AS version, 3 AS ID"],
)
def test_append_rejects_missing_extra_and_duplicate_columns(spark, lake, columns):
    with pytest.raises(ValueError, match="declared schema"):
        lake.raw.table(UNPARTITIONED_SPEC).append(spark.sql(f"SELECT {columns}"))


def test_zone_resolves_location_from_catalog_name(spark, lake):
    lake.raw.table(UNPARTITIONED_SPEC).append(make_readings_df(spark, 3, 1))
    reopened_zone = Zone(spark, f"spark_catalog.{lake.raw.name}")
    assert (
        str(reopened_zone.folder),
        reopened_zone.read(UNPARTITIONED_SPEC).count(),
    ) == (str(lake.raw.folder), 3)


def test_rejects_catalog_name_registered_at_different_location(spark, lake):
    for _ in range(2):
        Zone(spark, lake.raw.name, lake.root / "a folder").table(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="the catalog has"):
        lake.raw.table(UNPARTITIONED_SPEC)


def test_append_is_atomic_and_idempotent_per_load_id(spark, lake):
    table = lake.raw.table(UNPARTITIONED_SPEC)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(100).selectExpr(
                "id", "IF(id = 99, raise_error('lost'), 1) AS version"
            ),
            "a",
        )
    assert table.read().isEmpty()
    assert [
        table.append(make_readings_df(spark, 100, 1), load_id) for load_id in "aab"
    ] == [True, False, True]
    assert table.read().count() == 200


def test_append_retry_resumes_partial_move_without_rewriting(spark, lake):
    table = lake.raw.table(UNPARTITIONED_SPEC)

    def move_one_file(staging_dir: Location, target_dir: Location) -> None:
        file = next(to_local_path(staging_dir).glob("*.parquet"))
        to_local_path(target_dir).mkdir()
        file.rename(to_local_path(target_dir) / file.name)

    with stopping(Location, "move_to", instead=move_one_file):
        table.append(make_readings_df(spark, 100, 1).repartition(4), "a")
    table.append(make_readings_df(spark, 100, 2), "a")
    assert rows_of(table.read()) == rows_of(make_readings_df(spark, 100, 1))


def test_merge_rewrites_only_affected_partitions(spark, lake):
    table = lake.curated.table(CLUSTERED_SPEC)

    def merge_and_get_rewritten_partitions(changes_df) -> set[str]:
        files_before = set(table.read().inputFiles())
        merge_latest(table, changes_df, CHANGE_ORDER)
        return get_partition_values(files_before ^ set(table.read().inputFiles()))

    assert merge_and_get_rewritten_partitions(
        spark.range(5).selectExpr("id", "id AS version")
    ) == set("01234")
    assert merge_and_get_rewritten_partitions(make_readings_df(spark, 5, 1)) == set(
        "01"
    )
    assert merge_and_get_rewritten_partitions(make_readings_df(spark, 5, 1)) == set()
    assert rows_of(table.read(), "version") == {(1,): 2, (2,): 1, (3,): 1, (4,): 1}
    assert not list((lake.curated.folder / CLUSTERED_SPEC.name / "staging").children())


@pytest.mark.parametrize("target", STAR_TABLES, ids=lambda target: target.table.name)
def test_weekly_load_rewrites_only_affected_year_partitions(
    spark, sample_dir, lake, target
):
    feed_df = Exports(spark, sample_dir).read(target.feed)
    table = lake.curated.table(target.table)
    load_time = F.lit(
        feed_df.filter("race_date = date'2024-06-02'")
        .agg(F.min("load_date_time"))
        .first()[0]
    )
    merge_feed_batch(
        feed_df.filter(F.col("load_date_time") < load_time), lake.curated, target
    )
    files_before = set(table.read().inputFiles())
    rows_before = set(table.read().collect())
    merge_feed_batch(
        feed_df.filter(F.col("load_date_time") == load_time), lake.curated, target
    )

    loaded_df = feed_df.filter(F.col("load_date_time") <= load_time)
    expected_df = (
        build_full_history(loaded_df, target.order)
        if target.keeps_history
        else target.latest(loaded_df)
    )
    assert rows_of(table.read()) == rows_of(expected_df)
    changed_partitions = {
        f"{row.race_date.year}-01-01" if row.race_date else "none"
        for row in rows_before ^ set(expected_df.collect())
    }
    assert (
        get_partition_values(files_before ^ set(table.read().inputFiles()))
        == changed_partitions
    )
    assert (
        1 <= len(changed_partitions) <= 4
        and len(get_partition_values(files_before)) >= 10
    )


def test_existing_table_keeps_partition_granularity_when_zone_setting_differs(
    spark, lake
):
    spec = TableSpec(
        "dated", "Made-up readings", "id bigint, version date", period_of="version"
    )
    for granularity, day in (("month", date(2024, 2, 9)), ("year", date(2024, 3, 9))):
        table = Zone(
            spark, f"{lake.raw.name}_{granularity}", lake.raw.folder, granularity
        ).table(spec)
        merge_latest(table, make_readings_df(spark, 50, f"date'{day}'"), CHANGE_ORDER)
    assert (
        rows_of(table.read(), "version")
        == rows_of(table.read_periods(["2024-03-01"]), "version")
        == {(day,): 50}
    )


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, CLUSTERED_SPEC])
def test_next_merge_recovers_merge_interrupted_after_deleting_partitions(
    spark, lake, spec
):
    table = lake.curated.table(spec)
    merge_latest(table, make_readings_df(spark, 200, 1), CHANGE_ORDER)
    with stopping(
        table,
        "_publish",
        instead=lambda *_: table.replace(make_readings_df(spark, 0, 0)),
    ):
        merge_latest(table, make_readings_df(spark, 150, 2), CHANGE_ORDER)
    assert table.read().isEmpty() and not table.is_settled()
    merge_latest(table, make_readings_df(spark, 10, 3), CHANGE_ORDER)
    assert table.is_settled()
    merge_latest(table, make_readings_df(spark, 1, 4), CHANGE_ORDER)
    assert rows_of(table.read(), "version") == {(1,): 50, (2,): 140, (3,): 9, (4,): 1}


def test_replace_overwrites_all_existing_data(spark, lake):
    table = lake.curated.table(CLUSTERED_SPEC)
    table.replace(make_readings_df(spark, 200, 1))
    table.replace(make_readings_df(spark, 1, 2))
    assert rows_of(table.read()) == {(0, 2): 1}


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, CLUSTERED_SPEC])
def test_failed_replace_preserves_existing_data(spark, lake, spec):
    table = lake.curated.table(spec)
    table.replace(make_readings_df(spark, 200, 1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "id", "IF(id = 99, raise_error('lost'), 2) AS version"
            )
        )
    assert rows_of(table.read(), "version") == {(1,): 200}
    table.replace(make_readings_df(spark, 0, 3))
    assert table.read().isEmpty()


def test_partition_files_are_sorted_by_clustering_key(spark, lake):
    table = lake.curated.table(CLUSTERED_SPEC)
    for seed in (1, 2):
        merge_latest(
            table,
            spark.range(500).selectExpr(f"hash(id, {seed}) AS id", "id % 3 AS version"),
            CHANGE_ORDER,
        )
        ids_per_file = [
            pq.ParquetFile(path).read()["id"].to_pylist()
            for path in table.read().inputFiles()
        ]
        assert len(ids_per_file) > 1 and ids_per_file == list(map(sorted, ids_per_file))


def test_scratch_tables_are_deleted_on_replace_or_context_exit(spark):
    def all_files_exist(files: list[str]) -> bool:
        return all(Location(spark, path).exists() for path in files)

    result_scratch = Scratch()
    with Scratch():
        intermediate_df = materialize(spark.range(3))
        result_df = result_scratch.replace(intermediate_df)
        intermediate_files = intermediate_df.inputFiles()
        result_files = result_df.inputFiles()
    assert all_files_exist(result_files) and not all_files_exist(intermediate_files)
    assert result_scratch.replace(result_df).count() == 3 and not all_files_exist(
        result_files
    )


def test_skewed_clustering_key_is_split_across_files(spark, lake):
    table = lake.curated.table(replace(UNPARTITIONED_SPEC, cluster_by=("version",)))
    table.replace(make_readings_df(spark, 4000, 1), files=4)
    assert max(rows_of(table.read(), "_metadata.file_name").values()) < 2000


def test_clustered_fact_write_stores_all_rows_in_sorted_non_overlapping_files(
    spark, data_dir
):
    written_df = clustered_fact_write(spark, data_dir)
    facts_df = written_df.drop("data_file")
    expected_sql = f"SELECT {', '.join(facts_df.columns)} FROM ({SqlDefinitions().text('fact_race_results')})"
    assert_matches_sql(facts_df, expected_sql, data_dir)

    key_ranges = []
    for path in written_df.inputFiles():
        rows = pq.ParquetFile(path).read(["team_id", "race_date"]).to_pylist()
        nulls_first_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert nulls_first_keys == sorted(nulls_first_keys)
        key_ranges += [(nulls_first_keys[0], nulls_first_keys[-1])] if rows else []
    assert len(key_ranges) >= 2 or facts_df.isEmpty()
    assert all(
        prev_range[1] <= next_range[0]
        for prev_range, next_range in pairwise(sorted(key_ranges))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "step")
