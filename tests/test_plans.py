"""Test the physical plan properties that the library relies on at scale."""

import re

import pytest

from pitlake.analytics import queries as analytics
from pitlake.models import queries as models
from pitlake.models.strength import compute_strength_ratings
from pitlake.operators.change_capture import get_current_versions
from pitlake.operators.running import MIN_HOT_ROWS_SETTING
from pitlake.plans import feeds
from pitlake.plans import queries as plans
from pitlake.plans.documents import parse_raw_documents, get_valid_documents
from pitlake.plans.inputs import Exports
from pitlake.plans.schemas import RAW_RACE, VALID
from pitlake.plans.star import DRIVERS
from pitlake.quality import queries as quality
from pitlake.session import session_settings
from tests.comparing import get_final_plan, stored_steps


def get_scanned_fields(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def assert_plan_is_scalable(plan: str) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow|Exchange SinglePartition",
        plan,
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.current_drivers,
        analytics.results_with_dimensions_as_of_race,
        analytics.season_top_drivers,
        analytics.team_season_rollup,
        analytics.teammate_head_to_head,
        analytics.parse_result_times,
        analytics.lap_record_progression,
        analytics.season_points_progression,
        analytics.teammate_network_components,
        models.suspect_lap_detection,
        quality.late_arrival_report,
        quality.result_feed_profile,
    ],
)
def test_report_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, sample_dir, query
):
    with stored_steps() as steps:
        assert_plan_is_scalable(get_final_plan(query(spark, sample_dir)))
    for plan, _ in steps:
        assert_plan_is_scalable(plan)


def test_rating_iteration_shuffles_contributions_but_not_facts(spark, sample_dir):
    no_broadcast_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_HOT_ROWS_SETTING: "4000",
    }
    with session_settings(spark, no_broadcast_settings), stored_steps() as steps:
        compute_strength_ratings(Exports(spark, sample_dir).facts(), tolerance=0.5)
    scan_to_agg_plan = (
        steps[-1][0].partition("InMemoryTableScan")[0].rpartition("partial_sum")[2]
    )
    assert (
        "Window" in scan_to_agg_plan
        and "Join" in scan_to_agg_plan
        and "Exchange" not in scan_to_agg_plan
    )
    fact_count, (contribution_count,) = steps[0][1], [
        row_count
        for plan, row_count in steps
        if re.search(r"keys=\[driver_id#\d+, _block", plan)
    ]
    assert contribution_count < fact_count / 3


def test_latest_state_reduces_before_single_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = get_final_plan(Exports(spark, sample_dir).facts("team_id"))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])
    assert "race_name" not in get_scanned_fields(plan)


def test_ingest_validates_documents_once_and_fast_path_bypasses_python_udf(
    spark, sample_dir
):
    plan = get_final_plan(
        parse_raw_documents(Exports(spark, sample_dir).table("landed_files"))
    )
    assert (
        plan.count("from_json(") == plan.count("firstAppareance\\") == 1
        and "Exchange" not in plan
    )
    (udf_node,) = re.findall(r"\w*EvalPython.*", plan)
    assert re.match(
        r"ArrowEvalPython \[judge_batch\(CASE WHEN \(RLIKE.* THEN null ELSE", udf_node
    )


@pytest.mark.parametrize("is_stored", [True, False])
@pytest.mark.parametrize(
    ("flatten", "needless"),
    [
        (feeds.result_rows, {"surname", "teamName", "retired", "city"}),
        (feeds.driver_rows, {"teamName", "retired", "city"}),
        (feeds.team_rows, {"surname", "retired", "city"}),
        (feeds.circuit_rows, {"surname", "teamName", "retired"}),
    ],
)
def test_feed_prunes_unused_nested_fields(
    spark, sample_dir, lake, flatten, needless, is_stored
):
    valid_df = (
        lake.raw.read(VALID)
        if is_stored
        else get_valid_documents(Exports(spark, sample_dir).read(RAW_RACE))
    )
    scanned_fields = get_scanned_fields(get_final_plan(flatten(valid_df)))
    assert "load_date_time" in scanned_fields and not scanned_fields & needless


def test_current_version_filter_is_pushed_down(lake):
    assert "PushedFilters: [IsNull(__end_at)]" in get_final_plan(
        get_current_versions(lake.curated.read(DRIVERS.table))
    )
