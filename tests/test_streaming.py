"""Test streaming job output after each micro-batch, including interrupted and replayed batches."""

from datetime import date

import pytest
from pitlake.plans.schemas import RAW_RACE, RESULT_FEED
from pitlake.plans.star import RESULTS
from pitlake.streaming.flows import Flow, run_until_caught_up, build_upsert_flow
from pitlake.streaming.quarantine_rate import QUARANTINE_RATES, update_quarantine_rates
from tests.comparing import get_final_plan, rows_of
from tests.failures import stopping
from tests.races import make_feed_df, make_utc_timestamp, result

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def arrive(spark, lake):
    """Return a function that appends rows to a raw zone table."""
    return lambda spec, *rows: lake.raw.table(spec).append(
        make_feed_df(spark, spec, *rows).coalesce(1)
    )


def test_late_arriving_result_does_not_overwrite_newer_record(lake, arrive):
    fact_table = lake.curated.table(RESULTS.table)
    for load_day, season, expected_season in (
        (2, 2024, 2024),
        (1, 2023, 2024),
        (3, None, None),
    ):
        arrive(
            RESULT_FEED,
            result("r1", "ann", load_day, season_year=season),
            result("r1", None, load_day),
        )
        run_until_caught_up(
            build_upsert_flow(
                RESULTS.changes(lake.raw.stream(RESULT_FEED)), fact_table, RESULTS.order
            )
        )
        assert rows_of(fact_table.read(), "driver_id", "season_year") == {
            ("ann", expected_season): 1
        }


def test_micro_batches_use_aqe_and_preserve_session_config(spark, lake, arrive):
    def capture_plan(batch_df, _) -> None:
        plans.append(get_final_plan(batch_df.groupBy("race_id").count()))

    plans, original_conf = [], spark.conf.getAll
    arrive(RESULT_FEED, result("r1", "ann"))
    run_until_caught_up(
        Flow(
            lake.raw.stream(RESULT_FEED),
            lake.curated.table(RESULTS.table),
            capture_plan,
        )
    )
    assert "AdaptiveSparkPlan" in plans[0] and spark.conf.getAll == original_conf


def test_quarantine_rates_count_replayed_and_late_documents_exactly_once(lake, arrive):
    def run_job() -> None:
        update_quarantine_rates(lake.raw.stream(RAW_RACE), lake.analytics)

    arrive(RAW_RACE, {"source_file_load_date": make_utc_timestamp(20)})
    with stopping(lake.analytics.table(QUARANTINE_RATES), "replace"):
        run_job()
    arrive(
        RAW_RACE, {"source_file_load_date": make_utc_timestamp(15), "rescued_data": ""}
    )
    run_job()
    rates = rows_of(
        lake.analytics.read(QUARANTINE_RATES), "document_count", "quarantine_rate"
    )
    assert rates == {(1, 1.0): 5, (2, 0.5): 2, (1, 0.0): 5}
