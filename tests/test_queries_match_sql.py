"""Test that every query with a SQL definition matches it exactly on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from pitlake.analytics import queries as analytics
from pitlake.plans import queries as plans
from pitlake.quality import queries as quality
from pitlake.sql_definitions import SqlDefinitions
from tests.comparing import assert_matches_sql

SQL_DEFINITIONS = SqlDefinitions()
QUERIES = {
    name: query
    for module in (plans, quality, analytics)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in SQL_DEFINITIONS
}


@pytest.fixture(scope="class")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda n: QUERIES[n](spark, data_dir).toArrow(), name)
            for name in set(selected_names)
        }


class TestQueries:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_sql_definition(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), SQL_DEFINITIONS.text(name), data_dir)


@pytest.mark.parametrize(
    ("query", "definition", "stamp"),
    [
        (plans.quarantine_documents, "quarantined_rows", "load_date_time"),
    ],
)
def test_timestamped_query_matches_sql_and_has_single_run_timestamp(
    spark, data_dir, query, definition, stamp
):
    start_time = datetime.now(UTC)
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df.drop(stamp), SQL_DEFINITIONS.text(definition), data_dir
    )
    timestamps_df = result_df.select(stamp).distinct()
    assert (
        timestamps_df.filter(F.col(stamp) >= start_time).count()
        == timestamps_df.count()
        == min(result_df.count(), 1)
    )
