"""Tests that landing file paths stay on the executors instead of being collected to the driver."""

from pitlake.scratch import materialize
from pitlake.sources.landing import list_all_files, read_new_file_contents
from tests.comparing import get_final_plan, rows_of
from tests.races import land_document


def test_files_are_distributed_across_tasks_without_range_partitioning(lake):
    paths = [f"day{i % 3}/race{i}.json" for i in range(40)]
    for path in paths:
        land_document(lake, path, "{}")
    contents_df = read_new_file_contents(
        materialize(list_all_files(lake.landing)), lake.landing
    )
    assert rows_of(contents_df, "file_path", "content") == {
        (path, "{}"): 1 for path in paths
    }
    assert len(rows_of(contents_df.selectExpr("spark_partition_id()"))) > 1
    assert "rangepartitioning" not in get_final_plan(contents_df)
