"""Test that operators split skewed work and stay correct when one key holds a third of the rows."""

from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlake.operators.joins import lookup, null_safe_lookup
from pitlake.operators.pairs import generate_pairs_within_groups
from pitlake.operators.profile import find_heavy_hitters
from pitlake.operators.running import (
    MIN_HOT_ROWS_SETTING,
    ordered_groups,
    previous_value,
    run_number,
    running_max,
    running_sum,
    sum_preceding,
    trailing_values,
)
from pitlake.session import session_settings
from tests.comparing import get_final_plan, rows_of

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where keys 0 and null each hold a third of the rows, with value runs of varying length."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 2 THEN 1 + id % 100 END AS key",
        "nullif(int(log2(id + 1)) % 3, 1) AS value",
        "pmod(hash(id), 7) AS amount",
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    ("keys", "rows", "partitions"),
    [(["key"], ROW_COUNT, 8), ([], ROW_COUNT, 8), (["key"], 60, 16)],
)
def test_sliced_scan_matches_native_window_functions(
    spark, skewed, keys, rows, partitions, descending
):
    source_df = skewed.filter(F.col("id") < rows)
    value = F.col("value")
    amount = F.col("amount")
    window = Window.partitionBy(*keys).orderBy(F.desc("id") if descending else "id")
    is_run_start = (F.row_number().over(window) == 1) | ~value.eqNullSafe(
        F.lag(value).over(window)
    )
    expected_df = source_df.select(
        "*",
        F.sum(amount).over(window),
        F.max(value).over(window),
        F.lag(value).over(window),
        F.count_if(is_run_start).over(window),
        F.collect_list(amount).over(window.rowsBetween(-4, 0)),
    )
    with session_settings(
        spark,
        {MIN_HOT_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": str(partitions)},
    ):
        groups = ordered_groups(source_df, keys, ["id"], descending)
        actual_df = groups.scan(
            total=running_sum(amount),
            highest=running_max(value),
            before=previous_value(value),
            run=run_number(value),
            recent=trailing_values(amount, 5),
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    assert max(rows_of(groups.rows, *keys, "_slice").values()) < rows / 8


@pytest.mark.parametrize("descending", [False, True])
def test_rank_is_correct_when_ties_span_multiple_slices(spark, skewed, descending):
    window = Window.partitionBy("key").orderBy(
        F.desc("value") if descending else "value"
    )
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        groups = ordered_groups(
            skewed, ["key"], ["value", "id"], not descending
        ).reversed()
        ranked_df = groups.scan(ahead=sum_preceding(F.lit(1), F.col("value")))
        assert rows_of(ranked_df) == rows_of(
            skewed.select("*", F.rank().over(window) - 1)
        )


@pytest.mark.parametrize("join", [lookup, null_safe_lookup])
def test_lookup_triggers_aqe_skew_join_when_plain_join_does_not(spark, join):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = df.groupBy("key").count()
    with session_settings(spark, skew_join_settings):
        assert "skew=true" not in get_final_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in get_final_plan(join(df, counts_df, ["key"], "left"))


def test_tiled_pair_generation_emits_each_pair_once(spark):
    groups = {"large": range(40), "pair": [1, 2], "alone": [3]}
    df = spark.createDataFrame(
        [(name, n) for name, members in groups.items() for n in members],
        "name string, n int",
    )
    expected = {
        (name, a, b): 1
        for name, members in groups.items()
        for a, b in combinations(members, 2)
    }
    assert (
        rows_of(
            generate_pairs_within_groups(df, ["name"], "n", tile_rows=7),
            "name",
            "a.n",
            "b.n",
        )
        == expected
    )


def test_finds_heavy_hitters_at_exact_threshold_in_high_cardinality_columns(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 101 = 1 THEN 'nearly' WHEN id % 2 = 0 THEN string(id) END"
    df = spark.range(50_000).selectExpr(
        f"{value_expr} AS a", "IF(id < 500, 'early', string(id)) AS b"
    )
    assert rows_of(find_heavy_hitters(df, ["a", "b"], 0.01)) == {
        ("a", "just", 500): 1,
        ("b", "early", 500): 1,
    }
