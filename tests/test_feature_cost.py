"""Test that features are unaffected by skew handling and that only one materialized table is retained."""

from pathlib import Path
from unittest.mock import patch

import pytest

from pitlake.models.form import FEATURES, build_pre_race_features
from pitlake.operators.running import MIN_HOT_ROWS_SETTING
from pitlake.scratch import Scratch
from pitlake.session import session_settings
from tests.comparing import get_final_plan
from tests.test_data_movement import ROW_COUNT, make_skewed_results_df


def test_features_are_read_from_single_retained_scratch_table(spark):
    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        files.append(Path(stored_df.inputFiles()[0].removeprefix("file:")))
        return stored_df

    original_store, files = Scratch.store, []
    with patch.object(Scratch, "store", store_spy):
        features_df = build_pre_race_features(
            make_skewed_results_df(spark, "string(id DIV 5)")
        )
    assert sum(file.exists() for file in files) == 1
    assert (
        "Exchange" not in get_final_plan(features_df)
        and features_df.count() == ROW_COUNT
    )


def test_field_form_matches_with_and_without_hot_race_keys(spark):
    features = []
    for threshold in ("2", "1000"):
        with session_settings(
            spark,
            {
                MIN_HOT_ROWS_SETTING: threshold,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            df = build_pre_race_features(
                make_skewed_results_df(spark, "string(id DIV 7)")
            )
            df = df.select("race_id", "race_date", "driver_id", *FEATURES)
            features.append(
                [value for row in sorted(df.collect()) for value in row[3:]]
            )
    assert features[0] == pytest.approx(features[1], rel=1e-12) and len(
        features[0]
    ) == ROW_COUNT * len(FEATURES)
