"""Test models and approximations against exact solutions, held-out data and injected anomalies."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pitlake.analytics.queries import (
    approx_lap_time_quantiles,
    approx_team_distinct_counts,
)
from pitlake.analytics.teams import estimate_team_counts, build_team_sketches
from pitlake.functions.results import FAST_LAP_COL, POSITION_COL
from pitlake.models import queries
from pitlake.models.circuit_kinds import FEATURES
from pitlake.models.form import build_pre_race_features
from pitlake.models.predictions import (
    MODEL_EVALUATIONS,
    get_model_path,
    predict_finish_positions,
    predict_podiums,
)
from pitlake.models.suspect_laps import detect_lap_outliers
from pitlake.operators.fixed_point import ConvergenceError, solve_fixed_point
from pitlake.plans.inputs import Exports
from pitlake.sql_definitions import SqlDefinitions
from tests.comparing import assert_matches_sql, rows_of, run_sql

FACTS_SUBQUERY = f"({SqlDefinitions().text('numeric_facts')})"


def query_facts(data_dir: str, condition: str = "true") -> pd.DataFrame:
    return run_sql(
        f"SELECT * FROM {FACTS_SUBQUERY} WHERE {condition}", data_dir
    ).to_pandas()


def test_ratings_match_exact_pairwise_pagerank(spark, data_dir):
    facts = query_facts(data_dir)
    drivers = pd.Index(sorted(set(facts.driver_id)))
    finishers = facts.loc[facts.place >= 1, ["race_id", "driver_id", "place"]]
    defeats = finishers.merge(finishers, on="race_id").query("place_x > place_y")
    adjacency = np.zeros((len(drivers), len(drivers)))
    np.add.at(
        adjacency,
        (
            drivers.get_indexer(defeats.driver_id_x),
            drivers.get_indexer(defeats.driver_id_y),
        ),
        1,
    )
    losses = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        losses > 0, adjacency / np.maximum(losses, 1), 1 / max(len(drivers), 1)
    )
    expected = np.linalg.solve(
        np.eye(len(drivers)) - 0.85 * transition_matrix.T, np.full(len(drivers), 0.15)
    )

    ratings = (
        queries.driver_strength_rating(spark, data_dir)
        .toPandas()
        .sort_values("driver_id")
    )
    assert list(ratings.driver_id) == list(drivers)
    assert list(ratings.losses) == list(losses.ravel()) and list(
        ratings.victories
    ) == list(adjacency.sum(axis=0))
    np.testing.assert_allclose(ratings.rating, expected, rtol=3e-7)


def test_driver_team_effects_minimize_ridge_loss(spark, data_dir):
    facts = query_facts(data_dir, "team_id IS NOT NULL AND points IS NOT NULL")
    fitted = queries.driver_team_effects(spark, data_dir).toPandas()
    design = pd.get_dummies(
        facts[["driver_id", "team_id"]], prefix=["driver", "team"], dtype=float
    )
    feature_names = [
        f"{entity_type}_{entity_id}"
        for entity_type, entity_id in zip(fitted.entity_type, fitted.entity_id)
    ]
    assert sorted(feature_names) == sorted(design.columns)
    design, centred_points = (
        design[feature_names].to_numpy(),
        (facts.points - facts.points.mean()).to_numpy(),
    )
    exact_effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(feature_names)), design.T @ centred_points
    )

    def ridge_loss(effects: np.ndarray) -> float:
        return ((centred_points - design @ effects) ** 2).sum() + 10 * (
            effects**2
        ).sum()

    assert list(fitted.result_count) == list(design.sum(axis=0))
    assert ridge_loss(fitted.effect.to_numpy()) <= 1.001 * ridge_loss(exact_effects)


def test_solver_raises_when_it_does_not_converge(spark):
    with pytest.raises(ConvergenceError):
        initial_df = spark.sql("SELECT 0D AS value")
        solve_fixed_point(
            initial_df,
            lambda df: df.selectExpr("*", "value + 1 AS next_value"),
            F.max,
            0.1,
            3,
        )


def test_podium_model_scores_every_holdout_row(spark, data_dir):
    scored_df = queries.podium_probability_model(spark, data_dir)
    expected_sql = f"""SELECT race_id, driver_id, (place BETWEEN 1 AND 3) IS TRUE AS is_podium, true AS podium_probability
                   FROM {FACTS_SUBQUERY} WHERE race_date >= '2023-01-01'"""
    range_check_df = scored_df.withColumn(
        "podium_probability", scored_df.podium_probability.between(0, 1)
    )
    assert_matches_sql(range_check_df, expected_sql, data_dir)


def test_finish_position_model_scores_every_classified_holdout_row(spark, data_dir):
    scored_df = queries.finish_position_model(spark, data_dir)
    expected_sql = f"""SELECT race_id, driver_id, grid AS grid_place, place AS final_place, true AS expected_place
                   FROM {FACTS_SUBQUERY} WHERE race_date >= '2023-01-01' AND grid >= 1 AND place >= 1"""
    assert_matches_sql(
        scored_df.withColumn(
            "expected_place", scored_df.expected_place.between(1, 1e6)
        ),
        expected_sql,
        data_dir,
    )


def test_podium_model_beats_baseline_has_no_target_leakage_and_reloads(
    spark, sample_dir, lake
):
    facts_df = Exports(spark, sample_dir).facts()
    cutoff_date = date(2023, 7, 2)
    scored_df = predict_podiums(facts_df, lake.analytics)
    (evaluation,) = lake.analytics.read(MODEL_EVALUATIONS).collect()
    brier_score = scored_df.selectExpr(
        "avg(pow(podium_probability - int(is_podium), 2))"
    ).first()[0]
    assert evaluation.model_error**2 == pytest.approx(brier_score)
    assert brier_score <= 0.85 * evaluation.baseline_error**2

    altered_df = facts_df.withColumn(
        POSITION_COL,
        F.when(F.col("race_date") >= cutoff_date, "1").otherwise(F.col(POSITION_COL)),
    )
    loaded_model = PipelineModel.load(
        get_model_path(lake.analytics, "podium_probability")
    )
    rescored_df = loaded_model.transform(
        build_pre_race_features(altered_df).where(F.col("race_date") == cutoff_date)
    )
    joined_df = rescored_df.join(scored_df, ["race_id", "driver_id"]).select(
        "podium_probability", vector_to_array("probability")[1]
    )
    original_scores, new_scores = zip(*joined_df.collect())
    assert new_scores == pytest.approx(original_scores)


def test_finish_position_model_beats_grid_baseline(spark, sample_dir, lake):
    scored = predict_finish_positions(
        Exports(spark, sample_dir).facts(), lake.analytics
    ).toPandas()
    rmses = [
        np.sqrt(((scored[column] - scored.final_place) ** 2).mean())
        for column in ("expected_place", "grid_place")
    ]
    (evaluation,) = lake.analytics.read(MODEL_EVALUATIONS).collect()
    assert [evaluation.model_error, evaluation.baseline_error] == pytest.approx(rmses)
    assert rmses[0] <= 0.9 * rmses[1]


def test_circuit_clusters_are_compact_and_non_empty(spark, sample_dir):
    circuits = queries.circuit_clusters(spark, sample_dir).toPandas()
    points = (circuits[FEATURES] - circuits[FEATURES].mean()) / circuits[FEATURES].std(
        ddof=0
    )
    centroids = points.groupby(circuits.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == circuits.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), circuits.cluster_id].sum()
        <= 0.5 * (points**2).sum().sum()
    )


def test_clusters_every_circuit_with_complete_features_at_any_input_size(
    spark, data_dir
):
    definitions = SqlDefinitions()
    expected_sql = rf"""
        SELECT circuit_id, regexp_replace(length, '\D', '', 'g')::INT AS length_m, corners,
               finish_count / start_count AS finish_rate, avg_places_moved, true AS cluster_id
        FROM ({definitions.text("grid_conversion_by_circuit")})
        JOIN ({definitions.text("dim_circuits")}) USING (circuit_id)
        WHERE __end_at IS NULL AND corners IS NOT NULL AND finish_count > 0
          AND regexp_full_match(length, '\d\d?\.\d\d\d km|\d{{1,5}}m')"""
    clustered_df = queries.circuit_clusters(spark, data_dir)
    assert_matches_sql(
        clustered_df.withColumn("cluster_id", clustered_df.cluster_id.between(0, 3)),
        expected_sql,
        data_dir,
    )


def test_detects_injected_lap_outliers_without_flagging_wet_race(spark):
    def format_lap_time(ms: float) -> str:
        return f"{int(ms // 60_000)}:{ms % 60_000 / 1000:06.3f}"

    rng = random.Random(3)
    paces = {f"dry{number}": 90_000 for number in range(10)} | {"wet": 115_000}
    laps = [
        (race, f"d{car}", "c1", format_lap_time(pace * rng.gauss(1, 0.012)))
        for race, pace in paces.items()
        for car in range(20)
    ]
    laps += [
        ("dry1", "minute lost", "c1", "0:30.000"),
        ("wet", "minute added", "c1", "2:55.000"),
        ("lonely", "only lap", "c1", "9:30.000"),
        ("tiny", "whole circuit wrong", "c2", "0:10.000"),
        ("dry2", "no lap", "c1", "no time"),
    ]
    facts_df = spark.createDataFrame(
        laps, ["race_id", "driver_id", "circuit_id", FAST_LAP_COL]
    )
    circuits_df = spark.createDataFrame(
        [("c1", "5.000 km"), ("c2", "5000m")], ["circuit_id", "length"]
    )
    assert dict(
        detect_lap_outliers(facts_df, circuits_df)
        .select("driver_id", "reason")
        .collect()
    ) == {
        "minute lost": "too_fast",
        "minute added": "too_slow",
        "only lap": "too_slow",
        "whole circuit wrong": "impossible_speed",
    }


def test_lap_outliers_are_unique_fact_rows_with_finite_scores(spark, data_dir):
    outliers = queries.suspect_lap_detection(spark, data_dir).toPandas()
    key_cols = ["race_id", "driver_id", "lap_ms"]
    assert len(
        outliers.drop_duplicates(key_cols).merge(query_facts(data_dir), on=key_cols)
    ) == len(outliers)
    assert np.isfinite(outliers.score).all()


def test_approx_lap_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = (
        query_facts(data_dir, "lap_ms IS NOT NULL")
        .groupby(["circuit_id", "season_year"])
        .lap_ms
    )
    estimates = approx_lap_time_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        laps = np.sort(groups.get_group((row.circuit_id, row.season_year)))
        assert (row.lap_count, row.best_ms) == (len(laps), laps[0])
        for quantile, estimate in (
            (0.1, row.p10_ms),
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
        ):
            ranks = np.flatnonzero(laps == estimate) + 1
            assert np.abs(ranks - quantile * len(laps)).min() <= 1 + 0.01 * len(laps)


def test_approx_team_distinct_counts_are_within_tolerance(spark, data_dir):
    expected_sql = """SELECT team_id, count(*) AS feed_rows, count(DISTINCT race_id), count(DISTINCT driver_id)
               FROM result_feed WHERE COLUMNS('^(team|race|driver)_id') IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = run_sql(expected_sql, data_dir).to_pandas()
    estimated = (
        approx_team_distinct_counts(spark, data_dir).orderBy("team_id").toPandas()
    )
    assert (
        estimated.iloc[:, :2].to_numpy().tolist()
        == expected.iloc[:, :2].to_numpy().tolist()
    )
    np.testing.assert_allclose(estimated.iloc[:, 2:], expected.iloc[:, 2:], rtol=0.05)


def test_merged_sketches_do_not_double_count_races(spark):
    feed_df = spark.range(300_000).selectExpr(
        "'red' AS team_id",
        "string(id % 100000) AS race_id",
        "'' AS driver_id",
        "make_timestamp(2015 + id % 7, 6, 1, 0, 0, 0) AS load_date_time",
    )
    (row,) = rows_of(estimate_team_counts(build_team_sketches(feed_df)))
    assert row == ("red", 300_000, pytest.approx(100_000, rel=0.05), 1)
