"""Tests for the quality classifier's held-out accuracy and calibration."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlake.llm.network import fit_mlp, fit_temperature
from pitlake.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from pitlake.llm.queries import quality_scores
from pitlake.llm.tables import is_held_out, read_table, read_training_labels
from tests.comparing import get_final_plan, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> QualityModel:
    return train_quality_model(
        read_table(spark, sample_dir, "documents"),
        read_training_labels(spark, sample_dir),
    )


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_mlp(points[1000:], labels[1000:])
    assert np.mean((network.probabilities(points[:1000]) > 0.5) == labels[:1000]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, model, tmp_path):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    report_df = quality_scores(spark, str(tmp_path))
    baseline_scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert dict(report_df.select("doc_id", "score").collect()) == pytest.approx(
        baseline_scores
    )

    confusion_matrix = rows_of(
        report_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.85 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def test_scores_full_text_without_truncation(spark, sample_dir, model):
    docs_df = read_table(spark, sample_dir, "documents").join(
        read_training_labels(spark, sample_dir), "doc_id"
    )
    good_text = "\n".join(
        row.text
        for row in docs_df.filter("quality = 1").orderBy("doc_id").limit(100).collect()
    )
    scored_df = score_quality(
        make_documents_df(
            spark, [(1, good_text), (2, good_text + " spam###" * 500_000)]
        ),
        model,
    )
    assert dict(rows_of(scored_df, "doc_id", "predicted").keys()) == {1: 1, 2: 0}
    assert "Exchange" not in get_final_plan(scored_df)


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scores = rows_of(docs_df.select("text", model.score("text")))
    score_by_text = dict(scores.keys())
    assert (
        len(score_by_text) == len(scores) and score_by_text[None] == score_by_text[""]
    )
    assert all(0 <= score <= 1 for score in score_by_text.values())
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if score_by_text[row[1]] >= 0.3
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, labels, score",
    [
        ([], [(1, 1)], 0.5),
        (
            EDGE_CASE_ROWS,
            [(9001, 0), (9006, 1), (9006, 0), (9002, None), (9004, 7), (None, 1)],
            0.5 / 3,
        ),
    ],
)
def test_falls_back_to_smoothed_label_mean_when_a_class_is_missing(
    spark, rows, labels, score
):
    constant_model = train_quality_model(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_rows = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), constant_model
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path / "quality.npz"))
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    loaded_model = QualityModel.load(str(tmp_path / "quality.npz"))
    assert rows_of(score_quality(docs_df, loaded_model)) == rows_of(
        score_quality(docs_df, model)
    )
