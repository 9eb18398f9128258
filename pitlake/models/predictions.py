"""Predict race results from pre-race features.

Each model is trained on the races before ``split_date`` and scores the remaining ones. The trained model is
saved under the zone's ``models`` folder, and its held-out error is appended to ``model_evaluations``
alongside that of a naive baseline. If there is insufficient training data the job fails, unless
``allow_rule_of_thumb`` enables a fallback heuristic, which is logged and evaluated under a separate model name.
"""

import logging
import uuid
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.models.form import DEFAULT_FORM_DAYS, FEATURES, build_pre_race_features
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Zone

_log = logging.getLogger(__name__)

DEFAULT_SPLIT_DATE = date(2023, 1, 1)
MODEL_EVALUATIONS = TableSpec(
    "model_evaluations",
    "Held-out root mean squared error of each trained model and of its baseline",
    """model_name string, held_out_rows bigint, model_error double, baseline_error double,
       evaluated_at timestamp""",
)


class InsufficientTrainingDataError(ValueError):
    """Raised when the training set is empty or all of its labels are the same."""


def predict_podiums(
    facts: DataFrame,
    analytics_zone: Zone,
    split_date: date = DEFAULT_SPLIT_DATE,
    form_days: int = DEFAULT_FORM_DAYS,
    allow_rule_of_thumb: bool = False,
) -> DataFrame:
    """Predict podium probability with logistic regression. The baseline is the training podium rate.

    The fallback heuristic is three podium places divided by the field size.
    """
    train_df, test_df = _split_by_date(
        build_pre_race_features(facts, form_days), split_date
    )
    podium_rate = train_df.agg(F.avg("podium")).first()[0]
    model_name = "podium_probability"
    if podium_rate in (None, 0, 1):
        probability = F.least(3 / F.col("field_size"), F.lit(1.0))
        model_name = _get_fallback_model_name(model_name, allow_rule_of_thumb)
    else:
        estimator = LogisticRegression(
            labelCol="podium", regParam=1e-3, maxIter=25, tol=1e-4
        )
        probability = 1 / (
            1
            + F.exp(
                -_fit_and_save_model(estimator, train_df, analytics_zone, model_name)
            )
        )
    scored_df = test_df.withColumn("podium_probability", probability)
    _evaluate(
        model_name,
        scored_df,
        "podium",
        "podium_probability",
        F.lit(podium_rate),
        analytics_zone,
    )
    return scored_df.selectExpr(
        "race_id", "driver_id", "podium = 1 AS is_podium", "podium_probability"
    )


def predict_finish_positions(
    facts: DataFrame,
    analytics_zone: Zone,
    split_date: date = DEFAULT_SPLIT_DATE,
    form_days: int = DEFAULT_FORM_DAYS,
    allow_rule_of_thumb: bool = False,
) -> DataFrame:
    """Predict the finishing position of each classified car with linear regression.

    Both the baseline and the fallback heuristic use the grid position.
    """
    eligible_df = build_pre_race_features(facts, form_days).filter(
        "grid_place IS NOT NULL AND final_place IS NOT NULL"
    )
    # The label is the finishing position divided by field size. The weight makes the fit minimise error in positions,
    # or relative error for positions beyond the recorded field size, so that a data entry error cannot dominate.
    labelled_df = eligible_df.selectExpr(
        "*",
        "final_place / field_size AS label",
        "pow(field_size / greatest(label, 1), 2) AS weight",
    )
    (train_df, test_df), model_name = (
        _split_by_date(labelled_df, split_date),
        "expected_place",
    )
    if train_df.agg(F.var_pop("label")).first()[0]:
        estimator = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
        prediction = _fit_and_save_model(
            estimator, train_df, analytics_zone, model_name
        ) * F.col("field_size")
    else:
        prediction = F.col("grid_place").cast("double")
        model_name = _get_fallback_model_name(model_name, allow_rule_of_thumb)
    scored_df = test_df.withColumn("expected_place", F.greatest(prediction, F.lit(1.0)))
    _evaluate(
        model_name,
        scored_df,
        "final_place",
        "expected_place",
        F.col("grid_place"),
        analytics_zone,
    )
    return scored_df.select(
        "race_id", "driver_id", "grid_place", "final_place", "expected_place"
    )


def get_model_path(analytics_zone: Zone, model_name: str) -> str:
    """Return the saved model's path for ``PipelineModel.load``. Models are named after the column they predict."""
    return str(analytics_zone.folder / "models" / model_name)


def _get_fallback_model_name(model_name: str, allow_fallback: bool) -> str:
    if not allow_fallback:
        raise InsufficientTrainingDataError(
            f"the races before the split date cannot train {model_name}"
        )
    _log.warning(
        "the races before the split date cannot train %s; using a rule of thumb",
        model_name,
    )
    return f"{model_name}_rule_of_thumb"


def _split_by_date(df: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("race_date") < split_date
    return df.filter(is_train), df.filter(~is_train)


def _fit_and_save_model(
    estimator: Estimator, train_df: DataFrame, analytics_zone: Zone, model_name: str
) -> Column:
    """Fit and save a linear model. Return its linear predictor as a Column, so scoring needs no feature vectors."""
    model = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), estimator]
    ).fit(train_df)
    model.write().overwrite().save(get_model_path(analytics_zone, model_name))
    linear_model = model.stages[-1]
    terms = [
        f"{weight}D * {feature}"
        for weight, feature in zip(
            linear_model.coefficients.toArray().tolist(), FEATURES
        )
    ]
    return F.expr(" + ".join([f"{linear_model.intercept}D", *terms]))


def _evaluate(
    model_name: str,
    scored_df: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline: Column,
    analytics_zone: Zone,
) -> None:
    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col(label_col).cast("double")) ** 2))

    metrics_df = scored_df.select(
        F.lit(model_name).alias("model_name"),
        F.count("*").alias("held_out_rows"),
        rmse(F.col(prediction_col)).alias("model_error"),
        rmse(baseline).alias("baseline_error"),
        F.current_timestamp().alias("evaluated_at"),
    )
    evaluations_table = analytics_zone.table(MODEL_EVALUATIONS)
    load_id = uuid.uuid4().hex
    evaluations_table.append(metrics_df, load_id)
    _log.info("%s", evaluations_table.read_load(load_id).first())
