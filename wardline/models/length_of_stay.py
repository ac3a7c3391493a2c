"""Length-of-stay prediction at admission time.

Ward, diagnosis and age have multiplicative rather than additive effects, so the model is a linear
regression on log length of stay. The back-transformed prediction estimates the median stay, which
minimizes absolute error.
"""

import logging
import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import (
    MAX_PLAUSIBLE_STAY_HOURS,
    all_not_null,
    plausible_stay_hours,
)
from wardline.models.training import TrainingResult, admission_features, fit_and_save

log = logging.getLogger(__name__)

_DEFAULT_STAY_HOURS = 24.0
_PRIOR_STAYS = 2


def build_examples(full_stays: DataFrame) -> DataFrame:
    """Return features and, where plausible, ``actual_hours`` for stays with an admission time."""
    return full_stays.where(all_not_null("admit_ts")).select(
        "event_id",
        "patient_id",
        "ward",
        "admit_ts",
        "discharge_ts",
        plausible_stay_hours().alias("actual_hours"),
        *(column.alias(name) for name, column in admission_features().items()),
    )


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to the output of :func:`build_examples`.

    Use ``PipelineModel.load`` to load a saved model.
    """
    if model is None:
        return examples.withColumn("predicted_hours", F.lit(_DEFAULT_STAY_HOURS))
    max_log_hours = F.lit(math.log1p(MAX_PLAUSIBLE_STAY_HOURS))
    hours = F.round(
        F.expm1(F.greatest(F.least("prediction", max_log_hours), F.lit(0.0))), 2
    )
    return model.transform(examples).select(
        *examples.columns, hours.alias("predicted_hours")
    )


def expected_discharges(
    model: PipelineModel | None, full_stays: DataFrame
) -> DataFrame:
    """Predict the duration and discharge time of each stay that has an admission time."""
    duration = F.expr("predicted_hours * INTERVAL 1 HOUR")
    return predict(model, build_examples(full_stays)).select(
        "event_id",
        "patient_id",
        "ward",
        "admit_ts",
        "predicted_hours",
        (F.col("admit_ts") + duration).alias("expected_discharge_ts"),
    )


def train(full_stays: DataFrame, model_path: str, split_at: datetime) -> TrainingResult:
    """Train on stays discharged before ``split_at``, save the model, and score every stay.

    Stays admitted at or after ``split_at`` form the test set. The input should be stored or staged.
    """
    split = (
        F.when(F.isnull("actual_hours"), "other")
        .when(F.col("discharge_ts") < split_at, "train")
        .when(F.col("admit_ts") >= split_at, "test")
        .otherwise("other")
    )
    examples = build_examples(full_stays).withColumn("data_split", split)
    feature_cols = list(admission_features())
    train_df = (
        examples.where("data_split = 'train'")
        .groupBy(*feature_cols)
        .agg(
            F.avg(F.log1p("actual_hours")).alias("label"), F.count("*").alias("weight")
        )
    )
    estimator = LinearRegression(solver="l-bfgs", maxIter=40, tol=1e-5)
    model = fit_and_save(train_df, feature_cols, estimator, _PRIOR_STAYS, model_path)
    scored = predict(model, examples)
    metrics = _evaluate(scored)
    log.info("length of stay on the test period: %s", metrics)
    return TrainingResult(
        model,
        scored.select("event_id", "data_split", "actual_hours", "predicted_hours"),
        metrics,
    )


def _evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute the test-set mean absolute error of the model and of a training-median baseline."""
    actual = F.col("actual_hours")
    (median,) = (
        scored.where("data_split = 'train'")
        .agg(F.percentile_approx(actual, 0.5))
        .first()
    )
    metrics = scored.where("data_split = 'test'").agg(
        F.count("*").alias("stays"),
        F.avg(F.abs(actual - F.col("predicted_hours"))).alias("mean_error_hours"),
        F.avg(F.abs(actual - F.lit(median))).alias("baseline_error_hours"),
    )
    return metrics.first().asDict()
