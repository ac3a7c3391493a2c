"""Predict 30-day readmission risk at discharge.

Uses logistic regression on the stay's attributes and the gaps between the patient's previous
stays. To avoid data leakage, no feature depends on a later stay.
"""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null, plausible_stay_hours
from wardline.models.training import (
    SCORE_DECIMALS,
    TrainingResult,
    admission_features,
    fit_and_save,
    round_to_multiple,
)
from wardline.operators.timeline import next_value, previous_value, running_count
from wardline.plans.readmissions import (
    READMISSION_DAYS,
    gap_days,
    is_readmission,
    patient_timeline,
)
from wardline.sources.scratch import stage

log = logging.getLogger(__name__)

_PRIOR_STAYS = 4
# Centering features near zero helps the solver converge in fewer iterations.
_TYPICAL_LOG_HOURS = 4


def _features() -> dict[str, Column]:
    gap = gap_days("prev_discharge_ts", "admit_ts")
    arrival_type = (
        F.when(gap.isNull(), "first")
        .when(gap < 1, "same_day")
        .when(gap <= READMISSION_DAYS, "return")
        .otherwise("later")
    )
    return {
        **admission_features(),
        "log_hours": round_to_multiple(
            0.25, F.log1p(plausible_stay_hours()) - _TYPICAL_LOG_HOURS
        ),
        "arrival": arrival_type,
        "returns_so_far": F.least("returns", F.lit(6)).cast("string"),
    }


def examples(full_stays_df: DataFrame) -> DataFrame:
    """Build features and the ``readmitted`` label for completed stays with a patient ID."""
    stays_df = (
        patient_timeline(full_stays_df.where(all_not_null("patient_id")))
        .annotate(
            prev_discharge_ts=previous_value("discharge_ts"),
            next_admit_ts=next_value("admit_ts"),
        )
        .annotate(
            returns=running_count(is_readmission("prev_discharge_ts", "admit_ts"))
        )
        .rows.where(F.col("length_of_stay_hours") >= 0)
    )
    return stays_df.select(
        "event_id",
        "discharge_ts",
        is_readmission("discharge_ts", "next_admit_ts").alias("readmitted"),
        *(column.alias(name) for name, column in _features().items()),
    )


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``risk`` to the output of :func:`examples`. Load a saved model with ``PipelineModel.load``."""
    if model is None:
        return df.withColumn("risk", F.lit(0.5))
    risk = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, risk.alias("risk"))


def train(
    full_stays_df: DataFrame,
    model_path: str,
    train_until: datetime,
    test_period: tuple[datetime, datetime],
) -> TrainingResult:
    """Fit on discharges before ``train_until``, save the model, and score every stay.

    Leave a 30-day gap before ``test_period`` so test data cannot leak into the training labels.
    """
    discharge_ts = F.col("discharge_ts")
    split = (
        F.when(discharge_ts < train_until, "train")
        .when(
            (discharge_ts >= test_period[0]) & (discharge_ts < test_period[1]), "test"
        )
        .otherwise("other")
    )
    label = F.col("readmitted").cast("double")
    examples_df = stage(
        examples(full_stays_df).withColumns({"data_split": split, "label": label})
    )
    feature_cols = list(_features())
    train_df = (
        examples_df.where("data_split = 'train'")
        .groupBy(*feature_cols, "label")
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(family="binomial", maxIter=40, tol=1e-5)
    model = fit_and_save(train_df, feature_cols, estimator, _PRIOR_STAYS, model_path)
    scored_df = score(model, examples_df)
    metrics = _evaluate(scored_df.where("data_split = 'test'"))
    log.info("readmission risk on the test period: %s", metrics)
    return TrainingResult(
        model, scored_df.select("event_id", "data_split", "readmitted", "risk"), metrics
    )


def _evaluate(test_df: DataFrame) -> dict[str, float | None]:
    stay_count, mean_risk, readmission_rate = test_df.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        "stays": stay_count,
        "area_under_roc": evaluator.evaluate(test_df) if stay_count else None,
        "mean_risk": mean_risk,
        "readmitted_share": readmission_rate,
    }
