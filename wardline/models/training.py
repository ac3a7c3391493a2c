"""Shared feature engineering, training and persistence for the supervised models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import diagnosis_category, plausible_age
from wardline.sources.scratch import stage_with_metrics

log = logging.getLogger(__name__)

SCORE_DECIMALS = 6
_NUM_HASHED_FEATURES = 2**14


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its predictions for all rows, and its metrics on the test period."""

    model: PipelineModel | None
    scored: DataFrame
    accuracy: dict[str, float | None]


def round_to_multiple(step: float, value: Column) -> Column:
    """Round ``value`` to a multiple of ``step`` so similar stays fall in the same bucket."""
    return F.rint(value / step) * step


def admission_features() -> dict[str, Column]:
    """Return the features available at admission, with categories trimmed and case-normalized."""
    return {
        "ward_name": F.lower(F.trim("ward")),
        "plan": F.lower(F.trim("insurance_type")),
        "category": F.upper(F.trim(diagnosis_category("diagnosis_code"))),
        "decades_over_60": round_to_multiple(0.5, (plausible_age() - 60) / 10),
    }


def fit_and_save(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: LogisticRegression | LinearRegression,
    prior_stays: float,
    model_path: str,
) -> PipelineModel | None:
    """Fit a linear model and save it to ``model_path``, which must not already exist.

    Feature hashing avoids collecting a vocabulary, and null or unseen values do not contribute
    to a score. Returns ``None`` if there are no training rows.

    Args:
        train_df: One row per distinct combination of features and ``label``, with its stay count
            as ``weight``. Each solver iteration scans these aggregates instead of every stay.
        prior_stays: L2 (ridge) regularization strength, expressed in stays. It shrinks rare
            categories towards the mean and has less effect as the training set grows.
    """
    train_df, metrics = stage_with_metrics(train_df, stays=F.sum("weight"))
    if not metrics["stays"]:
        log.warning(
            "no stay falls in the training period; all rows get the same neutral score"
        )
        return None
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = estimator.copy().setParams(
        weightCol="weight",
        regParam=prior_stays / metrics["stays"],
        standardization=False,
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(model_path)
    # Reload to score with the same model as later runs and avoid serializing the training summary.
    return PipelineModel.load(model_path)
