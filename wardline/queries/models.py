"""Queries that train a model and return its predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.models import (
    care_paths,
    forecast,
    length_of_stay,
    readmission_risk,
    segments,
    sensor_anomalies,
)
from wardline.queries.inputs import TEST_PERIOD_START, QueryInputs, utc
from wardline.sources.scratch import new_scratch_path

_APRIL, _JUNE = utc(2025, 4, 1), utc(2025, 6, 1)


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = _APRIL,
    test_from: datetime = TEST_PERIOD_START,
    test_until: datetime = _JUNE,
    model_path: str = "",
) -> DataFrame:
    """Predict readmission probability per discharge with a model trained on earlier discharges.

    The model is saved to ``model_path``, which defaults to a scratch path.
    """
    stays = QueryInputs(spark, data_dir).stored_stays_with("age")
    model_path = model_path or new_scratch_path(spark)
    return readmission_risk.train(
        stays, model_path, train_until, (test_from, test_until)
    ).scored


def length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: datetime = TEST_PERIOD_START,
    model_path: str = "",
) -> DataFrame:
    """Predict length of stay at admission with a model trained on earlier stays.

    The model is saved to ``model_path``, which defaults to a scratch path.
    """
    stays = QueryInputs(spark, data_dir).stored_stays_with("age")
    return length_of_stay.train(
        stays, model_path or new_scratch_path(spark), split_at
    ).scored


def admission_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 5, 31),
) -> DataFrame:
    """Backtest each ward's two-week admission forecast against a baseline and actuals."""
    return forecast.backtest(QueryInputs(spark, data_dir).stays(), first_day, last_day)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by hospital utilization."""
    return segments.segment_patients(QueryInputs(spark, data_dir).stays())


def bed_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score beds by how far their status sequences and durations deviate from their ward's."""
    return sensor_anomalies.score_beds(QueryInputs(spark, data_dir).stored_bed_events())


def care_path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients by ward and diagnosis sequence, including each cluster's typical path."""
    inputs = QueryInputs(spark, data_dir)
    facts = inputs.together(
        inputs.stored_stays, inputs.stored_occupations, inputs.stored_records
    )
    return care_paths.cluster_patients(*facts)
