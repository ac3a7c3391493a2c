"""Queries about patient readmissions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import patients, readmissions, risk_index
from wardline.plans.readmissions import READMISSION_DAYS
from wardline.queries.inputs import PERIOD_END, QueryInputs
from wardline.schemas import DIM_DIAGNOSES, KPI_READMISSION_RISK
from wardline.sources.scratch import stage


def readmission_flags(
    spark: SparkSession, data_dir: str, *, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Return each stay with the previous discharge, the gap in days and the readmission flag."""
    return QueryInputs(spark, data_dir).flags(within_days)


def ward_readmission_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wards by 30-day readmission rate within each month."""
    return readmissions.ward_ranking(QueryInputs(spark, data_dir).flags())


def readmission_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ward's rolling 28-day readmission rate with the previous 28 days."""
    return readmissions.rolling_rate_trend(
        QueryInputs(spark, data_dir).derived(KPI_READMISSION_RISK)
    )


def readmission_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates for patients with and without a revised diagnosis."""
    inputs = QueryInputs(spark, data_dir)
    return readmissions.rates_by_diagnosis_revision(
        inputs.flags(), inputs.derived(DIM_DIAGNOSES)
    )


def physician_readmission_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected readmissions per discharging physician, given case mix."""
    stays = QueryInputs(spark, data_dir).stored_stays("physician_id", "diagnosis_code")
    return readmissions.physician_ratios(stays)


def readmission_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readmissions by discharging ward and readmitting ward."""
    return readmissions.ward_to_ward_readmissions(
        QueryInputs(spark, data_dir).stored_stays("diagnosis_code")
    )


def hidden_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readmissions the KPI misses because the patient returned under a different ID."""
    inputs = QueryInputs(spark, data_dir)
    stays, duplicate_groups = inputs.together(
        inputs.stored_stays, lambda: stage(patients.duplicate_groups(inputs.patients()))
    )
    return patients.hidden_readmissions(stays, duplicate_groups)


def readmission_survival(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = PERIOD_END
) -> DataFrame:
    """Compute the 90-day readmission-free survival curve for each discharging ward."""
    return readmissions.survival_curve(
        QueryInputs(spark, data_dir).stored_stays(), cutoff
    )


def index_stay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stay as an index stay or a numbered readmission, following payer conventions."""
    return readmissions.index_stay_chains(QueryInputs(spark, data_dir).stored_stays())


def lace_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each discharge's LACE score: length of stay, acuity, comorbidity and ER visits."""
    inputs = QueryInputs(spark, data_dir)
    return risk_index.lace_scores(
        inputs.stored_stays("is_er_admission"), inputs.records()
    )
