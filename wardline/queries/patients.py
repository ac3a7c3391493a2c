"""Queries about patients and their diagnoses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import ADMISSIONS, DIAGNOSES
from wardline.jobs.release import RESEARCH_STAYS, release_stays
from wardline.plans import diagnoses, infections, patients
from wardline.queries.inputs import QueryInputs
from wardline.schemas import DIAGNOSIS_CODES


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each patient's name, gender and insurance."""
    return patients.history(
        QueryInputs(spark, data_dir).stored_stays_with("patient_name", "gender")
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per patient from the three feeds."""
    inputs = QueryInputs(spark, data_dir)
    stays = inputs.stored_stays("is_er_admission")
    return patients.summary(stays, inputs.bed_events(), inputs.records())


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping or adjacent stays into continuous episodes."""
    return patients.care_episodes(QueryInputs(spark, data_dir).stored_stays())


def continuity_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each frequent patient's care is among physicians."""
    return patients.continuity_of_care(QueryInputs(spark, data_dir).stays())


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs that probably belong to the same person."""
    return patients.duplicate_groups(QueryInputs(spark, data_dir).patients())


def diagnosis_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each admission's diagnosis code with its description and category."""
    inputs = QueryInputs(spark, data_dir)
    return diagnoses.describe_codes(inputs.stays(), inputs.read(DIAGNOSIS_CODES))


def stay_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay with the diagnosis known at admission and those recorded during it."""
    inputs = QueryInputs(spark, data_dir)
    load_stays = partial(inputs.stored_stays, "diagnosis_code")
    return diagnoses.stay_diagnoses(*inputs.together(load_stays, inputs.stored_records))


def diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between diagnosis categories."""
    return diagnoses.transitions(QueryInputs(spark, data_dir).stored_records())


def comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four diagnosis categories that co-occur in patients."""
    return diagnoses.comorbidity_sets(QueryInputs(spark, data_dir).bronze(DIAGNOSES))


def hospital_onset_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find infections first recorded at least 48 hours into a stay, for infection control."""
    inputs = QueryInputs(spark, data_dir)
    return infections.hospital_onset(inputs.stored_stays(), inputs.records())


def research_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    secret: str = "study-one",
    min_patients: int = 5
) -> DataFrame:
    """Return pseudonymized stays with ages and dates generalized and rare profiles suppressed.

    The default secret is an example. A real release needs its own; see ``wardline release``.
    """
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    release_stays(inputs.bronze(ADMISSIONS), warehouse, secret, min_patients)
    return warehouse.read(RESEARCH_STAYS)
