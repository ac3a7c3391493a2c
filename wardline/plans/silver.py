"""Silver layer: two fact tables with one row per event, and three dimension tables.

Facts keep the *first-loaded row* per event; later redeliveries and corrections are ignored.
Dimensions read every delivery and compare event timestamps as raw strings.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import EMERGENCY, OCCUPIED
from wardline.functions.times import parse_event_time, whole_seconds_between
from wardline.operators.picking import first_per_key, min_and_max_per_key
from wardline.schemas import (
    DIM_DIAGNOSES,
    DIM_PATIENTS,
    FACT_ADMISSIONS,
    FACT_BED_UTILIZATION,
)

LOAD_ORDER = ("loaded_at", "raw_json")


def deduplicate_keep_first(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest-loaded row per ``event_id``, breaking ties by payload in ascending order.

    Rows with a null id are treated as a single event.
    """
    return first_per_key(deliveries, ["event_id"], LOAD_ORDER)


def deduplicate_keep_last(deliveries: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_keep_first`, but keep the latest-loaded row.

    Rows with a null id are not corrections, so the earliest of them is still kept.
    """
    correction_time = F.when(F.isnotnull("event_id"), F.col("loaded_at"))
    return first_per_key(
        deliveries, ["event_id"], [correction_time.desc(), *LOAD_ORDER]
    )


def full_stays(admissions: DataFrame) -> DataFrame:
    """Build the admission facts, retaining all bronze columns.

    The raw discharge string is renamed to ``discharge_text``. Unparseable timestamps become null
    without dropping the row. Negative lengths of stay are kept.
    """
    timestamp_cols = {
        "admit_ts": parse_event_time("admit_timestamp"),
        "discharge_ts": parse_event_time("discharge_text"),
    }
    derived_cols = {
        "length_of_stay_hours": whole_seconds_between("admit_ts", "discharge_ts")
        / 3600,
        "is_er_admission": F.col("ward") == EMERGENCY,
    }
    stays = deduplicate_keep_first(admissions).withColumnRenamed(
        "discharge_ts", "discharge_text"
    )
    return stays.withColumns(timestamp_cols).withColumns(derived_cols)


def fact_admissions(admissions: DataFrame) -> DataFrame:
    """Return one typed row per stay, with length of stay and an emergency admission flag."""
    return full_stays(admissions).select(*FACT_ADMISSIONS.columns)


def full_bed_events(bed_deliveries: DataFrame) -> DataFrame:
    """Build the bed facts, retaining all bronze columns."""
    return deduplicate_keep_first(bed_deliveries).withColumns(
        {
            "event_ts": parse_event_time("event_timestamp"),
            "is_occupied": (F.col("status") == OCCUPIED).cast("int"),
        }
    )


def fact_bed_utilization(bed_deliveries: DataFrame) -> DataFrame:
    """Return one typed row per bed status event, with a 0/1 ``is_occupied`` flag."""
    return full_bed_events(bed_deliveries).select(*FACT_BED_UTILIZATION.columns)


def diagnosis_records(diagnoses: DataFrame) -> DataFrame:
    """Deduplicate diagnosis records and parse their timestamps into ``recorded_ts``."""
    return deduplicate_keep_first(diagnoses).select(
        "event_id",
        "patient_id",
        "diagnosis_code",
        "icd10_category",
        parse_event_time("recorded_at").alias("recorded_ts"),
    )


def latest_admissions(admissions: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the delivery with the latest admission time for each patient. Nulls rank last."""
    order = [
        F.desc("admit_timestamp"),
        F.desc("event_id"),
        F.asc("loaded_at"),
        F.desc("raw_json"),
    ]
    return first_per_key(admissions, ["patient_id"], [*order, *tiebreakers])


def dim_patients(admissions: DataFrame, run_time: datetime) -> DataFrame:
    """Build the patient dimension from each patient's latest demographics (SCD Type 1)."""
    latest = latest_admissions(admissions).withColumn("updated_at", F.lit(run_time))
    return latest.select(*DIM_PATIENTS.columns)


def diagnosis_candidates(diagnoses: DataFrame) -> DataFrame:
    """Project each delivery with sort keys for selecting a patient's first and latest diagnosis.

    The minimum ``first_rank`` and maximum ``latest_rank`` are selected; nulls rank last in both.
    """
    return diagnoses.selectExpr(
        "patient_id",
        "diagnosis_code AS original_diagnosis_code",
        "diagnosis_code AS current_diagnosis_code",
        "diagnosis_desc AS current_diagnosis_desc",
        "icd10_category",
        """struct(recorded_at IS NULL AS undated, recorded_at, event_id IS NULL AS unnamed,
                  event_id, loaded_at, raw_json) AS first_rank""",
        """struct(recorded_at, event_id, -unix_micros(loaded_at) AS earliness, raw_json)
           AS latest_rank""",
    )


def first_and_latest_diagnoses(candidates: DataFrame) -> DataFrame:
    """Build the dimension rows, retaining their ranks so they can be candidates in a later merge.

    Records with a null patient id may belong to different people, so their original code is null.
    """
    per_patient = min_and_max_per_key(
        candidates,
        ["patient_id"],
        least=["first_rank", "original_diagnosis_code"],
        greatest=[
            "latest_rank",
            "current_diagnosis_code",
            "current_diagnosis_desc",
            "icd10_category",
        ],
    )
    original_code = F.when(F.isnotnull("patient_id"), F.col("original_diagnosis_code"))
    return per_patient.withColumns(
        {
            "last_updated": F.col("latest_rank.recorded_at"),
            "original_diagnosis_code": original_code,
            "diagnosis_was_revised": original_code != F.col("current_diagnosis_code"),
        }
    )


def dim_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Build the diagnosis dimension with each patient's original and current code (SCD Type 3).

    A diagnosis that reverts to the original code is not flagged as revised.
    """
    dimension = first_and_latest_diagnoses(diagnosis_candidates(diagnoses))
    return dimension.select(*DIM_DIAGNOSES.columns)


def dim_physicians(admissions: DataFrame) -> DataFrame:
    """Aggregate distinct patient and ward counts and first and last admission time per physician.

    Spark shuffles distinct counts by group *and* value, so a skewed key is spread across all tasks.
    """
    return admissions.groupBy("physician_id").agg(
        F.count_distinct("patient_id").alias("total_patients_treated"),
        F.count_distinct("ward").alias("wards_worked_in"),
        F.min("admit_timestamp").alias("first_activity"),
        F.max("admit_timestamp").alias("last_activity"),
    )
