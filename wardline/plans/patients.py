"""Patient-level views: versioned demographics, profiles, episodes and duplicate registrations."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import OCCUPIED
from wardline.functions.measures import all_not_null, plausible_age
from wardline.functions.times import event_order
from wardline.operators.graphs import component_labels, assign_group_ids
from wardline.operators.joins import union_by_name
from wardline.operators.near_matches import one_edit_links
from wardline.operators.periods import number_islands, collapse_consecutive_states
from wardline.operators.timeline import annotate, previous_value, running_min
from wardline.plans.readmissions import (
    flag_readmissions,
    gap_days,
    is_readmission,
    patient_timeline,
)
from wardline.sources.scratch import stage

VERSIONED_COLUMNS = ("patient_name", "gender", "insurance_type")


def history(stays: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each patient's ``VERSIONED_COLUMNS``.

    A version is valid from the admission that introduced it until the next version's admission.
    ``stays`` must include the versioned columns; see :func:`wardline.plans.silver.full_stays`.
    """
    timeline = patient_timeline(stays.where(all_not_null("patient_id")))
    return collapse_consecutive_states(
        timeline, "admit_ts", VERSIONED_COLUMNS
    ).selectExpr(
        "patient_id",
        "CAST(run_no AS int) AS version_no",
        *VERSIONED_COLUMNS,
        "admit_ts AS valid_from",
        "run_end AS valid_to",
        "run_rows AS stay_count",
    )


def summary(stays: DataFrame, bed_events: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Build one profile per patient who appears in any of the three feeds."""
    stays, bed_events, diagnoses = (
        df.where(all_not_null("patient_id")) for df in (stays, bed_events, diagnoses)
    )
    occupied_bed = F.when(F.col("status") == OCCUPIED, F.col("bed_id")).alias("bed")
    # The metrics are additive, so one aggregation over their union replaces three outer joins.
    partial_metrics = [
        stays.selectExpr(
            "patient_id",
            "admit_ts",
            "1 AS stays",
            "CAST(is_er_admission AS int) AS er_stays",
        ),
        flag_readmissions(stays)
        .where("is_30day_readmission")
        .selectExpr("patient_id", "1 AS readmissions_30day"),
        bed_events.groupBy("patient_id", occupied_bed)
        .agg(F.count("*").alias("bed_events"))
        .withColumn("beds_occupied", F.isnotnull("bed").cast("int")),
        diagnoses.groupBy("patient_id", "icd10_category")
        .agg(F.count("*").alias("diagnoses"))
        .withColumn("diagnosis_categories", F.isnotnull("icd10_category").cast("int")),
    ]

    def sum_columns(*names: str) -> list:
        return [F.zeroifnull(F.sum(name)).alias(name) for name in names]

    return (
        union_by_name(partial_metrics)
        .groupBy("patient_id")
        .agg(
            *sum_columns("stays", "er_stays", "readmissions_30day"),
            F.max("admit_ts").alias("last_admit_ts"),
            *sum_columns(
                "bed_events", "beds_occupied", "diagnoses", "diagnosis_categories"
            ),
        )
    )


def care_episodes(stays: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or contiguous stays into continuous episodes of care."""
    admit_ts = F.col("admit_ts")
    discharge_ts = F.col("discharge_ts")
    completed = stays.where(all_not_null("patient_id") & (discharge_ts >= admit_ts))
    return (
        number_islands(completed, ["patient_id"], admit_ts, discharge_ts)
        .groupBy("patient_id", F.col("island_no").cast("int").alias("episode_no"))
        .agg(
            F.min(admit_ts).alias("start_ts"),
            F.max(discharge_ts).alias("end_ts"),
            F.count("*").alias("stays"),
            F.count_distinct("ward").alias("wards"),
        )
    )


def continuity_of_care(stays: DataFrame, min_stays: int = 3) -> DataFrame:
    """Measure continuity of care for patients with at least ``min_stays`` stays with a physician.

    ``continuity`` is the Bice-Boxerman index (1977): the probability that two of the patient's
    stays had the same physician. ``usual_share`` is the most frequent physician's share of stays.
    """
    count = F.col("attended")
    total = F.sum("attended")
    usual_physician = F.min(F.struct(-count, "physician_id"))["physician_id"]
    return (
        stays.where(all_not_null("patient_id", "physician_id"))
        .groupBy("patient_id", "physician_id")
        .agg(F.count("*").cast("double").alias("attended"))
        .groupBy("patient_id")
        .agg(
            total.cast("bigint").alias("stays"),
            F.count("*").alias("physicians"),
            usual_physician.alias("usual_physician_id"),
            (F.max(count) / total).alias("usual_share"),
            F.try_divide(F.sum(count * (count - 1)), total * (total - 1)).alias(
                "continuity"
            ),
        )
        .where(F.col("stays") >= min_stays)
    )


def duplicate_groups(dim_patients: DataFrame, min_name_length: int = 6) -> DataFrame:
    """Group likely duplicate patients, using the smallest id in each group as the master id.

    Two patients match if they have the same gender, ages at most a year apart, and names within
    edit distance 1, ignoring spaces and ASCII case. Matches are grouped transitively.
    """
    normalized_name = F.translate(
        "patient_name", ascii_uppercase + " ", ascii_lowercase
    )
    candidates = stage(
        dim_patients.select(
            "patient_id",
            "gender",
            plausible_age().alias("age"),
            normalized_name.alias("name"),
        ).where(
            all_not_null("patient_id", "gender", "age")
            & (F.length("name") >= min_name_length)
        )
    )
    # Collapse exact matches into a single node, identified by their smallest patient id.
    match_keys = ["gender", "age", "name"]
    members = stage(
        annotate(candidates, match_keys, ["patient_id"], node=running_min("patient_id"))
    )
    edges = one_edit_links(
        members.where("node = patient_id"),
        "name",
        exact=["gender"],
        number="age",
        tolerance=1,
    )
    groups = assign_group_ids(
        members.drop(*match_keys), "patient_id", component_labels(edges)
    )
    return groups.where("group_size > 1").withColumnRenamed(
        "group_id", "master_patient_id"
    )


def hidden_readmissions(stays: DataFrame, groups: DataFrame) -> DataFrame:
    """Find readmissions that are only detected after linking duplicate patient ids.

    Args:
        groups: The stored or staged result of :func:`duplicate_groups`.
    """
    matched_stays = stage(stays.join(groups, "patient_id"))
    with_own_discharge = stage(
        patient_timeline(matched_stays)
        .annotate(own_discharge_ts=previous_value("discharge_ts"))
        .rows
    )
    linked = annotate(
        with_own_discharge,
        ["master_patient_id"],
        event_order("admit_ts"),
        prev_patient_id=previous_value("patient_id"),
        prev_discharge_ts=previous_value("discharge_ts"),
    )
    already_flagged = is_readmission("own_discharge_ts", "admit_ts")
    return linked.where(
        is_readmission("prev_discharge_ts", "admit_ts") & ~already_flagged
    ).select(
        "event_id",
        "patient_id",
        "master_patient_id",
        "ward",
        "admit_ts",
        "prev_patient_id",
        gap_days("prev_discharge_ts", "admit_ts").alias("days_since_last_discharge"),
    )
