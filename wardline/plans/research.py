"""De-identified stays for research release: pseudonymized, generalized and k-anonymous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null, diagnosis_category, plausible_age
from wardline.operators.joins import join_null_safe
from wardline.operators.timeline import previous_value
from wardline.plans.readmissions import is_readmission, patient_timeline
from wardline.sources.scratch import stage

MIN_PATIENTS = 5

_MAX_AGE_BAND = 90


def anonymize_stays(
    stays: DataFrame, secret: str, min_patients: int = MIN_PATIENTS
) -> DataFrame:
    """De-identify stays, suppressing groups with fewer than ``min_patients`` distinct patients.

    Groups are defined by the quasi-identifiers: admission year, ward, gender and ten-year age band.
    Stays with a null patient id or admission time are dropped. ``stays`` must be stored or staged,
    and include ``age`` and ``gender``. ``patient_key`` is a hash of the secret and the patient id.
    """
    age = plausible_age()
    age_band = F.when(age.isNotNull(), F.least(age - age % 10, F.lit(_MAX_AGE_BAND)))
    quasi_identifiers = ["admit_year", "ward", "gender", "age_band"]
    valid_stays = stays.where(all_not_null("patient_id", "admit_ts")).withColumns(
        {"admit_year": F.year("admit_ts"), "age_band": age_band}
    )
    group_sizes = valid_stays.groupBy(*quasi_identifiers).agg(
        F.count_distinct("patient_id").alias("patients")
    )
    eligible_groups = stage(group_sizes.where(F.col("patients") >= min_patients))
    with_prev_discharge = (
        patient_timeline(valid_stays)
        .annotate(before=previous_value("discharge_ts"))
        .rows
    )

    # Pass the secret as a scalar subquery: a literal would leak into query plans and Spark's logs.
    secret_col = stays.sparkSession.createDataFrame(
        [(secret,)], "value string"
    ).scalar()
    hours = F.col("length_of_stay_hours")
    return join_null_safe(
        with_prev_discharge, eligible_groups, quasi_identifiers, "left_semi"
    ).select(
        F.sha2(F.concat(secret_col, F.lit(":"), "patient_id"), 256).alias(
            "patient_key"
        ),
        *quasi_identifiers,
        diagnosis_category("diagnosis_code").alias("diagnosis_category"),
        F.when(hours >= 0, F.floor(hours / 24)).cast("int").alias("stay_days"),
        is_readmission("before", "admit_ts").alias("is_30day_readmission"),
    )
