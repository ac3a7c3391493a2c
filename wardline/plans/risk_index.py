"""A points-based readmission risk score that ward staff can verify by hand, unlike an ML model."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null
from wardline.functions.times import DAY
from wardline.operators.asof import look_back
from wardline.operators.timeline import running_count, running_sum
from wardline.sources.scratch import stage

HIGH_RISK_POINTS = 10

# LACE length-of-stay points, keyed by minimum nights. Shorter stays score one point per night.
_POINTS_BY_MIN_NIGHTS = {14: 7, 7: 5, 4: 4}
_ACUITY_POINTS = 3
_MAX_VISIT_POINTS = 4


def lace_scores(
    stays: DataFrame, diagnoses: DataFrame, lookback_period: timedelta = 180 * DAY
) -> DataFrame:
    """Compute the LACE index (van Walraven et al., 2010) for each completed stay with a patient id.

    The index sums points for Length of stay, Acute (emergency) admission, Comorbidity, and
    Emergency visits in the ``lookback_period`` before admission. The feeds have no comorbidity
    weights, so each diagnosis category recorded by discharge, after the first, has a weight of 1.
    """
    valid_stays = stays.where(all_not_null("patient_id", "admit_ts"))
    completed_stays = valid_stays.where("discharge_ts >= admit_ts")
    with_visits = stage(
        _with_recent_visits(
            completed_stays, valid_stays.where("is_er_admission"), lookback_period
        )
    )

    comorbidities = F.greatest(F.col("categories") - 1, F.lit(0))
    points = {
        "length_points": _length_of_stay_points(F.datediff("discharge_ts", "admit_ts")),
        "acuity_points": F.when(F.col("is_er_admission"), _ACUITY_POINTS).otherwise(0),
        "comorbidity_points": F.when(comorbidities >= 4, 5)
        .otherwise(comorbidities)
        .cast("int"),
        "visit_points": F.least("visits", F.lit(_MAX_VISIT_POINTS)).cast("int"),
    }
    return (
        _with_category_count(with_visits, diagnoses)
        .withColumns(points)
        .select(
            "event_id",
            "patient_id",
            "ward",
            *points,
            sum(map(F.col, points)).alias("points")
        )
        .withColumn("is_high_risk", F.col("points") >= HIGH_RISK_POINTS)
    )


def _length_of_stay_points(nights: Column) -> Column:
    tier_points = (
        F.when(nights >= min_nights, points)
        for min_nights, points in _POINTS_BY_MIN_NIGHTS.items()
    )
    return F.coalesce(*tier_points, nights)


def _with_recent_visits(
    stays: DataFrame, visits: DataFrame, lookback_period: timedelta
) -> DataFrame:
    """Add the count of visits that began strictly before admission, within ``lookback_period``."""
    increment = F.struct(F.col("admit_ts").alias("time"), F.lit(1).alias("step"))
    decrement = F.struct(
        (F.col("admit_ts") + lookback_period).alias("time"), F.lit(-1).alias("step")
    )
    return look_back(
        stays,
        visits.select(
            "event_id", "patient_id", F.inline(F.array(increment, decrement))
        ),
        ["patient_id"],
        probe_time=F.unix_micros("admit_ts") - 1,
        record_time=F.unix_micros("time"),
        visits=running_sum("step"),
    )


def _with_category_count(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    first_diagnoses = stage(
        diagnoses.where(
            all_not_null("patient_id", "recorded_ts") & (F.col("icd10_category") != "")
        )
        .groupBy("patient_id", "icd10_category")
        .agg(F.min("recorded_ts").alias("first_ts"))
    )
    return look_back(
        stays,
        first_diagnoses,
        ["patient_id"],
        probe_time=F.unix_micros("discharge_ts"),
        record_time=F.unix_micros("first_ts"),
        categories=running_count(F.isnotnull("first_ts")),
    )
