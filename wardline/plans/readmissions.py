"""30-day readmission flags and metrics by ward, diagnosis and physician.

``flags`` arguments take the result of :func:`flag_readmissions`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null, diagnosis_category, percent
from wardline.functions.times import (
    DAY,
    elapsed,
    event_order,
    month_start,
    whole_seconds_between,
)
from wardline.operators.asof import look_ahead, look_back
from wardline.operators.graphs import find_reachable_nodes
from wardline.operators.standardizing import observed_and_expected
from wardline.operators.timeline import (
    Timeline,
    next_value,
    previous_value,
    running_count,
    running_max,
    running_min,
)
from wardline.sources.scratch import stage

READMISSION_DAYS = 30
_SECONDS_PER_DAY = 86_400


def patient_timeline(stays: DataFrame) -> Timeline:
    """Order each patient's stays across wards by admission time, dropping stays without one."""
    dated_stays = stays.where(all_not_null("admit_ts"))
    return Timeline.of(dated_stays, ["patient_id"], event_order("admit_ts"))


def gap_days(discharge: str, admission: str) -> Column:
    """Return the days (of 86,400 seconds) from discharge to admission; negative on overlap."""
    return whole_seconds_between(discharge, admission) / _SECONDS_PER_DAY


def is_readmission(
    discharge: str, admission: str, within_days: int = READMISSION_DAYS
) -> Column:
    """Return whether the admission is at most ``within_days`` after the discharge; never null."""
    return F.coalesce(gap_days(discharge, admission) <= within_days, F.lit(False))


def flag_readmissions(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Add the previous stay's discharge time and a readmission flag to stays with an ``admit_ts``.

    Overlapping stays count as readmissions. A stay that follows an open one does not, and earlier
    stays are not considered. Stays with a null patient id are treated as a single patient.
    """
    timeline = patient_timeline(stays).annotate(
        prev_discharge_ts=previous_value("discharge_ts")
    )
    return timeline.rows.select(
        "event_id",
        "patient_id",
        "ward",
        "admit_ts",
        "prev_discharge_ts",
        gap_days("prev_discharge_ts", "admit_ts").alias("days_since_last_discharge"),
        is_readmission("prev_discharge_ts", "admit_ts", within_days).alias(
            "is_30day_readmission"
        ),
    )


def readmission_counts(flags: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Count admissions and readmissions per group and compute the unrounded rate."""
    admissions = F.count("*")
    readmissions = F.count_if("is_30day_readmission")
    return flags.groupBy(*group_columns).agg(
        admissions.alias("total_admissions"),
        readmissions.alias("readmissions_30day"),
        percent(readmissions, admissions).alias("readmission_rate_pct"),
    )


def ward_ranking(flags: DataFrame) -> DataFrame:
    """Rank wards by readmission rate within each month and add the month's overall rate."""
    # The window runs over aggregated counts, so each partition has only one row per ward.
    by_month = Window.partitionBy("month_start")
    readmissions = F.col("readmissions_30day")
    admissions = F.col("total_admissions")
    counts = readmission_counts(
        flags, month_start("admit_ts").alias("month_start"), "ward"
    )
    month_rate = percent(
        F.sum(readmissions).over(by_month), F.sum(admissions).over(by_month)
    )
    rank = F.rank().over(by_month.orderBy((readmissions / admissions).desc()))
    return counts.withColumns({"month_rate_pct": month_rate, "rate_rank": rank})


def rolling_rate_trend(readmission_kpi: DataFrame) -> DataFrame:
    """Compute each ward's rolling rate over the trailing 28 calendar days and the prior 28."""
    by_day = Window.partitionBy("ward").orderBy(F.unix_date("report_date"))
    recent = by_day.rangeBetween(-27, 0)
    prior = by_day.rangeBetween(-55, -28)
    admissions = F.sum("total_admissions")
    readmissions = F.sum("readmissions_30day")
    return readmission_kpi.select(
        "report_date",
        "ward",
        admissions.over(recent).alias("admissions_28d"),
        readmissions.over(recent).alias("readmissions_28d"),
        percent(readmissions.over(recent), admissions.over(recent)).alias(
            "rate_28d_pct"
        ),
        percent(readmissions.over(prior), admissions.over(prior)).alias(
            "prior_rate_28d_pct"
        ),
    )


def rates_by_diagnosis_revision(
    flags: DataFrame, dim_diagnoses: DataFrame
) -> DataFrame:
    """Compute readmission rates by diagnosis category and revision status."""
    revised = F.col("diagnosis_was_revised")
    revision = (
        F.when(revised, "revised").when(~revised, "unchanged").otherwise("unknown")
    )
    diagnoses = dim_diagnoses.select(
        "patient_id", "icd10_category", revision.alias("revision")
    )
    # Pre-aggregate so both sides have one row per patient, which avoids join skew.
    per_patient = readmission_counts(
        flags.where(all_not_null("patient_id")), "patient_id"
    )
    admissions = F.sum("total_admissions")
    readmissions = F.sum("readmissions_30day")
    return (
        per_patient.join(diagnoses, "patient_id", "left")
        .fillna({"revision": "no_diagnosis"})
        .groupBy("icd10_category", "revision")
        .agg(
            F.count("*").alias("patients"),
            admissions.alias("total_admissions"),
            readmissions.alias("readmissions_30day"),
            percent(readmissions, admissions).alias("readmission_rate_pct"),
        )
    )


def discharges(stays: DataFrame, *next_columns: str) -> DataFrame:
    """Return completed stays with a patient id, adding ``next_admit_ts`` from the next stay.

    Each of ``next_columns`` is also taken from the patient's next stay, as ``next_<column>``.
    """
    timeline = patient_timeline(stays.where(all_not_null("patient_id")))
    lead_columns = {
        f"next_{name}": next_value(name) for name in ("admit_ts", *next_columns)
    }
    return timeline.annotate(**lead_columns).rows.where(all_not_null("discharge_ts"))


def physician_ratios(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compare observed and expected readmissions per discharging physician, adjusted for case mix.

    The expected readmission rate for a discharge is the rate of its diagnosis category across
    all physicians.
    """
    outcomes = discharges(stays).select(
        "physician_id",
        diagnosis_category("diagnosis_code").alias("category"),
        is_readmission("discharge_ts", "next_admit_ts", within_days)
        .cast("int")
        .alias("followed"),
    )
    ratios = observed_and_expected(outcomes, ["physician_id"], "category", "followed")
    return ratios.withColumnRenamed("cases", "discharges")


def ward_to_ward_readmissions(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Count readmissions by discharging ward and readmitting ward.

    The KPI attributes them to the readmitting ward only. ``overlapping`` counts admissions before
    the discharge, which are really transfers; ``same_category`` counts those with the same
    diagnosis category.
    """
    gap = gap_days("discharge_ts", "next_admit_ts")
    category, next_category = map(
        diagnosis_category, ("diagnosis_code", "next_diagnosis_code")
    )
    return (
        discharges(stays, "ward", "diagnosis_code")
        .where(gap <= within_days)
        .groupBy(F.col("ward").alias("from_ward"), F.col("next_ward").alias("to_ward"))
        .agg(
            F.count("*").alias("readmissions"),
            F.count_if(gap < 0).alias("overlapping"),
            F.count_if(category == next_category).alias("same_category"),
            F.avg(F.when(gap >= 0, gap)).alias("avg_days_away"),
        )
    )


def survival_curve(
    stays: DataFrame, cutoff: datetime, horizon_days: int = 90
) -> DataFrame:
    """Compute the daily Kaplan-Meier estimate of readmission-free survival per discharging ward.

    Stays with no readmission before ``cutoff``, the end of the data, are right-censored there.
    """
    is_readmitted = F.coalesce(F.col("next_admit_ts") < cutoff, F.lit(False))
    days = F.ceil(elapsed("discharge_ts", F.least("next_admit_ts", F.lit(cutoff)), DAY))
    # Outcomes past the horizon go into one overflow bucket, used only for the at-risk counts.
    day_no = F.least(F.greatest(days, F.lit(0)), F.lit(horizon_days + 1)).cast("int")
    outcomes = (
        discharges(stays)
        .where(F.col("discharge_ts") < cutoff)
        .groupBy("ward", day_no.alias("day_no"))
        .agg(
            F.array(F.count_if(is_readmitted), F.count_if(~is_readmitted)).alias(
                "counts"
            )
        )
        .groupBy("ward")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day_no", "counts"))).alias(
                "by_day"
            )
        )
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_days + 1))))
        .selectExpr(
            "ward",
            "day_no",
            "zeroifnull(by_day[day_no][0]) AS returned",
            "zeroifnull(by_day[day_no][1]) AS censored",
        )
    )
    by_ward = Window.partitionBy("ward")
    at_risk = F.sum(F.col("returned") + F.col("censored")).over(
        by_ward.orderBy(F.desc("day_no"))
    )
    daily_survival = 1 - F.zeroifnull(F.try_divide("returned", "at_risk"))
    return (
        outcomes.select(
            "ward", "day_no", at_risk.alias("at_risk"), "returned", "censored"
        )
        .where(F.col("day_no") <= horizon_days)
        .withColumn(
            "survival", F.product(daily_survival).over(by_ward.orderBy("day_no"))
        )
    )


def index_stay_chains(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Assign each completed stay to an index stay, following payer rules for readmissions.

    A patient's first stay is an index stay. Stays admitted up to ``within_days`` after its
    discharge are its readmissions and start no new period; the next stay is a new index stay.

    The rule is sequential, but each stay's candidate successor can be computed in parallel. The
    index stays are then those reachable via these pointers from each patient's first stay.
    """
    completed = stays.where(
        all_not_null("patient_id") & (F.col("discharge_ts") >= F.col("admit_ts"))
    )
    numbered = stage(
        patient_timeline(completed)
        .annotate(stay_no=running_count())
        .rows.select(
            "event_id",
            "patient_id",
            "stay_no",
            F.unix_seconds("admit_ts").alias("admitted"),
            (F.unix_seconds("discharge_ts") + within_days * _SECONDS_PER_DAY).alias(
                "period_end"
            ),
        )
    )
    stay = F.struct("patient_id", "stay_no", "event_id")
    pointers = look_ahead(
        numbered,
        numbered.withColumn("candidate", stay),
        ["patient_id"],
        probe_time=F.col("period_end") + 1,
        record_time=F.col("admitted"),
        target=running_min("candidate"),
    )
    index_stays = find_reachable_nodes(
        starts=numbered.where("stay_no = 1").select(stay.alias("node")),
        steps=pointers.where(all_not_null("target")).select(
            stay.alias("source"), "target"
        ),
    )
    return look_back(
        numbered,
        index_stays.select("node.*", "node"),
        ["patient_id"],
        probe_time=F.col("stay_no"),
        record_time=F.col("stay_no"),
        index_stay=running_max("node"),
    ).selectExpr(
        "event_id",
        "patient_id",
        "stay_no = index_stay.stay_no AS is_index",
        "index_stay.event_id AS index_event_id",
        "CAST(stay_no - index_stay.stay_no AS int) AS return_no",
    )
