"""Match bed occupancy to stays: first bed assignments, transfers, payers and missing stays."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import OCCUPIED
from wardline.functions.measures import all_not_null
from wardline.functions.times import (
    HOUR,
    MICROS_PER_HOUR,
    MINUTE,
    MAX_MICROS,
    elapsed,
    event_order,
    month_start,
)
from wardline.operators.asof import look_ahead, look_back
from wardline.operators.periods import split_by_day
from wardline.operators.timeline import (
    annotate,
    next_value,
    running_max,
    running_min,
    total_count,
)
from wardline.plans.beds import periods_with_staleness
from wardline.sources.scratch import stage

ASSIGNMENT_TARGET = 4 * HOUR


def _occupied_events(bed_events: DataFrame, *required: str) -> DataFrame:
    return bed_events.where(
        (F.col("status") == OCCUPIED) & all_not_null("event_ts", *required)
    )


def with_first_bed(
    stays: DataFrame, bed_events: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Join each stay to the patient's first bed occupancy within ``max_wait`` after admission.

    Stays must have an ``admit_ts``. ``bed_id``, ``occupied_ts`` and ``wait_minutes`` are null if
    there is no match. Ties are broken by the smallest bed id.
    """
    occupancies = _occupied_events(bed_events, "patient_id").select(
        "event_id", "patient_id", F.struct("event_ts", "bed_id").alias("occupation")
    )
    matched = look_ahead(
        stays,
        occupancies,
        ["patient_id"],
        probe_time=F.unix_micros("admit_ts"),
        record_time=F.unix_micros("occupation.event_ts"),
        upcoming=running_min("occupation"),
    )
    match = F.when(
        F.col("upcoming.event_ts") <= F.col("admit_ts") + max_wait, F.col("upcoming")
    )
    return matched.select(
        *stays.columns,
        match["bed_id"].alias("bed_id"),
        match["event_ts"].alias("occupied_ts"),
        elapsed("admit_ts", match["event_ts"], MINUTE).alias("wait_minutes"),
    )


def bed_assignments(
    stays: DataFrame, bed_events: DataFrame, max_wait: timedelta = ASSIGNMENT_TARGET
) -> DataFrame:
    """Return each stay with the first bed assigned within ``max_wait``, if any.

    Stays without a patient id or admission time, and events without a bed id, are excluded.
    """
    columns = ["event_id", "patient_id", "ward", "admit_ts"]
    valid_stays = stays.where(all_not_null("patient_id", "admit_ts")).select(*columns)
    return with_first_bed(
        valid_stays, bed_events.where(all_not_null("bed_id")), max_wait
    )


def _with_stay_coverage(occupancies: DataFrame, stays: DataFrame) -> DataFrame:
    """Add ``patient_stays`` and ``covered_until``: the latest discharge time, in microseconds, of
    the patient's stays admitted at or before ``event_ts``. Open stays are treated as unbounded.
    """
    stay_end = F.coalesce(F.unix_micros("discharge_ts"), F.lit(MAX_MICROS))
    valid_stays = stays.where(all_not_null("patient_id"))
    return look_back(
        occupancies,
        valid_stays.select(
            "event_id", "patient_id", "admit_ts", stay_end.alias("stay_end")
        ),
        ["patient_id"],
        probe_time=F.unix_micros("event_ts"),
        record_time=F.coalesce(F.unix_micros("admit_ts"), F.lit(MAX_MICROS)),
        covered_until=running_max("stay_end"),
        patient_stays=total_count(F.isnotnull("stay_end")),
    )


def occupancy_without_stay(bed_events: DataFrame, stays: DataFrame) -> DataFrame:
    """Find occupancy events whose patient had no active stay, and add the likely reason."""
    is_covered = F.col("covered_until") >= F.unix_micros("event_ts")
    reason = (
        F.when(F.isnull("patient_id"), "no_patient")
        .when(F.col("patient_stays") == 0, "never_admitted")
        .otherwise("outside_stay")
    )
    return (
        _with_stay_coverage(_occupied_events(bed_events), stays)
        .where(~F.coalesce(is_covered, F.lit(False)))
        .select(
            "event_id",
            "bed_id",
            "ward",
            "patient_id",
            "event_ts",
            reason.alias("reason"),
        )
    )


def transfer_flows(bed_events: DataFrame, stays: DataFrame) -> DataFrame:
    """Aggregate transfers: a patient's consecutive occupancies in different wards in one stay."""
    with_next_event = annotate(
        _occupied_events(bed_events, "patient_id", "ward"),
        ["patient_id"],
        event_order("event_ts"),
        to_ward=next_value("ward"),
        moved_ts=next_value("event_ts"),
    )
    transfers = stage(
        with_next_event.where("ward != to_ward").selectExpr(
            "event_id",
            "patient_id",
            "ward AS from_ward",
            "to_ward",
            "event_ts",
            "moved_ts",
        )
    )
    return (
        _with_stay_coverage(transfers, stays)
        .where(F.col("covered_until") >= F.unix_micros("moved_ts"))
        .groupBy("from_ward", "to_ward")
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("patient_id").alias("patients"),
            F.avg(elapsed("event_ts", "moved_ts", HOUR)).alias("avg_hours_before"),
        )
    )


def bed_days_by_payer(
    intervals: DataFrame, stays: DataFrame, since: datetime
) -> DataFrame:
    """Sum occupied bed days per month, ward and point-in-time insurance type.

    Uses the latest insurance recorded on admission as of the start of the occupancy. Days before
    ``since`` belong to an earlier report. ``doubtful_bed_days`` is the portion during which the
    bed's status was stale; see :func:`wardline.plans.beds.periods_with_staleness`.

    Args:
        intervals: The result of :func:`wardline.plans.beds.status_intervals`.
    """
    insured_stays = stays.where(
        all_not_null("patient_id", "admit_ts", "insurance_type")
    ).select(
        "event_id",
        "patient_id",
        F.struct("admit_ts", "event_id", "insurance_type").alias("named"),
    )
    with_payer = look_back(
        stage(_occupied_events(intervals).drop("bed_id", "status")),
        insured_stays,
        ["patient_id"],
        probe_time=F.unix_micros("event_ts"),
        record_time=F.unix_micros("named.admit_ts"),
        cover=running_max("named"),
    )
    micros_per_day = 24 * MICROS_PER_HOUR
    return (
        split_by_day(
            periods_with_staleness(with_payer, since), "period_start", "period_end"
        )
        .groupBy(
            month_start("report_date").alias("month_start"),
            "ward",
            "cover.insurance_type",
        )
        .agg(
            (F.sum("micros") / micros_per_day).alias("bed_days"),
            (F.expr("sum(if(doubtful, micros, 0))") / micros_per_day).alias(
                "doubtful_bed_days"
            ),
        )
    )
