"""Emergency ward reports: door-to-bed times, arrival patterns and repeat visits."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import PLACEHOLDER_PATIENT_IDS
from wardline.functions.measures import all_not_null, is_unidentified, percent
from wardline.functions.times import DAY, HOUR
from wardline.operators.quantiles import percentile, ranked_groups
from wardline.operators.timeline import annotate, running_sum
from wardline.plans.placements import with_first_bed
from wardline.plans.readmissions import discharges
from wardline.sources.scratch import stage

LONG_STAY_HOURS = 24
_HOURS_PER_WEEK = 7 * 24


def emergency_visits(stays: DataFrame) -> DataFrame:
    """Filter stays to emergency admissions with a non-null admission time."""
    return stays.where(F.col("is_er_admission") & all_not_null("admit_ts"))


def count_long_stays() -> Column:
    """Return an aggregate that counts stays with a known length over ``LONG_STAY_HOURS``."""
    return F.count_if(F.col("length_of_stay_hours") > LONG_STAY_HOURS)


def door_to_bed(
    stays: DataFrame, bed_events: DataFrame, max_wait: timedelta = DAY
) -> DataFrame:
    """Summarize daily wait times from emergency admission to first bed placement in any ward.

    A visit with no placement within ``max_wait`` counts as an admission but has a null wait time.
    """
    waits = stage(
        with_first_bed(emergency_visits(stays), bed_events, max_wait).select(
            "event_id", F.to_date("admit_ts").alias("report_date"), "wait_minutes"
        )
    )
    return ranked_groups(waits, ["report_date"], "wait_minutes").agg(
        F.count("*").alias("er_admission_count"),
        F.count("wait_minutes").alias("bedded_count"),
        F.avg("wait_minutes").alias("avg_wait_minutes"),
        percentile(50).alias("median_wait_minutes"),
        percentile(90).alias("p90_wait_minutes"),
    )


def arrival_profile(stays: DataFrame) -> DataFrame:
    """Count emergency arrivals for all 168 hours of the week, zero-filling gaps. Monday is 1."""
    hour_of_week = F.weekday("admit_ts") * 24 + F.hour("admit_ts")
    hourly_counts = (
        emergency_visits(stays)
        .groupBy(hour_of_week.alias("slot"))
        .agg(F.count("*").alias("arrivals"), count_long_stays().alias("long_stays"))
    )
    entry = F.struct("slot", F.struct("arrivals", "long_stays"))
    week_summary = hourly_counts.agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_slot"),
        F.sum("arrivals").alias("total"),
    )
    slot = F.col("slot")
    slot_counts = F.try_element_at("by_slot", slot)
    arrivals = F.zeroifnull(slot_counts["arrivals"])
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    return week_summary.withColumn("slot", all_slots).select(
        (F.floor(slot / 24) + 1).cast("int").alias("weekday_no"),
        (slot % 24).alias("hour_of_day"),
        arrivals.alias("arrivals"),
        F.zeroifnull(slot_counts["long_stays"]).alias("long_stays_over_24h"),
        percent(arrivals, "total").alias("share_pct"),
    )


def frequent_visitors(
    stays: DataFrame, min_visits: int = 4, period: timedelta = 90 * DAY
) -> DataFrame:
    """Find patients with at least ``min_visits`` emergency visits in any rolling ``period``.

    Both window bounds are inclusive. Each visit emits +1 on entering the window and -1 on leaving
    it, so the rolling count is a running sum and needs no self-join.
    """
    visits = emergency_visits(stays).where(all_not_null("patient_id"))
    increment = F.struct(F.col("admit_ts").alias("time"), F.lit(1).alias("step"))
    decrement = F.struct(
        (F.col("admit_ts") + period).alias("time"), F.lit(-1).alias("step")
    )
    deltas = visits.select(
        "event_id", "patient_id", F.inline(F.array(increment, decrement))
    )
    order = ["time", -F.col("step"), F.xxhash64("event_id")]
    return (
        annotate(deltas, ["patient_id"], order, load=running_sum("step"))
        .where("step = 1")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("er_visits"),
            F.max("load").alias("peak_visits_90d"),
            F.min(F.when(F.col("load") >= min_visits, F.col("time"))).alias(
                "first_reached_ts"
            ),
        )
        .where(F.col("peak_visits_90d") >= min_visits)
    )


def return_visits(
    stays: DataFrame,
    cutoff: datetime,
    return_window: timedelta = 72 * HOUR,
    shared_ids: Sequence[str] = PLACEHOLDER_PATIENT_IDS,
) -> DataFrame:
    """Count weekly emergency discharges followed by a return visit within ``return_window``.

    If the next stay begins at or before discharge, it is a transfer rather than a discharge home.
    Two kinds of discharge are counted separately because returns cannot be reliably observed:
    ``unidentified`` (the patient ID is in ``shared_ids``) and ``too_recent`` (the window extends
    past ``cutoff``, the end of the data). Weeks start on Monday.
    """
    discharge_ts = F.col("discharge_ts")
    next_admit_ts = F.col("next_admit_ts")
    unidentified = is_unidentified(shared_ids)
    discharged_home = ~unidentified & (
        next_admit_ts.isNull() | (next_admit_ts > discharge_ts)
    )
    is_eligible = discharged_home & (discharge_ts + return_window <= cutoff)
    has_returned = is_eligible & (next_admit_ts <= discharge_ts + return_window)
    return (
        discharges(stays, "is_er_admission")
        .where(F.col("is_er_admission") & (unidentified | discharged_home))
        .groupBy(F.trunc(discharge_ts, "week").alias("week_start"))
        .agg(
            F.count_if(is_eligible).alias("sent_home"),
            F.count_if(has_returned).alias("returned"),
            F.count_if(has_returned & F.col("next_is_er_admission")).alias(
                "returned_to_er"
            ),
            percent(F.count_if(has_returned), F.count_if(is_eligible)).alias(
                "return_rate_pct"
            ),
            F.count_if(unidentified).alias("unidentified"),
            F.count_if(discharged_home & ~is_eligible).alias("too_recent"),
        )
    )
