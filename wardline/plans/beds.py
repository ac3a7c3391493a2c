"""Bed status history, occupancy and turnaround reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import AVAILABLE, CLEANING, OCCUPIED, PLACEHOLDER_PATIENT_IDS
from wardline.functions.measures import all_not_null, is_unidentified, percent
from wardline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_HOUR,
    MINUTE,
    elapsed,
    event_order,
    month_start,
)
from wardline.operators.periods import (
    count_open_periods,
    number_islands,
    split_by_day,
    collapse_consecutive_states,
)
from wardline.operators.quantiles import percentile, ranked_groups
from wardline.operators.timeline import Timeline, annotate, next_value, max_before
from wardline.sources.scratch import stage

BURST_MAX_GAP = 5 * MINUTE
BURST_MIN_EVENTS = 5
CLEANING_TIME_LIMIT = 2 * HOUR
STATUS_TTL = 30 * DAY


def _filter_valid_events(bed_events: DataFrame) -> DataFrame:
    return bed_events.where(all_not_null("bed_id", "event_ts"))


def bed_timeline(bed_events: DataFrame) -> Timeline:
    """Build a timeline of each bed's timestamped events, ordered by event time."""
    return Timeline.of(
        _filter_valid_events(bed_events), ["bed_id"], event_order("event_ts")
    )


def dim_beds(bed_events: DataFrame) -> DataFrame:
    """Return one row per bed with activity metrics and its most frequent ward as ``home_ward``."""
    bed_ward_stats = (
        bed_events.where(all_not_null("bed_id"))
        .groupBy("bed_id", "ward")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("status") == OCCUPIED).alias("occupations"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    return bed_ward_stats.groupBy("bed_id").agg(
        F.min(F.struct(F.isnull("ward"), -F.col("events"), "ward"))["ward"].alias(
            "home_ward"
        ),
        F.count("ward").alias("wards_seen_in"),
        F.sum("events").alias("status_events"),
        F.sum("occupations").alias("occupations"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def status_intervals(
    bed_events: DataFrame, cutoff: datetime, max_duration: timedelta | None = None
) -> DataFrame:
    """Convert events to status intervals ending at ``held_until``, dropping empty intervals.

    An interval ends at the bed's next event or at ``cutoff`` (the end of the data), whichever is
    earlier, and is capped at ``max_duration`` if given.
    """
    upper_bounds = [F.col("event_ts") + max_duration] if max_duration else []
    end_ts = F.least("next_ts", F.lit(cutoff), *upper_bounds)
    with_next = bed_timeline(bed_events).annotate(next_ts=next_value("event_ts")).rows
    return (
        with_next.withColumn("held_until", end_ts)
        .where("event_ts < held_until")
        .drop("next_ts")
    )


def periods_with_staleness(intervals: DataFrame, since: datetime) -> DataFrame:
    """Clip :func:`status_intervals` to after ``since``, adding ``period_start`` and ``period_end``.

    A status older than ``STATUS_TTL`` still counts, but the stale portion becomes a second period
    flagged as ``doubtful``.
    """
    stale_ts = F.col("event_ts") + STATUS_TTL

    def build_period(start: Column | str, end: Column, is_stale: bool) -> Column:
        start = F.greatest(start, F.lit(since)).alias("period_start")
        return F.struct(
            start, end.alias("period_end"), F.lit(is_stale).alias("doubtful")
        )

    periods = F.array(
        build_period("event_ts", F.least("held_until", stale_ts), False),
        build_period(stale_ts, F.col("held_until"), True),
    )
    return intervals.select("*", F.inline(periods)).where("period_start < period_end")


def time_weighted_occupancy(intervals: DataFrame) -> DataFrame:
    """Compute time-weighted bed occupancy per ward and day from :func:`status_intervals`.

    A bed's status carries forward to days on which it has no events.
    """
    occupied_micros = F.when(F.col("status") == OCCUPIED, F.col("micros")).otherwise(0)
    return (
        split_by_day(intervals, "event_ts", "held_until")
        .groupBy("report_date", "ward")
        .agg(
            F.count_distinct("bed_id").alias("beds"),
            (F.sum("micros") / MICROS_PER_HOUR).alias("tracked_hours"),
            (F.sum(occupied_micros) / MICROS_PER_HOUR).alias("occupied_hours"),
            percent(F.sum(occupied_micros), F.sum("micros")).alias("occupancy_pct"),
        )
    )


def peak_occupancy(
    intervals: DataFrame, since: datetime, crowded_pct: int = 85
) -> DataFrame:
    """Compute each ward's daily occupancy peaks, which a mean hides, from :func:`status_intervals`.

    ``crowded_hours`` is the time during which at least ``crowded_pct`` of its beds were occupied.
    ``most_doubtful`` is the peak concurrent count of beds with a stale status; see
    :func:`periods_with_staleness`.
    """
    periods = periods_with_staleness(intervals, since).drop(
        "bed_id", "event_ts", "held_until"
    )
    bed_counts = count_open_periods(
        stage(periods),
        ["ward"],
        "period_start",
        "period_end",
        doubtful=F.col("doubtful"),
        occupied=F.col("status") == OCCUPIED,
        available=F.col("status") == AVAILABLE,
    )
    is_crowded = F.col("occupied") * 100 >= F.col("open_periods") * crowded_pct
    crowded_micros = F.sum(F.when(is_crowded, F.col("micros")).otherwise(0))
    return (
        split_by_day(bed_counts, "since", "until")
        .groupBy("report_date", "ward")
        .agg(
            F.max("occupied").alias("most_occupied"),
            F.min("available").alias("fewest_available"),
            F.max(percent("occupied", "open_periods")).alias("peak_occupancy_pct"),
            (crowded_micros / MICROS_PER_HOUR).alias("crowded_hours"),
            F.max("doubtful").alias("most_doubtful"),
        )
    )


def double_occupancy(
    intervals: DataFrame, shared_ids: Sequence[str] = PLACEHOLDER_PATIENT_IDS
) -> DataFrame:
    """Find occupied :func:`status_intervals` that began while the patient was still in another bed.

    The other bed's release event is probably missing. If several beds overlap, the one whose
    interval ends last is reported. Overlaps flagged ``unidentified`` are expected, since many
    patients use ``shared_ids``. ``doubtful`` means the other bed's status was past ``STATUS_TTL``.
    """
    occupied_intervals = stage(
        intervals.where(
            (F.col("status") == OCCUPIED) & all_not_null("patient_id")
        ).select("event_id", "patient_id", "bed_id", "ward", "event_ts", "held_until")
    )
    latest_ending = max_before(F.struct("held_until", "bed_id", "event_ts"))
    overlap_hours = elapsed("event_ts", F.least("held_until", "other.held_until"), HOUR)
    return (
        annotate(
            occupied_intervals,
            ["patient_id"],
            event_order("event_ts"),
            other=latest_ending,
        )
        .where("other.held_until > event_ts")
        .withColumns(
            {"other_bed_id": F.col("other.bed_id"), "overlap_hours": overlap_hours}
        )
        .withColumn("unidentified", is_unidentified(shared_ids))
        .withColumn(
            "doubtful", F.col("event_ts") > F.col("other.event_ts") + STATUS_TTL
        )
        .drop("held_until", "other")
    )


def status_spells(bed_events: DataFrame) -> DataFrame:
    """Collapse each bed's consecutive events with the same status into one row per spell.

    A change of ward or patient does not start a new spell.
    """
    return collapse_consecutive_states(
        bed_timeline(bed_events), "event_ts", ["status"]
    ).selectExpr(
        "bed_id",
        "run_no AS spell_no",
        "status",
        "ward",
        "event_ts AS start_ts",
        "run_end AS end_ts",
        "run_rows AS event_count",
    )


def turnaround(bed_events: DataFrame) -> DataFrame:
    """Compute cleaning-to-available turnaround times and skipped cleanings per ward and month.

    A skipped cleaning is a direct transition from occupied to available.
    """
    status = F.col("status")
    next_status = next_value("status")
    spells = collapse_consecutive_states(
        bed_timeline(bed_events), "event_ts", ["status"], then=next_status
    )
    releases = stage(
        spells.where(
            status.isin(CLEANING, OCCUPIED) & (F.col("then") == AVAILABLE)
        ).select(
            "event_id",
            month_start("run_end").alias("month_start"),
            "ward",
            F.when(status == CLEANING, elapsed("event_ts", "run_end", MINUTE)).alias(
                "minutes"
            ),
        )
    )
    return ranked_groups(releases, ["month_start", "ward"], "minutes").agg(
        F.count("minutes").alias("turnarounds"),
        F.count_if(F.isnull("minutes")).alias("skipped_cleanings"),
        F.avg("minutes").alias("avg_minutes"),
        percentile(90).alias("p90_minutes"),
    )


def detect_bursts(
    bed_events: DataFrame,
    max_gap: timedelta = BURST_MAX_GAP,
    min_events: int = BURST_MIN_EVENTS,
) -> DataFrame:
    """Find runs of at least ``min_events`` events per bed, spaced at most ``max_gap`` apart."""
    event_ts = F.col("event_ts")
    return (
        number_islands(
            _filter_valid_events(bed_events), ["bed_id"], event_ts, event_ts + max_gap
        )
        .groupBy("bed_id", "island_no")
        .agg(
            F.min(event_ts).alias("start_ts"),
            F.max(event_ts).alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("status") == OCCUPIED).alias("occupied_count"),
        )
        .where(F.col("event_count") >= min_events)
        .drop("island_no")
    )


def overdue_cleanings(
    bed_events: DataFrame, now: Column, time_limit: timedelta = CLEANING_TIME_LIMIT
) -> DataFrame:
    """Find cleaning events with no subsequent event for the same bed within ``time_limit``.

    If the bed has no later event yet, the cleaning is overdue once ``now`` is past the due time.
    """
    return (
        bed_timeline(bed_events)
        .annotate(next_event_ts=next_value("event_ts"))
        .rows.where(F.col("status") == CLEANING)
        .withColumn("due_ts", F.col("event_ts") + time_limit)
        .where(F.coalesce("next_event_ts", now) > F.col("due_ts"))
        .select("event_id", "bed_id", "ward", "due_ts", "next_event_ts")
    )
