"""Build periods from ordered rows, count overlapping periods, and split periods by day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import DAY, MICROSECOND, elapsed
from wardline.operators.timeline import (
    Measure,
    Timeline,
    next_value,
    max_before,
    previous_value,
    running_count,
    running_sum,
    total_count,
)


def collapse_consecutive_states(
    timeline: Timeline, time_col: str, state_cols: Sequence[str], **measures: Measure
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` (null-safe) into runs.

    Args:
        measures: Additional measures, computed over the runs rather than the input rows.

    Returns:
        The first row of each run, with ``run_no`` (1-based), ``run_rows`` and ``run_end`` (the
        ``time_col`` value at which the next run starts, or null for the last run).
    """
    return (
        timeline.derive(_state=F.struct(*state_cols))
        .annotate(
            _state_before=previous_value("_state"),
            _row_no=running_count(),
            _size=total_count(),
        )
        .where(~F.col("_state").eqNullSafe(F.col("_state_before")))
        .annotate(
            run_no=running_count(),
            run_end=next_value(time_col),
            _next=next_value("_row_no"),
            **measures,
        )
        .rows.withColumn(
            "run_rows", F.coalesce("_next", F.col("_size") + 1) - F.col("_row_no")
        )
        .drop("_state", "_state_before", "_row_no", "_size", "_next")
    )


def number_islands(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    row_id: str = "event_id",
) -> DataFrame:
    """Assign the same ``island_no`` (1-based) to overlapping or adjacent periods within a key."""
    is_island_start = F.coalesce(start > F.col("_reach"), F.lit(True))
    return (
        Timeline.of(df, keys, [start, row_id])
        .annotate(_reach=max_before(end))
        .annotate(island_no=running_count(is_island_start))
        .rows.drop("_reach")
    )


def count_open_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    /,
    **conditions: Column,
) -> DataFrame:
    """Return the intervals, from ``since`` to ``until``, during which a key has open periods.

    The ``open_periods`` count is a running sum over start and end events (sweep line), so periods
    need no pairwise comparison or replication. ``end`` is exclusive, and ``periods_df`` must have
    a unique ``event_id``.

    Args:
        conditions: Named predicates, each adding a count of the open periods that satisfy it.
    """
    start_event = F.struct(F.col(start).alias("since"), F.lit(1).alias("step"))
    end_event = F.struct(F.col(end).alias("since"), F.lit(-1).alias("step"))
    deltas_df = (
        periods_df.where(F.col(start) < F.col(end))
        .withColumns(conditions)
        .select(
            "event_id", *keys, *conditions, F.inline(F.array(start_event, end_event))
        )
        .withColumns({name: F.when(F.col(name), F.col("step")) for name in conditions})
    )
    running_counts = Timeline.of(deltas_df, keys, ["since", "event_id"]).annotate(
        until=next_value("since"),
        open_periods=running_sum("step"),
        **{name: running_sum(name) for name in conditions},
    )
    return running_counts.rows.where("open_periods > 0 AND since < until").drop(
        "event_id", "step"
    )


def split_by_day(periods_df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each period into one row per day it overlaps. ``end`` is exclusive.

    Adds ``report_date`` and ``micros``, the overlap with that day in microseconds. ``micros`` is a
    double to prevent overflow when summing many periods.
    """
    days = F.sequence(F.to_date(start), F.to_date(F.col(end) - MICROSECOND))
    day_start = F.col("report_date").cast("timestamp")
    overlap_micros = elapsed(
        F.greatest(start, day_start), F.least(end, day_start + DAY), MICROSECOND
    )
    return (
        periods_df.where(F.col(start) < F.col(end))
        .withColumn("report_date", F.explode(days))
        .withColumn("micros", overlap_micros)
    )
