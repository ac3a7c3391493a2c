"""Live report definitions, each with its table spec, plan and incremental refresh scope."""

from collections.abc import Collection
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS, BED_EVENTS, CLEANING
from wardline.functions.measures import all_not_null
from wardline.functions.times import (
    to_clamped_date,
    epoch_day,
    month_contains_any,
    month_start,
    is_in_days,
)
from wardline.incremental.batches import Batch, RefreshScope, View
from wardline.incremental.facts import (
    FACTS_JOB,
    FactStore,
    FactUpdate,
    event_id_table,
    find_affected_stays,
)
from wardline.models import length_of_stay
from wardline.operators.joins import join_null_safe, union_by_name
from wardline.plans import beds, gold, placements, readmissions, wards
from wardline.schemas import (
    KPI_BED_UTILIZATION,
    KPI_ER_WAIT_TIMES,
    TableSpec,
    table_spec,
)
from wardline.sources.tables import Warehouse

_HISTORIC_STAYS = "live_historic_stays"


def _monthly_table_spec(name: str, /, **columns: str) -> TableSpec:
    return table_spec(name, **columns, month="date").divided_by("month")


def _with_month_partition(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("month", month_start(time_col))


def _shift_days(days: Collection[date | None], *offsets: int) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days if day for offset in offsets}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def _filter_by_days(
    df: DataFrame, time_col: str, days: Collection[date | None]
) -> DataFrame:
    """Filter to rows whose ``time_col`` falls on one of ``days``, pruning month partitions."""
    if "month" in df.columns:
        df = df.where(month_contains_any("month", days))
    return df.where(is_in_days(epoch_day(time_col), days))


def _changed_days_scope(facts: FactUpdate) -> RefreshScope:
    days = facts.changed_days
    return RefreshScope(
        [facts.on_days(days)], lambda df: _filter_by_days(df, "report_date", days)
    )


BED_UTILIZATION = View(
    KPI_BED_UTILIZATION.live(),
    [BED_EVENTS],
    compute=lambda batch, bed_events: gold.kpi_bed_utilization(bed_events),
    scope=lambda batch, stored: _changed_days_scope(batch.facts[BED_EVENTS]),
)

ER_WAIT_TIMES = View(
    KPI_ER_WAIT_TIMES.live(),
    [ADMISSIONS],
    compute=lambda batch, stays: gold.kpi_er_wait_times(stays),
    scope=lambda batch, stored: _changed_days_scope(batch.facts[ADMISSIONS]),
)


def _arrival_windows_scope(batch: Batch, stored: DataFrame) -> RefreshScope:
    """Scope the refresh to windows that may contain a changed admission.

    A window can start the day before an admission it contains, and end the day after it starts.
    """
    stays = batch.facts[ADMISSIONS]
    start_days = _shift_days(stays.changed_days, -1, 0)
    return RefreshScope(
        [stays.on_days(_shift_days(start_days, 0, 1))],
        lambda df: _filter_by_days(df, "window_start", start_days),
    )


ARRIVAL_WINDOWS = View(
    _monthly_table_spec(
        "live_arrival_windows",
        window_start="timestamp",
        window_end="timestamp",
        ward="string",
        admissions="bigint",
        patients="bigint",
    ),
    [ADMISSIONS],
    compute=lambda batch, stays: _with_month_partition(
        wards.arrival_windows(stays), "window_start"
    ),
    scope=_arrival_windows_scope,
)


def _filter_by_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    return join_null_safe(
        df, patients.select("patient_id"), ["patient_id"], "left_semi"
    )


def _changed_patients_scope(batch: Batch, stored: DataFrame) -> RefreshScope:
    """Scope the refresh to each affected patient's stays from their earliest change onward.

    A late-arriving stay changes the predecessor of the patient's next stay, however much later.
    """
    changed_df = batch.facts[ADMISSIONS].changed
    cutoffs_df, stays = find_affected_stays(
        changed_df, batch.warehouse, batch.load, "alert"
    )

    def filter_to_scope(df: DataFrame) -> DataFrame:
        recent_df = df.where(
            F.col("month") >= cutoffs_df.select(F.min(month_start("since"))).scalar()
        )
        return join_null_safe(recent_df, cutoffs_df, ["patient_id"]).where(
            "admit_ts >= since"
        )

    return RefreshScope([stays], filter_to_scope)


def _readmission_alerts(batch: Batch, stays: DataFrame) -> DataFrame:
    flagged_df = readmissions.flag_readmissions(stays).where("is_30day_readmission")
    historic_ids_df = event_id_table(batch.warehouse, _HISTORIC_STAYS).lookup(stays)
    return _with_month_partition(
        join_null_safe(flagged_df, historic_ids_df, ["event_id"], "left_anti"),
        "admit_ts",
    )


READMISSION_ALERTS = View(
    _monthly_table_spec(
        "live_readmission_alerts",
        event_id="string",
        patient_id="string",
        ward="string",
        admit_ts="timestamp",
        prev_discharge_ts="timestamp",
        days_since_last_discharge="double",
    ),
    [ADMISSIONS],
    compute=_readmission_alerts,
    scope=_changed_patients_scope,
)


def seed_stay_history(admissions: DataFrame, warehouse: Warehouse) -> None:
    """Seed historical admissions, which new stays are compared with but which raise no alerts.

    Call this before the first batch. Subsequent calls are no-ops.
    """
    load = warehouse.load(FACTS_JOB, "history")
    historic_id_table = event_id_table(warehouse, _HISTORIC_STAYS)
    if not historic_id_table.runs():
        seeded_facts = FactStore(warehouse, ADMISSIONS).insert_unseen(admissions, load)
        historic_id_table.append_once(seeded_facts.added, load.load_id)


EXPECTED_DISCHARGES = _monthly_table_spec(
    "live_expected_discharges",
    event_id="string",
    patient_id="string",
    ward="string",
    admit_ts="timestamp",
    predicted_hours="double",
    expected_discharge_ts="timestamp",
)


def _changed_stays_scope(batch: Batch, stored: DataFrame) -> RefreshScope:
    stays = batch.facts[ADMISSIONS]

    def filter_to_scope(df: DataFrame) -> DataFrame:
        candidates_df = _filter_by_days(df, "admit_ts", stays.changed_days)
        return join_null_safe(
            candidates_df, stays.changed.select("event_id"), ["event_id"], "left_semi"
        )

    return RefreshScope([stays.added], filter_to_scope)


def expected_discharges(model: PipelineModel | None) -> View:
    """Build a view that scores each stay on arrival, so a newer model does not rescore old rows."""

    def compute(batch: Batch, stays: DataFrame) -> DataFrame:
        return _with_month_partition(
            length_of_stay.expected_discharges(model, stays), "admit_ts"
        )

    return View(EXPECTED_DISCHARGES, [ADMISSIONS], compute, _changed_stays_scope)


def _bed_assignments_scope(batch: Batch, stored: DataFrame) -> RefreshScope:
    """Scope the refresh to the affected patients and admission dates.

    A bed occupancy event can match its patient's stays from the same day or the previous day.
    """
    stays = batch.facts[ADMISSIONS]
    bed_events = batch.facts[BED_EVENTS]
    days = _shift_days(stays.changed_days, 0) | _shift_days(
        bed_events.changed_days, -1, 0
    )
    changed_df = union_by_name(
        facts.changed.select("patient_id") for facts in (stays, bed_events)
    )
    patients = batch.load.once("assignment-patients", changed_df.distinct())
    candidate_dfs = [stays.on_days(days), bed_events.on_days(_shift_days(days, 0, 1))]
    return RefreshScope(
        [_filter_by_patients(facts_df, patients) for facts_df in candidate_dfs],
        lambda df: _filter_by_patients(_filter_by_days(df, "admit_ts", days), patients),
    )


BED_ASSIGNMENTS = View(
    _monthly_table_spec(
        "live_bed_assignments",
        event_id="string",
        patient_id="string",
        ward="string",
        admit_ts="timestamp",
        bed_id="string",
        occupied_ts="timestamp",
        wait_minutes="double",
    ),
    [ADMISSIONS, BED_EVENTS],
    compute=lambda batch, *facts: _with_month_partition(
        placements.bed_assignments(*facts), "admit_ts"
    ),
    scope=_bed_assignments_scope,
)


def _earliest_per_bed(df: DataFrame, time_col: Column | str) -> DataFrame:
    return (
        df.groupBy("bed_id")
        .agg(F.min(time_col).alias("since"))
        .where(all_not_null("since"))
    )


def _filter_since(df: DataFrame, time_col: Column, cutoffs_df: DataFrame) -> DataFrame:
    return df.join(cutoffs_df, "bed_id").where(time_col >= F.col("since")).drop("since")


def _read_events_since(facts: FactUpdate, cutoffs_df: DataFrame) -> DataFrame:
    """Read each listed bed's events from its cutoff onward, pruning earlier month partitions."""
    first_month = cutoffs_df.select(
        F.min(month_start(to_clamped_date("since")))
    ).scalar()
    recent_df = facts.stored.where(F.col("event_month") >= first_month)
    return _filter_since(recent_df, F.col("event_ts"), cutoffs_df)


def _bed_bursts_scope(batch: Batch, stored: DataFrame) -> RefreshScope:
    """Scope the refresh to each changed bed, from the start of any affected event sequence.

    Such a sequence is either a stored burst or short enough to have started within ``lookback``.
    """
    facts = batch.facts[BED_EVENTS]
    lookback = beds.BURST_MAX_GAP * (beds.BURST_MIN_EVENTS - 1)
    changed_df = batch.load.once(
        "burst-changes", _earliest_per_bed(facts.changed, F.col("event_ts") - lookback)
    )
    affected_df = _filter_since(stored, F.col("end_ts"), changed_df).select(
        "bed_id", "start_ts"
    )
    cutoffs_df = batch.load.once(
        "burst-starts", _earliest_per_bed(changed_df.union(affected_df), "since")
    )
    return RefreshScope(
        [_read_events_since(facts, cutoffs_df)],
        lambda df: _filter_since(df, F.col("start_ts"), cutoffs_df),
    )


BED_BURSTS = View(
    _monthly_table_spec(
        "live_bed_bursts",
        bed_id="string",
        start_ts="timestamp",
        end_ts="timestamp",
        event_count="bigint",
        occupied_count="bigint",
    ),
    [BED_EVENTS],
    compute=lambda batch, bed_events: _with_month_partition(
        beds.detect_bursts(bed_events), "start_ts"
    ),
    scope=_bed_bursts_scope,
)


def _overdue_cleanings_scope(batch: Batch, stored: DataFrame) -> RefreshScope:
    """Scope the refresh to each bed, from the earliest cleaning the batch may have affected.

    A cleaning's overdue status or next event can change if it was not yet due before the batch,
    started within the time limit before a changed event, or has a stored alert that extends to
    that event.
    """
    facts = batch.facts[BED_EVENTS]
    event_ts = F.col("event_ts")
    time_limit = beds.CLEANING_TIME_LIMIT
    pending_since = batch.bed_clock[0] - time_limit
    pending_df = facts.stored.where(
        (F.col("event_month") >= month_start(pending_since))
        & (F.col("status") == CLEANING)
        & (event_ts >= pending_since)
    )
    changed_df = batch.load.once(
        "cleaning-changes",
        _earliest_per_bed(
            union_by_name([facts.changed, pending_df]), event_ts - time_limit
        ),
    )
    start_ts = F.col("due_ts") - time_limit
    alert_end_ts = F.coalesce("next_event_ts", "since")
    affected_df = _filter_since(stored, alert_end_ts, changed_df).select(
        "bed_id", start_ts
    )
    cutoffs_df = batch.load.once(
        "cleaning-starts", _earliest_per_bed(changed_df.union(affected_df), "since")
    )
    return RefreshScope(
        [_read_events_since(facts, cutoffs_df)],
        lambda df: _filter_since(df, start_ts, cutoffs_df),
    )


def _overdue_cleanings(batch: Batch, bed_events: DataFrame) -> DataFrame:
    _, current_ts = batch.bed_clock
    return _with_month_partition(
        beds.overdue_cleanings(bed_events, current_ts), "due_ts"
    )


OVERDUE_CLEANINGS = View(
    _monthly_table_spec(
        "live_overdue_cleanings",
        event_id="string",
        bed_id="string",
        ward="string",
        due_ts="timestamp",
        next_event_ts="timestamp",
    ),
    [BED_EVENTS],
    compute=_overdue_cleanings,
    scope=_overdue_cleanings_scope,
)

VIEWS = (
    BED_UTILIZATION,
    ER_WAIT_TIMES,
    ARRIVAL_WINDOWS,
    READMISSION_ALERTS,
    BED_ASSIGNMENTS,
    BED_BURSTS,
    OVERDUE_CLEANINGS,
)
