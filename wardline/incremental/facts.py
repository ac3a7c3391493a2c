"""Incrementally loaded fact tables that deduplicate events no matter how late a duplicate arrives.

Seen events are tracked in tables rather than in streaming state, which would have to retain every
payload indefinitely or drop redeliveries past a watermark. Facts are partitioned by event month.
Two narrow index tables, one of known event IDs and one of stays by patient, let a batch look up
history without a full scan.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS, BED_EVENTS, Feed
from wardline.functions.times import (
    to_clamped_date,
    epoch_day,
    month_contains_any,
    month_start,
    is_in_days,
)
from wardline.incremental.merging import CHANGE_COLUMN, replace_rows
from wardline.operators.joins import join_null_safe, union_by_name
from wardline.operators.picking import first_per_key
from wardline.plans import silver
from wardline.schemas import (
    FACT_ADMISSIONS,
    FACT_BED_UTILIZATION,
    TableSpec,
    table_spec,
)
from wardline.session import run_concurrently
from wardline.sources.loads import Load
from wardline.sources.runs import Run, RunTable, with_run_columns
from wardline.sources.tables import Warehouse


def _incremental_fact_spec(base_spec: TableSpec) -> TableSpec:
    live_spec = base_spec.live().plus(
        loaded_at="timestamp", raw_json="string", event_day="int", event_month="date"
    )
    return with_run_columns(live_spec.plus(load_id="string").divided_by("event_month"))


# The streaming job that maintains these tables and their reports.
FACTS_JOB = "facts"

LIVE_STAYS = _incremental_fact_spec(FACT_ADMISSIONS.plus(age="int"))
LIVE_BED_EVENTS = _incremental_fact_spec(FACT_BED_UTILIZATION)

_FACTS_BY_FEED = {
    ADMISSIONS.name: (LIVE_STAYS, silver.full_stays, "admit_ts"),
    BED_EVENTS.name: (LIVE_BED_EVENTS, silver.full_bed_events, "event_ts"),
}

# A superseded stay gets a second, tombstone row with ``withdrawn`` set to true.
_STAYS_BY_PATIENT = table_spec(
    "live_stays_by_patient",
    patient_id="string",
    event_id="string",
    ward="string",
    admit_ts="timestamp",
    discharge_ts="timestamp",
    load_id="string",
    withdrawn="boolean",
)


def event_id_table(warehouse: Warehouse, name: str) -> RunTable:
    """Return an index table that stores only event IDs."""
    spec = with_run_columns(table_spec(name, event_id="string"), keyed=True)
    return RunTable(warehouse.table(spec), "event_id")


def _stays_by_patient(warehouse: Warehouse) -> RunTable:
    spec = with_run_columns(_STAYS_BY_PATIENT, keyed=True)
    return RunTable(warehouse.table(spec), "patient_id", order=("admit_ts",))


@dataclass(frozen=True)
class FactUpdate:
    """The result of applying one load to a fact table.

    Attributes:
        stored: All facts after the load.
        added: The facts inserted by the load.
        withdrawn: The facts superseded by a duplicate that is earlier in load order.
    """

    stored: DataFrame
    added: DataFrame
    withdrawn: DataFrame

    @property
    def changed(self) -> DataFrame:
        return union_by_name([self.added, self.withdrawn])

    @cached_property
    def changed_days(self) -> set[date | None]:
        """The distinct event dates of the changed facts, with ``None`` for a null date."""
        days_df = self.changed.select(F.date_from_unix_date("event_day")).distinct()
        return {day for (day,) in days_df.collect()}

    def on_days(self, days: Collection[date | None]) -> DataFrame:
        """Return the stored facts for ``days``, pruning the partitions of other months."""
        partition_filter = month_contains_any("event_month", days)
        return self.stored.where(
            partition_filter & is_in_days(F.col("event_day"), days)
        )


class FactStore:
    """The incrementally loaded fact table for the admission or bed feed.

    Only one job may write to it: a second would hide new events from the first job's reports.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.spec, self._build_facts, self._time = _FACTS_BY_FEED[feed.name]
        self.warehouse = warehouse
        self.facts = RunTable(
            warehouse.table(self.spec), order=("event_day", "loaded_at")
        )
        self._ids = event_id_table(warehouse, f"{self.spec.name}_ids")
        self._by_patient = (
            _stays_by_patient(warehouse) if self.spec is LIVE_STAYS else None
        )

    def insert_unseen(self, deliveries: DataFrame, load: Load) -> FactUpdate:
        """Insert events whose ID is not stored yet. Existing facts are never modified."""
        incoming_df, _ = self._begin(deliveries, load)
        return self._insert(incoming_df, incoming_df.limit(0), load)

    def keep_first_copies(self, deliveries: DataFrame, load: Load) -> FactUpdate:
        """Like :meth:`insert_unseen`, but an earlier-loaded duplicate replaces the stored fact.

        The table then matches a full rebuild regardless of delivery order.
        """
        incoming_df, prior_runs = self._begin(deliveries, load)
        removed_df = incoming_df.limit(0)
        if prior_runs:
            superseded_df = _find_superseded_facts(
                incoming_df, self.facts.read(prior_runs)
            )
            removed_df = replace_rows(
                self.facts.table, superseded_df, superseded_df.limit(0), load
            ).drop(CHANGE_COLUMN)
        return self._insert(incoming_df, removed_df, load)

    def _begin(self, deliveries: DataFrame, load: Load) -> tuple[DataFrame, list[Run]]:
        """Claim and compact the table, then return the incoming facts and earlier loads' runs."""
        self.warehouse.claim(self.spec, load.job)
        step = f"{self.spec.name}-arrivals"
        # Skip compaction when resuming: the interrupted attempt's later steps refer to these runs.
        if not load.has_done(step):
            for table in filter(None, (self.facts, self._ids, self._by_patient)):
                table.compact(load.load_id)
        metadata_cols = {
            "event_day": epoch_day(self._time),
            "event_month": month_start(to_clamped_date(self._time)),
            "load_id": F.lit(load.load_id),
        }
        facts_df = self._build_facts(deliveries).withColumns(metadata_cols)
        facts_df = facts_df.select(
            *(name for name in facts_df.columns if name in self.spec.columns)
        )
        prior_runs = self.facts.before(load.load_id)
        return load.once(step, facts_df) if prior_runs else facts_df, prior_runs

    def _insert(
        self, incoming_df: DataFrame, removed_df: DataFrame, load: Load
    ) -> FactUpdate:
        known_ids_df = self._ids.lookup(incoming_df, self._ids.before(load.load_id))
        active_ids_df = join_null_safe(
            known_ids_df, removed_df.select("event_id"), ["event_id"], "left_anti"
        )
        new_df = join_null_safe(
            incoming_df, active_ids_df.select("event_id"), ["event_id"], "left_anti"
        )
        added_df = self.facts.append_once(new_df, load.load_id)

        index_writes = {"ids": lambda: self._ids.append_once(added_df, load.load_id)}
        if self._by_patient:
            change_sets = ((added_df, False), (removed_df, True))
            index_df = union_by_name(
                df.withColumn("withdrawn", F.lit(flag)) for df, flag in change_sets
            )
            index_writes["stays"] = lambda: self._by_patient.append_once(
                index_df, load.load_id
            )
        run_concurrently(self.warehouse.spark, index_writes)
        return FactUpdate(self.facts.read(), added_df, removed_df)


def _find_superseded_facts(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    # When loads arrive in order, file statistics let this filter skip all stored payloads.
    min_loaded_at = incoming_df.select(F.min("loaded_at")).scalar()
    candidates_df = stored_df.where(F.col("loaded_at") >= min_loaded_at)
    rank = F.struct(*silver.LOAD_ORDER)
    incoming_ranks_df = incoming_df.select("event_id", rank.alias("challenger"))
    return join_null_safe(candidates_df, incoming_ranks_df, ["event_id"]).where(
        F.col("challenger") < rank
    )


def find_affected_stays(
    changed_df: DataFrame, warehouse: Warehouse, load: Load, step: str
) -> tuple[DataFrame, DataFrame]:
    """Find stays whose predecessor ``changed_df`` may have altered, checkpointed under ``step``.

    Returns:
        The earliest changed admission time (``since``) per ``patient_id``, and those patients'
        stays from that time onward, plus the immediately preceding stay.
    """
    earliest_df = changed_df.groupBy("patient_id").agg(F.min("admit_ts").alias("since"))
    cutoffs_df = load.once(f"{step}-patients", earliest_df)
    index_df = (
        _stays_by_patient(warehouse)
        .lookup(cutoffs_df)
        .select(*_STAYS_BY_PATIENT.columns)
    )
    version_keys = ["event_id", "load_id"]
    tombstones_df = index_df.where("withdrawn").select(*version_keys)
    active_df = join_null_safe(index_df, tombstones_df, version_keys, "left_anti")
    stays = join_null_safe(active_df, cutoffs_df, ["patient_id"])
    latest_first = [F.desc("admit_ts"), F.desc_nulls_first("event_id")]
    preceding_df = first_per_key(
        stays.where("admit_ts < since"), ["patient_id"], latest_first
    )
    return cutoffs_df, load.once(
        f"{step}-stays", stays.where("admit_ts >= since").union(preceding_df)
    )


def add_new_stays(admissions: DataFrame, warehouse: Warehouse, load: Load) -> int:
    """Insert admissions whose event ID is not stored yet and return the inserted row count."""
    return (
        FactStore(warehouse, ADMISSIONS).insert_unseen(admissions, load).added.count()
    )
