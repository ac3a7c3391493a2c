"""Upserts into dimension tables with one row per patient or bed.

Each stored row retains its ranking columns, so it can be ranked against incoming records with the
same rule as the full rebuild. As a result, old bronze rows are never reread, a late-arriving event
does not overwrite newer data, and merges are idempotent.

A merge looks up only the incoming keys and appends only changed rows. Readers select the latest
version of each key, and older versions are dropped when runs are compacted.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null
from wardline.functions.times import parse_event_time
from wardline.incremental.merging import CHANGE_COLUMN, net_changes
from wardline.operators.joins import join_null_safe
from wardline.operators.picking import first_per_key
from wardline.plans import silver
from wardline.schemas import DIM_DIAGNOSES, DIM_PATIENTS, TableSpec, table_spec
from wardline.sources.loads import Load
from wardline.sources.runs import RunTable, with_run_columns
from wardline.sources.tables import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A table deduplicated to one row per ``key`` by ``pick_winners``."""

    spec: TableSpec
    key: str
    pick_winners: Callable[[DataFrame], DataFrame]

    def versions(self, warehouse: Warehouse) -> RunTable:
        spec = with_run_columns(
            replace(self.spec, name=f"{self.spec.name}_versions"), keyed=True
        )
        return RunTable(warehouse.table(spec), self.key, fold=self._newest)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current rows, which are also exposed as a SQL view named after ``spec``."""
        versions = self.versions(warehouse)
        df = versions.read(runs := versions.runs())
        return (self._newest(df) if len(runs) > 1 else df).select(*self.spec.columns)

    def upsert(
        self, candidates_df: DataFrame, warehouse: Warehouse, load: Load
    ) -> DataFrame:
        """Upsert ``candidates_df`` and return the changed rows. See :func:`net_changes`."""

        def deduplicate(rows: DataFrame) -> DataFrame:
            return self.pick_winners(rows).select(*self.spec.columns)

        versions = self.versions(warehouse)
        name = self.spec.name
        versions.compact(load.load_id)
        if not (prior_runs := versions.before(load.load_id)):
            inserted_df = versions.append_once(deduplicate(candidates_df), load.load_id)
            self._announce(warehouse)
            return inserted_df.select(
                *self.spec.columns, F.lit(1).cast("bigint").alias(CHANGE_COLUMN)
            )

        incoming_df = load.once(f"{name}-arrivals", deduplicate(candidates_df))
        existing_df = self._newest(versions.lookup(incoming_df, prior_runs)).select(
            *self.spec.columns
        )
        merged_df = deduplicate(existing_df.unionByName(incoming_df))
        changes_df = load.once(f"{name}-changes", net_changes(existing_df, merged_df))
        versions.append_once(changes_df.where(F.col(CHANGE_COLUMN) > 0), load.load_id)
        return changes_df

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, [self.key], [F.desc("load_no")])

    def _announce(self, warehouse: Warehouse) -> None:
        if warehouse.namespace is not None:
            row_number_sql = (
                f"row_number() OVER (PARTITION BY {self.key} ORDER BY load_no DESC)"
            )
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {warehouse.table(self.spec).sql_name} AS "
                f"SELECT {', '.join(self.spec.columns)} FROM (SELECT *, {row_number_sql} AS place "
                f"FROM {self.versions(warehouse).table.sql_name}) WHERE place = 1"
            )


def _latest_bed_states(rows: DataFrame) -> DataFrame:
    newest_first = [F.desc("event_ts"), F.desc("event_id"), *silver.LOAD_ORDER]
    # Null timestamps sort last anyway; filtering them out first would parse each timestamp twice.
    return first_per_key(rows, ["bed_id"], newest_first).where(all_not_null("event_ts"))


PATIENTS = Dimension(
    DIM_PATIENTS.live().plus(
        admit_timestamp="string",
        event_id="string",
        loaded_at="timestamp",
        raw_json="string",
    ),
    "patient_id",
    lambda rows: silver.latest_admissions(rows, "updated_at"),
)
DIAGNOSES = Dimension(
    DIM_DIAGNOSES.live().plus(
        first_rank="struct<undated: boolean, recorded_at: string, unnamed: boolean, "
        "event_id: string, loaded_at: timestamp, raw_json: string>",
        latest_rank="struct<recorded_at: string, event_id: string, earliness: bigint, "
        "raw_json: string>",
    ),
    "patient_id",
    silver.first_and_latest_diagnoses,
)
BED_BOARD = Dimension(
    table_spec(
        "live_bed_board",
        bed_id="string",
        ward="string",
        status="string",
        patient_id="string",
        event_ts="timestamp",
        event_id="string",
        loaded_at="timestamp",
        raw_json="string",
    ),
    "bed_id",
    _latest_bed_states,
)


def upsert_patients(
    admissions: DataFrame, warehouse: Warehouse, load: Load, run_time: datetime
) -> DataFrame:
    """Upsert admissions into the patient dimension and return the changes."""
    return PATIENTS.upsert(
        admissions.withColumn("updated_at", F.lit(run_time)), warehouse, load
    )


def upsert_diagnoses(
    diagnoses: DataFrame, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Upsert each patient's first and latest diagnoses and return the changes.

    A late-arriving record that predates the stored first diagnosis becomes the original diagnosis.
    """
    return DIAGNOSES.upsert(silver.diagnosis_candidates(diagnoses), warehouse, load)


def upsert_bed_board(
    bed_deliveries: DataFrame, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Upsert each bed's latest state into the bed board and return the changes."""
    events_df = bed_deliveries.withColumn(
        "event_ts", parse_event_time("event_timestamp")
    )
    return BED_BOARD.upsert(events_df.where(all_not_null("bed_id")), warehouse, load)


def with_change_kind(rows: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Add a ``change_kind`` column marking each row ``inserted``, ``updated`` or ``unchanged``.

    Only the columns in ``rows`` are compared, not the stored table's additional ranking columns.
    """
    row_struct = F.struct(*rows.columns)
    is_old = F.col(CHANGE_COLUMN) < 0
    change_kind = F.when(~F.bool_or(is_old), "inserted").when(
        F.min(row_struct) != F.max(row_struct), "updated"
    )
    change_kinds_df = changes_df.groupBy(key).agg(change_kind.alias("change_kind"))
    return join_null_safe(rows, change_kinds_df, [key], "left").fillna(
        {"change_kind": "unchanged"}
    )
