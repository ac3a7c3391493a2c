"""Queries that load a table from bronze, then merge pending messages into it."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, Feed
from wardline.functions.times import epoch_day, is_in_days
from wardline.incremental import dimensions, facts, kpis
from wardline.queries.inputs import RUN_TIME, QueryInputs
from wardline.schemas import (
    DIM_DIAGNOSES,
    DIM_PATIENTS,
    FACT_ADMISSIONS,
    KPI_BED_UTILIZATION,
)
from wardline.sources.loads import Load
from wardline.sources.tables import Warehouse

Result = TypeVar("Result")

_MESSAGE_LOAD_ID = "messages"


def _merge_pending_messages(
    inputs: QueryInputs,
    feed: Feed,
    merge_fn: Callable[[DataFrame, Warehouse, Load], Result],
) -> tuple[Warehouse, Result]:
    """Run ``merge_fn`` on the feed's bronze table, then on only its pending messages."""
    warehouse = inputs.new_warehouse()
    merge_fn(inputs.bronze(feed), warehouse, warehouse.load("merge", "history"))
    return warehouse, merge_fn(
        inputs.waiting(feed), warehouse, warehouse.load("merge", _MESSAGE_LOAD_ID)
    )


def dim_patients_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new admissions into the patient dimension; return it with each row's change type."""
    upsert = partial(dimensions.upsert_patients, run_time=RUN_TIME)
    warehouse, changes = _merge_pending_messages(
        QueryInputs(spark, data_dir), ADMISSIONS, upsert
    )
    patients = dimensions.PATIENTS.read(warehouse)
    output_df = patients.select(*DIM_PATIENTS.columns).drop("updated_at")
    return dimensions.with_change_kind(output_df, changes, "patient_id")


def dim_diagnoses_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new records into the diagnosis dimension; return it with each row's change type."""
    upsert = dimensions.upsert_diagnoses
    warehouse, changes = _merge_pending_messages(
        QueryInputs(spark, data_dir), DIAGNOSES, upsert
    )
    diagnoses = dimensions.DIAGNOSES.read(warehouse)
    output_df = diagnoses.select(*DIM_DIAGNOSES.columns)
    return dimensions.with_change_kind(output_df, changes, "patient_id")


def fact_admissions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new events into the admission fact table; return it with inserted rows flagged."""
    warehouse, _ = _merge_pending_messages(
        QueryInputs(spark, data_dir), ADMISSIONS, facts.add_new_stays
    )
    is_new = (F.col("load_id") == _MESSAGE_LOAD_ID).alias("is_new")
    stays = facts.FactStore(warehouse, ADMISSIONS).facts.read()
    return stays.select(*FACT_ADMISSIONS.columns, is_new)


def readmission_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readmission KPI values changed by new and late-arriving admissions."""
    _, restated = _merge_pending_messages(
        QueryInputs(spark, data_dir), ADMISSIONS, kpis.restate_readmissions
    )
    return restated


def bed_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the day-partitioned bed KPI with new and late events, flagging rewritten days."""
    warehouse, affected_days = _merge_pending_messages(
        QueryInputs(spark, data_dir), BED_EVENTS, kpis.backfill_bed_kpi
    )
    is_rewritten = F.coalesce(
        is_in_days(epoch_day("report_date"), affected_days), F.lit(False)
    )
    kpi = warehouse.table(kpis.BED_KPI_BY_DAY).read_or_empty()
    return kpi.select(*KPI_BED_UTILIZATION.columns, is_rewritten.alias("day_rewritten"))
