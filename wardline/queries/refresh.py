"""Queries that rebuild the silver and gold tables, individually or by layer."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardline import schemas
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES
from wardline.jobs.daily import run_daily
from wardline.jobs.publish import PUBLISHED, published_messages
from wardline.jobs.reconcile import compute_control_totals
from wardline.jobs.refresh import refresh_gold, refresh_silver, replace_tables
from wardline.jobs.setup import import_bronze
from wardline.operators.profiling import column_profile
from wardline.plans import beds, dashboards, gold, silver
from wardline.queries.inputs import RUN_TIME, QueryInputs, utc
from wardline.sources.database import Database
from wardline.sources.exports import split_by_feed
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import Warehouse


def _read_kpi_summary(warehouse: Warehouse) -> DataFrame:
    return gold.summarize_kpis(
        {spec: warehouse.read(spec) for spec in schemas.GOLD_TABLES}
    )


def dim_patients(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the patient dimension with each patient's latest demographics."""
    inputs = QueryInputs(spark, data_dir)
    patients = silver.dim_patients(inputs.bronze(ADMISSIONS), run_time)
    return inputs.rebuilt(schemas.DIM_PATIENTS, patients)


def dim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the diagnosis dimension with each patient's original and latest diagnosis."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.rebuilt(
        schemas.DIM_DIAGNOSES, silver.dim_diagnoses(inputs.bronze(DIAGNOSES))
    )


def dim_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the physician dimension with patient and ward counts and first and last activity."""
    inputs = QueryInputs(spark, data_dir)
    physicians = silver.dim_physicians(inputs.bronze(ADMISSIONS))
    return inputs.rebuilt(schemas.DIM_PHYSICIANS, physicians)


def dim_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bed dimension with each bed's home ward and first and last activity."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.rebuilt(schemas.DIM_BEDS, beds.dim_beds(inputs.bed_events()))


def fact_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the admission facts: one typed row per admission, with length of stay and ER flag."""
    inputs = QueryInputs(spark, data_dir)
    stays = silver.fact_admissions(inputs.bronze(ADMISSIONS))
    return inputs.rebuilt(schemas.FACT_ADMISSIONS, stays)


def fact_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bed facts: one typed row per status event, with an occupancy flag."""
    inputs = QueryInputs(spark, data_dir)
    bed_events = silver.fact_bed_utilization(inputs.bronze(BED_EVENTS))
    return inputs.rebuilt(schemas.FACT_BED_UTILIZATION, bed_events)


def kpi_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bed utilization KPI per ward and day, as a percentage of status events."""
    inputs = QueryInputs(spark, data_dir)
    kpi = gold.kpi_bed_utilization(inputs.bed_events())
    return inputs.rebuilt(schemas.KPI_BED_UTILIZATION, kpi)


def kpi_er_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily ER KPI: admission count and mean, median and p90 length of stay."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.rebuilt(
        schemas.KPI_ER_WAIT_TIMES, gold.kpi_er_wait_times(inputs.stays())
    )


def kpi_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 30-day readmission rate KPI per ward and admission day."""
    inputs = QueryInputs(spark, data_dir)
    kpi = gold.kpi_readmission_risk(inputs.stored_stays())
    return inputs.rebuilt(schemas.KPI_READMISSION_RISK, kpi)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five silver tables in one run; return each stored column's completeness."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    refresh_silver(inputs.source, warehouse, RUN_TIME)
    profile = column_profile(
        {spec.name: warehouse.read(spec) for spec in schemas.SILVER_TABLES}
    )
    return profile.select("table_name", "column_name", "row_count", "filled_count")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables and rebuild the three KPI tables from them; return the KPI summary."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    fact_builders = {
        schemas.FACT_ADMISSIONS: inputs.stays,
        schemas.FACT_BED_UTILIZATION: inputs.bed_events,
    }
    replace_tables(warehouse, fact_builders)
    refresh_gold(warehouse, warehouse)
    return _read_kpi_summary(warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the bronze tables and run the full daily job; return the KPI summary."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    import_bronze(inputs.source, warehouse)
    run_daily(
        warehouse,
        files=split_by_feed(inputs.stream(schemas.EVENT_FILES)),
        sources={
            "log": inputs.message_stream(),
            PUBLISHED: published_messages(warehouse),
        },
        run_time=utc(2025, 8, 15, hour=6),
        retry_delay=timedelta(seconds=5),
    )
    return _read_kpi_summary(warehouse)


def catalog_warehouse(
    spark: SparkSession, data_dir: str, *, table_format: str = "orc"
) -> DataFrame:
    """Run the daily job on the catalog tables of a new namespace; return its three dashboards."""
    inputs = QueryInputs(spark, data_dir)
    database = Database(spark, f"hospital_{uuid4().hex}", table_format)
    spark.sql(
        f"CREATE NAMESPACE {database.name} LOCATION :at",
        args={"at": new_scratch_path(spark)},
    )
    import_bronze(inputs.source, database)
    sources = {"log": inputs.message_stream()}
    run_daily(database, {}, sources, utc(2025, 8, 1, hour=6), timedelta(seconds=5))
    return dashboards.all_dashboards(
        {spec: database.read(spec) for spec in schemas.GOLD_TABLES}
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold, and reconcile each table's control total with its upstream layer."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    refresh_silver(inputs.source, warehouse, RUN_TIME)
    refresh_gold(warehouse, warehouse)
    return compute_control_totals(inputs.source, warehouse)
