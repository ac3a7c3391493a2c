"""Queries that serve the KPI tables to dashboards."""

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import dashboards
from wardline.queries.inputs import QueryInputs
from wardline.schemas import (
    KPI_BED_UTILIZATION,
    KPI_ER_WAIT_TIMES,
    KPI_READMISSION_RISK,
)


def bed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed utilization, newest day first, ordered by busiest ward and by ward name."""
    return dashboards.bed_dashboard(
        QueryInputs(spark, data_dir).stored(KPI_BED_UTILIZATION)
    )


def er_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergency stay KPIs, ordered by date descending."""
    return dashboards.er_dashboard(
        QueryInputs(spark, data_dir).stored(KPI_ER_WAIT_TIMES)
    )


def readmission_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rates, ordered by date and then rate, both descending."""
    return dashboards.readmission_dashboard(
        QueryInputs(spark, data_dir).stored(KPI_READMISSION_RISK)
    )


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent rows of each KPI table."""
    return dashboards.latest_kpis(QueryInputs(spark, data_dir).kpis())


def ward_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine bed, readmission and emergency KPIs for each ward and day."""
    kpis = QueryInputs(spark, data_dir).kpis()
    return dashboards.ward_scorecard(
        kpis[KPI_BED_UTILIZATION], kpis[KPI_READMISSION_RISK], kpis[KPI_ER_WAIT_TIMES]
    )
