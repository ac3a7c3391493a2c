"""Reconcile the bronze, silver and gold layers using control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import schemas
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, OCCUPIED
from wardline.functions.measures import all_not_null
from wardline.operators.joins import union_by_name
from wardline.sources.stores import Source

# Grain of each silver table: one row per distinct value of a bronze key column.
_SILVER_KEYS = {
    schemas.DIM_PATIENTS: (ADMISSIONS, "patient_id"),
    schemas.DIM_DIAGNOSES: (DIAGNOSES, "patient_id"),
    schemas.DIM_PHYSICIANS: (ADMISSIONS, "physician_id"),
    schemas.FACT_ADMISSIONS: (ADMISSIONS, "event_id"),
    schemas.FACT_BED_UTILIZATION: (BED_EVENTS, "event_id"),
}


def compute_control_totals(raw: Source, curated: Source) -> DataFrame:
    """Compare each silver and gold table's ``stored`` total with that ``expected`` from upstream.

    A mismatch means the table missed a refresh, or rows have been ingested since the last one.

    Args:
        raw: The source of the bronze tables.
        curated: The source of the silver and gold tables.
    """

    def build_check(
        spec: schemas.TableSpec, name: str, measure: Column, upstream: DataFrame
    ) -> DataFrame:
        expected = upstream.agg(F.count("*").alias("expected"))
        stored = curated.read(spec).agg(F.zeroifnull(F.sum(measure)).alias("stored"))
        labels = {"table_name": F.lit(spec.name), "measure": F.lit(name)}
        return union_by_name([expected, stored]).withColumns(labels)

    stays = curated.read(schemas.FACT_ADMISSIONS).where(all_not_null("admit_ts"))
    occupied_events = curated.read(schemas.FACT_BED_UTILIZATION).where(
        F.col("status") == OCCUPIED
    )
    gold_measures = {
        schemas.KPI_BED_UTILIZATION: ("occupied_count", occupied_events),
        schemas.KPI_ER_WAIT_TIMES: (
            "er_admission_count",
            stays.where("is_er_admission"),
        ),
        schemas.KPI_READMISSION_RISK: ("total_admissions", stays),
    }
    checks = [
        build_check(
            spec, "rows", F.lit(1), raw.read(feed.bronze).select(key).distinct()
        )
        for spec, (feed, key) in _SILVER_KEYS.items()
    ]
    checks += [
        build_check(spec, name, F.col(name), facts)
        for spec, (name, facts) in gold_measures.items()
    ]
    return (
        union_by_name(checks)
        .groupBy("table_name", "measure")
        .agg(F.max("expected").alias("expected"), F.max("stored").alias("stored"))
        .withColumn("is_balanced", F.col("expected") == F.col("stored"))
    )
