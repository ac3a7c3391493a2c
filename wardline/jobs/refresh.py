"""Full refreshes of the silver and gold tables.

Every run reads its entire source and overwrites its tables, so late-arriving events are never
lost and reruns are always safe.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardline import schemas
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES
from wardline.plans import gold, silver
from wardline.session import run_concurrently
from wardline.sources.stores import Source, Target


def refresh_silver(
    source: Source, target: Target, run_time: datetime
) -> dict[str, int]:
    """Rebuild the three dimensions and two facts from the bronze tables of ``source``.

    Returns:
        The number of rows written per table.
    """
    admissions = source.read(ADMISSIONS.bronze)
    bed_events = source.read(BED_EVENTS.bronze)
    diagnoses = source.read(DIAGNOSES.bronze)
    plans = {
        schemas.DIM_PATIENTS: partial(silver.dim_patients, admissions, run_time),
        schemas.DIM_DIAGNOSES: partial(silver.dim_diagnoses, diagnoses),
        schemas.DIM_PHYSICIANS: partial(silver.dim_physicians, admissions),
        schemas.FACT_ADMISSIONS: partial(silver.fact_admissions, admissions),
        schemas.FACT_BED_UTILIZATION: partial(silver.fact_bed_utilization, bed_events),
    }
    return replace_tables(target, plans)


def refresh_gold(source: Source, target: Target) -> dict[str, int]:
    """Rebuild the three KPI tables from the two stored fact tables of ``source``.

    Returns:
        The number of rows written per table.
    """
    stays = source.read(schemas.FACT_ADMISSIONS)
    bed_events = source.read(schemas.FACT_BED_UTILIZATION)
    plans = {
        schemas.KPI_BED_UTILIZATION: partial(gold.kpi_bed_utilization, bed_events),
        schemas.KPI_ER_WAIT_TIMES: partial(gold.kpi_er_wait_times, stays),
        schemas.KPI_READMISSION_RISK: partial(gold.kpi_readmission_risk, stays),
    }
    return replace_tables(target, plans)


def replace_tables(
    target: Target, plans: Mapping[schemas.TableSpec, Callable[[], DataFrame]]
) -> dict[str, int]:
    """Build and overwrite independent tables concurrently."""

    def rebuild_table(spec: schemas.TableSpec) -> int:
        return target.table(spec).replace(plans[spec]())

    return run_concurrently(
        target.spark, {spec.name: partial(rebuild_table, spec) for spec in plans}
    )
