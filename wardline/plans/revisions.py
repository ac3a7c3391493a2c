"""Measure the impact of late-arriving events and ignored corrections on published KPIs."""

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import collection_literal
from wardline.operators.joins import diff_versions
from wardline.plans import gold, silver
from wardline.sources.scratch import stage

_KPI_KEYS = ["table_name", "report_date", "ward"]


def _build_kpi_summary(stays: DataFrame, bed_events: DataFrame) -> DataFrame:
    return gold.summarize_kpis(gold.all_kpis(stays, bed_events))


def changes_since_publication(
    stays: DataFrame, bed_events: DataFrame, published_at: datetime
) -> DataFrame:
    """Return the KPIs for completed days that have changed since the refresh at ``published_at``.

    Facts keep the first-loaded row per event, so filtering current facts by load time reproduces
    that refresh without time travel. Both inputs must include ``loaded_at``.
    """
    was_loaded = F.col("loaded_at") < published_at
    changed = diff_versions(
        _KPI_KEYS,
        published=_build_kpi_summary(
            stays.where(was_loaded), bed_events.where(was_loaded)
        ),
        revised=_build_kpi_summary(stays, bed_events),
    )
    return changed.where(F.col("report_date") < F.to_date(F.lit(published_at)))


def correction_impact(admissions: DataFrame, bed_deliveries: DataFrame) -> DataFrame:
    """Return the KPIs that would change if deduplication kept the last delivery, not the first."""

    def compute_kpis(admissions: DataFrame, bed_deliveries: DataFrame) -> DataFrame:
        stays = stage(silver.fact_admissions(admissions))
        return _build_kpi_summary(stays, silver.fact_bed_utilization(bed_deliveries))

    return diff_versions(
        _KPI_KEYS,
        reported=compute_kpis(admissions, bed_deliveries),
        corrected=compute_kpis(
            silver.deduplicate_keep_last(admissions),
            silver.deduplicate_keep_last(bed_deliveries),
        ),
    )


def admission_nowcast(
    stays: DataFrame, today: date, maturity_days: int = 90
) -> DataFrame:
    """Estimate each ward's recent daily admissions, adjusted for late-arriving events.

    Dates older than ``maturity_days`` are considered mature. They give the cumulative fraction of
    admissions loaded at each lag, and a recent day's count is divided by that ``completeness``.
    Admissions with an even longer lag count toward the total, so completeness may never reach 1.
    Only stays loaded before ``today`` are used, so ``stays`` must include ``loaded_at``.
    """
    as_of = F.lit(today)
    admit_date = F.to_date("admit_ts")
    load_date = F.to_date("loaded_at")
    lag_days = F.greatest(F.datediff(load_date, admit_date), F.lit(0))
    days_late = F.least(lag_days, F.lit(maturity_days)).alias("days_late")
    counts = stage(
        stays.where((admit_date < as_of) & (load_date < as_of))
        .groupBy(admit_date.alias("report_date"), "ward", days_late)
        .count()
    )
    age_days = F.datediff(as_of, "report_date")
    mature_counts = dict(
        counts.where(age_days > maturity_days)
        .groupBy("days_late")
        .sum("count")
        .collect()
    )
    cumulative = list(
        accumulate(mature_counts.get(lag, 0) for lag in range(maturity_days + 1))
    )
    completeness = F.try_divide(
        collection_literal(cumulative, "array<bigint>")[age_days - 1],
        F.lit(cumulative[-1]),
    )
    return (
        counts.where(age_days <= maturity_days)
        .groupBy("report_date", "ward")
        .agg(F.sum("count").alias("known_admissions"))
        .withColumn("completeness", completeness)
        .withColumn(
            "expected_admissions", F.try_divide("known_admissions", "completeness")
        )
    )
