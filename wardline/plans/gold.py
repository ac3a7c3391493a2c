"""The three daily KPI tables. Days without events have no row; late events restate past days."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.feeds import AVAILABLE
from wardline.functions.measures import percent
from wardline.operators.joins import union_by_name
from wardline.plans.emergency import count_long_stays, emergency_visits
from wardline.plans.readmissions import (
    READMISSION_DAYS,
    flag_readmissions,
    readmission_counts,
)
from wardline.schemas import (
    KPI_BED_UTILIZATION,
    KPI_ER_WAIT_TIMES,
    KPI_READMISSION_RISK,
    TableSpec,
)

# Each KPI table's source columns for the summary's volume, flagged and headline columns.
_SUMMARY_COLUMNS = {
    KPI_BED_UTILIZATION: ("total_beds", "occupied_count", "utilization_pct"),
    KPI_ER_WAIT_TIMES: ("er_admission_count", "long_stays_over_24h", "avg_los_hours"),
    KPI_READMISSION_RISK: (
        "total_admissions",
        "readmissions_30day",
        "readmission_rate_pct",
    ),
}


def kpi_bed_utilization(bed_events: DataFrame) -> DataFrame:
    """Count distinct beds, beds reported available, and occupancy events per ward and day.

    ``utilization_pct`` is the occupied percentage of *events* with a bed id, not of beds or time.
    For the share of time, see :func:`wardline.plans.beds.time_weighted_occupancy`.
    """
    # Pre-aggregating to one row per bed shuffles far less than two distinct counts would.
    per_bed = bed_events.groupBy(
        F.to_date("event_ts").alias("report_date"), "ward", "bed_id"
    ).agg(
        F.count("bed_id").alias("events"),
        F.sum("is_occupied").alias("occupations"),
        F.bool_or(F.col("status") == AVAILABLE).alias("was_available"),
    )
    return per_bed.groupBy("report_date", "ward").agg(
        F.count("bed_id").alias("total_beds"),
        F.sum("occupations").alias("occupied_count"),
        F.round(percent(F.sum("occupations"), F.sum("events")), 1).alias(
            "utilization_pct"
        ),
        F.count_if(F.col("was_available") & F.isnotnull("bed_id")).alias(
            "available_beds"
        ),
    )


def kpi_er_wait_times(stays: DataFrame) -> DataFrame:
    """Compute daily emergency admissions and their mean, median and p90 length of stay.

    The "wait" is the full stay; see :func:`wardline.plans.emergency.door_to_bed` for the wait for
    a bed. Open stays count as admissions only. Percentiles are exact (nearest-rank method).
    """
    # Rounding preserves order, so daily percentiles can be computed from a histogram with 0.1-hour
    # bins. The number of bins does not grow with the size of the hospital.
    hours = F.col("length_of_stay_hours")
    histogram = (
        emergency_visits(stays)
        .groupBy(
            F.to_date("admit_ts").alias("report_date"),
            F.round(hours, 1).alias("length"),
        )
        .agg(
            F.count("*").alias("visits"),
            F.count(hours).alias("measured"),
            F.sum(hours).alias("hours"),
            count_long_stays().alias("long_stays"),
        )
    )
    by_day = Window.partitionBy("report_date")
    los_count = F.sum("measured")
    ranks = {
        "rank": los_count.over(by_day.orderBy("length")),
        "last_rank": los_count.over(by_day),
    }

    def percentile(level: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("last_rank") * level, F.col("length"))
        )

    return (
        histogram.withColumns(ranks)
        .groupBy("report_date")
        .agg(
            F.sum("visits").alias("er_admission_count"),
            F.round(F.try_divide(F.sum("hours"), los_count), 1).alias("avg_los_hours"),
            percentile(50).alias("median_los_hours"),
            percentile(90).alias("p90_los_hours"),
            F.sum("long_stays").alias("long_stays_over_24h"),
        )
    )


def kpi_readmission_risk(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the observed readmission rate per day and *readmitting* ward."""
    flags = flag_readmissions(stays, within_days)
    counts = readmission_counts(
        flags, F.to_date("admit_ts").alias("report_date"), "ward"
    )
    return counts.withColumn("readmission_rate_pct", F.round("readmission_rate_pct", 1))


def all_kpis(stays: DataFrame, bed_events: DataFrame) -> dict[TableSpec, DataFrame]:
    """Build the three KPI tables, keyed by table spec."""
    return {
        KPI_BED_UTILIZATION: kpi_bed_utilization(bed_events),
        KPI_ER_WAIT_TIMES: kpi_er_wait_times(stays),
        KPI_READMISSION_RISK: kpi_readmission_risk(stays),
    }


def summarize_kpis(
    kpis: Mapping[TableSpec, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union KPI tables into one schema: ``volume``, ``flagged``, ``headline`` per day and ward."""

    def to_summary_schema(spec: TableSpec, df: DataFrame) -> DataFrame:
        volume, flagged, headline = _SUMMARY_COLUMNS[spec]
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            *extra_columns,
            "report_date",
            "ward" if "ward" in spec.columns else "CAST(NULL AS string) AS ward",
            f"{volume} AS volume",
            f"{flagged} AS flagged",
            f"{headline} AS headline",
        )

    return union_by_name(to_summary_schema(spec, df) for spec, df in kpis.items())
