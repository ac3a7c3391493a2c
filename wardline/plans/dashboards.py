"""Dashboard views over the KPI tables, which are stored unsorted and ordered at read time."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.feeds import EMERGENCY
from wardline.functions.measures import collection_literal
from wardline.operators.joins import union_by_name
from wardline.plans.gold import summarize_kpis
from wardline.schemas import (
    KPI_BED_UTILIZATION,
    KPI_ER_WAIT_TIMES,
    KPI_READMISSION_RISK,
    TableSpec,
)

_UNDATED_SENTINEL = -1


def bed_dashboard(bed_kpi: DataFrame) -> DataFrame:
    """Rank by date, then utilization, descending; ``report_position`` uses date, then ward name."""
    ward_order = F.asc_nulls_last("ward")
    return _rank_newest_first(
        bed_kpi,
        dashboard_position=[F.desc("utilization_pct"), ward_order],
        report_position=[ward_order],
    )


def er_dashboard(er_kpi: DataFrame) -> DataFrame:
    """Rank by date, descending."""
    return _rank_newest_first(er_kpi, dashboard_position=[])


def readmission_dashboard(readmission_kpi: DataFrame) -> DataFrame:
    """Rank by date, then readmission rate, descending."""
    order = [F.desc("readmission_rate_pct"), F.asc_nulls_last("ward")]
    return _rank_newest_first(readmission_kpi, dashboard_position=order)


def all_dashboards(kpis: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the three dashboards by column name, filling missing columns with nulls."""
    builders = {
        KPI_BED_UTILIZATION: lambda kpi: bed_dashboard(kpi).drop("report_position"),
        KPI_ER_WAIT_TIMES: er_dashboard,
        KPI_READMISSION_RISK: readmission_dashboard,
    }
    return union_by_name(
        build_dashboard(kpis[spec]).select(F.lit(spec.name).alias("table_name"), "*")
        for spec, build_dashboard in builders.items()
    )


def _rank_newest_first(kpi: DataFrame, **orderings: Sequence[Column]) -> DataFrame:
    """Add a 1-based row number to a stored KPI table for each within-day ordering.

    Dates sort descending with nulls last. Rows are numbered per month and offset by the row count
    of later months, which avoids a single-partition window. Only the monthly counts are collected
    to the driver.
    """
    month = F.coalesce(
        F.year("report_date") * 12 + F.month("report_date"), F.lit(_UNDATED_SENTINEL)
    )
    month_counts = sorted(kpi.groupBy(month).count().collect(), reverse=True)
    cumulative_counts = accumulate((count for _, count in month_counts), initial=0)
    offsets = {
        month_key: start
        for (month_key, _), start in zip(month_counts, cumulative_counts)
    }
    offset = collection_literal(offsets, "map<string, bigint>")[month.cast("string")]

    def rank_by(order: Sequence[Column]) -> Column:
        month_window = Window.partitionBy(month).orderBy(F.desc("report_date"), *order)
        return offset + F.row_number().over(month_window)

    ranked = kpi.select(
        *(rank_by(order).alias(name) for name, order in orderings.items()), "*"
    )
    return ranked.orderBy("dashboard_position")


def latest_kpis(kpis: Mapping[TableSpec, DataFrame], row_count: int = 20) -> DataFrame:
    """Return the latest ``row_count`` rows of each KPI table, numbered in ``row_no``."""

    # Number the few selected rows with posexplode to avoid an unpartitioned window.
    def get_latest_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
        order = [F.isnull("report_date"), -F.unix_date("report_date")]
        if "ward" in spec.columns:
            order += [F.isnull("ward"), F.col("ward")]
        top_rows = (
            df.withColumn("_order", F.struct(*order)).orderBy("_order").limit(row_count)
        )
        row_struct = F.struct("_order", *spec.columns)
        collected = top_rows.agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
        return collected.select(F.posexplode("rows")).selectExpr(
            "pos + 1 AS row_no", "col.*"
        )

    return summarize_kpis(
        {spec: get_latest_rows(spec, df) for spec, df in kpis.items()}, "row_no"
    )


def ward_scorecard(
    bed_kpi: DataFrame, readmission_kpi: DataFrame, er_kpi: DataFrame
) -> DataFrame:
    """Combine bed, readmission and emergency KPIs into one row per ward and day.

    Each table has at most one row per day and ward, so aggregating their union replaces two full
    outer joins and is null-safe on both keys.
    """
    kpi_dfs = [
        bed_kpi.select("report_date", "ward", "total_beds", "utilization_pct"),
        readmission_kpi.select(
            "report_date", "ward", "total_admissions", "readmission_rate_pct"
        ),
        er_kpi.select(
            "report_date", F.lit(EMERGENCY).alias("ward"), "long_stays_over_24h"
        ),
    ]
    return (
        union_by_name(kpi_dfs)
        .groupBy("report_date", "ward")
        .agg(
            F.max("total_beds").alias("total_beds"),
            F.max("utilization_pct").alias("utilization_pct"),
            F.zeroifnull(F.max("total_admissions")).alias("total_admissions"),
            F.max("readmission_rate_pct").alias("readmission_rate_pct"),
            F.max("long_stays_over_24h").alias("long_stays_over_24h"),
        )
    )
