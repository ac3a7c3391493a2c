"""Tests for the physical plans of high-volume transformations and shuffle partition sizing."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.hospital import START
from tests.plan_checks import PLAN_ANTIPATTERNS, find_antipatterns, get_physical_plan
from wardline import schemas
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES
from wardline.plans import beds, gold, silver
from wardline.session import get_shuffle_partitions, size_shuffles


@pytest.fixture
def stored(warehouse):
    return lambda spec: warehouse.table(spec).create().read()


def columns_read(plan: str) -> set[str]:
    scan_columns = ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    return set(re.findall(r"(\w+)#", scan_columns))


def test_detects_all_plan_antipatterns(spark):
    df = spark.range(9)
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.orderBy(-F.col("id")))
    )
    antipatterns_df = ranked_df.crossJoin(df).select(
        F.udf(str, useArrow=False)("place")
    )
    assert find_antipatterns(antipatterns_df) == list(PLAN_ANTIPATTERNS)


@pytest.mark.parametrize(
    "build, feed",
    [
        (silver.fact_admissions, ADMISSIONS),
        (silver.fact_bed_utilization, BED_EVENTS),
        (lambda df: silver.dim_patients(df, START), ADMISSIONS),
    ],
)
def test_partial_deduplication_runs_before_single_shuffle(stored, build, feed):
    _, pre_shuffle_plan = get_physical_plan(build(stored(feed.bronze))).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_dim_diagnoses_uses_one_shuffle_and_no_join(stored):
    plan = get_physical_plan(silver.dim_diagnoses(stored(DIAGNOSES.bronze)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_dim_physicians_prunes_unused_columns(stored):
    plan = get_physical_plan(silver.dim_physicians(stored(ADMISSIONS.bronze)))
    assert columns_read(plan) == {
        "physician_id",
        "patient_id",
        "ward",
        "admit_timestamp",
    }


def test_er_kpi_pushes_down_filter_and_aggregates_before_window(stored):
    plan = get_physical_plan(gold.kpi_er_wait_times(stored(schemas.FACT_ADMISSIONS)))
    assert columns_read(plan) == {"admit_ts", "length_of_stay_hours", "is_er_admission"}
    assert re.search(r"PushedFilters: .*EqualTo\(is_er_admission,true\)", plan)
    assert "HashAggregate" in plan.rpartition("Window")[2]


def test_bed_kpi_avoids_expand_for_distinct_counts(stored):
    plan = get_physical_plan(
        gold.kpi_bed_utilization(stored(schemas.FACT_BED_UTILIZATION))
    )
    assert "Expand" not in plan and "event_id" not in columns_read(plan)


def test_readmission_kpi_without_skew_uses_two_shuffles_and_no_join(stored):
    plan = get_physical_plan(gold.kpi_readmission_risk(stored(schemas.FACT_ADMISSIONS)))
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_chained_windows_share_one_shuffle_and_one_sort(stored):
    plan = get_physical_plan(beds.status_spells(stored(schemas.FACT_BED_UTILIZATION)))
    assert plan.count("Window [") == 2
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    session = spark.newSession()
    for input_bytes, expected_partitions in [
        (2**20, 8),
        (2**40, 8192),
        (2**30, 8192),
        (2**50, 50_000),
    ]:
        size_shuffles(session, input_bytes)
        assert get_shuffle_partitions(session) == expected_partitions
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
