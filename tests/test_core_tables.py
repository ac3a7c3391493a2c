"""Test the silver and gold table definitions against hand-computed results."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.hospital import START, admission, bed_event, diagnosis, create_df
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES
from wardline.plans import dashboards, gold, readmissions, silver

ADMISSION_CASES = [
    admission(*case, load=load, insurance_type=case[0], physician_id="D1")
    for load, case in enumerate(
        [
            ("a01", "P1", "2024-01-01T00:00:00", "2024-01-02T00:00:00", "Emergency"),
            ("a01", "P1", "2024-01-01T00:00:00", "2024-01-02T00:00:00", "Oncology"),
            ("a02", "P1", "2024-02-01T00:00:00", "2024-02-02T00:00:00", "ICU"),
            ("a03", "P1", "2024-03-03T00:00:01", "2024-03-04T00:00:01", "ICU"),
            ("a04", "P2", "2024-01-01T06:00:00", "2024-01-05T10:00:00", "Emergency"),
            ("a05", "P2", "2024-01-03T10:00:00", None, "Surgery"),
            ("a06", "P2", "2024-01-10T00:00:00", "2024-01-11T00:00:00", "Surgery"),
            (
                "a07",
                "P3",
                "2024-01-01T08:00:00.9",
                "2024-01-01T12:00:00.1",
                "Emergency",
            ),
            ("a08", "P4", "2024-01-01T09:00:00", "unknown", "Emergency"),
            ("a09", "P5", "2024-01-01T10:00:00", "2024-01-01T20:00:00", "Emergency"),
            ("a10", "P5", None, None, "Emergency"),
        ]
    )
]


@pytest.fixture(scope="module")
def admissions(spark):
    return create_df(spark, ADMISSIONS.bronze, ADMISSION_CASES)


@pytest.fixture(scope="module")
def stays(admissions):
    return silver.fact_admissions(admissions)


def test_dim_patients_uses_latest_dated_admission(admissions):
    insurance_df = silver.dim_patients(admissions, START).select("insurance_type")
    assert_same_rows(insurance_df, [("a03",), ("a06",), ("a07",), ("a08",), ("a09",)])


def test_correction_adds_physician_ward_without_changing_fact_row(admissions, stays):
    expected_physician = ("D1", 5, 4, "2024-01-01T00:00:00", "2024-03-03T00:00:01")
    assert_same_rows(silver.dim_physicians(admissions), [expected_physician])
    assert_same_rows(stays.where("event_id = 'a01'").select("ward"), [("Emergency",)])
    assert stays.count() == 10


def test_er_kpi_counts_open_stays_and_excludes_exactly_24_hours_from_long_stays(stays):
    assert_same_rows(
        gold.kpi_er_wait_times(stays), [(date(2024, 1, 1), 5, 34.5, 10.0, 100.0, 1)]
    )


@pytest.mark.parametrize("count", [5_000, 1_000_000])
def test_er_percentiles_are_exact_at_high_daily_volume(spark, count):
    stays = spark.range(count, numPartitions=7).selectExpr(
        "true AS is_er_admission",
        "TIMESTAMP '2025-01-01' AS admit_ts",
        f"CAST(id * 7919 % {count} + 1 AS double) AS length_of_stay_hours",
    )
    percentiles_df = gold.kpi_er_wait_times(stays).select(
        "median_los_hours", "p90_los_hours"
    )
    assert_same_rows(percentiles_df, [(count * 0.5, count * 0.9)])


@pytest.mark.parametrize(
    "within_days, flagged",
    [(29, ["a05"]), (30, ["a02", "a05"]), (31, ["a02", "a03", "a05"])],
)
def test_readmission_window_includes_overlaps_and_ends_exactly_at_limit(
    stays, within_days, flagged
):
    readmissions_df = readmissions.flag_readmissions(stays, within_days).where(
        "is_30day_readmission"
    )
    assert sorted(row.event_id for row in readmissions_df.collect()) == flagged


def test_dashboard_rows_are_ordered_by_position(stays):
    rows = dashboards.readmission_dashboard(gold.kpi_readmission_risk(stays)).collect()
    assert [
        (row.dashboard_position, row.ward, row.readmission_rate_pct) for row in rows
    ] == [
        (1, "ICU", 0.0),
        (2, "ICU", 100.0),
        (3, "Surgery", 0.0),
        (4, "Surgery", 100.0),
        (5, "Emergency", 0.0),
    ]


def test_bed_utilization_is_computed_from_event_counts(spark):
    events = [
        bed_event("b1", "BED1", "OCCUPIED", "2024-01-01T00:00:00"),
        bed_event("b2", "BED1", "AVAILABLE", "2024-01-01T18:00:00"),
        bed_event("b3", "BED1", "OCCUPIED", "2024-01-01T21:00:00"),
        bed_event("b3", "BED1", "CLEANING", "2024-01-01T21:00:00", load=1),
        bed_event("b4", None, "OCCUPIED", "2024-01-01T09:00:00", ward="Surgery"),
        bed_event("b5", "BED2", "CLEANING", None),
    ]
    fact_df = silver.fact_bed_utilization(create_df(spark, BED_EVENTS.bronze, events))
    expected = [
        (date(2024, 1, 1), "ICU", 1, 2, 66.7, 1),
        (date(2024, 1, 1), "Surgery", 0, 1, None, 0),
        (None, "ICU", 1, 0, 0.0, 0),
    ]
    assert_same_rows(gold.kpi_bed_utilization(fact_df), expected)


def test_dim_diagnoses_compares_first_and_latest_codes(spark):
    cases = [
        ("d1", "P1", "I21.0", "2024-01-01", 2),
        ("d2", "P1", "J18.9", "2024-01-02", 1),
        ("d3", "P2", "E11.9", "2024-01-01", 3),
        ("d4", "P2", "N18.3", "2024-01-02", 4),
        ("d5", "P2", "E11.9", "2024-01-03", 5),
        ("d6", "P3", "I50.9", "2024-01-01", 6),
        ("d7", "P3", "J44.1", None, 7),
        ("d8", "P4", "A41.9", "2024-01-01", 8),
        ("d9", "P4", "S72.0", "2024-01-01", 9),
        ("d0", None, "S72.0", "2024-01-01", 9),
    ]
    dim_df = silver.dim_diagnoses(
        create_df(spark, DIAGNOSES.bronze, [diagnosis(*c) for c in cases])
    )
    code_columns = ["original_diagnosis_code", "current_diagnosis_code"]
    assert_same_rows(
        dim_df.select("patient_id", *code_columns, "diagnosis_was_revised"),
        [
            ("P1", "I21.0", "J18.9", True),
            ("P2", "E11.9", "E11.9", False),
            ("P3", "I50.9", "I50.9", False),
            ("P4", "A41.9", "S72.0", True),
            (None, None, "S72.0", None),
        ],
    )


def test_readmission_does_not_extend_index_stay_window(spark):
    days = [
        "2025-01-01",
        "2025-01-20",
        "2025-01-31",
        "2025-02-10",
        "2025-03-01",
        "2025-03-20",
    ]
    rows = [admission(f"s{n}", "P1", day, day) for n, day in enumerate(days)]
    stays = silver.fact_admissions(create_df(spark, ADMISSIONS.bronze, rows))
    chains_df = readmissions.index_stay_chains(stays).select(
        "index_event_id", "return_no"
    )
    assert_same_rows(
        chains_df, [("s0", 0), ("s0", 1), ("s0", 2), ("s3", 0), ("s3", 1), ("s5", 0)]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    shuffled=st.permutations(ADMISSION_CASES),
    repeats=st.lists(st.sampled_from(ADMISSION_CASES), max_size=6),
    partitions=st.integers(1, 5),
)
def test_results_are_invariant_to_order_partitioning_and_exact_duplicates(
    spark, admissions, stays, shuffled, repeats, partitions
):
    redelivered_df = create_df(
        spark, ADMISSIONS.bronze, shuffled + repeats
    ).repartition(partitions)
    assert_same_rows(silver.fact_admissions(redelivered_df), stays)
    assert_same_rows(
        *(silver.dim_patients(df, START) for df in (redelivered_df, admissions))
    )
