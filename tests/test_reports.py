"""Test the operations reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.hospital import admission, bed_event, diagnosis, write_extract
from wardline.queries import capacity, patients, quality, readmissions, refresh
from wardline.queries.inputs import utc


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, stays=(), beds=(), diagnoses=(), **options):
        tables = {"admissions": stays, "bed_events": beds, "diagnoses": diagnoses}
        extract_dir = write_extract(
            tmp_path, **{f"bronze_{n}": list(r) for n, r in tables.items()}
        )
        return query(spark, extract_dir, **options)

    return run_query


LONG_OCCUPATION = [
    bed_event("in", "B1", "OCCUPIED", "2025-01-01", patient_id="P1"),
    bed_event("out", "B1", "AVAILABLE", "2025-02-15"),
]


def test_bed_days_attributes_full_occupancy_to_payer_at_the_time(report):
    stays = [
        admission("s1", "P1", "2025-01-01", insurance_type="Public"),
        admission("s2", "P1", "2025-03-01", insurance_type="Private"),
    ]
    assert_same_rows(
        report(capacity.bed_days_by_payer, stays, LONG_OCCUPATION),
        [
            (date(2025, 1, 1), "ICU", "Public", 31.0, 1.0),
            (date(2025, 2, 1), "ICU", "Public", 14.0, 14.0),
        ],
    )


def test_ward_capacity_includes_beds_without_recent_events(report):
    other_bed_events = [
        bed_event("a", "B2", "AVAILABLE", "2025-02-09"),
        bed_event("b", "B2", "OCCUPIED", "2025-02-10T18:00"),
    ]
    pressure_df = report(capacity.bed_pressure, beds=LONG_OCCUPATION + other_bed_events)
    assert_same_rows(
        pressure_df.where("report_date = '2025-02-10'"),
        [(date(2025, 2, 10), "ICU", 2, 0, 100.0, 6.0, 1)],
    )


def test_double_occupancy_flags_placeholder_ids_as_unidentified(report):
    beds = [
        bed_event(
            f"{patient}{n}",
            f"{patient}-{n}",
            "OCCUPIED",
            f"2025-01-0{n}",
            patient_id=patient,
        )
        for patient in ("P1", "PT00000", " none")
        for n in (1, 2)
    ]
    overlaps_df = report(capacity.double_occupancy, beds=beds, cutoff=utc(2025, 1, 3))
    assert_same_rows(
        overlaps_df.select(
            "bed_id", "other_bed_id", "overlap_hours", "unidentified", "doubtful"
        ),
        [
            ("P1-2", "P1-1", 24.0, False, False),
            ("PT00000-2", "PT00000-1", 24.0, True, False),
            (" none-2", " none-1", 24.0, True, False),
        ],
    )


def test_caseload_includes_open_and_very_long_stays(report):
    stays = [
        admission("open", "P1", "2025-01-09", physician_id="D1"),
        admission("long", "P2", "2025-01-01", "2026-02-05", physician_id="D2"),
        admission("brief", "P3", "2025-01-02", "2025-01-02T06:00", physician_id="D2"),
    ]
    assert_same_rows(
        report(capacity.physician_caseload, stays, cutoff=utc(2025, 1, 11)),
        [
            ("D1", date(2025, 1, 1), 2, 1, 48.0, 48.0, 0.0),
            ("D2", date(2025, 1, 1), 10, 2, 246.0, 0.0, 240.0),
        ],
    )


def test_excess_bed_days_reports_outlier_stays_separately(report):
    stays = [
        admission("a", "P1", "2025-03-01", "2025-03-03", "ICU", diagnosis_code="I21.0"),
        admission(
            "b", "P2", "2025-03-01", "2025-03-07", "Surgery", diagnosis_code="I21.9"
        ),
        admission(
            "c", "P3", "2024-02-01", "2025-03-07", "Surgery", diagnosis_code="I21.9"
        ),
    ]
    assert_same_rows(
        report(capacity.excess_bed_days, stays),
        [
            (date(2025, 3, 1), "ICU", 1, 2.0, 4.0, 0.5, 0, 0.0),
            (date(2025, 3, 1), "Surgery", 1, 6.0, 4.0, 1.5, 1, 400.0),
        ],
    )


def test_discharge_outlook_counts_open_stays_as_inpatients_and_censored(report):
    stays = [
        admission("alone", "P1", "2025-05-30", ward="Burns"),
        admission("left", "P2", "2025-05-01", "2025-05-03"),
        admission("lingers", "P3", "2025-05-20"),
        admission("new", "P4", "2025-05-31", "2025-06-02"),
    ]
    # Of the two ICU stays that reached a second night, one was discharged at that point.
    assert_same_rows(
        report(capacity.discharge_outlook, stays).where("days_ahead <= 2"),
        [
            ("Burns", 1, 1, 1.0, 1, 1, 0),
            ("Burns", 2, 1, 1.0, 1, 1, 0),
            ("ICU", 1, 2, 2.0, 2, 1, 0),
            ("ICU", 2, 2, 1.5, 1, 1, 0),
        ],
    )


def test_er_return_rate_excludes_unidentified_patients_and_recent_discharges(report):
    visits = [("P1", 23), ("P1", 25), ("PT00000", 23), ("PT00000", 24), ("P2", 29)]
    stays = [
        admission(
            f"{patient}{day}",
            patient,
            f"2025-06-{day}",
            f"2025-06-{day}T04:00",
            "Emergency",
        )
        for patient, day in visits
    ]
    assert_same_rows(
        report(capacity.er_return_visits, stays),
        [(date(2025, 6, 23), 2, 1, 1, 50.0, 2, 1)],
    )


def test_infections_are_not_attributed_to_open_stay_after_next_admission(report):
    stays = [
        admission("january", "P1", "2025-01-01"),
        admission("june", "P1", "2025-06-01", "2025-06-09", "Emergency"),
    ]
    diagnoses = [
        diagnosis("a", "P1", "A01", "2025-01-03"),
        diagnosis("on arrival", "P1", "A02", "2025-06-01T01:00"),
        diagnosis("c", "P1", "A03", "2025-06-05"),
        diagnosis("at home", "P1", "A04", "2025-06-20"),
    ]
    infections_df = report(
        patients.hospital_onset_infections, stays, diagnoses=diagnoses
    )
    assert_same_rows(
        infections_df.select(
            "icd10_category", "stay_event_id", "ward", "days_in_hospital"
        ),
        [("A01", "january", "ICU", 2.0), ("A03", "june", "Emergency", 4.0)],
    )


def test_late_arriving_admission_lowers_completeness(report):
    historical = [
        admission(f"s{n}", "P1", "2025-01-01", load=n * 24) for n in (0, 0.5, 3, 100)
    ]
    recent = admission("recent", "P2", "2025-06-30", load=180 * 24)
    assert_same_rows(
        report(quality.admission_nowcast, [*historical, recent]),
        [(date(2025, 6, 30), "ICU", 1, 0.5, 2.0)],
    )


def test_dim_beds_uses_most_frequent_ward_as_home_ward(report):
    events = [
        bed_event("a", "B1", "OCCUPIED", "2025-01-01", "Surgery"),
        bed_event("b", "B1", "CLEANING", "2025-01-02", "Surgery"),
        bed_event("c", "B1", "OCCUPIED", "2025-01-03", "ICU"),
    ]
    assert_same_rows(
        report(refresh.dim_beds, beds=events),
        [("B1", "Surgery", 2, 3, 2, datetime(2025, 1, 1), datetime(2025, 1, 3))],
    )


def test_research_extract_suppresses_rare_profiles_and_secret_affects_only_keys(report):
    stays = [
        admission(f"s{n}", f"P{n}", "2025-01-01", age=90 + n, gender="F")
        for n in range(5)
    ]
    stays += [
        admission(f"t{n}", "P9", f"2025-01-0{n + 1}", age=30, gender="F")
        for n in range(5)
    ]
    first_df, second_df = (
        report(patients.research_extract, stays, secret=s) for s in ("one", "two")
    )
    expected = [(2025, "ICU", "F", 90, None, None, False)] * 5
    for extract_df in (first_df, second_df):
        assert_same_rows(extract_df.drop("patient_key"), expected)
    assert first_df.union(second_df).select("patient_key").distinct().count() == 10


def test_lace_score_sums_component_points(report):
    stays = [
        admission("long ago", "P1", "2024-01-01", "2024-01-01", "Emergency"),
        admission("recent", "P1", "2025-01-01", "2025-01-01", "Emergency"),
        admission("scored", "P1", "2025-03-01", "2025-03-09", "Emergency"),
    ]
    times_by_code = {"I21": "2025-01-01", "E11": "2025-03-02", "J18": "2025-04-01"}
    diagnoses = [
        diagnosis(code, "P1", code, time) for code, time in times_by_code.items()
    ]
    assert_same_rows(
        report(readmissions.lace_scores, stays, diagnoses=diagnoses).where(
            "event_id = 'scored'"
        ),
        [("scored", "P1", "Emergency", 5, 3, 1, 1, 10, True)],
    )


def test_late_event_revises_published_kpis_only_for_its_event_date(report):
    events = [
        bed_event("a", "B1", "OCCUPIED", "2025-01-01"),
        bed_event("b", "B1", "OCCUPIED", "2025-01-02", load=24),
        bed_event("late", "B2", "AVAILABLE", "2025-01-02", load=240),
    ]
    assert_same_rows(
        report(quality.kpi_revisions, beds=events, published_at=utc(2025, 1, 5)),
        [("kpi_bed_utilization", date(2025, 1, 2), "ICU", 1, 2, 1, 1, 100.0, 50.0)],
    )


def test_correction_impact_reports_kpi_change_for_ignored_correction(report):
    event_versions = [
        bed_event("a", "B1", "OCCUPIED", "2025-01-01"),
        bed_event("a", "B1", "CLEANING", "2025-01-01", load=5),
    ]
    assert_same_rows(
        report(quality.correction_impact, beds=event_versions),
        [("kpi_bed_utilization", date(2025, 1, 1), "ICU", 1, 1, 1, 0, 100.0, 0.0)],
    )


def test_hidden_readmissions_match_misspelled_patient_name(report):
    demographics = {"age": 50, "gender": "F"}
    stays = [
        admission(
            "a",
            "P1",
            "2025-01-01",
            "2025-01-03",
            patient_name="Ann Oakley",
            **demographics,
        ),
        admission(
            "b",
            "P2",
            "2025-01-13",
            "2025-01-14",
            patient_name="Ann Oakly",
            **demographics,
        ),
        admission(
            "c",
            "P3",
            "2025-01-20",
            "2025-01-21",
            patient_name="Bea Ashton",
            **demographics,
        ),
    ]
    assert_same_rows(
        report(readmissions.hidden_readmissions, stays),
        [("b", "P2", "P1", "ICU", datetime(2025, 1, 13), "P1", 10.0)],
    )


def test_very_long_names_match_only_within_edit_distance_one(report):
    half = "ab" * 50
    names = [half * 2, "x" + half * 2, half * 2 + "y", half + "zz" + half, "q" * 30_000]
    stays = [
        admission(f"s{n}", f"P{n}", "2025-01-01", patient_name=name, age=50, gender="F")
        for n, name in enumerate(names)
    ]
    groups_df = report(patients.duplicate_patient_groups, stays)
    assert_same_rows(groups_df, [(f"P{n}", "P0", 3) for n in range(3)])


def test_readmission_routes_start_from_discharging_ward(report):
    stays = [
        admission(
            "a", "P1", "2025-01-01", "2025-01-05", "Surgery", diagnosis_code="S72.0"
        ),
        admission(
            "b", "P1", "2025-01-09", "2025-01-12", "Emergency", diagnosis_code="S72.1"
        ),
        admission("c", "P1", "2025-01-11", "2025-01-15", "ICU", diagnosis_code="J18"),
        admission("d", "P1", "2025-05-01", "2025-05-02", "ICU"),
    ]
    assert_same_rows(
        report(readmissions.readmission_routes, stays),
        [("Surgery", "Emergency", 1, 0, 1, 4.0), ("Emergency", "ICU", 1, 1, 0, None)],
    )


def test_continuity_of_care_is_probability_two_stays_share_physician(report):
    stays = [
        admission(f"s{n}", "P1", "2025-01-01", physician_id=physician)
        for n, physician in enumerate(["D1", "D1", "D1", "D2"])
    ]
    assert_same_rows(
        report(patients.continuity_of_care, stays), [("P1", 4, 2, "D1", 0.75, 0.5)]
    )


def test_spelling_variants_map_to_most_frequent_spelling(report):
    wards = ["Surgery", "Surgery", "surgery", "Surgery ", "ICU"]
    stays = [
        admission(f"s{n}", "P1", "2025-01-01", ward=ward)
        for n, ward in enumerate(wards)
    ]
    assert_same_rows(
        report(quality.spelling_variants, stays),
        [("ward", "surgery", 1, "Surgery", 2), ("ward", "Surgery ", 1, "Surgery", 2)],
    )
