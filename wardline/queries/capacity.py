"""Capacity queries for beds, wards and the emergency department."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import PLACEHOLDER_PATIENT_IDS
from wardline.plans import beds, emergency, placements, wards
from wardline.queries.inputs import PERIOD_END, PERIOD_START, QueryInputs


def _load_occupancy_and_stays(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    inputs = QueryInputs(spark, data_dir)
    return inputs.together(inputs.stored_occupations, inputs.stored_stays)


def bed_occupancy_by_time(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = PERIOD_END
) -> DataFrame:
    """Return time-weighted bed occupancy per ward and day."""
    bed_events = QueryInputs(spark, data_dir).stored_bed_events()
    return beds.time_weighted_occupancy(
        beds.status_intervals(bed_events, cutoff, beds.STATUS_TTL)
    )


def bed_pressure(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = PERIOD_START,
    cutoff: datetime = PERIOD_END,
    crowded_pct: int = 85,
) -> DataFrame:
    """Return peak occupancy and hours above the safe occupancy threshold per ward and day."""
    intervals = beds.status_intervals(
        QueryInputs(spark, data_dir).stored_bed_events(), cutoff
    )
    return beds.peak_occupancy(intervals, since, crowded_pct)


def double_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = PERIOD_END,
    shared_ids: tuple[str, ...] = PLACEHOLDER_PATIENT_IDS,
) -> DataFrame:
    """Find patients reported in two beds at once, which makes an available bed appear occupied."""
    bed_events = QueryInputs(spark, data_dir).stored_bed_events("patient_id")
    return beds.double_occupancy(beds.status_intervals(bed_events, cutoff), shared_ids)


def bed_days_by_payer(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = PERIOD_START,
    cutoff: datetime = PERIOD_END,
) -> DataFrame:
    """Return occupied bed days per month and ward, by the patient's insurance at the time."""
    inputs = QueryInputs(spark, data_dir)
    intervals = beds.status_intervals(inputs.stored_bed_events("patient_id"), cutoff)
    return placements.bed_days_by_payer(
        intervals, inputs.stored_stays("insurance_type"), since
    )


def bed_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bed's history as contiguous periods with the same status."""
    return beds.status_spells(QueryInputs(spark, data_dir).stored_bed_events())


def bed_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed cleaning duration and how often cleaning is skipped, per ward and month."""
    return beds.turnaround(QueryInputs(spark, data_dir).stored_bed_events())


def ward_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient transfers between wards within a stay."""
    return placements.transfer_flows(*_load_occupancy_and_stays(spark, data_dir))


def occupancy_without_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beds reported as occupied by a patient who was not admitted at the time."""
    return placements.occupancy_without_stay(
        *_load_occupancy_and_stays(spark, data_dir)
    )


def ward_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midnight census, peak census and patient hours per ward and day."""
    return wards.census(QueryInputs(spark, data_dir).stored_stays())


def physician_caseload(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = PERIOD_START,
    cutoff: datetime = PERIOD_END,
) -> DataFrame:
    """Return days with inpatients, peak caseload and patient hours per physician and month."""
    stays = QueryInputs(spark, data_dir).stored_stays("physician_id")
    return wards.physician_caseload(stays, since, cutoff)


def excess_bed_days(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = PERIOD_END
) -> DataFrame:
    """Compare each ward's monthly bed days with those expected for its case mix."""
    stays = QueryInputs(spark, data_dir).stored_stays(
        "diagnosis_code", "length_of_stay_hours"
    )
    return wards.excess_bed_days(stays, cutoff)


def discharge_outlook(
    spark: SparkSession, data_dir: str, *, today: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast how many of each ward's inpatients will remain on each of the next seven days."""
    return wards.discharge_outlook(QueryInputs(spark, data_dir).stays(), today)


def admission_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each ward's daily admissions against its previous four weeks."""
    return wards.admission_surges(QueryInputs(spark, data_dir).stays())


def long_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that are unusually long for their ward."""
    return wards.long_stay_outliers(
        QueryInputs(spark, data_dir).stored_stays("length_of_stay_hours")
    )


def case_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stays by ward, insurance and age band, with all subtotals."""
    inputs = QueryInputs(spark, data_dir)
    return wards.case_mix_cube(inputs.stays(), inputs.patients())


def er_door_to_bed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily emergency wait times, measured from admission to first bed occupancy."""
    inputs = QueryInputs(spark, data_dir)
    visits, occupancy_events = inputs.together(
        inputs.stored_er_visits, inputs.stored_occupations
    )
    return emergency.door_to_bed(visits, occupancy_events)


def er_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergency arrivals by weekday and hour."""
    return emergency.arrival_profile(QueryInputs(spark, data_dir).stays())


def er_frequent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with four or more emergency visits within 90 days."""
    return emergency.frequent_visitors(QueryInputs(spark, data_dir).stored_er_visits())


def er_return_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = PERIOD_END,
    shared_ids: tuple[str, ...] = PLACEHOLDER_PATIENT_IDS,
) -> DataFrame:
    """Report weekly return visits within 72 hours of discharge from the emergency ward."""
    stays = QueryInputs(spark, data_dir).stored_stays("is_er_admission")
    return emergency.return_visits(stays, cutoff, shared_ids=shared_ids)
