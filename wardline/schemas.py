"""Schemas of the input, silver and gold tables. Bronze schemas are derived from the feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, its columns with their SQL types, and its partition columns."""

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def plus(self, **columns: str) -> "TableSpec":
        """Return a copy of this spec with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def live(self) -> "TableSpec":
        """Return the spec for the incrementally maintained version of a full-refresh table."""
        return replace(self, name=f"live_{self.name}")

    def divided_by(self, *columns: str) -> "TableSpec":
        """Return a copy of this spec partitioned by ``columns``."""
        return replace(self, partition_by=columns)


def table_spec(name: str, /, **columns: str) -> TableSpec:
    return TableSpec(name, columns)


FEED_MESSAGES = table_spec(
    "feed_messages",
    message_id="bigint",
    topic="string",
    msg_key="string",
    msg_value="string",
    received_at="timestamp",
)
REJECTS = table_spec("rejects", **FEED_MESSAGES.columns, reason="string")
EVENT_FILES = table_spec(
    "event_files",
    file_id="bigint",
    feed="string",
    written_at="timestamp",
    file_text="string",
)
DIAGNOSIS_CODES = table_spec(
    "diagnosis_codes", diagnosis_code="string", diagnosis_desc="string"
)

DIM_PATIENTS = table_spec(
    "dim_patients",
    patient_id="string",
    patient_name="string",
    age="int",
    gender="string",
    insurance_type="string",
    updated_at="timestamp",
)
DIM_DIAGNOSES = table_spec(
    "dim_diagnoses",
    patient_id="string",
    current_diagnosis_code="string",
    current_diagnosis_desc="string",
    icd10_category="string",
    last_updated="string",
    original_diagnosis_code="string",
    diagnosis_was_revised="boolean",
)
DIM_PHYSICIANS = table_spec(
    "dim_physicians",
    physician_id="string",
    total_patients_treated="bigint",
    wards_worked_in="bigint",
    first_activity="string",
    last_activity="string",
)
DIM_BEDS = table_spec(
    "dim_beds",
    bed_id="string",
    home_ward="string",
    wards_seen_in="bigint",
    status_events="bigint",
    occupations="bigint",
    first_event_ts="timestamp",
    last_event_ts="timestamp",
)
FACT_ADMISSIONS = table_spec(
    "fact_admissions",
    event_id="string",
    patient_id="string",
    physician_id="string",
    ward="string",
    diagnosis_code="string",
    insurance_type="string",
    admit_ts="timestamp",
    discharge_ts="timestamp",
    length_of_stay_hours="double",
    is_er_admission="boolean",
)
FACT_BED_UTILIZATION = table_spec(
    "fact_bed_utilization",
    event_id="string",
    bed_id="string",
    ward="string",
    status="string",
    patient_id="string",
    event_ts="timestamp",
    is_occupied="int",
)

KPI_BED_UTILIZATION = table_spec(
    "kpi_bed_utilization",
    report_date="date",
    ward="string",
    total_beds="bigint",
    occupied_count="bigint",
    utilization_pct="double",
    available_beds="bigint",
)
KPI_ER_WAIT_TIMES = table_spec(
    "kpi_er_wait_times",
    report_date="date",
    er_admission_count="bigint",
    avg_los_hours="double",
    median_los_hours="double",
    p90_los_hours="double",
    long_stays_over_24h="bigint",
)
KPI_READMISSION_RISK = table_spec(
    "kpi_readmission_risk",
    report_date="date",
    ward="string",
    total_admissions="bigint",
    readmissions_30day="bigint",
    readmission_rate_pct="double",
)
DAILY_PATIENT_SKETCHES = table_spec(
    "daily_patient_sketches",
    report_date="date",
    ward="string",
    row_count="bigint",
    patients="binary",
)

SILVER_TABLES = (
    DIM_PATIENTS,
    DIM_DIAGNOSES,
    DIM_PHYSICIANS,
    FACT_ADMISSIONS,
    FACT_BED_UTILIZATION,
)
GOLD_TABLES = (KPI_BED_UTILIZATION, KPI_ER_WAIT_TIMES, KPI_READMISSION_RISK)
