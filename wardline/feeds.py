"""Schemas, topics, keys and special values for the three hospital feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from wardline.schemas import TableSpec, table_spec

# Ward name and bed statuses used by the reports, compared by exact string match.
EMERGENCY = "Emergency"
OCCUPIED = "OCCUPIED"
AVAILABLE = "AVAILABLE"
CLEANING = "CLEANING"

# Written in place of null by loaders that convert missing values to strings.
NULL_STRING = "None"

# Placeholder IDs shared by many different patients.
PLACEHOLDER_PATIENT_IDS = ("PT00000", NULL_STRING, "")


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of the feed for one event type.

    Attributes:
        name: The feed name used in export files, tables and the CLI.
        topic: The message topic for the feed.
        key: The field used as the message key.
        time_field: The field containing the event time as an ISO 8601 string.
        fields: The declared payload fields and their SQL types, in column order.
        defaults: Default values for missing or null fields. Other fields default to null.
    """

    name: str
    topic: str
    key: str
    time_field: str
    fields: Mapping[str, str]
    defaults: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def bronze(self) -> TableSpec:
        """The bronze table spec: one row per delivery, with the raw payload and load timestamp."""
        return table_spec(
            f"bronze_{self.name}",
            **self.fields,
            raw_json="string",
            loaded_at="timestamp",
        )


ADMISSIONS = Feed(
    name="admissions",
    topic="hospital.admissions",
    key="patient_id",
    time_field="admit_timestamp",
    fields={
        "event_id": "string",
        "patient_id": "string",
        "patient_name": "string",
        "age": "int",
        "gender": "string",
        "ward": "string",
        "admit_timestamp": "string",
        "discharge_ts": "string",
        "diagnosis_code": "string",
        "physician_id": "string",
        "insurance_type": "string",
    },
    defaults={"patient_name": "", "age": 0},
)

BED_EVENTS = Feed(
    name="bed_events",
    topic="hospital.bed_events",
    key="bed_id",
    time_field="event_timestamp",
    fields={
        "event_id": "string",
        "bed_id": "string",
        "ward": "string",
        "status": "string",
        "patient_id": "string",
        "event_timestamp": "string",
    },
)

DIAGNOSES = Feed(
    name="diagnoses",
    topic="hospital.diagnoses",
    key="patient_id",
    time_field="recorded_at",
    fields={
        "event_id": "string",
        "patient_id": "string",
        "diagnosis_code": "string",
        "diagnosis_desc": "string",
        "icd10_category": "string",
        "recorded_at": "string",
    },
    defaults={"diagnosis_desc": ""},
)

FEEDS = (ADMISSIONS, BED_EVENTS, DIAGNOSES)
