"""Builders for small input tables. All names, ids and records are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import INPUT_TABLES
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, FEEDS, Feed
from wardline.schemas import TableSpec

START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def bronze_row(feed: Feed, load: float = 0, **payload) -> dict:
    """Build a bronze row with ``loaded_at`` set to ``load`` hours after ``START``."""
    return {
        **dict.fromkeys(feed.fields),
        **payload,
        "raw_json": json.dumps(payload),
        "loaded_at": START + timedelta(hours=load),
    }


def admission(
    event_id,
    patient_id,
    admitted_at,
    discharged_at=None,
    ward="ICU",
    load=0,
    **extra_fields,
) -> dict:
    fields = {
        "admit_timestamp": admitted_at,
        "discharge_ts": discharged_at,
        "ward": ward,
        **extra_fields,
    }
    return bronze_row(
        ADMISSIONS, load, event_id=event_id, patient_id=patient_id, **fields
    )


def bed_event(
    event_id, bed_id, status, timestamp, ward="ICU", load=0, **extra_fields
) -> dict:
    fields = {
        "status": status,
        "event_timestamp": timestamp,
        "ward": ward,
        **extra_fields,
    }
    return bronze_row(BED_EVENTS, load, event_id=event_id, bed_id=bed_id, **fields)


def diagnosis(event_id, patient_id, code, timestamp, load=0) -> dict:
    fields = {
        "diagnosis_code": code,
        "icd10_category": code and code[:3],
        "recorded_at": timestamp,
    }
    return bronze_row(
        DIAGNOSES, load, event_id=event_id, patient_id=patient_id, **fields
    )


def message(message_id: int, topic, value, key=None, load: float = 0) -> dict:
    return {
        "message_id": message_id,
        "topic": topic,
        "msg_key": key,
        "msg_value": value,
        "received_at": START + timedelta(hours=load),
    }


def export_file(file_id: int, feed: str, text) -> dict:
    written_at = START + timedelta(days=220, hours=file_id)
    return {
        "file_id": file_id,
        "feed": feed,
        "written_at": written_at,
        "file_text": text,
    }


def _to_arrow(spec: TableSpec, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(spec, rows))


def write_stream_file(folder: str | Path, spec: TableSpec, rows: list[dict]) -> None:
    """Write ``rows`` to a new Parquet file in a streaming source directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(spec, rows), Path(folder) / f"{uuid4().hex}.parquet")


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            _to_arrow(spec, tables.get(spec.name, [])), folder / f"{spec.name}.parquet"
        )
    return str(folder)


class _DirtyEventGenerator:
    """Generate random low-cardinality payloads so that ties, nulls and boundary values are common."""

    WARDS = ["Emergency"] * 6 + ["ICU"] * 3 + ["Café's", "emergency", "", None]
    CODES = ["A01.1", "A01.2", "B20", "C30.0", "D40.5", "E50.1", "z9", "", None]
    NAMES = [
        "Ann Oakley",
        "ann  oakley",
        "Ann Oakly",
        "An Oakly",
        "Ånn Oakley",
        "Bo Li",
        "",
        None,
    ]
    STATUSES = ["OCCUPIED"] * 5 + ["CLEANING", "AVAILABLE"] * 3 + ["occupied", None]
    UNREADABLE = [
        "unknown",
        "2025-02-30T00:00:00",
        "2025-03-04T25:00:00",
        "04/03/2025",
        "",
        None,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def patient(self) -> str | None:
        return self.pick(
            ["P00"] * 9 + [f"P{n:02}" for n in range(1, 16)] + [None, "", "None"]
        )

    def moment(self) -> datetime:
        return START + timedelta(
            days=self.pick([0, 0, 0, 1, 7, 30, 31, 32, 60, 62, 90, 91, 150, 180, 181]),
            hours=self.pick([0, 0, 0, 2, 4, 23.75]),
            minutes=self.pick([0, 0, 5, 10, 15]),
            microseconds=self.pick([0, 0, 0, 0, 1, 900_000]),
        )

    def text(self, timestamp: datetime) -> str | None:
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        offset_iso = timestamp.astimezone(timezone(timedelta(hours=-5))).isoformat()
        alt_formats = [
            naive_iso.replace("T", " "),
            f" {naive_iso}Z ",
            offset_iso,
            naive_iso[:10],
        ]
        return self.pick([naive_iso] * 12 + alt_formats + [self.pick(self.UNREADABLE)])

    def payload(self, feed: Feed, event_count: int) -> dict:
        timestamp = self.moment()
        code = self.pick(self.CODES)
        length_of_stay = timedelta(
            hours=self.pick([0, 2, 4, 4, 24, 24, 25, 48, 720, -2, 9000])
        )
        values = {
            "event_id": self.pick(
                [f"e{self.random.randrange(event_count * 2)}"] * 30 + [None]
            ),
            "patient_id": self.patient(),
            "patient_name": self.pick(self.NAMES),
            "age": self.pick([44, 44, 45, 45, 46, 65, 0, 999, None]),
            "gender": self.pick(["F", "F", "F", "M", None]),
            "ward": self.pick(self.WARDS),
            "discharge_ts": self.text(timestamp + length_of_stay),
            "diagnosis_code": code,
            "diagnosis_desc": self.pick(['it\'s "fine"\n', "🙂", ""]),
            "icd10_category": code and code.partition(".")[0],
            "physician_id": self.pick([f"D{n}" for n in range(10)] + [None]),
            "insurance_type": self.pick(["Public", "Public", "Private", None]),
            "bed_id": self.pick(["B0"] * 4 + ["B1", "B2", "B3", "B4", None]),
            "status": self.pick(self.STATUSES),
            feed.time_field: self.text(timestamp),
        }
        return {name: values[name] for name in feed.fields}


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small, dirty input tables, skewed so that one patient has a third of the rows.

    Duplicate event ids have unrelated payloads, and a message can predate its copy in bronze.
    """
    generator = _DirtyEventGenerator(seed)
    tables, messages, files = {}, [], []
    for feed, row_count in zip(FEEDS, (240, 480, 160)):
        payloads = iter(
            [generator.payload(feed, row_count) for _ in range(2 * row_count)]
        )
        load_hours = iter(
            [generator.random.randrange(40) * 120 for _ in range(2 * row_count)]
        )
        rows = [
            bronze_row(feed, next(load_hours), **next(payloads))
            for _ in range(row_count)
        ]
        tables[feed.bronze.name] = rows + rows[:5]
        for _ in range(row_count // 3):
            payload = next(payloads)
            message_args = (
                feed.topic,
                json.dumps(payload),
                payload[feed.key],
                next(load_hours),
            )
            messages.append(message(len(messages), *message_args))
        # The malformed payloads below are intentional.
        valid_json = json.dumps(
            [next(payloads) | {"extra": {"a": [1]}} for _ in range(9)], indent=2
        )
        for text in (
            valid_json,
            valid_json,
            valid_json[:-30],
            "[]",
            "",
            None,
            "{}",
            "[{}, 7]",
            '[{"age": "4"}]',
        ):
            files.append(export_file(len(files), feed.name, text))
        for value in (
            "{}",
            '{"age": 4.5}',
            '{"patient_id": 12}',
            "{'a': 1}",
            "[1]",
            " \n",
            None,
        ):
            messages.append(message(len(messages), feed.topic, value, load=4800))
    messages += [message(-1, None, "{}"), message(-2, "Hospital.Admissions", "{}")]
    known_codes = generator.CODES[:5]
    code_rows = [
        {"diagnosis_code": code, "diagnosis_desc": f"About {code}"}
        for code in known_codes
    ]
    return {
        **tables,
        "feed_messages": messages,
        "event_files": files,
        "diagnosis_codes": code_rows,
    }
