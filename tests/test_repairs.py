"""Tests for replaying rejects and repairing bronze rows. Malformed payloads are intentional."""

import pytest

from tests.comparing import assert_same_rows
from tests.hospital import admission, create_df, message, write_extract
from wardline.feeds import ADMISSIONS
from wardline.jobs.repair import repair_bronze, read_repair_log, replay_rejects
from wardline.schemas import FEED_MESSAGES, REJECTS
from wardline.sources.extract import Extract
from wardline.streaming.ingest import land


def test_replay_recovers_only_unambiguous_messages_and_is_idempotent(spark, warehouse):
    topic = ADMISSIONS.topic
    recoverable = {
        (" Hospital.Admissions", '{"ward": "O\'Hara"}'): '{"ward": "O\'Hara"}',
        (f"{topic}.retry", "{}"): "{}",
        (topic, "{'ward': 'ICU', 'age': '7'}"): '{"ward": "ICU", "age": 7}',
        (topic, '{"age" : "41"}'): '{"age" : 41}',
    }
    unrecoverable = [
        ("hospital.meals", "{}"),
        (None, "{}"),
        (topic, '{"ward": "IC'),
        (topic, r"{'ward': 'O\'Hara'}"),
        (topic, '{"age": 41.5}'),
        (topic, '{"age": "41", "child": {"age": "9"}}'),
        (topic, None),
    ]
    messages = [
        message(i, *fields) for i, fields in enumerate([*recoverable, *unrecoverable])
    ]
    land(create_df(spark, FEED_MESSAGES, messages), warehouse, "monday")

    assert replay_rejects(warehouse)["bronze_admissions"] == len(recoverable)
    assert not any(replay_rejects(warehouse).values())
    replayed_df = warehouse.read(ADMISSIONS.bronze).select("raw_json")
    assert_same_rows(replayed_df, zip(recoverable.values()))
    assert warehouse.read(REJECTS).count() == len(messages)


def test_repair_restores_columns_from_payload_unless_malformed(
    spark, warehouse, tmp_path
):
    corrupted_fields = {"patient_name": "None", "age": None, "ward": "None"}
    rows = [
        admission("s1", "None", None, ward=None) | corrupted_fields,
        admission("s2", "P2", None)
        | corrupted_fields
        | {"raw_json": '{"event_id": "s2", "wa'},
    ]
    source = Extract(spark, write_extract(tmp_path / "old", bronze_admissions=rows))

    assert repair_bronze(source, warehouse)["bronze_admissions"] == 2
    assert not any(repair_bronze(source, warehouse).values())
    assert_same_rows(
        warehouse.read(ADMISSIONS.bronze).select("patient_id", *corrupted_fields),
        [("None", "", 0, None), ("P2", "None", None, "None")],
    )
    assert_same_rows(
        read_repair_log(warehouse).select("column_name"), zip(corrupted_fields)
    )


def test_repair_rejects_target_warehouse_with_existing_bronze_rows(spark, warehouse):
    land(
        create_df(spark, FEED_MESSAGES, [message(1, ADMISSIONS.topic, "{}")]),
        warehouse,
        "monday",
    )
    with pytest.raises(ValueError, match="new warehouse"):
        repair_bronze(warehouse, warehouse)
