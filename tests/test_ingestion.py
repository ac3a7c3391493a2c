"""Tests for file publishing and bronze ingestion. Malformed payloads are intentional."""

import json
import threading
import time
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.failures import failing_after_writes
from tests.hospital import START, write_stream_file, export_file, create_df, message
from wardline.feeds import ADMISSIONS, BED_EVENTS, FEEDS
from wardline.jobs import daily
from wardline.jobs.publish import (
    PUBLISHED_MESSAGES,
    SKIPPED_FILES,
    publish,
    publish_pending,
    published_messages,
)
from wardline.plans import bronze, event_files
from wardline.queries.ingestion import publish_event_files
from wardline.queries.statements import load_statement
from wardline.schemas import (
    EVENT_FILES,
    FEED_MESSAGES,
    GOLD_TABLES,
    REJECTS,
    SILVER_TABLES,
)
from wardline.sources.exports import read_export_streams, restore_exports, split_by_feed
from wardline.sources.extract import Extract
from wardline.sources.messages import (
    read_folder_stream,
    from_kafka_records,
    to_kafka_records,
)
from wardline.streaming.ingest import ingest
from wardline.streaming.runner import run_stream


def admission_messages(spark, payloads):
    rows = [message(i, ADMISSIONS.topic, payload) for i, payload in enumerate(payloads)]
    return create_df(spark, FEED_MESSAGES, rows)


def test_parse_feed_applies_defaults_and_preserves_other_values(spark):
    expected = {
        "{}": ("", 0, None),
        '{"patient_name": null, "age": null, "ward": null}': ("", 0, None),
        ' {"patient_name":" O\'Hara \\u00e9","age":-1,"extra":[1]}\n': (
            " O'Hara é",
            -1,
            None,
        ),
        '{"patient_name": 12, "ward": {"b": 1, "a": [true]}}': (
            "12",
            0,
            '{"b":1,"a":[true]}',
        ),
        '{"ward": "A", "age": "x", "ward": "B", "age": 2147483647}': (
            "",
            2147483647,
            "B",
        ),
        '{"Ward": "A", "inner": {"ward": "B", "age": "x"}}': ("", 0, None),
    }
    parsed_df = bronze.parse_feed(admission_messages(spark, expected), ADMISSIONS)
    rows = parsed_df.select("raw_json", "patient_name", "age", "ward").collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_invalid_messages_get_expected_reject_reason(spark):
    invalid_ages = [
        '"41"',
        "41.0",
        "4e1",
        "2147483648",
        "true",
        "[41]",
        '""',
        '{"a": 1, "a": 2}',
    ]
    malformed = [
        "{bad",
        "[1]",
        "[{}]",
        "null",
        "7",
        "{'age': 1}",
        "{} {}",
        '{"a": NaN}',
        "\u00a0",
    ]
    expected = dict.fromkeys(
        [*malformed, *(f'{{"age": {age}}}' for age in invalid_ages)], "malformed"
    )
    expected |= dict.fromkeys([None, "", " \t\r\n"], "empty")
    rejects_df = bronze.select_rejects(
        bronze.classify_messages(admission_messages(spark, expected))
    )
    assert dict(rejects_df.select("msg_value", "reason").collect()) == expected


def test_topic_names_are_configurable(spark, warehouse, tmp_path):
    write_stream_file(
        tmp_path / "log",
        FEED_MESSAGES,
        [message(1, "beds", '{"age": "not checked here"}')],
    )
    write_stream_file(
        tmp_path / "log", FEED_MESSAGES, [message(2, BED_EVENTS.topic, "")]
    )
    feeds = [ADMISSIONS, replace(BED_EVENTS, topic="beds")]
    row_counts = ingest(
        read_folder_stream(spark, str(tmp_path / "log")), warehouse, feeds
    )
    assert row_counts == {"bronze_admissions": 0, "bronze_bed_events": 1, "rejects": 1}
    assert warehouse.read(REJECTS).first().reason == "unknown_topic"


@pytest.mark.parametrize("writes", [1, 3, 6])
def test_retried_batch_is_ingested_exactly_once(
    spark, warehouse, tmp_path, awkward, writes
):
    messages = awkward["feed_messages"]
    for batch in (messages[::2], messages[1::2]):
        write_stream_file(tmp_path / "log", FEED_MESSAGES, batch)
    stream_df = read_folder_stream(spark, str(tmp_path / "log"), max_bytes_per_batch=1)

    with failing_after_writes(writes), pytest.raises(StreamingQueryException):
        ingest(stream_df, warehouse)
    ingest(stream_df, warehouse)

    classified_df = bronze.classify_messages(create_df(spark, FEED_MESSAGES, messages))
    assert_same_rows(warehouse.read(REJECTS), bronze.select_rejects(classified_df))
    for feed in FEEDS:
        expected_df = bronze.deliveries(classified_df, feed).drop("message_id")
        assert_same_rows(warehouse.read(feed.bronze), expected_df)


def test_stream_survives_file_source_log_compaction(spark, warehouse, tmp_path):
    for i in range(12):
        write_stream_file(
            tmp_path / "100% of the log", FEED_MESSAGES, [message(i, None, None)]
        )
    stream_df = read_folder_stream(spark, f"{tmp_path}/100% of the log", 1)
    batch_sizes = []
    run_stream(
        stream_df,
        warehouse,
        "count",
        lambda batch_df, load: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [1] * 12


def test_ingestion_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    write_stream_file(
        tmp_path / "log", FEED_MESSAGES, [message(1, ADMISSIONS.topic, "{}")]
    )
    stream_df = read_folder_stream(spark, str(tmp_path / "log"))
    thread = threading.Thread(
        target=ingest, args=(stream_df, warehouse, FEEDS, "100 milliseconds")
    )
    thread.start()
    while thread.is_alive() and not spark.streams.active:
        time.sleep(0.05)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        warehouse.read(ADMISSIONS.bronze).selectExpr(
            "2L AS message_id",
            "'hospital.admissions' AS topic",
            "raw_json AS msg_value",
        ).write.mode("append").parquet(str(tmp_path / "log"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
        thread.join()
    assert warehouse.read(ADMISSIONS.bronze).count() == 2


def test_kafka_records_round_trip(spark):
    messages = [message(1, "t", '{"é": 1}', "k"), message(2, "t", None)]
    messages_df = create_df(spark, FEED_MESSAGES, messages)
    kafka_df = to_kafka_records(messages_df).selectExpr(
        "topic",
        "CAST(key AS binary) AS key",
        "CAST(value AS binary) AS value",
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "TIMESTAMP '2025-01-01' AS timestamp",
    )
    received_df = from_kafka_records(kafka_df)
    assert received_df.dtypes == messages_df.dtypes
    assert_same_rows(received_df.drop("message_id"), messages_df.drop("message_id"))


@pytest.mark.parametrize("data", ["samples", "awkward"])
def test_published_messages_preserve_full_record_payload(
    spark, samples, awkward_dir, data
):
    data_dir = awkward_dir if data == "awkward" else str(samples / "sf0.01")

    def normalize_payloads(rows):
        payloads = (json.loads(row[5], parse_float=Decimal) for row in rows)
        serialized = (
            json.dumps(payload, sort_keys=True, default=repr) for payload in payloads
        )
        return [(*row[:5], text) for row, text in zip(rows, serialized)]

    expected = (
        connect_duckdb(data_dir).sql(load_statement("published_messages")).fetchall()
    )
    assert_same_rows(
        normalize_payloads(collect_rows(publish_event_files(spark, data_dir))),
        normalize_payloads(expected),
    )


def test_numeric_literals_are_preserved_by_publishing_and_parsing(spark, warehouse):
    values = [
        "12345678.5",
        "0.12345678901234567890123",
        "1e400",
        "-1.50E-7",
        '[1.10,{"a":2e0}]',
    ]
    ward_json = r'"a \" 1.5, \\"'
    records = [
        f'{{"ward": {ward_json}, "age": 7, "patient_id": {value}\n}}'
        for value in values
    ]
    contents = [
        f'[{", ".join(records)}, {{"age": 63.0}}]',
        '[{"a": 01.5}]',
        '[{"a": 1.5, 2.5}]',
    ]
    exports = [
        export_file(file_id, "admissions", text)
        for file_id, text in enumerate(contents)
    ]
    files_df = create_df(spark, EVENT_FILES, exports)
    expected = [(value, json.loads(ward_json), 7) for value in values]

    records_df = event_files.parse_records(files_df, ADMISSIONS)
    assert_same_rows(
        records_df.select("patient_id", "ward", "age"), [*expected, (None, None, None)]
    )
    publish(files_df, warehouse, "monday")
    messages_df = warehouse.read(PUBLISHED_MESSAGES)
    assert {row.msg_key for row in messages_df.collect()} == {*values, None}
    bronze_df = bronze.parse_feed(messages_df, ADMISSIONS)
    assert_same_rows(bronze_df.select("patient_id", "ward", "age"), expected)
    rejects_df = bronze.select_rejects(bronze.classify_messages(messages_df))
    assert_same_rows(rejects_df.select("msg_value"), [('{"age":63.0}',)])


def test_publishing_reports_messages_per_topic_and_skipped_files(spark, warehouse):
    contents = [
        '[{"age": 63.0}, {}]',
        None,
        " ",
        '[{"a": 1}, {"a"',
        "null",
        "[{}, null]",
    ]
    files = [
        export_file(file_id, "admissions", text)
        for file_id, text in enumerate(contents)
    ]
    files += [export_file(8, "bed_events", "[{}]"), export_file(9, "meals", "[{}]")]

    topic_counts = publish(
        create_df(spark, EVENT_FILES, files), warehouse, "monday", [ADMISSIONS]
    )

    assert topic_counts == {"hospital.admissions": 2}
    payloads_df = warehouse.read(PUBLISHED_MESSAGES).select("msg_value")
    assert_same_rows(payloads_df, [('{"age":63.0}',), ("{}",)])
    assert dict(
        warehouse.read(SKIPPED_FILES).select("file_id", "verdict").collect()
    ) == {
        1: "missing",
        2: "blank",
        3: "malformed",
        4: "not_records",
        5: "not_records",
        9: "unknown_feed",
    }


def test_publish_pending_processes_each_feed_without_duplicates(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "admissions.json").write_text("[{}, {}]")
    (export_dir / "bed_events-1.json").write_text("[{}]")
    streams = read_export_streams(spark, str(export_dir))

    assert publish_pending({ADMISSIONS: streams[ADMISSIONS]}, warehouse) == {
        "hospital.admissions": 2
    }
    (export_dir / "bed_events-2.json").write_text("[{}]")
    assert list(publish_pending(streams, warehouse).values()) == [0, 2, 0]
    assert warehouse.read(PUBLISHED_MESSAGES).count() == 4


def test_restored_exports_match_archive_byte_for_byte(spark, tmp_path):
    contents = {1: '[\r\n  {"ward": "Café 🙂"}\n]', 2: "", 3: None}
    archive = [
        export_file(file_id, "diagnoses", text) for file_id, text in contents.items()
    ]
    output_dir = tmp_path / "restored exports"
    restore_exports(create_df(spark, EVENT_FILES, archive), str(output_dir))
    restored = {
        path.name: path.read_bytes().decode() for path in Path(output_dir).iterdir()
    }
    assert restored == {"diagnoses-1.json": contents[1], "diagnoses-2.json": ""}


def run_daily(spark, warehouse, data_dir):
    extract = Extract(spark, data_dir)
    file_streams = split_by_feed(extract.stream(EVENT_FILES))
    message_streams = {
        "log": extract.stream(FEED_MESSAGES),
        "published": published_messages(warehouse),
    }
    return daily.run_daily(
        warehouse, file_streams, message_streams, START, retry_delay=timedelta(0)
    )


def test_daily_run_is_idempotent(spark, warehouse, awkward_dir):
    first_run = run_daily(spark, warehouse, awkward_dir)
    snapshots = {
        spec: collect_rows(warehouse.read(spec)) for spec in SILVER_TABLES + GOLD_TABLES
    }
    second_run = run_daily(spark, warehouse, awkward_dir)

    assert first_run["silver"] | first_run["gold"] == {
        spec.name: len(snapshots[spec]) for spec in snapshots
    }
    assert all(first_run["publish"].values()) and all(first_run["ingest"].values())
    assert not any(second_run["publish"].values()) and not any(
        second_run["ingest"].values()
    )
    for spec, rows in snapshots.items():
        assert_same_rows(warehouse.read(spec), rows)


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_stage_is_retried_once_and_blocks_downstream_stages(
    spark, warehouse, empty_dir, monkeypatch, failures
):
    calls = []

    def flaky_refresh_silver(*args):
        calls.append("silver")
        if len(calls) <= failures:
            raise OSError("storage is away")

    monkeypatch.setattr(daily, "refresh_silver", flaky_refresh_silver)
    monkeypatch.setattr(daily, "refresh_gold", lambda *args: calls.append("gold"))
    if failures == 1:
        run_daily(spark, warehouse, empty_dir)
        assert calls == ["silver", "silver", "gold"]
    else:
        with pytest.raises(OSError):
            run_daily(spark, warehouse, empty_dir)
        assert calls == ["silver", "silver"]
