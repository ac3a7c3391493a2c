"""Tests for timestamp and JSON parsing. The malformed inputs are intentional."""

import json
import random
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from wardline.functions import strict_json
from wardline.functions.times import parse_event_time, whole_seconds_between


def evaluate(spark, texts, column) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(collect_rows(df.select("text", column.alias("result"))))


def test_parse_event_time_accepts_only_iso_8601(spark):
    timestamp = datetime(2025, 3, 4, 5, 6, 7)
    expected = {
        "2025-03-04T05:06:07": timestamp,
        "2025-03-04 05:06:07": timestamp,
        " 2025-03-04T05:06:07Z\n": timestamp,
        "2025-03-04T07:06:07+02:00": timestamp,
        "2025-03-04T00:06:07-0500": timestamp,
        "2025-03-04T05:06:07.123456789": timestamp.replace(microsecond=123456),
        "2025-03-04T05:06Z": timestamp.replace(second=0),
        "2025-03-04T06:06+01": timestamp.replace(second=0),
        "2025-03-04": datetime(2025, 3, 4),
    }
    out_of_range = ["2025-02-30T00:00:00", "2025-03-04T25:00:00", "0000-00-00T00:00:00"]
    not_iso = [
        "2025",
        "2025-3-4",
        "05:06:07",
        "04/03/2025 05:06",
        "2025-03-04T05:06:07 CET",
    ]
    expected |= dict.fromkeys([*out_of_range, *not_iso, "now", "None", "", None])
    assert evaluate(spark, expected, parse_event_time("text")) == expected


def test_fractional_seconds_are_dropped_before_subtracting_pre_epoch_timestamps(spark):
    start = F.lit("1969-12-31 23:59:58.9").cast("timestamp")
    seconds = whole_seconds_between(start, parse_event_time("text"))
    assert evaluate(spark, ["1970-01-01T00:00:01.1"], seconds) == {
        "1970-01-01T00:00:01.1": 3
    }


def parse_json_reference(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_mutations(original: str, count: int) -> set[str]:
    rng = random.Random(1)
    fragments = [*"{}[],:\"'\\ \t\n0-.ex/", "null", "NaN", "{}", ""]
    texts = {original[:end] for end in range(len(original) + 1)}
    while len(texts) < count:
        text = original
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randint(0, 2) :]
        texts.add(text)
    return texts


def test_fuzzed_object_validation_matches_python_json(spark):
    texts = generate_mutations(
        '{"a": "x\\n", "age": 41, "b": {"c": [1, 2.5]}, "d": [true, null]}', 20_000
    )
    texts |= {
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},"b": {}',
        '{}},"frame":{"c":{}',
        "[{}]",
    }
    schema = strict_json.record_type({"a": "string", "age": "int", "b": "string"})
    accepted = evaluate(
        spark, texts, F.size(strict_json.parse_as_array("text", schema)) == 1
    )
    assert accepted == {
        text: isinstance(parse_json_reference(text), dict) for text in texts
    }


def test_fuzzed_array_validation_matches_python_json(spark):
    def is_object_array(value):
        return isinstance(value, list) and all(
            isinstance(record, dict) for record in value
        )

    texts = generate_mutations(
        '[{"a": "x", "age": [1]}, {}, {"b": {"c": 1}}]', 10_000
    ) | {"[{}, null]"}
    arrays = strict_json.parse_as_array(
        "text", "array<struct<a: string, age: variant>>"
    )
    accepted = evaluate(spark, texts, F.exists(arrays, strict_json.holds_only_objects))
    assert accepted == {
        text: is_object_array(parse_json_reference(text)) for text in texts
    }


def test_json_type_returns_standard_type_names(spark):
    expected = {
        '"7"': "string",
        "7": "number",
        "1e400": "number",
        "0.5": "number",
        "true": "boolean",
        '{"a": 1, "a": 2}': "object",
        "[]": "array",
        "null": "null",
    }
    json_type = strict_json.json_type(F.schema_of_variant(F.parse_json("text")))
    assert evaluate(spark, expected, json_type) == expected
