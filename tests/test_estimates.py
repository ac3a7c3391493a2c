"""Test that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import connect_duckdb, collect_rows
from tests.hospital import write_stream_file, message
from wardline.feeds import ADMISSIONS
from wardline.plans import estimates
from wardline.queries.estimates import approx_patients_served, approx_stay_percentiles
from wardline.queries.statements import load_statement
from wardline.schemas import FEED_MESSAGES
from wardline.streaming.live import HOT_KEYS, follow_hot_keys


@pytest.fixture(params=["samples", "awkward"])
def folder(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def by_group(rows) -> dict:
    return {row[:3]: row[3:] for row in rows}


def test_approx_patients_served_is_within_tolerance(spark, folder):
    exact = by_group(
        connect_duckdb(folder).sql(load_statement("exact_patients_served")).fetchall()
    )
    estimated = by_group(collect_rows(approx_patients_served(spark, folder)))
    assert estimated.keys() == exact.keys()
    for group, (row_count, patient_count) in exact.items():
        assert estimated[group] == (
            row_count,
            pytest.approx(patient_count, rel=0.05, abs=2),
        )


def test_daily_sketch_size_is_bounded_for_one_million_patients(spark):
    df = spark.range(1_000_000).selectExpr(
        "CAST(id AS string) AS patient_id",
        "'ICU' AS ward",
        "'2025-01-01' AS admit_timestamp",
        "'2025-01-02' AS event_timestamp",
    )
    sketches_df = estimates.daily_patient_sketches(df, df)
    assert sketches_df.agg(F.max(F.length("patients"))).first()[0] < 17_000
    grand_total = (
        estimates.patients_served(sketches_df).where("total_level = 3").first()
    )
    assert grand_total.approx_patients == pytest.approx(1_000_000, rel=0.05)


def test_approx_stay_percentiles_are_within_rank_tolerance(spark, folder):
    exact = by_group(
        connect_duckdb(folder).sql(load_statement("sorted_stay_lengths")).fetchall()
    )
    estimated = by_group(collect_rows(approx_stay_percentiles(spark, folder)))
    assert estimated.keys() == exact.keys()
    for group, (lengths,) in exact.items():
        stay_count, *percentiles = estimated[group]
        assert stay_count == len(lengths)
        rank_tolerance = 1 + stay_count // 1000
        for percent, value in zip((50, 90, 99), percentiles):
            index = math.ceil(percent * stay_count / 100) - 1
            assert (
                value
                in lengths[max(index - rank_tolerance, 0) : index + rank_tolerance + 1]
            )


def test_detects_hot_keys_across_restarts_with_bounded_state(warehouse):
    message_log = warehouse.table(FEED_MESSAGES)
    key_counts = Counter()
    for batch in range(4):
        keys = (
            [f"once-{batch}-{n}" for n in range(30_000)]
            + ["steady"] * 330
            + ["mild"] * 140
        )
        keys += ["early"] * 1_400 * (batch == 0) + ["late"] * 1_400 * (batch == 3)
        key_counts.update(keys)
        ignored_rows = [
            message(0, ADMISSIONS.topic, "{}"),
            message(0, "other", "{}", "steady"),
        ]
        rows = [message(0, ADMISSIONS.topic, None, key) for key in keys]
        write_stream_file(message_log.path, FEED_MESSAGES, rows + ignored_rows)
        follow_hot_keys(message_log.stream(), warehouse)

    total = key_counts.total()
    hot_keys = {row.msg_key: row for row in warehouse.read(HOT_KEYS).collect()}
    assert hot_keys.keys() == {"steady", "early", "late"}
    for key, row in hot_keys.items():
        assert row.topic_messages == total
        assert row.approx_messages == pytest.approx(key_counts[key], abs=0.005 * total)
    state_dir = Path(warehouse.checkpoint("hot_keys"), "state")
    assert max(file.stat().st_size for file in state_dir.rglob("*.delta")) < 100_000
