"""Tests that incremental tables match a full rebuild regardless of order, batching or failures."""

import random
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.failures import SimulatedFailure, failing_after_writes
from tests.hospital import START, write_stream_file, admission, bed_event, create_df
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES
from wardline.incremental import dimensions, facts, kpis, views
from wardline.models import length_of_stay
from wardline.plans import gold, silver
from wardline.queries.statements import load_statement
from wardline.streaming import live

STATEMENTS = {
    facts.LIVE_STAYS: "fact_admissions",
    facts.LIVE_BED_EVENTS: "fact_bed_utilization",
    views.BED_UTILIZATION.table: "kpi_bed_utilization",
    views.ER_WAIT_TIMES.table: "kpi_er_wait_times",
    views.ARRIVAL_WINDOWS.table: "live_arrival_windows",
    views.BED_ASSIGNMENTS.table: "live_bed_assignment",
    views.BED_BURSTS.table: "live_bed_bursts",
    views.OVERDUE_CLEANINGS.table: "live_cleaning_overdue",
    kpis.BED_KPI_BY_DAY: "kpi_bed_utilization",
    kpis.LIVE_READMISSION_KPI: "kpi_readmission_risk",
}
REPORTS = (*views.VIEWS, *kpis.REPORTS)


def shuffled_batches(rows: list, seed: int) -> list[list]:
    """Shuffle rows into batches of decreasing size, so later ones recompute only part of a table."""
    rows = random.Random(seed).sample(rows, len(rows))
    return [rows[60:], rows[12:60], rows[3:12], rows[:3]]


def assert_matches_sql(actual_df, data_dir, statement_name):
    expected = connect_duckdb(data_dir).sql(load_statement(statement_name))
    assert_same_rows(actual_df.select(*expected.columns), expected.fetchall())


def ingest_and_refresh(warehouse, view_list, rows_by_feed: dict):
    for feed, rows in rows_by_feed.items():
        write_stream_file(warehouse.table(feed.bronze).path, feed.bronze, rows)
    resume_streams(warehouse, view_list, rows_by_feed)


def resume_streams(warehouse, view_list, feeds):
    streams = {feed: warehouse.table(feed.bronze).stream() for feed in feeds}
    live.stream_fact_tables(streams, warehouse, view_list)


@pytest.mark.parametrize("seed, failures", [(1, [4, 5, 20, 12]), (2, [1, 30, 8, 3])])
def test_views_match_sql_after_out_of_order_batches_and_failures(
    warehouse, awkward, awkward_dir, seed, failures
):
    feeds = (ADMISSIONS, BED_EVENTS)
    batches = zip(
        *(shuffled_batches(awkward[feed.bronze.name], seed) for feed in feeds)
    )
    for feed_batches, writes in zip(batches, failures):
        expect_failure = pytest.raises(StreamingQueryException, match="Interrupt")
        with failing_after_writes(writes), expect_failure:
            ingest_and_refresh(warehouse, REPORTS, dict(zip(feeds, feed_batches)))
        resume_streams(warehouse, REPORTS, feeds)

    for spec, name in STATEMENTS.items():
        assert_matches_sql(warehouse.read(spec), awkward_dir, name)
    flag_rows = (
        connect_duckdb(awkward_dir).sql(load_statement("readmission_flags")).fetchall()
    )
    alerts_df = warehouse.read(views.READMISSION_ALERTS.table).drop("month")
    assert_same_rows(alerts_df, [row[:-1] for row in flag_rows if row[-1]])


def test_streaming_predictions_match_batch_predictions(
    spark, warehouse, awkward, tmp_path
):
    bronze_rows = awkward["bronze_admissions"]
    stays_df = silver.full_stays(create_df(spark, ADMISSIONS.bronze, bronze_rows))
    model = length_of_stay.train(
        stays_df, str(tmp_path / "model"), START + timedelta(days=99)
    ).model
    for rows in shuffled_batches(bronze_rows, 5):
        ingest_and_refresh(
            warehouse, [views.expected_discharges(model)], {ADMISSIONS: rows}
        )
    streamed_df = warehouse.read(views.EXPECTED_DISCHARGES).drop("month")
    assert_same_rows(streamed_df, length_of_stay.expected_discharges(model, stays_df))


def timestamp_at(minutes: float) -> str:
    """Return an ISO timestamp offset by `minutes` from the January/February 2025 boundary."""
    return (datetime(2025, 2, 1) + timedelta(minutes=minutes)).isoformat()


def read_view_rows(warehouse, view, *columns):
    return sorted(
        collect_rows(warehouse.table(view.table).read_or_empty().select(*columns))
    )


def test_late_event_merges_bursts_and_earlier_duplicate_splits_them(warehouse):
    def process_batch(*events):
        ingest_and_refresh(warehouse, [views.BED_BURSTS], {BED_EVENTS: list(events)})
        return read_view_rows(warehouse, views.BED_BURSTS, "bed_id", "event_count")

    long_series = [
        bed_event(f"a{i}", "B1", "OCCUPIED", timestamp_at(5 * i))
        for i in range(-9, 6)
        if i
    ]
    short_series = [
        bed_event(f"b{i}", "B2", "OCCUPIED", timestamp_at(5 * i)) for i in range(-4, 0)
    ]
    assert process_batch(*long_series, *short_series) == [("B1", 5), ("B1", 9)]
    late_events = [
        bed_event(bed_id, bed_id, "CLEANING", timestamp_at(0), load=9)
        for bed_id in ("B1", "B2")
    ]
    assert process_batch(*late_events) == [("B1", 15), ("B2", 5)]
    earlier_duplicates = [
        bed_event(event_id, "B3", "CLEANING", timestamp_at(0), load=1)
        for event_id in ("B1", "B2")
    ]
    assert process_batch(*earlier_duplicates) == [("B1", 5), ("B1", 9)]


def test_overdue_cleaning_alert_fires_on_timeout_and_late_events_update_and_retract_it(
    warehouse,
):
    def process_event(*event_args, load):
        ingest_and_refresh(
            warehouse,
            [views.OVERDUE_CLEANINGS],
            {BED_EVENTS: [bed_event(*event_args, load=load)]},
        )
        return read_view_rows(
            warehouse, views.OVERDUE_CLEANINGS, "event_id", "next_event_ts"
        )

    assert process_event("c", "B1", "CLEANING", "2025-01-01T00:00:00", load=0) == []
    assert process_event("x", "B2", "OCCUPIED", "2025-01-01T01:00:00", load=2) == []
    assert process_event("x", "B2", "OCCUPIED", "2025-01-01T01:00:00", load=2.01) == [
        ("c", None)
    ]
    assert process_event("d", "B1", "OCCUPIED", "2025-03-01", load=1500) == [
        ("c", datetime(2025, 3, 1))
    ]
    assert process_event("e", "B1", "AVAILABLE", "2025-01-01T02:00:00", load=1501) == []


def test_future_dated_event_marks_cleaning_overdue_before_timeout(warehouse):
    for event_args in (
        ("c", "B1", "CLEANING", timestamp_at(-30)),
        ("d", "B1", "AVAILABLE", timestamp_at(600)),
    ):
        ingest_and_refresh(
            warehouse, [views.OVERDUE_CLEANINGS], {BED_EVENTS: [bed_event(*event_args)]}
        )
    assert read_view_rows(warehouse, views.OVERDUE_CLEANINGS, "event_id") == [("c",)]


def test_bed_assignment_join_handles_either_side_arriving_first(warehouse):
    def process_batch(admissions, bed_events):
        ingest_and_refresh(
            warehouse,
            [views.BED_ASSIGNMENTS],
            {ADMISSIONS: admissions, BED_EVENTS: bed_events},
        )
        return read_view_rows(warehouse, views.BED_ASSIGNMENTS, "event_id", "bed_id")

    def make_occupied_events(patient_id, bed_id, minutes):
        return [
            bed_event(
                bed_id, bed_id, "OCCUPIED", timestamp_at(minutes), patient_id=patient_id
            )
        ]

    assert process_batch(
        [admission("s1", "P1", timestamp_at(-60))], make_occupied_events("P2", "B2", 30)
    ) == [("s1", None)]
    assert process_batch([], make_occupied_events("P1", "B1", 180)) == [("s1", "B1")]
    assert process_batch([admission("s2", "P2", timestamp_at(-1))], []) == [
        ("s1", "B1"),
        ("s2", "B2"),
    ]


def test_late_stay_retracts_alert_and_seeded_history_emits_no_alerts(spark, warehouse):
    def process_batch(*stays):
        ingest_and_refresh(
            warehouse, [views.READMISSION_ALERTS], {ADMISSIONS: list(stays)}
        )
        return read_view_rows(warehouse, views.READMISSION_ALERTS, "event_id")

    history = [
        admission(f"h{day}", "P1", f"2025-01-0{day}", "2025-01-09", load=5)
        for day in (1, 2)
    ]
    for _ in range(2):
        views.seed_stay_history(create_df(spark, ADMISSIONS.bronze, history), warehouse)
    earlier_duplicate = admission("h2", "P1", "2025-01-02", "2025-01-09", load=1)
    assert process_batch(admission("new", "P1", "2025-02-05"), earlier_duplicate) == [
        ("new",)
    ]
    assert process_batch(admission("open", "P1", "2025-01-20")) == [("open",)]


def test_extreme_sentinel_dates_do_not_fail_stream(warehouse):
    timestamps = [
        "0001-01-01T00:00:00+02:00",
        "1582-10-10",
        "9999-12-31T23:59:59-05:00",
    ]
    for batch_id in range(2):
        stays = [
            admission(f"{batch_id}-{ts}", "P1", ts, ts, "Emergency")
            for ts in timestamps
        ]
        events = [
            bed_event(f"{batch_id}-{ts}", "B1", "CLEANING", ts) for ts in timestamps
        ]
        ingest_and_refresh(warehouse, REPORTS, {ADMISSIONS: stays, BED_EVENTS: events})
    assert (
        read_view_rows(warehouse, views.ER_WAIT_TIMES, "er_admission_count")
        == [(2,)] * 3
    )
    assert read_view_rows(warehouse, views.ARRIVAL_WINDOWS, "admissions") == [(2,)] * 9
    expected_overdue = [(f"1-{ts}",) for ts in timestamps[:2]]
    assert (
        read_view_rows(warehouse, views.OVERDUE_CLEANINGS, "event_id")
        == expected_overdue
    )


def test_new_view_is_backfilled_from_existing_facts(warehouse):
    ingest_and_refresh(
        warehouse,
        [],
        {ADMISSIONS: [admission("s1", "P1", "2025-01-01", ward="Emergency")]},
    )
    next_batch = [admission("s2", "P2", "2025-03-01", ward="Emergency")]
    ingest_and_refresh(warehouse, [views.ER_WAIT_TIMES], {ADMISSIONS: next_batch})
    assert len(read_view_rows(warehouse, views.ER_WAIT_TIMES, "report_date")) == 2


def test_new_view_is_backfilled_after_failed_first_write(warehouse):
    def create_table_and_fail(batch, stays):
        warehouse.table(views.ER_WAIT_TIMES.table).create()
        raise SimulatedFailure

    ingest_and_refresh(
        warehouse,
        [],
        {ADMISSIONS: [admission("s1", "P1", "2025-01-01", ward="Emergency")]},
    )
    next_batch = {ADMISSIONS: [admission("s2", "P2", "2025-03-01", ward="Emergency")]}
    with pytest.raises(StreamingQueryException):
        ingest_and_refresh(
            warehouse,
            [replace(views.ER_WAIT_TIMES, compute=create_table_and_fail)],
            next_batch,
        )
    resume_streams(warehouse, [views.ER_WAIT_TIMES], next_batch)
    assert len(read_view_rows(warehouse, views.ER_WAIT_TIMES, "report_date")) == 2


def test_stream_reads_only_committed_loads(spark, warehouse):
    bronze_table = warehouse.table(ADMISSIONS.bronze)
    store = facts.FactStore(warehouse, ADMISSIONS)
    admissions_df = create_df(
        spark, bronze_table.spec, [admission("s1", "P1", "2025-01-01")]
    )
    with failing_after_writes(1), pytest.raises(SimulatedFailure):
        bronze_table.append_once(admissions_df, "monday")
    resume_streams(warehouse, [], [ADMISSIONS])
    assert store.facts.read().isEmpty()

    bronze_table.append_once(admissions_df, "monday")
    resume_streams(warehouse, [], [ADMISSIONS])
    assert_same_rows(store.facts.read().select("event_id"), [("s1",)])


def test_deleted_input_file_fails_stream_on_restart(warehouse):
    with failing_after_writes(0), pytest.raises(StreamingQueryException):
        ingest_and_refresh(
            warehouse, [], {ADMISSIONS: [admission("s1", "P1", "2025-01-01")]}
        )
    (input_file,) = Path(warehouse.table(ADMISSIONS.bronze).path).iterdir()
    input_file.unlink()
    with pytest.raises(StreamingQueryException, match="does not exist"):
        resume_streams(warehouse, [], [ADMISSIONS])


def test_facts_match_full_rebuild_after_interrupted_compaction(
    spark, warehouse, awkward
):
    rows = awkward["bronze_admissions"]

    def restate_batch(batch_id):
        batch_df = create_df(spark, ADMISSIONS.bronze, rows[batch_id::8])
        kpis.restate_readmissions(
            batch_df, warehouse, warehouse.load("restate", f"load{batch_id}")
        )

    for batch_id in range(8):
        if batch_id == 6:
            for writes in (1, 3):
                with failing_after_writes(writes), pytest.raises(SimulatedFailure):
                    restate_batch(batch_id)
        restate_batch(batch_id)

    assert len(facts.FactStore(warehouse, ADMISSIONS).facts.runs()) == 3
    rebuilt_df = silver.fact_admissions(create_df(spark, ADMISSIONS.bronze, rows))
    assert_same_rows(
        warehouse.read(facts.LIVE_STAYS).select(*rebuilt_df.columns), rebuilt_df
    )
    assert_same_rows(
        warehouse.read(kpis.LIVE_READMISSION_KPI), gold.kpi_readmission_risk(rebuilt_df)
    )


def test_patient_upsert_writes_only_changed_rows(spark, warehouse):
    def upsert_and_list_files(num_patients, day):
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in ADMISSIONS.bronze.columns.items()
        }
        overrides = {
            "patient_id": F.col("id").cast("string"),
            "admit_timestamp": F.lit(day),
        }
        admissions_df = spark.range(num_patients).withColumns(null_columns | overrides)
        dimensions.upsert_patients(
            admissions_df, warehouse, warehouse.load("merge", day), START
        )
        return set(Path(warehouse.root).rglob("*.parquet"))

    files_before = upsert_and_list_files(100_000, "2025-01-01")
    files_after = upsert_and_list_files(100, "2025-01-02")
    rows_written = {"table": 0, "journal": 0}
    for file in files_after - files_before:
        destination = "journal" if "journal" in file.parts else "table"
        rows_written[destination] += pq.read_metadata(file).num_rows
    assert files_before < files_after and rows_written == {"table": 100, "journal": 300}
    daily_counts_df = (
        dimensions.PATIENTS.read(warehouse).groupBy("admit_timestamp").count()
    )
    assert_same_rows(daily_counts_df, [("2025-01-01", 99_900), ("2025-01-02", 100)])


def test_fact_table_rejects_writes_from_second_job(spark, warehouse):
    stays = [admission("s1", "P1", "2025-01-01")]
    ingest_and_refresh(warehouse, [], {ADMISSIONS: stays})
    with pytest.raises(RuntimeError, match="kept by the job"):
        load = warehouse.load("nightly", "monday")
        facts.add_new_stays(create_df(spark, ADMISSIONS.bronze, stays), warehouse, load)


def test_view_with_missing_source_stream_raises(warehouse):
    with pytest.raises(ValueError, match="bed_events"):
        ingest_and_refresh(warehouse, [views.BED_ASSIGNMENTS], {ADMISSIONS: []})


@pytest.mark.parametrize(
    "job, feed, dimension, name",
    [
        (live.follow_bed_board, BED_EVENTS, dimensions.BED_BOARD, "live_bed_board"),
        (live.follow_diagnoses, DIAGNOSES, dimensions.DIAGNOSES, "dim_diagnoses"),
    ],
)
def test_dimensions_match_sql_after_out_of_order_batches_and_failures(
    warehouse, awkward, awkward_dir, job, feed, dimension, name
):
    source = warehouse.table(feed.bronze)
    for rows, writes in zip(
        shuffled_batches(awkward[feed.bronze.name], 3), [1, 4, 3, 2]
    ):
        write_stream_file(source.path, feed.bronze, rows)
        with failing_after_writes(writes), suppress(StreamingQueryException):
            job(source.stream(), warehouse)
        job(source.stream(), warehouse)
    assert_matches_sql(dimension.read(warehouse), awkward_dir, name)


def test_merging_admissions_is_idempotent(spark, warehouse, awkward):
    admissions_df = create_df(spark, ADMISSIONS.bronze, awkward["bronze_admissions"])
    first_load, second_load = (
        warehouse.load("merge", day) for day in ("monday", "tuesday")
    )
    assert facts.add_new_stays(admissions_df, warehouse, first_load) > 0
    assert (
        dimensions.upsert_patients(admissions_df, warehouse, first_load, START).count()
        > 0
    )

    assert facts.add_new_stays(admissions_df, warehouse, second_load) == 0
    next_day = START + timedelta(days=1)
    assert (
        dimensions.upsert_patients(
            admissions_df, warehouse, second_load, next_day
        ).count()
        == 0
    )


def test_restated_kpi_matches_full_rebuild_after_failures_and_replays(
    spark, warehouse, awkward, awkward_dir
):
    batches = shuffled_batches(awkward["bronze_admissions"], 4)

    def restate_batch(batch_id):
        batch_df = create_df(spark, ADMISSIONS.bronze, batches[batch_id])
        kpis.restate_readmissions(
            batch_df, warehouse, warehouse.load("restate", f"load{batch_id}")
        )

    for batch_id, writes in enumerate([4, 10, 5, 2]):
        with failing_after_writes(writes), suppress(SimulatedFailure):
            restate_batch(batch_id)
        restate_batch(batch_id)
    restate_batch(1)
    kpi_df = warehouse.read(kpis.LIVE_READMISSION_KPI)
    assert_matches_sql(kpi_df, awkward_dir, "kpi_readmission_risk")


def test_backfill_rewrites_only_affected_partitions(spark, warehouse):
    def backfill(load_id, *events):
        events_df = create_df(spark, BED_EVENTS.bronze, list(events))
        return kpis.backfill_bed_kpi(
            events_df, warehouse, warehouse.load("backfill", load_id)
        )

    def list_partition_files(pattern):
        return set(Path(warehouse.table(kpis.BED_KPI_BY_DAY).path).glob(f"{pattern}/*"))

    initial_events = [
        bed_event(f"e{day}", "B1", "OCCUPIED", f"2025-01-0{day}") for day in (1, 2)
    ]
    new_events = [
        bed_event("late", "B2", "CLEANING", "2025-01-02"),
        bed_event("undated", "B2", "", None),
    ]
    backfill("monday", *initial_events)
    first_day_files = list_partition_files("report_date=2025-01-01")

    assert backfill("tuesday", initial_events[0], *new_events) == {
        date(2025, 1, 2),
        None,
    }
    assert (
        first_day_files
        and list_partition_files("report_date=2025-01-01") == first_day_files
    )
    all_files = list_partition_files("*")
    assert backfill("wednesday", *new_events) == set()
    assert list_partition_files("*") == all_files
