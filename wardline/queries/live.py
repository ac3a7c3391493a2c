"""Queries that run a streaming job over all available input and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import ADMISSIONS, BED_EVENTS
from wardline.incremental import views
from wardline.incremental.dimensions import BED_BOARD
from wardline.incremental.facts import FactStore
from wardline.models import length_of_stay
from wardline.plans.bronze import parse_feed
from wardline.queries.inputs import TEST_PERIOD_START, QueryInputs
from wardline.schemas import FACT_BED_UTILIZATION, FEED_MESSAGES
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import Warehouse
from wardline.streaming.live import (
    FEED_HEALTH,
    follow_bed_board,
    stream_fact_tables,
    follow_feed_health,
)


def _read_view(warehouse: Warehouse, view: views.View) -> DataFrame:
    return warehouse.table(view.table).read_or_empty().drop(*view.table.partition_by)


def _stream_view_from_bronze(inputs: QueryInputs, view: views.View) -> DataFrame:
    warehouse = inputs.new_warehouse()
    stream_fact_tables(
        {feed: inputs.stream(feed.bronze) for feed in view.feeds}, warehouse, [view]
    )
    return _read_view(warehouse, view)


def _stream_view_from_messages(
    inputs: QueryInputs, warehouse: Warehouse, view: views.View
) -> DataFrame:
    messages = inputs.stream(FEED_MESSAGES)
    stream_fact_tables(
        {feed: parse_feed(messages, feed) for feed in view.feeds}, warehouse, [view]
    )
    return _read_view(warehouse, view)


def live_bed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows into the bed fact table, deduplicating across micro-batches."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    stream_fact_tables({BED_EVENTS: inputs.stream(BED_EVENTS.bronze)}, warehouse)
    return (
        FactStore(warehouse, BED_EVENTS)
        .facts.read()
        .select(*FACT_BED_UTILIZATION.columns)
    )


def live_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the bed utilization KPI from the message stream."""
    inputs = QueryInputs(spark, data_dir)
    return _stream_view_from_messages(
        inputs, inputs.new_warehouse(), views.BED_UTILIZATION
    )


def live_er_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily ER length-of-stay KPI from the message stream."""
    inputs = QueryInputs(spark, data_dir)
    return _stream_view_from_messages(
        inputs, inputs.new_warehouse(), views.ER_WAIT_TIMES
    )


def live_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readmissions in the admission stream, also checking against stored history."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    views.seed_stay_history(inputs.bronze(ADMISSIONS), warehouse)
    return _stream_view_from_messages(inputs, warehouse, views.READMISSION_ALERTS)


def live_expected_discharges(
    spark: SparkSession, data_dir: str, *, split_at: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Predict discharge times for streamed admissions with a model trained on bronze history."""
    inputs = QueryInputs(spark, data_dir)
    model = length_of_stay.train(
        inputs.stored_stays_with("age"), new_scratch_path(spark), split_at
    ).model
    return _stream_view_from_messages(
        inputs, inputs.new_warehouse(), views.expected_discharges(model)
    )


def live_bed_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bed's current ward, status and patient."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    follow_bed_board(inputs.stream(BED_EVENTS.bronze), warehouse)
    board = BED_BOARD.read(warehouse)
    return board.select("bed_id", "ward", "status", "patient_id", "event_ts")


def live_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per ward in six-hour event-time windows sliding every two hours."""
    return _stream_view_from_bronze(QueryInputs(spark, data_dir), views.ARRIVAL_WINDOWS)


def live_bed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flapping bed sensors: five or more events, each within five minutes of the last."""
    return _stream_view_from_bronze(QueryInputs(spark, data_dir), views.BED_BURSTS)


def live_bed_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the admission and bed streams to find patients assigned a bed within four hours."""
    return _stream_view_from_bronze(QueryInputs(spark, data_dir), views.BED_ASSIGNMENTS)


def live_cleaning_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beds with no update for more than two hours after cleaning began."""
    return _stream_view_from_bronze(
        QueryInputs(spark, data_dir), views.OVERDUE_CLEANINGS
    )


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested, rejected, incomplete and late messages per hour for feed monitoring."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    follow_feed_health(inputs.message_stream(), warehouse)
    return warehouse.table(FEED_HEALTH).read_or_empty()
