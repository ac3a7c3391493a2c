"""Queries that audit and repair data quality issues in the feeds."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import ADMISSIONS, BED_EVENTS
from wardline.jobs import repair
from wardline.jobs.quarantine import read_rule_violations, validate_admissions
from wardline.plans import audits, bronze, event_files, revisions
from wardline.queries.inputs import PERIOD_END, QueryInputs, utc
from wardline.schemas import DIAGNOSIS_CODES, EVENT_FILES, FEED_MESSAGES, REJECTS

_FIRST_QUARTER_REPORT_TIME = utc(2025, 4, 1, hour=6)
_DAY_AFTER_PERIOD = PERIOD_END.date()


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, malformed and duplicate export files, and each file's record count."""
    return event_files.audit_files(QueryInputs(spark, data_dir).read(EVENT_FILES))


def bronze_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze columns with raw payloads to find values a loader defaulted or corrupted."""
    return audits.payload_audit(QueryInputs(spark, data_dir).all_bronze())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and types producers send, including payload-only fields."""
    return audits.schema_drift(QueryInputs(spark, data_dir).all_bronze())


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once and identify those containing corrections."""
    return audits.redeliveries(QueryInputs(spark, data_dir).all_bronze())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per feed and daily counts of events that missed the next refresh."""
    return audits.ingestion_latency(QueryInputs(spark, data_dir).all_bronze())


def admission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each admission as valid or quarantined; return all rule violations."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    validate_admissions(
        inputs.bronze(ADMISSIONS), inputs.read(DIAGNOSIS_CODES), warehouse
    )
    return read_rule_violations(warehouse)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, wards and codes differing from their usual spelling only in case or whitespace."""
    return audits.spelling_variants(QueryInputs(spark, data_dir).all_bronze())


def bronze_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw tables from their payloads in a new warehouse; return each changed value."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    repair.repair_bronze(inputs.source, warehouse)
    return repair.read_repair_log(warehouse)


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, replay and return the rejected messages that have an unambiguous fix."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.table(REJECTS).append(
        bronze.select_rejects(bronze.classify_messages(inputs.read(FEED_MESSAGES)))
    )
    repair.replay_rejects(warehouse)
    return warehouse.read(repair.REPLAYED_MESSAGES)


def kpi_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    published_at: datetime = _FIRST_QUARTER_REPORT_TIME
) -> DataFrame:
    """Return the KPI values changed by late-arriving events since ``published_at``."""
    inputs = QueryInputs(spark, data_dir)
    stays, bed_events = inputs.together(
        partial(inputs.stored_stays_with, "loaded_at"),
        partial(inputs.stored_bed_events_with, "loaded_at"),
    )
    return revisions.changes_since_publication(stays, bed_events, published_at)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI values that would change if corrections were applied instead of ignored."""
    inputs = QueryInputs(spark, data_dir)
    return revisions.correction_impact(
        inputs.bronze(ADMISSIONS), inputs.bronze(BED_EVENTS)
    )


def admission_nowcast(
    spark: SparkSession, data_dir: str, *, today: date = _DAY_AFTER_PERIOD
) -> DataFrame:
    """Estimate recent daily admissions, scaling counts up for events not yet ingested."""
    stays = QueryInputs(spark, data_dir).full_stays()
    return revisions.admission_nowcast(stays, today)
