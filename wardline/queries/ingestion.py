"""Queries that publish export files and ingest messages."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, Feed
from wardline.jobs.publish import PUBLISHED_MESSAGES, publish
from wardline.jobs.setup import create_bronze, import_bronze
from wardline.operators.joins import union_by_name
from wardline.operators.profiling import column_profile
from wardline.plans import bronze, event_files
from wardline.queries.inputs import QueryInputs
from wardline.schemas import EVENT_FILES, FEED_MESSAGES, REJECTS
from wardline.sources.exports import read_exports, restore_exports
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import Warehouse
from wardline.streaming.ingest import get_destination_tables, ingest


def bronze_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load bronze tables in a new namespace, rerun setup, and profile their columns.

    The tables are read through the catalog, and the profile shows that setup is idempotent.
    """
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse(namespace=f"hospital_{uuid4().hex}")
    create_bronze(warehouse)
    import_bronze(inputs.source, warehouse)
    tables = create_bronze(Warehouse(spark, warehouse.root, warehouse.namespace))
    dfs_by_name = {table.spec.name: spark.table(table.sql_name) for table in tables}
    return column_profile(dfs_by_name).drop("filled_count")


def publish_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid export files as one keyed message per record and return the messages."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    publish(inputs.read(EVENT_FILES), warehouse, load_id="archive")
    return warehouse.read(PUBLISHED_MESSAGES).select(
        "file_id", "record_no", "topic", "msg_key", "event_id", "msg_value"
    )


def _scan_files(inputs: QueryInputs, feed: Feed) -> DataFrame:
    export_dir = new_scratch_path(inputs.spark)
    restore_exports(inputs.read(EVENT_FILES), export_dir, [feed])
    return event_files.parse_records(
        read_exports(inputs.spark, export_dir, [feed]), feed
    )


def scan_admission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived admission exports to a directory and parse them into typed rows."""
    return _scan_files(QueryInputs(spark, data_dir), ADMISSIONS)


def scan_bed_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived bed event exports to a directory and parse them into typed rows."""
    return _scan_files(QueryInputs(spark, data_dir), BED_EVENTS)


def scan_diagnosis_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived diagnosis exports to a directory and parse them into typed rows."""
    return _scan_files(QueryInputs(spark, data_dir), DIAGNOSES)


def _ingest_feed(inputs: QueryInputs, feed: Feed) -> DataFrame:
    table = inputs.new_warehouse().table(feed.bronze.plus(message_id="bigint"))
    table.append(inputs.waiting(feed))
    return table.read().select("message_id", *feed.bronze.columns)


def ingest_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest admission messages as bronze rows, with defaults, payload and load time."""
    return _ingest_feed(QueryInputs(spark, data_dir), ADMISSIONS)


def ingest_bed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bed status messages as bronze rows, with payload and load time."""
    return _ingest_feed(QueryInputs(spark, data_dir), BED_EVENTS)


def ingest_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest diagnosis messages as bronze rows, with defaults, payload and load time."""
    return _ingest_feed(QueryInputs(spark, data_dir), DIAGNOSES)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail ingestion, keeping the full message and rejection reason."""
    inputs = QueryInputs(spark, data_dir)
    table = inputs.new_warehouse().table(REJECTS)
    table.append(
        bronze.select_rejects(bronze.classify_messages(inputs.read(FEED_MESSAGES)))
    )
    return table.read()


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into empty tables and return load metrics per table and day."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    ingest(inputs.message_stream(), warehouse)

    bronze_renames = {"msg_value": "raw_json", "received_at": "loaded_at"}
    ingested = union_by_name(
        warehouse.read(spec)
        .withColumnsRenamed(bronze_renames)
        .withColumn("destination", F.lit(spec.name))
        for spec in get_destination_tables()
    )
    return ingested.groupBy(
        "destination", F.to_date("loaded_at").alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.zeroifnull(F.sum(F.octet_length("raw_json"))).alias("payload_bytes"),
    )
