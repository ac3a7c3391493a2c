"""CLI command handlers. The first line of each handler's docstring is its help text."""

from argparse import Namespace
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from inspect import getfullargspec

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, FEEDS, Feed
from wardline.incremental import kpis, views
from wardline.jobs.archive import archive_exports
from wardline.jobs.daily import run_daily
from wardline.jobs.publish import (
    PUBLISHED,
    PUBLISHED_MESSAGES,
    forward_to_kafka,
    forward_to_log,
    publish_pending,
    published_messages,
)
from wardline.jobs.quarantine import validate_admissions
from wardline.jobs.reconcile import compute_control_totals
from wardline.jobs.refresh import refresh_gold, refresh_silver
from wardline.jobs.release import release_stays
from wardline.jobs.repair import repair_bronze, replay_rejects
from wardline.jobs.scoring import predict_stay_lengths, score_readmission_risk
from wardline.jobs.setup import create_bronze, import_bronze
from wardline.queries.catalog import Query, all_queries
from wardline.queries.inputs import CATALOG_PREFIX, stored_layers
from wardline.schemas import DIAGNOSIS_CODES, EVENT_FILES, FEED_MESSAGES
from wardline.session import build_session
from wardline.sources.database import Database
from wardline.sources.exports import read_export_streams, read_exports, restore_exports
from wardline.sources.extract import Extract
from wardline.sources.folders import Folder
from wardline.sources.messages import read_folder_stream, read_kafka_stream
from wardline.sources.stores import Source, Target
from wardline.sources.tables import Table, Warehouse
from wardline.streaming import ingest as ingestion
from wardline.streaming import live

REPORTS = {report.table.name: report for report in (*views.VIEWS, *kpis.REPORTS)}
DIMENSIONS = {
    "patients": (live.follow_patients, ADMISSIONS),
    "diagnoses": (live.follow_diagnoses, DIAGNOSES),
    "bed_board": (live.follow_bed_board, BED_EVENTS),
}
MONITORS = {"hot_keys": live.follow_hot_keys, "feed_health": live.follow_feed_health}
MODELS = {
    "readmission_risk": score_readmission_risk,
    "length_of_stay": predict_stay_lengths,
}


def setup(args: Namespace) -> object:
    """Create the namespace and bronze tables, and optionally import existing bronze data."""
    target = _get_target(args)
    if args.history:
        return import_bronze(Extract(target.spark, args.history), target)
    return [table.sql_name for table in create_bronze(target)]


def publish(args: Namespace) -> object:
    """Publish export files that have not been published yet."""
    workspace = _get_target(args).workspace
    feeds = [
        feed for feed in _get_feeds(args) if not args.feed or feed.name in args.feed
    ]
    summary = publish_pending(
        read_export_streams(workspace.spark, args.exports, feeds), workspace
    )
    if args.to_kafka:
        forward_to_kafka(workspace, args.to_kafka)
    return summary


def archive(args: Namespace) -> object:
    """Copy export files that have not been archived yet into the warehouse."""
    warehouse = _get_warehouse(args)
    exports_df = read_exports(warehouse.spark, args.exports, streaming=True)
    return {EVENT_FILES.name: archive_exports(exports_df, warehouse)}


def restore(args: Namespace) -> None:
    """Restore the archived export files to a new directory."""
    restore_exports(_get_warehouse(args).read(EVENT_FILES), args.exports)


def ingest(args: Namespace) -> object:
    """Ingest messages into the bronze tables, routing invalid ones to the rejects table."""
    target = _get_target(args)
    source_name, messages_df = _get_message_source(target.workspace, args)
    return ingestion.ingest(
        messages_df, target, _get_feeds(args), args.every, source_name
    )


def silver(args: Namespace) -> object:
    """Rebuild the dimension and fact tables from the bronze tables."""
    return refresh_silver(*_get_source_and_target(args), args.run_time)


def gold(args: Namespace) -> object:
    """Rebuild the KPI tables from the stored fact tables."""
    return refresh_gold(*_get_source_and_target(args))


def daily(args: Namespace) -> object:
    """Publish, ingest, and rebuild silver and gold."""
    target = _get_target(args)
    source_name, messages_df = _get_message_source(target.workspace, args)
    ingest_mode = args.land or ("log" if args.forward else "both")
    if source_name == PUBLISHED and (ingest_mode == "log" or args.forward):
        raise SystemExit("name the message log with --messages or --kafka")
    if args.forward and ingest_mode == "both":
        raise SystemExit("forwarded messages would land twice; leave out --land both")
    sources = {} if ingest_mode == PUBLISHED else {source_name: messages_df}
    if ingest_mode != "log":
        sources[PUBLISHED] = published_messages(target.workspace, args.batch_bytes)

    def forward_messages(workspace: Warehouse) -> int:
        if args.kafka:
            return forward_to_kafka(workspace, args.kafka)
        return forward_to_log(
            workspace, Table(workspace.spark, FEED_MESSAGES, args.messages)
        )

    export_streams = read_export_streams(target.spark, args.exports, _get_feeds(args))
    retry_delay = timedelta(seconds=args.retry_seconds)
    forward_fn = forward_messages if args.forward else None
    return run_daily(
        target, export_streams, sources, args.run_time, retry_delay, forward_fn
    )


def reconcile(args: Namespace) -> object:
    """Reconcile each silver and gold table with its upstream layer, and fail on any mismatch."""
    totals = compute_control_totals(*_get_source_and_target(args)).collect()
    template = "{table_name}: {measure} {stored} instead of {expected}"
    if errors := sorted(
        template.format_map(row.asDict()) for row in totals if not row.is_balanced
    ):
        raise SystemExit("\n".join(errors))
    return {row.table_name: row.stored for row in totals}


def validate(args: Namespace) -> object:
    """Write valid admissions, and quarantine invalid ones with the rules they violate."""
    warehouse = _get_warehouse(args)
    codes_df = Table(warehouse.spark, DIAGNOSIS_CODES, args.codes).read()
    return validate_admissions(
        _get_extract(warehouse, args).read(ADMISSIONS.bronze), codes_df, warehouse
    )


def replay(args: Namespace) -> object:
    """Reingest rejected messages that can be repaired unambiguously."""
    return replay_rejects(_get_warehouse(args), _get_feeds(args))


def repair(args: Namespace) -> object:
    """Start a new warehouse from raw tables whose columns are read from their payloads again."""
    warehouse = _get_warehouse(args)
    return repair_bronze(Extract(warehouse.spark, args.history), warehouse)


def release(args: Namespace) -> object:
    """Write pseudonymized stays that are eligible for research release."""
    source, target = _get_source_and_target(args)
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    return release_stays(
        source.read(ADMISSIONS.bronze), target, secret, args.min_patients
    )


def score(args: Namespace) -> object:
    """Score all admissions with a saved model."""
    source, target = _get_source_and_target(args)
    return {
        args.model: MODELS[args.model](
            source.read(ADMISSIONS.bronze), args.model_path, target
        )
    }


def live_views(args: Namespace) -> None:
    """Incrementally update the live fact tables and their reports from the bronze tables."""
    warehouse = _get_warehouse(args)
    streams = {
        feed: _read_bronze_stream(warehouse, feed, args)
        for feed in (ADMISSIONS, BED_EVENTS)
    }
    reports = [REPORTS[name] for name in args.view or REPORTS]
    if args.stay_model:
        reports.append(views.expected_discharges(PipelineModel.load(args.stay_model)))
    live.stream_fact_tables(streams, warehouse, reports, args.every)


def live_dimension(args: Namespace) -> None:
    """Incrementally update a dimension or the bed board from its bronze table."""
    warehouse = _get_warehouse(args)
    run_stream, feed = DIMENSIONS[args.dimension]
    run_stream(_read_bronze_stream(warehouse, feed, args), warehouse, args.every)


def monitor(args: Namespace) -> None:
    """Incrementally update hourly feed health or hot key metrics from the message stream."""
    warehouse = _get_warehouse(args)
    _, messages_df = _get_message_source(warehouse, args)
    MONITORS[args.monitor](messages_df, warehouse, _get_feeds(args), args.every)


def query(args: Namespace) -> None:
    """Run a built-in query, and show or save its result."""
    query_fn = all_queries()[args.name]
    options = _parse_query_options(query_fn, dict(args.set))
    spark = _get_session(args)
    with stored_layers(spark, args.stored):
        result_df = query_fn(
            spark, args.data or CATALOG_PREFIX + args.database, **options
        )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def queries(args: Namespace) -> None:
    """List the built-in queries and their options."""
    for name, query_fn in all_queries().items():
        options = "".join(
            f"[{option}] " for option in getfullargspec(query_fn).kwonlyargs
        )
        print(f"{name:30}{options}{query_fn.__doc__.splitlines()[0]}")


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_query_options(
    query_fn: Query, raw_options: dict[str, str]
) -> dict[str, object]:
    """Parse a query's keyword arguments, converting each to the type of its default."""
    defaults = getfullargspec(query_fn).kwonlydefaults or {}
    if unknown := raw_options.keys() - defaults.keys():
        supported = ", ".join(defaults) or "none"
        raise SystemExit(
            f"{query_fn.__name__} has no option {min(unknown)}; it takes {supported}"
        )
    parsers = {datetime: instant, date: date.fromisoformat, int: int, str: str}
    parsers[tuple] = lambda text: tuple(text.split(","))
    try:
        return {
            name: parsers[type(defaults[name])](text)
            for name, text in raw_options.items()
        }
    except ValueError as error:
        raise SystemExit(f"{query_fn.__name__}: {error}") from error


def _get_session(args: Namespace) -> SparkSession:
    return build_session(**dict(args.conf))


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse, args.namespace)


def _get_extract(warehouse: Warehouse, args: Namespace) -> Extract:
    return Extract(warehouse.spark, args.source or warehouse.root)


def _get_target(args: Namespace) -> Target:
    if args.database:
        return Database(_get_session(args), args.database, args.format, args.state)
    return _get_warehouse(args)


def _get_source_and_target(args: Namespace) -> tuple[Source, Target]:
    target = _get_target(args)
    return Extract(target.spark, args.source) if args.source else target, target


def _read_bronze_stream(warehouse: Warehouse, feed: Feed, args: Namespace) -> DataFrame:
    return _get_extract(warehouse, args).stream(feed.bronze, args.batch_bytes)


def _get_feeds(args: Namespace) -> list[Feed]:
    return [replace(feed, topic=getattr(args, f"{feed.name}_topic")) for feed in FEEDS]


def _get_message_source(warehouse: Warehouse, args: Namespace) -> tuple[str, DataFrame]:
    """Return the selected source's name and stream, defaulting to the output of ``publish``."""
    spark = warehouse.spark
    if args.kafka:
        return "kafka", read_kafka_stream(spark, args.kafka, _get_feeds(args))
    outbox = Folder(spark, warehouse.table(PUBLISHED_MESSAGES).path)
    if args.messages and Folder(spark, args.messages).uri() != outbox.uri():
        return "log", read_folder_stream(spark, args.messages, args.batch_bytes)
    return PUBLISHED, published_messages(warehouse, args.batch_bytes)
