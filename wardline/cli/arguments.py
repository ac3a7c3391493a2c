"""The commands and their options."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

from wardline.cli import commands
from wardline.feeds import FEEDS
from wardline.plans.research import MIN_PATIENTS
from wardline.queries.catalog import all_queries
from wardline.sources.tables import MAX_BYTES_PER_BATCH


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardline", description="Hospital operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in (*option_groups, _spark_settings):
            add_options(subparser)
        return subparser

    setup = command(commands.setup, _warehouse_or_database)
    setup.add_argument("--history", help="folder of bronze tables to import")

    publish = command(commands.publish, _warehouse_or_database, _exports, _topics)
    publish.add_argument(
        "--feed", action="append", choices=[feed.name for feed in FEEDS]
    )
    publish.add_argument(
        "--to-kafka", metavar="SERVERS", help="also send the messages to Kafka"
    )

    command(commands.archive, _warehouse, _exports)
    command(commands.restore, _warehouse, _exports)
    command(commands.ingest, _warehouse_or_database, _messages, _streaming)
    command(commands.silver, _warehouse_or_database, _source, _run_time)
    command(commands.gold, _warehouse_or_database, _source)

    daily = command(
        commands.daily,
        _warehouse_or_database,
        _exports,
        _messages,
        _run_time,
        _batch_size,
    )
    daily.add_argument(
        "--forward", action="store_true", help="publish by way of the message log"
    )
    daily.add_argument(
        "--land",
        choices=["published", "log", "both"],
        help="which messages to land; by default both, but with --forward only the log",
    )
    daily.add_argument(
        "--retry-seconds", type=float, default=300, help="wait before the one retry"
    )

    command(commands.reconcile, _warehouse_or_database, _source)
    validate = command(commands.validate, _warehouse, _source)
    validate.add_argument(
        "--codes", required=True, help="Parquet table of known diagnosis codes"
    )
    command(commands.replay, _warehouse, _topics)
    repair = command(commands.repair, _warehouse)
    repair.add_argument(
        "--history", required=True, help="folder of the bronze tables to repair"
    )

    release = command(commands.release, _warehouse_or_database, _source)
    release.add_argument(
        "--secret-file", required=True, type=Path, help="holds the study's secret"
    )
    release.add_argument(
        "--min-patients", type=int, default=MIN_PATIENTS, help="per profile"
    )

    score = command(commands.score, _warehouse_or_database, _source)
    score.add_argument("model", choices=commands.MODELS)
    score.add_argument(
        "--model-path", required=True, help="where its query saved the model"
    )

    views = command(commands.live_views, _warehouse, _source, _streaming)
    views.add_argument(
        "--view", action="append", choices=commands.REPORTS, help="by default all"
    )
    views.add_argument(
        "--stay-model", help="saved length-of-stay model: also predict discharges"
    )
    dimension = command(commands.live_dimension, _warehouse, _source, _streaming)
    dimension.add_argument("dimension", choices=commands.DIMENSIONS)
    monitor = command(commands.monitor, _warehouse, _messages, _streaming)
    monitor.add_argument("monitor", choices=commands.MONITORS)

    query = command(commands.query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    place = query.add_mutually_exclusive_group(required=True)
    place.add_argument("--data", help="folder of input tables, or a warehouse")
    place.add_argument("--database", help="catalog namespace of the tables")
    query.add_argument(
        "--stored",
        action="store_true",
        help="read the stored silver and gold tables, not bronze",
    )
    query.add_argument(
        "--output", help="new folder for the result; by default a preview is shown"
    )
    _add_key_value_arg(
        query, "--set", "an option of the query, such as cutoff=2025-07-01"
    )
    command(commands.queries)
    return parser


def _add_key_value_arg(parser: ArgumentParser, flag: str, meaning: str) -> None:
    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
        help=meaning,
    )


def _spark_settings(parser: ArgumentParser) -> None:
    _add_key_value_arg(
        parser,
        "--conf",
        "a Spark setting; it overrides the library's start-up settings",
    )


def _add_namespace_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", default="hospital", help="what SQL calls the warehouse"
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    _add_namespace_arg(parser)


def _warehouse_or_database(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--warehouse", help="root folder of the tables")
    place.add_argument("--database", help="catalog namespace that manages the tables")
    _add_namespace_arg(parser)
    parser.add_argument(
        "--format", default="parquet", help="table format for --database"
    )
    parser.add_argument(
        "--state", help="folder for the jobs' state; by default in the database's"
    )


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="folder of the tables to read, if they lie elsewhere"
    )


def _exports(parser: ArgumentParser) -> None:
    parser.add_argument("--exports", required=True, help="folder of <feed>*.json files")


def _run_time(parser: ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    parser.add_argument(
        "--run-time", type=commands.instant, default=now, help="by default now"
    )


def _topics(parser: ArgumentParser) -> None:
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed.name.replace('_', '-')}-topic", default=feed.topic
        )


def _batch_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BYTES_PER_BATCH,
        help="most file bytes per micro-batch",
    )


def _streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="such as '10 seconds': keep running instead of draining"
    )
    _batch_size(parser)


def _messages(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--messages", help="folder of message files, other than the published"
    )
    source.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    _topics(parser)
