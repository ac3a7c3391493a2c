"""End-to-end CLI tests, from an empty warehouse to a report. All records are synthetic."""

import json
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tests.failures import SimulatedFailure
from tests.hospital import START, write_stream_file, admission
from wardline.cli import main
from wardline.feeds import ADMISSIONS, FEEDS
from wardline.jobs.refresh import refresh_silver
from wardline.jobs.setup import create_bronze
from wardline.queries import refresh
from wardline.queries.catalog import all_queries
from wardline.queries.inputs import stored_layers
from wardline.queries.statements import load_statement
from wardline.sources.database import Database
from wardline.sources.extract import Extract
from wardline.sources.loads import Load
from wardline.streaming.ingest import get_destination_tables


def test_end_to_end_from_setup_to_report(spark, tmp_path, awkward_dir, capsys):
    root = str(tmp_path / "warehouse")
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    visit = {
        "event_id": "new",
        "ward": "Emergency",
        "admit_timestamp": "2030-01-01T08:00:00",
    }
    (exports_dir / "admissions.json").write_text(json.dumps([visit], indent=2))

    def run(command, *arguments):
        main([command, "--warehouse", root, "--namespace", "clinic", *arguments])
        return json.loads(capsys.readouterr().out or "null")

    def get_latest_report_date(table):
        return str(spark.sql(f"SELECT max(report_date) FROM clinic.{table}").first()[0])

    assert run("setup", "--history", awkward_dir)["bronze_admissions"] == 245
    report = run(
        "daily", "--exports", str(exports_dir), "--run-time", "2030-01-02T06:00"
    )
    assert (
        report["publish"]["hospital.admissions"]
        == report["ingest"]["bronze_admissions"]
        == 1
    )
    assert run("gold") == report["gold"]
    assert get_latest_report_date("kpi_er_wait_times") == "2030-01-01"

    run("live-views", "--view", "live_kpi_er_wait_times")
    run("live-dimension", "patients")
    assert get_latest_report_date("live_kpi_er_wait_times") == "2030-01-01"
    assert (
        spark.table("clinic.live_dim_patients").count()
        == report["silver"]["dim_patients"]
    )

    main(
        ["query", "er_dashboard", "--data", root, "--output", str(tmp_path / "report")]
    )
    output_df = spark.read.parquet(str(tmp_path / "report"))
    assert output_df.count() == report["gold"]["kpi_er_wait_times"]


def test_each_source_is_ingested_once_across_commands(
    spark, tmp_path, awkward, awkward_dir
):
    def run(command, *arguments):
        main(
            [
                command,
                "--warehouse",
                f"{tmp_path}/store",
                "--namespace",
                "mixed",
                *arguments,
            ]
        )

    (tmp_path / "admissions.json").write_text("[{}]")
    log_args = ["--messages", f"{awkward_dir}/feed_messages.parquet"]
    run("daily", "--exports", str(tmp_path), "--retry-seconds", "0", *log_args)
    for source_args in (
        [],
        log_args,
        ["--messages", f"{tmp_path}/store/published_messages/"],
    ):
        run("ingest", *source_args)

    ingested_count = sum(
        spark.table(f"mixed.{spec.name}").count() for spec in get_destination_tables()
    )
    assert ingested_count == len(awkward["feed_messages"]) + 1


def test_missing_input_is_reported_without_stack_trace(spark, tmp_path):
    with pytest.raises(SystemExit, match="bronze_admissions"):
        main(["query", "er_dashboard", "--data", str(tmp_path)])


def test_restores_archived_exports_without_overwriting_files(spark, tmp_path, capsys):
    def run(command, folder):
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--namespace",
            "vault",
        ]
        main([command, *warehouse_args, "--exports", str(tmp_path / folder)])
        return json.loads(capsys.readouterr().out or "null")

    file_contents = {"admissions-1.json": "[{}]", "diagnoses-2.json": "[{"}
    (tmp_path / "exports").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "exports" / name).write_text(text)

    assert [run("archive", "exports")["event_files"] for _ in range(2)] == [2, 0]
    run("restore", "copy")
    assert {
        path.name: path.read_text() for path in (tmp_path / "copy").iterdir()
    } == file_contents
    with pytest.raises(FileExistsError):
        run("restore", "exports")


def test_reconciliation_fails_when_bronze_row_arrives_after_refresh(
    spark, tmp_path, awkward_dir
):
    def run(command, *arguments):
        main(
            [command, "--warehouse", str(tmp_path), "--namespace", "annex", *arguments]
        )

    run("ingest", "--messages", f"{awkward_dir}/feed_messages.parquet")
    for command in ("silver", "gold", "reconcile"):
        run(command)
    spark.sql("INSERT INTO annex.bronze_bed_events (event_id) VALUES ('new')")
    with pytest.raises(SystemExit, match="fact_bed_utilization: rows"):
        run("reconcile")


def test_rebuilds_layers_in_existing_database(spark, awkward_dir):
    spark.sql("CREATE DATABASE existing")
    database = Database(spark, "existing", "orc")
    for feed in FEEDS:
        database.table(feed.bronze).replace(
            Extract(spark, awkward_dir).read(feed.bronze)
        )
    for command in ("silver", "gold", "gold"):
        main([command, "--database", "existing", "--format", "orc"])

    stored_df = spark.table("existing.kpi_readmission_risk")
    expected = (
        connect_duckdb(awkward_dir)
        .sql(load_statement("kpi_readmission_risk"))
        .fetchall()
    )
    assert_same_rows(stored_df, expected)
    assert all(file.endswith(".orc") for file in stored_df.inputFiles())


def test_daily_job_ingests_forwarded_exports_into_catalog_tables_exactly_once(
    spark, tmp_path, awkward_dir, capsys
):
    def run(command, *arguments):
        main([command, "--database", "managed", "--format", "orc", *arguments])
        return json.loads(capsys.readouterr().out)

    for name in ("exports", "log"):
        (tmp_path / name).mkdir()
    visit = {
        "event_id": "new",
        "ward": "Emergency",
        "admit_timestamp": "2030-01-01T08:00:00",
    }
    (tmp_path / "exports" / "admissions.json").write_text(json.dumps([visit]))
    daily_args = [
        "--exports",
        f"{tmp_path}/exports",
        "--messages",
        f"{tmp_path}/log",
        "--forward",
    ]

    imported_counts = [
        run("setup", "--history", awkward_dir)["bronze_admissions"] for _ in range(2)
    ]
    assert imported_counts == [245, 0]
    # Fail the first attempt at each append after the write, before it is marked done.
    original_mark_done = Load.mark_done
    failed_jobs = set()

    def fail_once(load, step):
        if load.job not in failed_jobs:
            failed_jobs.add(load.job)
            raise SimulatedFailure
        original_mark_done(load, step)

    with patch.object(Load, "mark_done", fail_once):
        run("daily", *daily_args, "--retry-seconds", "0")
    assert failed_jobs and not any(
        run("ingest", "--messages", f"{tmp_path}/log").values()
    )

    bronze_df = spark.table("managed.bronze_admissions")
    assert bronze_df.count() == 246 and all(
        file.endswith(".orc") for file in bronze_df.inputFiles()
    )
    main(["query", "er_dashboard", "--database", "managed", "--stored"])
    assert "1| 2030-01-01|" in capsys.readouterr().out


def test_queries_read_bronze_unless_stored_layers_are_enabled(spark, warehouse):
    def write_admission(event_id):
        visit = admission(event_id, "P1", "2025-01-01", ward="Emergency")
        write_stream_file(
            warehouse.table(ADMISSIONS.bronze).path, ADMISSIONS.bronze, [visit]
        )

    def get_er_admission_count():
        return (
            refresh.kpi_er_wait_times(spark, warehouse.root).first().er_admission_count
        )

    create_bronze(warehouse)
    write_admission("before")
    refresh_silver(warehouse, warehouse, START)
    write_admission("after")
    assert (
        refresh.fact_admissions(spark, warehouse.root).count()
        == get_er_admission_count()
        == 2
    )
    with stored_layers(spark):
        assert get_er_admission_count() == 1


def test_query_parses_and_validates_cli_options(spark, tmp_path, awkward_dir):
    query_args = ["query", "bed_occupancy_by_time", "--data", awkward_dir]
    main(
        [
            *query_args,
            "--set",
            "cutoff=2025-01-03",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    dates_df = (
        spark.read.parquet(str(tmp_path / "report")).select("report_date").distinct()
    )
    assert dates_df.count() == 2
    for invalid_option, expected_error in [
        ("cut=2025-01-03", "takes cutoff"),
        ("cutoff=soon", "soon"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            main([*query_args, "--set", invalid_option])


@pytest.mark.parametrize(
    "model, table",
    [("readmission_risk", "readmission_risks"), ("length_of_stay", "predicted_stays")],
)
def test_saved_model_reproduces_training_query_scores(
    spark, tmp_path, awkward_dir, model, table
):
    model_path, predictions_path, root = (
        str(tmp_path / name) for name in ("model", "fitted", "warehouse")
    )
    training_args = [
        "--data",
        awkward_dir,
        "--set",
        f"model_path={model_path}",
        "--output",
        predictions_path,
    ]
    scoring_args = ["--source", awkward_dir, "--warehouse", root, "--namespace", model]
    main(["query", f"{model}_model", *training_args])
    main(["score", model, "--model-path", model_path, *scoring_args])
    scored_df = spark.table(f"{model}.{table}")
    assert_same_rows(
        scored_df, spark.read.parquet(predictions_path).select(*scored_df.columns)
    )


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_documentation_lists_every_query():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", page, re.MULTILINE) == list(all_queries())
