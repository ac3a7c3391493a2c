"""Test table storage, catalog registration and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.comparing import assert_same_rows
from tests.failures import SimulatedFailure, failing_after_writes
from wardline.incremental.merging import replace_rows
from wardline.schemas import table_spec
from wardline.sources import scratch
from wardline.sources.runs import RunTable, with_run_columns
from wardline.sources.tables import Warehouse

NUMBERS = table_spec("numbers", id="bigint", tens="bigint")
PARTITIONED_NUMBERS = NUMBERS.divided_by("tens")


def create_numbers_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "nullif(id DIV 10, 0) AS tens")


def test_missing_table_raises_unless_using_read_or_empty(warehouse):
    with pytest.raises(AnalysisException):
        warehouse.read(NUMBERS)
    assert warehouse.table(NUMBERS).read_or_empty().collect() == []


@pytest.mark.parametrize("spec", [NUMBERS, PARTITIONED_NUMBERS])
def test_replace_overwrites_all_rows_and_returns_row_count(spark, warehouse, spec):
    table = warehouse.table(spec)
    assert table.replace(create_numbers_df(spark, 0, 30)) == 30
    assert table.replace(create_numbers_df(spark, 5, 12)) == 7
    assert_same_rows(table.read(), create_numbers_df(spark, 5, 12))


def test_replace_removes_appended_rows_and_accepts_empty_input(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append_once(create_numbers_df(spark, 0, 30), "monday")
    for row_count in (4, 0, 2):
        assert table.replace(create_numbers_df(spark, 0, row_count)) == row_count
        assert_same_rows(table.read(), create_numbers_df(spark, 0, row_count))


def test_replace_preserves_existing_rows_on_write_failure(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.replace(create_numbers_df(spark, 0, 5))
    failing_df = create_numbers_df(spark, 0, 99).selectExpr(
        "if(id < 98, id, raise_error('lost')) AS id", "tens"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert_same_rows(table.read(), create_numbers_df(spark, 0, 5))


def test_append_once_is_idempotent_across_retries(spark, warehouse):
    table = warehouse.table(NUMBERS)
    table.append(create_numbers_df(spark, 0, 5))
    with failing_after_writes(1), pytest.raises(SimulatedFailure):
        table.append_once(create_numbers_df(spark, 5, 9), "monday")
    assert table.append_once(create_numbers_df(spark, 5, 9), "monday") == 4
    assert table.append_once(create_numbers_df(spark, 5, 9), "monday") == 0
    assert_same_rows(table.read(), create_numbers_df(spark, 0, 9))


def test_compaction_bounds_directory_count_and_preserves_rows(spark, warehouse):
    table = RunTable(warehouse.table(with_run_columns(NUMBERS, keyed=True)), "tens")
    for load in range(50):
        table.compact(f"load{load}")
        for _ in range(2):
            table.append_once(
                create_numbers_df(spark, load, load + 1).coalesce(1), f"load{load}"
            )
    assert len(list(Path(table.table.path).iterdir())) <= 7
    assert_same_rows(
        table.table.read().select("id", "tens"), create_numbers_df(spark, 0, 50)
    )
    for keys_df, match_count in [
        (create_numbers_df(spark, 9, 11), 20),
        (create_numbers_df(spark, 0, 9000), 50),
    ]:
        assert_same_rows(
            table.lookup(keys_df).select("id", "tens"),
            create_numbers_df(spark, 0, match_count),
        )


def test_replace_rows_clears_and_adds_partitions_and_skips_unchanged(spark, warehouse):
    table = warehouse.table(PARTITIONED_NUMBERS)
    table.replace(create_numbers_df(spark, 0, 40))
    original_files = set(Path(table.path, "tens=3").iterdir())

    changes_df = replace_rows(
        table,
        table.read(),
        create_numbers_df(spark, 25, 42),
        warehouse.load("job", "monday"),
    )

    assert_same_rows(table.read(), create_numbers_df(spark, 25, 42))
    assert_same_rows(changes_df.groupBy("change").count(), [(-1, 25), (1, 2)])
    assert set(Path(table.path, "tens=3").iterdir()) == original_files


@pytest.mark.parametrize(
    "spec, folder", [(NUMBERS, ""), (PARTITIONED_NUMBERS, "tens=1")]
)
def test_replace_rows_recovers_rows_lost_in_interrupted_overwrite(
    spark, warehouse, spec, folder
):
    table = warehouse.table(spec)
    load = warehouse.load("job", "monday")
    table.replace(create_numbers_df(spark, 0, 18))

    def run_replace():
        replace_rows(
            table, table.read().where("id = 17"), create_numbers_df(spark, 17, 20), load
        )

    with failing_after_writes(3), pytest.raises(SimulatedFailure):
        run_replace()
    spark.range(0).write.mode("overwrite").parquet(f"{table.path}/{folder}")
    run_replace()
    assert_same_rows(table.read(), create_numbers_df(spark, 0, 20))


@pytest.mark.parametrize("spec", [NUMBERS, PARTITIONED_NUMBERS])
def test_writes_are_visible_to_sql_through_namespace(spark, tmp_path, spec):
    namespace = f"ward_{len(spec.partition_by)}"
    table = Warehouse(spark, str(tmp_path / "it's here"), namespace).table(spec)
    for row_count in (25, 3):
        table.replace(create_numbers_df(spark, 0, row_count))
        assert_same_rows(
            spark.sql(f"SELECT * FROM {namespace}.numbers"),
            create_numbers_df(spark, 0, row_count),
        )


def test_two_warehouses_cannot_share_a_namespace(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "old"), "shared")
    with pytest.raises(ValueError, match="its own"):
        Warehouse(spark, str(tmp_path / "new"), "shared")


def test_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.load("job", "../elsewhere")
    with pytest.raises(ValueError):
        warehouse.table(NUMBERS).append_once(
            create_numbers_df(spark, 0, 1), "x/../../elsewhere"
        )


def test_stage_writes_to_shared_directory(spark):
    (staged_file,) = scratch.stage(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in staged_file


def test_release_scratch_space_deletes_only_own_staged_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_folder_of_application", {})
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    (tmp_path / "of another application").mkdir()
    scratch.stage(spark.range(3))
    scratch.release_scratch_space(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of another application"]
    assert scratch.stage(spark.range(3)).count() == 3


def test_discard_staged_deletes_staged_result_and_ignores_other_dataframes(spark):
    first_df, second_df = (
        scratch.stage(spark.range(3, numPartitions=1)) for _ in range(2)
    )
    scratch.discard_staged(first_df, spark.read.parquet(*second_df.inputFiles()))
    assert not Path(first_df.inputFiles()[0].removeprefix("file://")).exists()
    assert second_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
