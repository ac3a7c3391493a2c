"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A staged result is an ordinary Parquet table. It survives the loss of executors, cuts the lineage
of iterative jobs, and has a measured size, so Spark broadcasts it in a join only if it is small
and can otherwise split the join's hot partitions.
"""

import tempfile
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.sources.folders import TemporaryFolder

_folder_of_application: dict[str, TemporaryFolder] = {}
_folder_lock = Lock()
_staged_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new shared path, valid until :func:`release_scratch_space` or application exit."""
    app_id = spark.sparkContext.applicationId
    with _folder_lock:
        if app_id not in _folder_of_application:
            _folder_of_application[app_id] = TemporaryFolder(
                spark, shared_folder(spark)
            )
        return f"{_folder_of_application[app_id].path}/{uuid4().hex}"


def release_scratch_space(spark: SparkSession) -> None:
    """Delete this application's scratch data. Long-running sessions should call this periodically.

    Earlier query results become unreadable, so first write out any that are still needed.
    """
    with _folder_lock:
        if scratch_dir := _folder_of_application.pop(
            spark.sparkContext.applicationId, None
        ):
            scratch_dir.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that scans the result."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_names[staged_df] = path.rpartition("/")[2]
    return staged_df


def discard_staged(*staged_dfs: DataFrame) -> None:
    """Delete results of :func:`stage` early. They must not be read afterwards."""
    for df in staged_dfs:
        scratch_dir = _folder_of_application.get(
            df.sparkSession.sparkContext.applicationId
        )
        if scratch_dir and df in _staged_names:
            scratch_dir.remove(_staged_names.pop(df))


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, *(c.alias(name) for name, c in metrics.items()))
    )
    return staged_df, observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and return the result with its row count."""
    staged_df, metrics = stage_with_metrics(rows, rows=F.count("*"))
    return staged_df, metrics["rows"]
