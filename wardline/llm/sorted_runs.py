"""An append-only set of hashes, stored as LSM-style runs of bucketed, sorted Parquet.

Each batch adds a level 0 run containing the hashes not seen in earlier batches. When a level
reaches ``fanout`` runs, they are compacted into one run at the next level. A batch therefore reads
a logarithmic number of runs, and each hash is rewritten a logarithmic number of times. All runs use
the same bucketing, so Spark can sort-merge join a batch against them without shuffling stored data.

Runs are immutable and become visible only after a successful write, so a failed batch or compaction
can safely be retried. A folder supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.folders import Folder

_RUN_SCHEMA = "hash binary, owner long"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-\w+")


class Run(NamedTuple):
    """A sorted run of the hashes first seen in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


class SortedRuns:
    """Manage the sorted runs in ``folder``, which does not need to exist yet.

    Args:
        buckets: The number of files per run, and therefore of tasks per merge. Allow one per few
            million hashes expected in total. A folder with existing runs keeps its bucket count.
        fanout: The number of runs at one level that are compacted into a run at the next level.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 4):
        if buckets < 1 or fanout < 2:
            raise ValueError(
                "sorted runs need at least one bucket and a fanout of at least two"
            )
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._fanout = fanout
        self._buckets = next((run.buckets for run in self._finished()), buckets)

    def live(self) -> list[Run]:
        """Return the live runs, oldest first. Together they contain each hash exactly once."""
        live_runs: list[Run] = []
        for run in sorted(self._finished(), key=lambda run: (run.first, -run.level)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def superseded(self) -> list[Run]:
        """Return the runs replaced by compaction. They are only read if their batch is replayed."""
        return sorted(set(self._finished()) - set(self.live()))

    def add(self, batch_id: int, entries_df: DataFrame) -> DataFrame:
        """Store and return the entries whose ``hash`` has not been seen before.

        ``entries_df`` must have one row per ``hash``, with its ``owner``. Batch IDs must increase.
        Replaying a batch is idempotent: it adds no entries and returns the original result.
        """
        existing_runs = [
            run for run in self._finished() if (run.level, run.first) == (0, batch_id)
        ]
        run = (
            existing_runs[0] if existing_runs else self._write_new(batch_id, entries_df)
        )
        self._compact()
        return self._spark.read.schema(_RUN_SCHEMA).parquet(run.path)

    def _write_new(self, batch_id: int, entries_df: DataFrame) -> Run:
        runs = self.live()
        if batch_id < (runs[-1].last + 1 if runs else 0):
            raise ValueError(f"batch {batch_id} is out of order")
        new_df = entries_df.select("hash", "owner").repartition(self._buckets, "hash")
        with ExitStack() as stack:
            for run in runs:
                existing_df = stack.enter_context(self._bucketed(run))
                new_df = new_df.join(existing_df.hint("merge"), "hash", "left_anti")
            return self._write(new_df, 0, batch_id, batch_id)

    def _compact(self) -> None:
        while len(latest_runs := self.live()[-self._fanout :]) == self._fanout:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            with ExitStack() as stack:
                run_dfs = [
                    stack.enter_context(self._bucketed(run)) for run in latest_runs
                ]
                merged_df = reduce(DataFrame.union, run_dfs).repartition(
                    self._buckets, "hash"
                )
                self._write(
                    merged_df,
                    latest_runs[0].level + 1,
                    latest_runs[0].first,
                    latest_runs[-1].last,
                )

    def _finished(self) -> list[Run]:
        matches = filter(
            None, map(_RUN_NAME_PATTERN.fullmatch, sorted(self._folder.visible_names()))
        )
        runs = (
            Run(*map(int, match.groups()), f"{self._folder.uri()}/{match[0]}")
            for match in matches
        )
        return [
            run for run in runs if Folder(self._spark, f"{run.path}/_SUCCESS").exists()
        ]

    def _write(
        self, entries_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> Run:
        run_name = f"level{level}-batches{first_batch}-{last_batch}-buckets{self._buckets}-{uuid4().hex}"
        run = Run(
            level,
            first_batch,
            last_batch,
            self._buckets,
            f"{self._folder.uri()}/{run_name}",
        )
        with self._table_name() as table:
            writer = entries_df.write.bucketBy(self._buckets, "hash").sortBy("hash")
            writer.saveAsTable(table, format="parquet", path=run.path)
        return run

    @contextmanager
    def _bucketed(self, run: Run) -> Iterator[DataFrame]:
        with self._table_name() as table:
            location = run.path.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash)"
                f" SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            yield self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping an external table keeps its files.
        """
        table = f"sorted_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
