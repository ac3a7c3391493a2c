"""An LSM-style table that accepts a load every few seconds while keeping its directory count low.

Each load is written as a *run* to a free slot (a subdirectory). Before the write, the newest runs
are compacted into one if there are several of similar size. The number of runs and the number of
times each row is rewritten are therefore both logarithmic. A commit marker in the slot records the
run's load range. A run is active once it has a marker, until another run's marker covers its loads.

A keyed table sorts each run by key hash. Parquet's page index then lets a lookup of a few keys
read one page per key per run, regardless of how much history the table holds.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from wardline.operators.joins import join_null_safe
from wardline.schemas import TableSpec
from wardline.session import MAX_IN_FILTER_KEYS
from wardline.sources.folders import Folder
from wardline.sources.loads import validate_load_id
from wardline.sources.tables import Table, write_with_count

_RUN_MARKER_PATTERN = re.compile(r"_holds-(\d+)-(\d+)-(.*)")
_RUNS_PER_MERGE = 6
# Smaller runs are rounded up to this size, since rewriting them costs no more than listing them.
_SMALL_RUN_BYTES = 2**20
_ROWS_PER_KEYED_PAGE = 1000


def with_run_columns(spec: TableSpec, keyed: bool = False) -> TableSpec:
    """Add the :class:`RunTable` columns to ``spec``. ``load_no`` is the load sequence number."""
    hash_cols = {"key_hash": "bigint"} if keyed else {}
    return spec.plus(**hash_cols, load_no="bigint", slot="int").divided_by(
        "slot", *spec.partition_by
    )


class Run(NamedTuple):
    """A run covering loads ``first`` through ``last``. Compacted runs have an empty ``load_id``."""

    first: int
    last: int
    load_id: str
    slot: int


@dataclass(frozen=True)
class RunTable:
    """A table whose spec comes from :func:`with_run_columns`. Only one job may write to it.

    Attributes:
        key: Key column used by :meth:`lookup`.
        order: Additional sort columns within a run.
        fold: Transformation applied during compaction to drop rows superseded by later ones.
    """

    table: Table
    key: str | None = None
    order: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        committed_runs = [
            Run(int(marker[1]), int(marker[2]), marker[3], slot)
            for slot in self._slots()
            for marker in filter(
                None, map(_RUN_MARKER_PATTERN.fullmatch, self._folder(slot).names())
            )
        ]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def before(self, load_id: str) -> list[Run]:
        """Return the active runs, excluding any written by an earlier attempt at this load."""
        return [run for run in self.runs() if run.load_id != load_id]

    def read(self, runs: list[Run] | None = None) -> DataFrame:
        slots = [run.slot for run in (self.runs() if runs is None else runs)]
        return (
            self.table.read().where(F.col("slot").isin(slots))
            if slots
            else self.table.no_rows()
        )

    def lookup(self, lookup_df: DataFrame, runs: list[Run] | None = None) -> DataFrame:
        """Return rows with a null-safe key match in ``lookup_df``, which must be materialized."""
        runs = self.runs() if runs is None else runs
        df = self.read(runs)
        keys_df = lookup_df.select(self.key)
        if not runs:
            return df
        hashes = (
            keys_df.select(F.xxhash64(self.key)).limit(MAX_IN_FILTER_KEYS + 1).collect()
        )
        if len(hashes) <= MAX_IN_FILTER_KEYS:
            # A SQL string sends all hashes to the JVM in one call instead of several per hash.
            in_list = ", ".join(f"{value}L" for (value,) in hashes) or "NULL"
            df = df.where(f"key_hash IN ({in_list})")
        return join_null_safe(df, keys_df, [self.key], "left_semi")

    def append_once(self, df: DataFrame, load_id: str) -> DataFrame:
        """Write ``df`` as a new run, idempotently per ``load_id``, and return the stored rows."""
        runs = self.runs()
        if not runs or runs[-1].load_id != validate_load_id(load_id):
            load_no = runs[-1].last + 1 if runs else 0
            hashed_df = (
                df.withColumn("key_hash", F.xxhash64(self.key)) if self.key else df
            )
            run_df = hashed_df.withColumn("load_no", F.lit(load_no).cast("bigint"))
            runs.append(
                self._write(
                    run_df, Run(load_no, load_no, load_id, _find_free_slot(runs))
                )
            )
        return self.read(runs[-1:])

    def compact(self, load_id: str) -> None:
        """Compact runs if needed. Call this first in each load, as it invalidates earlier reads."""
        runs = self.runs()
        candidates = self._due(runs)
        if len(candidates) >= _RUNS_PER_MERGE and runs[-1].load_id != load_id:
            df = (
                self.fold(self.read(candidates)) if self.fold else self.read(candidates)
            )
            merged_run = Run(
                candidates[0].first, candidates[-1].last, "", _find_free_slot(runs)
            )
            self._write(df.repartitionByRange(*self._sort_order), merged_run)
            runs = self.runs()
        for slot in self._slots() - {run.slot for run in runs}:
            if self._folder(slot).visible_names():
                # A partitioned write of an empty DataFrame produces no data files.
                empty_writer = (
                    self.table.no_rows().write.mode("overwrite").partitionBy("load_no")
                )
                empty_writer.parquet(self._folder(slot).path)
                self.table.announce()

    def _due(self, runs: list[Run]) -> list[Run]:
        """Select the newest runs to compact, stopping at one over twice their combined size."""
        candidates, total_bytes = [], 0
        for run in reversed(runs):
            run_bytes = max(self._folder(run.slot).size(), _SMALL_RUN_BYTES)
            if candidates and run_bytes > 2 * total_bytes:
                break
            candidates = [run, *candidates]
            total_bytes = total_bytes + run_bytes
        return candidates

    @property
    def _sort_order(self) -> list[str]:
        return [
            *self.table.spec.partition_by[1:],
            *(["key_hash"] if self.key else []),
            *self.order,
        ]

    def _slots(self) -> set[int]:
        names = Folder(self.table.spark, self.table.path).visible_names()
        return {int(name.removeprefix("slot=")) for name in names}

    def _folder(self, slot: int, name: str = "") -> Folder:
        return Folder(self.table.spark, f"{self.table.path}/slot={slot}/{name}")

    def _write(self, df: DataFrame, run: Run) -> Run:
        spec = self.table.spec
        path = self._folder(run.slot).path
        options = (
            {"parquet.page.row.count.limit": _ROWS_PER_KEYED_PAGE} if self.key else {}
        )

        def save(writer: DataFrameWriter) -> None:
            writer.options(**options, partitionOverwriteMode="static").mode("overwrite")
            writer.parquet(path, partitionBy=list(spec.partition_by[1:]) or None)

        output_df = df.select(*(name for name in spec.columns if name != "slot"))
        write_with_count(
            output_df.sortWithinPartitions(*self._sort_order), spec.name, save
        )
        self._folder(run.slot, f"_holds-{run.first}-{run.last}-{run.load_id}").create()
        self.table.announce()
        return run


def _find_free_slot(runs: list[Run]) -> int:
    used_slots = {run.slot for run in runs}
    return next(slot for slot in count() if slot not in used_slots)
