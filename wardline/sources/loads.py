"""Incremental loads that can be safely retried after a failure."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.folders import Folder


def validate_load_id(load_id: str) -> str:
    """Validate that ``load_id`` is safe to use in a directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load_id):
        raise ValueError(f"load id {load_id!r} must be letters, digits, '-' and '_'")
    return load_id


@dataclass(frozen=True)
class Load:
    """Identifies one input batch and journals the results of its steps.

    A step that reads a table and then modifies it cannot be recomputed after a failure, because
    its input has changed. Such a step saves its result with :meth:`once` before modifying the
    table. A failed load must be retried with the same ID and the same input before the next one
    starts; a checkpointed stream does this automatically.

    Attributes:
        job: Name of the job that the load belongs to.
        load_id: Unique ID of the input batch, used in directory names.
        journal: Directory for step results. Each load overwrites the previous load's results.
    """

    spark: SparkSession
    job: str
    load_id: str
    journal: str

    def __post_init__(self) -> None:
        validate_load_id(self.load_id)

    def has_done(self, step: str) -> bool:
        return self._marker(step).exists()

    def mark_done(self, step: str) -> None:
        self._marker(step).create()

    def once(self, step: str, df: DataFrame) -> DataFrame:
        """Save ``df`` for ``step`` unless an earlier attempt did, and return the saved result."""
        path = f"{self.journal}/{step}"
        if not self.has_done(step):
            df.write.mode("overwrite").parquet(path)
            self.mark_done(step)
        return self.spark.read.schema(df.schema).parquet(path)

    def _marker(self, step: str) -> Folder:
        return Folder(self.spark, f"{self.journal}/{step}/_done-{self.load_id}")
