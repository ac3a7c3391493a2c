"""Parquet tables with declared schemas, stored in directories under a warehouse root."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.schemas import TableSpec
from wardline.session import configure_session, size_shuffles
from wardline.sources.folders import Folder
from wardline.sources.loads import Load, validate_load_id

log = logging.getLogger(__name__)

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Load ID under which a fully overwritten table stores all of its rows.
_FULL_TABLE = "whole"


@dataclass(frozen=True)
class Table:
    """A Parquet table. Writes select the declared columns and return the number of rows written.

    If ``namespace`` is set, the table is also registered in the catalog so SQL can query it.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    namespace: str | None = None

    @property
    def sql_name(self) -> str:
        return f"{_quote_identifier(self.namespace)}.{self.spec.name}"

    @property
    def partition_folder(self) -> Column:
        """Each row's relative partition path. Partition values are dates, numbers or load IDs."""
        parts = (
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.spec.partition_by
        )
        return F.concat_ws("/", *parts)

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()
        self.announce()
        return self

    def read(self) -> DataFrame:
        """Read all rows. Fails if the table is missing, so a mistyped path does not look empty."""
        return (
            self.spark.read.schema(self.spec.ddl)
            .options(**self._options)
            .parquet(self.path)
        )

    def size_shuffles(self) -> "Table":
        """Configure enough shuffle partitions in the session to process the whole table."""
        size_shuffles(self.spark, Folder(self.spark, self.path).size())
        return self

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self.read() if self.exists() else self.no_rows()

    def no_rows(self) -> DataFrame:
        exprs = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        ]
        return self.spark.range(0).selectExpr(*exprs).limit(0)

    def stream(self, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Read an append-only table as a stream, starting from its oldest file.

        The stream fails if a file is deleted before it has been read.
        """
        reader = self.spark.readStream.schema(self.spec.ddl).options(**self._options)
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # By default, Spark would skip a late-arriving file with a week-old modification time.
        reader = reader.option("maxFileAge", "36500d")
        # The file source rejects a plain path to a single file, but accepts a glob matching it.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table.

        An unpartitioned table stores its rows in one subdirectory, which Spark swaps like a
        partition when the write commits. Until then, or if the write fails, readers see the old
        rows.
        """
        if self.spec.partition_by:
            return self._write(df, self.path, "overwrite")
        full_load_path = self.of_load(_FULL_TABLE).path
        existing_load_ids = self.load_ids()
        if not existing_load_ids:
            return self._write(df, full_load_path, "overwrite")
        tagged_df = df.select(*self.spec.columns, F.lit(_FULL_TABLE).alias("load"))
        can_swap = existing_load_ids == {_FULL_TABLE}
        rows_written = self._save(
            tagged_df, self.path, "overwrite", ["load"], keep_others=can_swap
        )
        # Dynamic partition overwrite does not replace a partition that received no rows.
        return rows_written or self._write(df.limit(0), full_load_path, "overwrite")

    def replace_partitions(self, df: DataFrame, gather: bool = True) -> int:
        """Overwrite the partitions present in ``df``, leaving other partitions untouched.

        Args:
            gather: Whether to rebalance the rows into well-sized files. Otherwise each task
                writes a file to each partition, which is cheaper when there are few partitions.
        """
        if not self.spec.partition_by:
            return self.replace(df)
        return self._write(df, self.path, "overwrite", keep_others=True, gather=gather)

    def empty_partition(self, partition_path: str) -> None:
        """Truncate a :attr:`partition_folder`, which :meth:`replace_partitions` cannot do."""
        empty_df = self.no_rows().drop(*self.spec.partition_by)
        empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_path}")
        self.announce()

    def append(self, df: DataFrame) -> int:
        """Append rows without deduplication."""
        return self._write(df, self.path, "append")

    def load_ids(self) -> set[str]:
        """Return the load IDs of an unpartitioned table, including incomplete loads.

        A file directly under the table root counts as a load.
        """
        names = Folder(self.spark, self.path).visible_names()
        return {name.removeprefix("load=") for name in names}

    def has_load(self, load_id: str) -> bool:
        """Return whether :meth:`append_once` has completed for ``load_id``."""
        return Folder(self.spark, f"{self.of_load(load_id).path}/_done").exists()

    def of_load(self, load_id: str) -> "Table":
        """Return a table over the subdirectory that :meth:`append_once` writes for ``load_id``."""
        return Table(
            self.spark, self.spec, f"{self.path}/load={validate_load_id(load_id)}"
        )

    def append_once(self, df: DataFrame, load_id: str) -> int:
        """Append the rows of one load to an unpartitioned table idempotently.

        The load is written to a hidden staging directory and renamed once complete, so batch and
        streaming readers never see files that a retry would overwrite.
        """
        if self.has_load(load_id):
            return 0
        final_dir = Folder(self.spark, self.of_load(load_id).path)
        # Object store renames are not atomic. If one was interrupted, rewrite the load in place.
        staging_dir = Folder(self.spark, f"{self.path}/_pending-{load_id}")
        output_dir = final_dir if final_dir.exists() else staging_dir
        rows_written = self._write(df, output_dir.path, "overwrite")
        Folder(self.spark, f"{output_dir.path}/_done").create()
        if output_dir is staging_dir:
            staging_dir.move_to(final_dir)
        self.announce()
        return rows_written

    @property
    def _options(self) -> dict[str, str]:
        return {} if self.spec.partition_by else {"recursiveFileLookup": "true"}

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        keep_others: bool = False,
        gather: bool = True,
    ) -> int:
        df = df.select(*self.spec.columns)
        if self.spec.partition_by and gather:
            # Rebalancing coalesces small partitions into few files and splits large ones over tasks.
            df = df.hint("rebalance", *self.spec.partition_by)
        return self._save(df, path, mode, self.spec.partition_by, keep_others)

    def _save(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        partition_cols: Sequence[str],
        keep_others: bool,
    ) -> int:
        def save(writer: DataFrameWriter) -> None:
            writer.option(
                "partitionOverwriteMode", "dynamic" if keep_others else "static"
            )
            writer.mode(mode).parquet(path, partitionBy=list(partition_cols) or None)

        rows_written = write_with_count(df, self.spec.name, save)
        self.announce()
        return rows_written

    def announce(self) -> None:
        """Register the table in the catalog if needed, and refresh its partitions and file list."""
        if self.namespace is None:
            return
        if self.spec.partition_by:
            layout_clause = f"PARTITIONED BY ({', '.join(self.spec.partition_by)})"
        else:
            layout_clause = "OPTIONS (recursiveFileLookup 'true')"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.spec.ddl}) "
            f"USING parquet {layout_clause} LOCATION :folder",
            args={"folder": Folder(self.spark, self.path).uri()},
        )
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.sql_name)
        self.spark.catalog.refreshTable(self.sql_name)


class Warehouse:
    """A root directory with one subdirectory per table, plus state for the jobs that write to it.

    If ``namespace`` is set, it is created if missing and the tables are registered in it. An
    existing namespace at another location is rejected, since SQL would still resolve to its tables.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self.namespace = namespace
        if namespace is not None:
            self._create_namespace(_quote_identifier(namespace))

    @property
    def workspace(self) -> "Warehouse":
        """The warehouse that stores state for jobs writing to these tables."""
        return self

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, f"{self.root}/{spec.name}", self.namespace)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).size_shuffles().read()

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/jobs/{job}/checkpoint"

    def load(self, job: str, load_id: str) -> Load:
        return Load(self.spark, job, load_id, f"{self.root}/jobs/{job}/journal")

    def claim(self, spec: TableSpec, job: str) -> None:
        """Register ``job`` as the table's only writer, or fail if another job is registered."""
        writers_path = f"{self.root}/jobs/writers/{spec.name}"
        if other_jobs := Folder(self.spark, writers_path).visible_names() - {job}:
            raise RuntimeError(
                f"{spec.name} is kept by the job {min(other_jobs)!r}, not by {job!r}"
            )
        Folder(self.spark, f"{writers_path}/{job}").create()

    def _create_namespace(self, name: str) -> None:
        # Use a subdirectory rather than the root, since dropping a namespace deletes its location.
        uri = Folder(self.spark, f"{self.root}/namespace").uri()
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION :at", args={"at": uri}
        )
        actual_uri = self.spark.catalog.getDatabase(name).locationUri
        if unquote(actual_uri) != unquote(uri):
            raise ValueError(
                f"the namespace {name} lies at {actual_uri}; give {self.root} its own"
            )


def write_with_count(
    df: DataFrame, name: str, save: Callable[[DataFrameWriter], None]
) -> int:
    """Write ``df`` using ``save``, then log and return the row count without a second scan."""
    observation = Observation()
    save(df.observe(observation, F.count("*").alias("rows")).write)
    rows_written = observation.get["rows"]
    log.info("%s: wrote %d rows", name, rows_written)
    return rows_written


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
