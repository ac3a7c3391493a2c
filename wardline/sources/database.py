"""Catalog-managed tables, addressed by name and stored in a configurable format.

Any format available to the session is supported. Delta and Iceberg require their connectors on
the classpath, and overwrite a table in a single transaction.
"""

from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wardline.schemas import TableSpec
from wardline.session import configure_session
from wardline.sources.tables import MAX_BYTES_PER_BATCH, Warehouse, write_with_count

_LOAD_ID_COLUMN = "load_id"


class Database:
    """A catalog namespace, such as ``hospital`` or ``main.hospital``, used as a source or target.

    Args:
        state: Directory for data kept outside the catalog: checkpoints and published messages.
            Defaults to a subdirectory of the namespace location.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str = "parquet",
        state: str | None = None,
    ):
        self.spark = configure_session(spark)
        self.name = name
        self.table_format = table_format
        self._state = state

    def create(self) -> "Database":
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")
        return self

    @cached_property
    def workspace(self) -> Warehouse:
        """The warehouse that stores state for jobs writing to this namespace."""
        if self._state:
            return Warehouse(self.spark, self._state)
        location = self.spark.catalog.getDatabase(self.create().name).locationUri
        if not location:
            raise ValueError(
                f"{self.name} has no folder of its own; name one for its jobs' state"
            )
        return Warehouse(self.spark, f"{unquote(location)}/wardline-state")

    def table(self, spec: TableSpec) -> "ManagedTable":
        return ManagedTable(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def stream(
        self, spec: TableSpec, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.table(self.table(spec).sql_name).select(*spec.columns)


@dataclass(frozen=True)
class ManagedTable:
    """A table accessed by its catalog name. Write methods return the number of rows written."""

    database: Database
    spec: TableSpec

    @property
    def sql_name(self) -> str:
        return f"{self.database.name}.{self.spec.name}"

    def create(self) -> "ManagedTable":
        """Create the table, partitioned by load ID, if it does not exist."""
        self.database.create().spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.spec.ddl}, {_LOAD_ID_COLUMN} string) "
            f"USING {self.database.table_format} PARTITIONED BY ({_LOAD_ID_COLUMN})"
        )
        return self

    def read(self) -> DataFrame:
        return self._current().select(*self.spec.columns)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table, creating it if needed."""
        return self._save(df, "overwrite")

    def append_once(self, df: DataFrame, load_id: str) -> int:
        """Append the rows of one load idempotently.

        A retry overwrites the load's partition. Externally created tables have no such partition.
        In that case Delta detects the retry itself, while in other formats a failure just after
        the write causes the rows to be appended again, as redeliveries.
        """
        load = self.database.workspace.load(f"append_{self.spec.name}", load_id)
        if load.has_done("append"):
            return 0
        if _LOAD_ID_COLUMN in self._current().columns:
            partition = (
                f"{self.sql_name} PARTITION ({_LOAD_ID_COLUMN} = '{load.load_id}')"
            )
            df.sparkSession.sql(
                f"INSERT OVERWRITE {partition} SELECT * FROM {{rows}}",
                rows=df.select(*self.spec.columns),
            )
            rows_written = (
                self._current().where(F.col(_LOAD_ID_COLUMN) == load_id).count()
            )
        else:
            rows_written = self._save(df, "append", txnAppId=load_id, txnVersion="0")
        load.mark_done("append")
        return rows_written

    def _current(self) -> DataFrame:
        # Streaming queries write from their own session, leaving this session's file listing stale.
        self.database.spark.catalog.refreshTable(self.sql_name)
        return self.database.spark.table(self.sql_name)

    def _save(self, df: DataFrame, mode: str, **options: str) -> int:
        def save(writer: DataFrameWriter) -> None:
            writer.saveAsTable(
                self.sql_name, self.database.table_format, mode, **options
            )

        return write_with_count(df.select(*self.spec.columns), self.sql_name, save)
