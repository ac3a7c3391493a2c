"""A read-only directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wardline.schemas import TableSpec
from wardline.session import configure_session
from wardline.sources.tables import MAX_BYTES_PER_BATCH, Table


class Extract:
    """A directory of input tables, each at ``<name>.parquet`` or ``<name>`` (warehouse layout)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        exported_table = Table(self.spark, spec, f"{self.folder}/{spec.name}.parquet")
        if exported_table.exists():
            return exported_table
        return Table(self.spark, spec, f"{self.folder}/{spec.name}")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).size_shuffles().read()

    def stream(
        self, spec: TableSpec, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        return self.table(spec).size_shuffles().stream(max_bytes_per_batch)
