"""Input tables and default reporting dates for the queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, FEEDS, OCCUPIED, Feed
from wardline.plans import bronze, gold, readmissions, silver
from wardline.session import run_concurrently
from wardline.sources.database import Database
from wardline.sources.extract import Extract
from wardline.sources.scratch import new_scratch_path, stage
from wardline.sources.tables import Warehouse


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


# The default reporting period is the first half of 2025. Queries take dates as keyword arguments.
PERIOD_START = utc(2025, 1, 1)
PERIOD_END = utc(2025, 7, 1)
RUN_TIME = utc(2025, 7, 1, hour=6)
TEST_PERIOD_START = utc(2025, 5, 1)

CATALOG_PREFIX = "catalog:"

_STORED_LAYERS_KEY = "spark.wardline.storedLayers"
_REQUIRED_STAY_COLUMNS = ("event_id", "patient_id", "ward", "admit_ts", "discharge_ts")
_REQUIRED_BED_COLUMNS = ("event_id", "bed_id", "ward", "status", "event_ts")


@contextmanager
def stored_layers(spark: SparkSession, enabled: bool = True) -> Iterator[None]:
    """Make queries read the stored silver and gold tables instead of recomputing them.

    This is much faster, but excludes data ingested since the last refresh.
    """
    previous_value = spark.conf.get(_STORED_LAYERS_KEY, "false")
    spark.conf.set(_STORED_LAYERS_KEY, enabled)
    try:
        yield
    finally:
        spark.conf.set(_STORED_LAYERS_KEY, previous_value)


class QueryInputs:
    """Access to a query's input tables and the cleaned tables derived from them.

    ``location`` is a directory or ``catalog:<namespace>``. Silver and gold tables are computed
    from bronze, except within :func:`stored_layers`. The ``stored_*`` methods materialize a table
    once, for plans that read it several times.
    """

    def __init__(self, spark: SparkSession, location: str):
        if str(location).startswith(CATALOG_PREFIX):
            self.source = Database(spark, location.removeprefix(CATALOG_PREFIX))
        else:
            self.source = Extract(spark, location)
        self.spark = self.source.spark
        self._uses_layers = spark.conf.get(_STORED_LAYERS_KEY, "false") == "true"

    def read(self, spec: schemas.TableSpec) -> DataFrame:
        return self.source.read(spec)

    def stream(self, spec: schemas.TableSpec) -> DataFrame:
        return self.source.stream(spec)

    def bronze(self, feed: Feed) -> DataFrame:
        return self.read(feed.bronze)

    def all_bronze(self) -> dict[Feed, DataFrame]:
        return {feed: self.bronze(feed) for feed in FEEDS}

    def message_stream(self) -> DataFrame:
        return self.stream(schemas.FEED_MESSAGES)

    def waiting(self, feed: Feed) -> DataFrame:
        """Parse the feed's pending messages from the log into bronze rows."""
        return bronze.parse_feed(self.read(schemas.FEED_MESSAGES), feed)

    def stays(self) -> DataFrame:
        return self.derived(schemas.FACT_ADMISSIONS)

    def bed_events(self) -> DataFrame:
        return self.derived(schemas.FACT_BED_UTILIZATION)

    def patients(self) -> DataFrame:
        return self.derived(schemas.DIM_PATIENTS)

    def full_stays(self) -> DataFrame:
        return silver.full_stays(self.bronze(ADMISSIONS))

    def records(self) -> DataFrame:
        return silver.diagnosis_records(self.bronze(DIAGNOSES))

    def flags(self, within_days: int = readmissions.READMISSION_DAYS) -> DataFrame:
        return readmissions.flag_readmissions(self.stored_stays(), within_days)

    def kpis(self) -> dict[schemas.TableSpec, DataFrame]:
        if self._uses_layers:
            return {spec: self.read(spec) for spec in schemas.GOLD_TABLES}
        return gold.all_kpis(self.stored(schemas.FACT_ADMISSIONS), self.bed_events())

    def derived(self, spec: schemas.TableSpec) -> DataFrame:
        """Compute a silver or gold table, or read it if stored layers are enabled."""
        return self.read(spec) if self._uses_layers else _TABLE_BUILDERS[spec](self)

    def stored(
        self, spec: schemas.TableSpec, *columns: str, where: Column | str = "true"
    ) -> DataFrame:
        """Return a silver or gold table as a file scan, optionally filtered and projected."""
        selected_df = self.derived(spec).where(where).select(*columns or spec.columns)
        return selected_df if self._uses_layers else stage(selected_df)

    def stored_stays(
        self, *extra_columns: str, where: Column | str = "true"
    ) -> DataFrame:
        """Return the materialized admission facts with the core columns and ``extra_columns``."""
        return self.stored(
            schemas.FACT_ADMISSIONS,
            *_REQUIRED_STAY_COLUMNS,
            *extra_columns,
            where=where
        )

    def stored_er_visits(self) -> DataFrame:
        return self.stored_stays("is_er_admission", where="is_er_admission")

    def stored_bed_events(
        self, *extra_columns: str, where: Column | str = "true"
    ) -> DataFrame:
        """Return the materialized bed facts with the core columns and ``extra_columns``."""
        return self.stored(
            schemas.FACT_BED_UTILIZATION,
            *_REQUIRED_BED_COLUMNS,
            *extra_columns,
            where=where
        )

    def stored_occupations(self) -> DataFrame:
        return self.stored_bed_events("patient_id", where=F.col("status") == OCCUPIED)

    def stored_records(self) -> DataFrame:
        return stage(self.records())

    def stored_stays_with(self, *bronze_columns: str) -> DataFrame:
        return stage(
            self.full_stays().select(*schemas.FACT_ADMISSIONS.columns, *bronze_columns)
        )

    def stored_bed_events_with(self, *bronze_columns: str) -> DataFrame:
        bed_events = silver.full_bed_events(self.bronze(BED_EVENTS))
        return stage(
            bed_events.select(*schemas.FACT_BED_UTILIZATION.columns, *bronze_columns)
        )

    def together(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Materialize several ``stored_*`` tables concurrently."""
        return list(run_concurrently(self.spark, dict(enumerate(builders))).values())

    def rebuilt(self, spec: schemas.TableSpec, df: DataFrame) -> DataFrame:
        """Replace a table in a new warehouse, which logs the rows written, and read it back."""
        table = self.new_warehouse().table(spec)
        table.replace(df)
        return table.read()

    def new_warehouse(self, namespace: str | None = None) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return Warehouse(self.spark, new_scratch_path(self.spark), namespace)


_TABLE_BUILDERS: dict[schemas.TableSpec, Callable[[QueryInputs], DataFrame]] = {
    schemas.DIM_PATIENTS: lambda inputs: silver.dim_patients(
        inputs.bronze(ADMISSIONS), RUN_TIME
    ),
    schemas.DIM_DIAGNOSES: lambda inputs: silver.dim_diagnoses(
        inputs.bronze(DIAGNOSES)
    ),
    schemas.FACT_ADMISSIONS: lambda inputs: silver.fact_admissions(
        inputs.bronze(ADMISSIONS)
    ),
    schemas.FACT_BED_UTILIZATION: lambda inputs: silver.fact_bed_utilization(
        inputs.bronze(BED_EVENTS)
    ),
    schemas.KPI_BED_UTILIZATION: lambda inputs: gold.kpi_bed_utilization(
        inputs.bed_events()
    ),
    schemas.KPI_ER_WAIT_TIMES: lambda inputs: gold.kpi_er_wait_times(inputs.stays()),
    schemas.KPI_READMISSION_RISK: lambda inputs: gold.kpi_readmission_risk(
        inputs.stored_stays()
    ),
}
