"""Incremental updates to KPI tables from new and late-arriving events.

Each table has a function for batch jobs and a report for the streaming job that loads the facts.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS, BED_EVENTS
from wardline.functions.measures import percent
from wardline.incremental.batches import Batch
from wardline.incremental.facts import FactStore, find_affected_stays
from wardline.incremental.merging import replace_rows
from wardline.incremental.views import BED_UTILIZATION
from wardline.operators.joins import join_null_safe, union_by_name
from wardline.plans.gold import kpi_readmission_risk
from wardline.schemas import KPI_BED_UTILIZATION, KPI_READMISSION_RISK, table_spec
from wardline.sources.loads import Load
from wardline.sources.tables import Warehouse

BED_KPI_BY_DAY = table_spec(
    "live_bed_kpi_by_day", **KPI_BED_UTILIZATION.columns
).divided_by("report_date")
LIVE_READMISSION_KPI = KPI_READMISSION_RISK.live()
RESTATEMENTS = table_spec(
    "live_readmission_restatements",
    report_date="date",
    ward="string",
    admissions_before="bigint",
    admissions_after="bigint",
    readmissions_before="bigint",
    readmissions_after="bigint",
)

_KPI_KEYS = ["report_date", "ward"]


class _ReadmissionRestatement:
    """Keeps the readmission KPI consistent with a full rebuild and logs each restatement.

    A late-arriving stay can change the readmission flag of the patient's next stay, even on another
    day or ward. Affected patients are therefore aggregated with and without the batch, and the
    delta is applied.
    """

    table = LIVE_READMISSION_KPI
    feeds = (ADMISSIONS,)

    def update(self, batch: Batch) -> None:
        kpi_table = batch.warehouse.table(self.table)
        log_table = batch.warehouse.table(RESTATEMENTS)
        facts, load = batch.facts[ADMISSIONS], batch.load
        if batch.is_first_for(kpi_table):
            kpi_table.replace(kpi_readmission_risk(facts.stored))
            log_table.append_once(log_table.no_rows(), load.load_id)
            return

        restated_df = load.once(
            "restated",
            _compute_restatements(kpi_table.read(), _compute_count_deltas(batch)),
        )
        rate = F.round(percent("readmissions_after", "admissions_after"), 1)
        updated_df = restated_df.where("admissions_after > 0").select(
            *_KPI_KEYS,
            F.col("admissions_after").alias("total_admissions"),
            F.col("readmissions_after").alias("readmissions_30day"),
            rate.alias("readmission_rate_pct"),
        )
        replace_rows(
            kpi_table,
            join_null_safe(kpi_table.read(), restated_df, _KPI_KEYS, "left_semi"),
            updated_df,
            load,
        )
        log_table.append_once(restated_df, load.load_id)


BED_KPI_BACKFILL = replace(BED_UTILIZATION, table=BED_KPI_BY_DAY)
READMISSION_RESTATEMENT = _ReadmissionRestatement()
REPORTS = (BED_KPI_BACKFILL, READMISSION_RESTATEMENT)


def backfill_bed_kpi(
    bed_deliveries: DataFrame, warehouse: Warehouse, load: Load
) -> set[date | None]:
    """Insert new bed events and recompute the affected date partitions of the KPI table.

    Other partitions are not rewritten.

    Returns:
        The recomputed dates, with ``None`` for events that have no date.
    """
    facts = FactStore(warehouse, BED_EVENTS).insert_unseen(bed_deliveries, load)
    batch = Batch(warehouse, load, {BED_EVENTS: bed_deliveries}, {BED_EVENTS: facts})
    BED_KPI_BACKFILL.update(batch)
    return facts.changed_days


def restate_readmissions(
    admissions: DataFrame, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Load admissions and update the stored readmission KPI to match a full rebuild.

    Returns:
        The before and after counts of each changed row, which are also logged to
        ``live_readmission_restatements``. The initial load produces no restatements.
    """
    log_table = warehouse.table(RESTATEMENTS)
    if not log_table.has_load(load.load_id):
        facts = FactStore(warehouse, ADMISSIONS).keep_first_copies(admissions, load)
        batch = Batch(warehouse, load, {ADMISSIONS: admissions}, {ADMISSIONS: facts})
        READMISSION_RESTATEMENT.update(batch)
    return log_table.of_load(load.load_id).read()


def _compute_count_deltas(batch: Batch) -> DataFrame:
    """Compute the load's net change in admission and readmission counts per day and ward."""
    facts, load = batch.facts[ADMISSIONS], batch.load
    _, after_df = find_affected_stays(facts.changed, batch.warehouse, load, "restated")
    before_df = union_by_name(
        [after_df.where(F.col("load_id") != load.load_id), facts.withdrawn]
    )
    signed_df = union_by_name(
        kpi_readmission_risk(stays).withColumn("sign", F.lit(sign))
        for stays, sign in ((after_df, 1), (before_df, -1))
    )
    return (
        signed_df.groupBy(*_KPI_KEYS)
        .agg(
            F.sum(F.col("sign") * F.col("total_admissions")).alias("more_admissions"),
            F.sum(F.col("sign") * F.col("readmissions_30day")).alias(
                "more_readmissions"
            ),
        )
        .where("more_admissions != 0 OR more_readmissions != 0")
    )


def _compute_restatements(kpi_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    return join_null_safe(deltas_df, kpi_df, _KPI_KEYS, "left").selectExpr(
        *_KPI_KEYS,
        "zeroifnull(total_admissions) AS admissions_before",
        "zeroifnull(total_admissions) + more_admissions AS admissions_after",
        "zeroifnull(readmissions_30day) AS readmissions_before",
        "zeroifnull(readmissions_30day) + more_readmissions AS readmissions_after",
    )
