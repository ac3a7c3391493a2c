"""Validate admissions for reporting and quarantine those that violate a rule."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS
from wardline.plans.silver import full_stays
from wardline.plans.validation import check_admissions
from wardline.schemas import table_spec
from wardline.sources.tables import Warehouse

log = logging.getLogger(__name__)

VALID_ADMISSIONS = table_spec("valid_admissions", **ADMISSIONS.bronze.columns)
QUARANTINED_ADMISSIONS = table_spec(
    "quarantined_admissions",
    **ADMISSIONS.bronze.columns,
    broken_rules="array<struct<rule_name: string, bad_value: string>>",
)


def validate_admissions(
    admissions: DataFrame, codes: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Write each event's earliest-loaded record, in full, to the valid or quarantine table.

    Returns:
        The number of events that violate each rule. Rules with no violations are omitted.
    """
    validated = check_admissions(full_stays(admissions), codes)
    with_raw_discharge = validated.withColumn("discharge_ts", F.col("discharge_text"))
    events = with_raw_discharge.select(*QUARANTINED_ADMISSIONS.columns).persist()
    try:
        is_valid = F.size("broken_rules") == 0
        warehouse.table(VALID_ADMISSIONS).replace(events.where(is_valid))
        warehouse.table(QUARANTINED_ADMISSIONS).replace(events.where(~is_valid))
    finally:
        events.unpersist()

    violation_counts = dict(
        read_rule_violations(warehouse).groupBy("rule_name").count().collect()
    )
    log.info("events per broken rule: %s", violation_counts)
    return violation_counts


def read_rule_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per quarantined event and violated rule."""
    return warehouse.read(QUARANTINED_ADMISSIONS).select(
        "event_id", F.inline("broken_rules")
    )
