"""Infection control: hospital-onset infections and contact tracing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import OCCUPIED, PLACEHOLDER_PATIENT_IDS
from wardline.functions.measures import all_not_null, is_unidentified
from wardline.functions.times import DAY, HOUR, MAX_MICROS, elapsed, parse_event_time
from wardline.operators import graphs
from wardline.operators.asof import look_back
from wardline.operators.picking import first_per_key
from wardline.operators.timeline import previous_value, running_max
from wardline.plans.beds import bed_timeline
from wardline.sources.scratch import stage

INFECTIOUS_PREFIX = "A"


def _is_infectious() -> Column:
    return F.col("icd10_category").startswith(INFECTIOUS_PREFIX)


def hospital_onset(
    stays: DataFrame,
    diagnoses: DataFrame,
    incubation: timedelta = 48 * HOUR,
    placeholder_ids: Sequence[str] = PLACEHOLDER_PATIENT_IDS,
) -> DataFrame:
    """Find infections first recorded at least ``incubation`` into the patient's active stay.

    These were probably not present on admission. The active stay is the most recently started one,
    unless already discharged, so an open stay ends at the patient's next admission. For
    ``placeholder_ids``, the stay may belong to another patient; ``unidentified`` flags these rows.
    """
    onsets = first_per_key(
        diagnoses.where(_is_infectious() & all_not_null("patient_id", "recorded_ts")),
        ["patient_id", "icd10_category"],
        ["recorded_ts", "event_id"],
    )
    stay_end = F.coalesce(F.unix_micros("discharge_ts"), F.lit(MAX_MICROS)).alias(
        "ends"
    )
    valid_stays = stays.where(all_not_null("patient_id", "admit_ts")).select(
        "event_id",
        "patient_id",
        F.struct("admit_ts", stay_end, "event_id", "ward").alias("begun"),
    )
    matched = look_back(
        stage(onsets),
        valid_stays,
        ["patient_id"],
        probe_time=F.unix_micros("recorded_ts"),
        record_time=F.unix_micros("begun.admit_ts"),
        stay=running_max("begun"),
    )
    is_after_incubation = F.col("recorded_ts") >= F.col("stay.admit_ts") + incubation
    is_stay_active = F.col("stay.ends") >= F.unix_micros("recorded_ts")
    return matched.where(is_after_incubation & is_stay_active).select(
        "patient_id",
        "icd10_category",
        "recorded_ts",
        F.col("stay.event_id").alias("stay_event_id"),
        F.col("stay.ward").alias("ward"),
        elapsed("stay.admit_ts", "recorded_ts", DAY).alias("days_in_hospital"),
        is_unidentified(placeholder_ids).alias("unidentified"),
    )


def trace_exposures(
    bed_events: DataFrame,
    diagnoses: DataFrame,
    max_hops: int = 4,
    max_gap: timedelta = 7 * DAY,
) -> DataFrame:
    """Find patients potentially exposed to an infection through consecutive occupants of a bed.

    A patient becomes a source at their first infectious diagnosis. Exposure propagates to a bed's
    next occupant if the two occupancies start at most ``max_gap`` apart.
    """
    sources = (
        diagnoses.where(_is_infectious())
        .groupBy(F.col("patient_id").alias("node"))
        .agg(F.min(parse_event_time("recorded_at")).alias("time"))
        .where(all_not_null("node", "time"))
    )
    occupancies = bed_events.where(
        (F.col("status") == OCCUPIED) & all_not_null("patient_id")
    )
    contact_edges = stage(
        bed_timeline(occupancies)
        .annotate(source=previous_value("patient_id"), since=previous_value("event_ts"))
        .rows.where(F.col("event_ts") <= F.col("since") + max_gap)
        .selectExpr("source", "patient_id AS target", "event_ts AS time")
        .where("source != target")
    )
    exposed = graphs.find_temporally_reachable_nodes(sources, contact_edges, max_hops)
    return exposed.selectExpr("node AS patient_id", "hops", "time AS exposed_ts")
