"""Diagnosis reports: code lookups, diagnoses per stay, category transitions and comorbidities."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null, diagnosis_category, percent
from wardline.functions.times import HOUR, MAX_MICROS, elapsed, event_order
from wardline.operators.asof import look_back
from wardline.operators.itemsets import SupportThreshold, frequent_itemsets
from wardline.operators.timeline import annotate, next_value, running_count, running_max

COMORBIDITY_THRESHOLD = SupportThreshold(baskets=2, share=Fraction(1, 500))


def describe_codes(stays: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Enrich each stay's admitting code with its category and, if known, its description."""
    return stays.join(code_lookup, "diagnosis_code", "left").select(
        "event_id",
        "patient_id",
        "diagnosis_code",
        "diagnosis_desc",
        diagnosis_category("diagnosis_code").alias("icd10_category"),
        F.isnotnull("diagnosis_desc").alias("is_known_code"),
    )


def stay_diagnoses(stays: DataFrame, records: DataFrame) -> DataFrame:
    """Return each stay's prior diagnosis, in-stay diagnosis count and last in-stay diagnosis.

    An as-of join looks up the patient's history just before admission and again at discharge; the
    difference is what was recorded during the stay. An open stay includes all later records.
    """
    before_admission = F.unix_micros("admit_ts") - 1
    at_discharge = F.coalesce(F.unix_micros("discharge_ts"), F.lit(MAX_MICROS))
    as_of_times = F.array(before_admission, F.greatest(before_admission, at_discharge))
    probes = stays.where(all_not_null("patient_id", "admit_ts")).select(
        "event_id",
        "patient_id",
        F.col("diagnosis_code").alias("admitting_code"),
        F.posexplode(as_of_times).alias("reading", "moment"),
    )
    history = records.where(all_not_null("patient_id", "recorded_ts")).select(
        "event_id",
        "patient_id",
        F.struct("recorded_ts", "event_id", "diagnosis_code").alias("record"),
    )
    snapshots = look_back(
        probes,
        history,
        ["patient_id"],
        probe_time=F.col("moment"),
        record_time=F.unix_micros("record.recorded_ts"),
        latest=running_max("record"),
        so_far=running_count(F.isnotnull("record")),
    )
    in_stay_count = F.max("so_far") - F.min("so_far")
    return snapshots.groupBy("event_id", "patient_id", "admitting_code").agg(
        F.min_by("latest.diagnosis_code", "reading").alias("prior_code"),
        in_stay_count.alias("diagnoses_in_stay"),
        F.when(in_stay_count > 0, F.max_by("latest.diagnosis_code", "reading")).alias(
            "final_code"
        ),
    )


def transitions(records: DataFrame) -> DataFrame:
    """Compute counts and average time gaps for patients' consecutive diagnosis category pairs."""
    with_next = annotate(
        records.where(all_not_null("patient_id", "recorded_ts", "icd10_category")),
        ["patient_id"],
        event_order("recorded_ts"),
        to_category=next_value("icd10_category"),
        next_ts=next_value("recorded_ts"),
    )
    # The window runs after aggregation, so each partition has one row per to_category.
    outgoing_total = F.sum(F.count("*")).over(Window.partitionBy("from_category"))
    return (
        with_next.where(all_not_null("to_category"))
        .withColumnRenamed("icd10_category", "from_category")
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("patient_id").alias("patients"),
            percent(F.count("*"), outgoing_total).alias("share_pct"),
            F.avg(elapsed("recorded_ts", "next_ts", HOUR)).alias("avg_gap_hours"),
        )
    )


def comorbidity_sets(
    diagnoses: DataFrame,
    threshold: SupportThreshold = COMORBIDITY_THRESHOLD,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of diagnosis categories across patients, with support and lift."""
    valid_df = diagnoses.where(
        all_not_null("patient_id") & (F.col("icd10_category") != "")
    )
    itemsets = frequent_itemsets(
        valid_df.selectExpr("patient_id AS basket", "icd10_category AS item"),
        threshold,
        max_size,
    )
    category_cols = (
        F.get("items", i).alias(f"category_{i + 1}") for i in range(max_size)
    )
    return itemsets.select(
        *category_cols, F.col("baskets").alias("patients"), "support", "lift"
    )
