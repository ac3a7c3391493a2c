"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import ADMISSIONS, BED_EVENTS, FEEDS, Feed
from wardline.functions.measures import all_not_null, diagnosis_category
from wardline.functions.times import parse_event_time, month_start
from wardline.operators.joins import union_by_name

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
# At this size, the frequent-items sketch's count error per key is under 0.1% of all messages.
_MAX_TRACKED_KEYS = 3_000


def daily_patient_sketches(
    admissions: DataFrame, bed_deliveries: DataFrame
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of patient ids per day and ward."""
    events = union_by_name(
        df.withColumn("report_date", F.to_date(parse_event_time(feed.time_field)))
        for feed, df in ((ADMISSIONS, admissions), (BED_EVENTS, bed_deliveries))
    )
    # Hash the id first because the sketch ignores empty strings.
    patient_sketch = F.hll_sketch_agg(F.xxhash64("patient_id"), _HLL_REGISTER_BITS)
    return (
        events.where(all_not_null("patient_id"))
        .groupBy("report_date", "ward")
        .agg(F.count("*").alias("row_count"), patient_sketch.alias("patients"))
    )


def patients_served(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct patients per month and ward, with all totals.

    ``total_level`` is the grouping id: 2 if aggregated across months, plus 1 if across wards.
    Rows with a null date are excluded.
    """
    return (
        daily_sketches.where(all_not_null("report_date"))
        .withColumn("month_start", month_start("report_date"))
        .cube("month_start", "ward")
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
        .select("total_level", "month_start", "ward", "row_count", "approx_patients")
    )


def stay_percentiles(stays: DataFrame) -> DataFrame:
    """Estimate length-of-stay percentiles per ward and diagnosis category, per ward, and overall.

    ``total_level`` is the grouping id: 2 if aggregated across wards, plus 1 if across categories.
    """
    percentiles = F.percentile_approx(
        "length_of_stay_hours", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        stays.where(F.col("length_of_stay_hours") >= 0)
        .withColumn("icd10_category", diagnosis_category("diagnosis_code"))
        .rollup("ward", "icd10_category")
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.count("*").alias("stays"),
            percentiles.alias("hours"),
        )
        .selectExpr(
            "total_level",
            "ward",
            "icd10_category",
            "stays",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def hot_keys(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find keys with more than 1% of their topic's messages. Supports batch and streaming input.

    The state is one frequent-items sketch per topic. The threshold is an estimated share of 0.75%
    to allow for sketch error: no key above 1% is missed, and no key below 0.5% is reported.
    """
    min_share = 0.0075
    top_keys = F.expr(
        f"approx_top_k(msg_key, {round(2 / min_share)}, {_MAX_TRACKED_KEYS})"
    )
    return (
        messages.where(
            F.col("topic").isin([feed.topic for feed in feeds])
            & all_not_null("msg_key")
        )
        .groupBy("topic")
        .agg(F.count("*").alias("topic_messages"), top_keys.alias("top"))
        .select(
            "topic",
            F.inline("top").alias("msg_key", "approx_messages"),
            "topic_messages",
        )
        .where(F.col("approx_messages") >= F.col("topic_messages") * min_share)
    )
