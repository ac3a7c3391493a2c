"""Detect anomalous bed sensors by comparing each bed with its ward's baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.times import SECOND, elapsed
from wardline.models.training import SCORE_DECIMALS
from wardline.operators.joins import join_null_safe
from wardline.operators.timeline import next_value
from wardline.plans.beds import bed_timeline
from wardline.sources.scratch import stage, stage_with_metrics

# Durations are bucketed into logarithmic bands with this base.
_BAND_RATIO = 8
# Weight, in beds, of the hospital-wide prior used to smooth each ward's baseline. It keeps one
# faulty bed from dominating the baseline of a small ward.
_PRIOR_BEDS = 20
# Noise tolerance: a count may exceed its expected value by 1 plus this many standard deviations.
_NOISE_STDDEVS = 2
_TRANSITION_COLUMNS = ["status", "next_status", "band"]


def score_beds(bed_events_df: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Compute an anomaly score for each bed with at least two timestamped events.

    A transition type consists of a status, the next status and a duration band. Each ward's
    baseline is the frequency of each type, with beds weighted equally so a flapping sensor cannot
    dominate it. A bed's excess transitions are those above the expected count for their type plus
    a noise tolerance.

    Returns:
        One row per ``bed_id`` with its most frequent ``ward``, ``steps`` (transition count),
        ``anomaly_score`` (excess transitions as a fraction of the total) and ``is_anomalous``
        (score above ``threshold``). The type with the largest excess, if any, is reported as
        ``odd_status``, ``odd_next_status`` and ``odd_step_seconds`` (mean duration).
    """
    transitions_df, metrics = stage_with_metrics(
        _count_transitions(bed_events_df), beds=F.round(F.sum("weight"))
    )
    baseline_df = stage(_baseline_shares(transitions_df, metrics["beds"] or 1))

    expected = F.col("steps_in_ward") * F.col("share")
    upper_bound = expected + _NOISE_STDDEVS * F.sqrt(expected) + 1
    excess = F.round(F.greatest(F.col("steps") - upper_bound, F.lit(0)), SCORE_DECIMALS)
    score = F.round(F.sum(excess) / F.sum("steps"), SCORE_DECIMALS - 2)
    anomaly_details = F.struct(excess, "status", "next_status", "seconds")
    top_anomaly = F.max(F.when(excess > 0, anomaly_details))
    return (
        join_null_safe(transitions_df, baseline_df, ["ward", *_TRANSITION_COLUMNS])
        .groupBy("bed_id")
        .agg(
            F.max(F.struct("steps_in_ward", "ward"))["ward"].alias("ward"),
            F.sum("steps").alias("steps"),
            score.alias("anomaly_score"),
            (score > threshold).alias("is_anomalous"),
            top_anomaly["status"].alias("odd_status"),
            top_anomaly["next_status"].alias("odd_next_status"),
            top_anomaly["seconds"].alias("odd_step_seconds"),
        )
    )


def _count_transitions(bed_events_df: DataFrame) -> DataFrame:
    """Count transitions (``steps``) by bed, ward and type. ``weight`` sums to 1 for each bed.

    The windows run on aggregated counts, so a flapping sensor cannot cause partition skew.
    """
    seconds = elapsed("event_ts", "next_ts", SECOND)
    transition_count = F.sum("steps")
    return (
        bed_timeline(bed_events_df)
        .annotate(next_status=next_value("status"), next_ts=next_value("event_ts"))
        .rows.where(F.isnotnull("next_ts"))
        .withColumn("band", F.floor(F.log(float(_BAND_RATIO), seconds + 1)))
        .groupBy("bed_id", "ward", *_TRANSITION_COLUMNS)
        .agg(F.count("*").alias("steps"), F.round(F.avg(seconds), 1).alias("seconds"))
        .withColumn(
            "weight",
            F.col("steps") / transition_count.over(Window.partitionBy("bed_id")),
        )
        .withColumn(
            "steps_in_ward", transition_count.over(Window.partitionBy("bed_id", "ward"))
        )
    )


def _baseline_shares(transitions_df: DataFrame, bed_count: float) -> DataFrame:
    """Compute the smoothed baseline ``share`` of each transition type in each ward."""
    weight = F.sum("weight")
    hospital_share = (
        F.sum(weight).over(Window.partitionBy(*_TRANSITION_COLUMNS)) / bed_count
    )
    ward_beds = F.sum(weight).over(Window.partitionBy("ward"))
    share = (weight + _PRIOR_BEDS * hospital_share) / (ward_beds + _PRIOR_BEDS)
    return transitions_df.groupBy("ward", *_TRANSITION_COLUMNS).agg(
        share.alias("share")
    )
