"""Segment patients by admission frequency, length of stay and emergency admission rate."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null, plausible_stay_hours
from wardline.functions.times import whole_seconds_between
from wardline.models.clustering import cluster_rows
from wardline.sources.scratch import stage_with_metrics

_USAGE_FEATURES = ["stays", "avg_los_hours", "er_share"]


def segment_patients(stays_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each patient's stay count, mean length of stay, emergency rate and k-means ``segment``.

    Counts and lengths are log-transformed, and all three features are scaled to unit variance.
    """
    # Sum whole seconds so the mean is deterministic regardless of row order.
    total_seconds = F.sum(whole_seconds_between("admit_ts", "discharge_ts"))
    usage_df = (
        stays_df.where(all_not_null("patient_id") & plausible_stay_hours().isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("stays"),
            (total_seconds / (F.count("*") * 3600)).alias("avg_los_hours"),
            (F.count_if("is_er_admission") / F.count("*")).alias("er_share"),
        )
    )
    feature_exprs = [F.log1p("stays"), F.log1p("avg_los_hours"), F.col("er_share")]
    usage_df, stddevs = stage_with_metrics(
        usage_df,
        **{
            name: F.round(F.stddev_pop(expr), 9)
            for name, expr in zip(_USAGE_FEATURES, feature_exprs)
        }
    )
    scaled_exprs = (
        expr / (stddevs[name] or 1)
        for name, expr in zip(_USAGE_FEATURES, feature_exprs)
    )
    features = array_to_vector(F.array(*scaled_exprs))
    segmented_df, _ = cluster_rows(
        usage_df,
        _USAGE_FEATURES,
        lambda df: df.withColumn("features", features),
        num_segments,
    )
    return segmented_df.withColumnRenamed("cluster", "segment")
