"""Typical care paths, found by clustering patients' sequences of wards and diagnoses."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.feeds import OCCUPIED
from wardline.functions.measures import all_not_null
from wardline.models.clustering import cluster_rows
from wardline.models.training import SCORE_DECIMALS
from wardline.operators.joins import union_by_name
from wardline.operators.timeline import annotate, previous_value
from wardline.sources.scratch import stage

_TYPICAL_TERMS = 4


def cluster_patients(
    stays: DataFrame,
    bed_events: DataFrame,
    records: DataFrame,
    clusters: int = 8,
    num_features: int = 2**14,
) -> DataFrame:
    """Cluster all patients with a timestamped ward or diagnosis event by their care path.

    A path is a patient's ordered sequence of wards and diagnosis categories, with consecutive
    duplicates removed. Its *terms* are its stops (unigrams) and transitions (bigrams). Terms are
    hashed into ``num_features`` buckets, and the L2-normalized vectors are clustered with k-means.
    No IDF weighting is applied, because the goal is to find typical paths.

    Returns:
        Per ``patient_id``: ``path_length``, ``cluster``, the cosine ``similarity`` to its centroid,
        and ``typical_path``, the centroid's highest-weighted terms. The last two are computed from
        the original terms rather than their hashes.
    """
    paths = stage(
        _path_terms(_path_events(stays, bed_events, records))
        .groupBy("patient_id")
        .agg(
            F.count_if("is_stop").alias("path_length"),
            F.sort_array(F.collect_set("term")).alias("terms"),
        )
    )
    vectorizer = PipelineModel(
        [
            HashingTF(
                numFeatures=num_features,
                binary=True,
                inputCol="terms",
                outputCol="held",
            ),
            Normalizer(inputCol="held", outputCol="features"),
        ]
    )
    assignments = stage(
        cluster_rows(paths, ["terms"], vectorizer.transform, clusters)[0]
    )
    term_weights = assignments.withColumns(
        {"part": 1 / F.sqrt(F.size("terms")), "term": F.explode("terms")}
    )
    centroids = stage(
        term_weights.groupBy("cluster", "term").agg(F.sum("part").alias("weight"))
    )
    return (
        term_weights.join(centroids, ["cluster", "term"])
        .groupBy("patient_id", "path_length", "cluster")
        .agg(F.sum(F.col("part") * F.col("weight")).alias("product"))
        .join(_describe_clusters(centroids), "cluster")
        .withColumn(
            "similarity", F.round(F.col("product") / F.col("length"), SCORE_DECIMALS)
        )
        .select("patient_id", "path_length", "cluster", "similarity", "typical_path")
    )


def _path_events(
    stays: DataFrame, bed_events: DataFrame, records: DataFrame
) -> DataFrame:
    """Union admission, bed occupancy and diagnosis events into ``time`` and ``stop`` rows."""
    ward = F.initcap(F.trim("ward"))
    sources = [
        (stays, "admit_ts", ward),
        (bed_events.where(F.col("status") == OCCUPIED), "event_ts", ward),
        (records, "recorded_ts", F.upper(F.trim("icd10_category"))),
    ]
    events = union_by_name(
        df.select(
            "event_id", "patient_id", F.col(time_col).alias("time"), stop.alias("stop")
        )
        for df, time_col, stop in sources
    )
    return events.where(all_not_null("patient_id", "time") & (F.col("stop") != ""))


def _path_terms(events: DataFrame) -> DataFrame:
    """Return one row per stop and per transition in each patient's path."""
    path = annotate(
        events,
        ["patient_id"],
        ["time", "stop", "event_id"],
        before=previous_value("stop"),
    )
    terms = F.array_compact(F.array("stop", F.concat("before", F.lit(" > "), "stop")))
    return (
        path.where(~F.col("stop").eqNullSafe(F.col("before")))
        .select("patient_id", F.posexplode(terms).alias("index", "term"))
        .selectExpr("patient_id", "term", "index = 0 AS is_stop")
    )


def _describe_clusters(centroids: DataFrame) -> DataFrame:
    """Return each centroid's L2 norm as ``length`` and its top terms as ``typical_path``."""
    norms = centroids.groupBy("cluster").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    rank_window = Window.partitionBy("cluster").orderBy(
        F.round("weight", 6).desc(), "term"
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return (
        centroids.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= _TYPICAL_TERMS)
        .groupBy("cluster")
        .agg(F.array_join(ranked_terms, "; ").alias("typical_path"))
        .join(norms, "cluster")
    )
