"""Graph analysis of patient handovers between physicians."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import all_not_null
from wardline.operators import graphs
from wardline.operators.timeline import previous_value
from wardline.plans.readmissions import patient_timeline
from wardline.sources.scratch import stage


def physician_handovers(stays: DataFrame) -> DataFrame:
    """Build an edge for each pair of a patient's consecutive stays with different physicians."""
    return (
        patient_timeline(stays.where(all_not_null("patient_id")))
        .annotate(source=previous_value("physician_id"))
        .rows.selectExpr("source", "physician_id AS target", "patient_id")
        .where("source != target")
    )


def care_teams(stays: DataFrame, min_patients: int = 3) -> DataFrame:
    """Assign each physician to a team: their connected component in the handover graph.

    An edge requires at least ``min_patients`` distinct patients handed over, in either direction.
    """
    endpoints = ["source", "target"]
    edges = stage(
        physician_handovers(stays)
        .groupBy(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .agg(F.count_distinct("patient_id").alias("patients"))
        .where(F.col("patients") >= min_patients)
    )
    all_nodes = stays.where(all_not_null("physician_id")).selectExpr(
        "physician_id", "0 AS links"
    )
    physicians = (
        all_nodes.union(edges.select(F.explode(F.array(*endpoints)), F.lit(1)))
        .groupBy("physician_id")
        .agg(F.sum("links").alias("links"))
        .withColumn("node", F.col("physician_id"))
    )
    teams = graphs.assign_group_ids(
        physicians, "physician_id", graphs.component_labels(edges)
    )
    return teams.selectExpr(
        "physician_id", "group_id AS team_id", "group_size AS team_size", "links"
    )


def handover_rank(stays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each physician's PageRank centrality in the handover graph."""
    return graphs.page_rank(physician_handovers(stays), iterations).selectExpr(
        "node AS physician_id",
        "weight_in AS handovers_in",
        "weight_out AS handovers_out",
        "score",
    )
