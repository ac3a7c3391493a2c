"""Iterative graph algorithms on edge lists with ``source`` and ``target`` columns.

Each iteration is staged in shared storage to truncate lineage. This keeps query plans small, and
losing an executor only requires rerunning its active tasks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.timeline import annotate, running_min, total_count
from wardline.sources.scratch import (
    discard_staged,
    stage,
    stage_with_count,
    stage_with_metrics,
)

_EDGES_PER_SHARD = 100_000
# A star graph contracts in two iterations with a fixed seed. Reseeding each time would only halve it.
_LEVELS_PER_HASH = 4


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Find connected components, ignoring edge direction and self-loops.

    Returns ``node`` and ``component`` for each node with an edge to another node. ``component``
    is an arbitrary node in the component. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each node is assigned to the node with the smallest hash among itself and its
    neighbours, and the resulting groups become the nodes of a smaller graph. This takes a
    logarithmic number of iterations even on long chains, and never adds edges.
    """
    edges_df, edge_count = stage_with_count(_to_undirected(edges_df))
    labels_by_level = []
    for level in count():
        labels_df = stage(_smallest_neighbour(edges_df, seed=level // _LEVELS_PER_HASH))
        labels_by_level.append(labels_df)
        if edge_count:
            previous_df = edges_df
            contracted_df = _relabel(
                _relabel(previous_df, "source", labels_df), "target", labels_df
            )
            edges_df, edge_count = stage_with_count(_to_undirected(contracted_df))
            discard_staged(previous_df)
        if not edge_count:
            break

    # Later levels are smaller, so composing in reverse order keeps all but one join small.
    labels_df = labels_by_level.pop()
    for previous_df in reversed(labels_by_level):
        labels_df = _relabel(previous_df, "component", labels_df)
    return labels_df


def assign_group_ids(
    members_df: DataFrame, member_col: str, labels_df: DataFrame
) -> DataFrame:
    """Add ``group_id`` (the minimum ``member_col`` in the row's component) and ``group_size``.

    The ``node`` column of ``members_df`` maps each row to a node. Nodes missing from
    ``labels_df``, the output of :func:`component_labels`, are singleton components.
    """
    labelled_df = stage(_relabel(members_df, "node", labels_df))
    return annotate(
        labelled_df,
        ["node"],
        [member_col],
        group_id=running_min(member_col),
        group_size=total_count(),
    ).drop("node")


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _smallest_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    source, target = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    return (
        edges_df.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(source, target).alias("smaller"),
        )
        .groupBy("node")
        .agg(F.min("smaller")["node"].alias("component"))
    )


def _relabel(rows: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, if it has one."""
    lookup_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    relabelled_df = rows.join(lookup_df, node_col, "left").withColumn(
        node_col, F.coalesce("_label", node_col)
    )
    return relabelled_df.select(*rows.columns)


def find_reachable_nodes(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``starts``, including the start nodes.

    The edges in ``steps`` must be acyclic, with at most one outgoing edge per node. Uses pointer
    jumping, so paths of length n take about log2(n) iterations.
    """
    reached_df = starts
    steps, edge_count = stage_with_count(steps)
    while edge_count:
        outgoing_df = steps.join(
            reached_df.select(F.col("node").alias("source")), "source"
        )
        reached_df = reached_df.union(
            stage(outgoing_df.select(F.col("target").alias("node")))
        )
        two_hop_df = steps.withColumnRenamed("target", "via").join(
            steps.withColumnRenamed("source", "via"), "via"
        )
        steps, edge_count = stage_with_count(two_hop_df.select("source", "target"))
    return reached_df


def find_temporally_reachable_nodes(
    origins_df: DataFrame, contacts_df: DataFrame, max_hops: int
) -> DataFrame:
    """Find nodes reachable from ``origins_df`` along paths with strictly increasing edge times.

    Args:
        origins_df: One row per ``node``, with the ``time`` after which its edges can be traversed.
        contacts_df: Edges with a ``time`` column. Pass a stored or staged table.

    Returns:
        One row per origin or reached ``node``, with the minimum ``hops`` and the earliest ``time``
        for that hop count. Longer paths that arrive earlier are still extended.
    """
    frontier_df = stage(origins_df.select("node", F.lit(0).alias("hops"), "time"))
    reached_df = frontier_df
    for hops in range(1, max_hops + 1):
        sources_df = frontier_df.select(
            F.col("node").alias("source"), F.col("time").alias("since")
        )
        frontier_df, frontier_size = stage_with_count(
            contacts_df.join(sources_df, "source")
            .where(F.col("time") > F.col("since"))
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("time").alias("time"))
        )
        if frontier_size == 0:
            break
        reached_df = reached_df.union(frontier_df)
    shortest_paths_df = reached_df.groupBy("node").agg(
        F.min(F.struct("hops", "time")).alias("best")
    )
    return shortest_paths_df.select("node", "best.*")


def page_rank(edges_df: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores. Duplicate edges add weight.

    The scores of dangling nodes (no outgoing edges) are redistributed evenly across all nodes.

    Returns:
        One row per ``node`` with ``weight_in``, ``weight_out`` and ``score``.
    """
    weighted_edges_df = stage(
        edges_df.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    nodes_df, metrics = stage_with_metrics(
        _node_weights(weighted_edges_df),
        nodes=F.count("*"),
        dead_ends=F.count_if(F.col("weight_out") == 0),
    )
    node_count = max(metrics["nodes"], 1)
    scores_df = nodes_df.withColumn("score", F.lit(1 / node_count))
    dangling_mass = metrics["dead_ends"] / node_count

    # Partition and sort the edges once so each iteration only shuffles scores. Salt the edges of
    # high-degree nodes across several shards to avoid skew.
    links_df = (
        weighted_edges_df.join(nodes_df.withColumnRenamed("node", "source"), "source")
        .selectExpr(
            "source",
            "pmod(xxhash64(target), shards) AS shard",
            "target",
            "weight / weight_out AS share",
        )
        .repartition("source", "shard")
        .sortWithinPartitions("source", "shard")
        .persist()
    )
    try:
        for _ in range(iterations):
            base_score = (1 - damping + damping * dangling_mass) / node_count
            previous_scores_df = scores_df
            scores_df, metrics = stage_with_metrics(
                _propagate_scores(previous_scores_df, links_df, damping, base_score),
                stranded=F.expr("sum(if(weight_out = 0, score, 0))"),
            )
            dangling_mass = metrics["stranded"] or 0.0
            discard_staged(previous_scores_df)
    finally:
        links_df.unpersist()
    return scores_df.drop("shards")


def _node_weights(weighted_edges_df: DataFrame) -> DataFrame:
    outgoing_df = weighted_edges_df.selectExpr(
        "source AS node", "0 AS arriving", "weight AS leaving"
    )
    incoming_df = weighted_edges_df.selectExpr("target", "weight", "0")
    return (
        outgoing_df.union(incoming_df)
        .groupBy("node")
        .agg(
            F.sum("arriving").alias("weight_in"),
            F.sum("leaving").alias("weight_out"),
            (F.floor(F.count_if(F.col("leaving") > 0) / _EDGES_PER_SHARD) + 1).alias(
                "shards"
            ),
        )
    )


def _propagate_scores(
    scores_df: DataFrame, links_df: DataFrame, damping: float, base_score: float
) -> DataFrame:
    source_scores_df = scores_df.selectExpr(
        "node AS source", "explode(sequence(0, shards - 1)) AS shard", "score"
    )
    contributions_df = links_df.join(source_scores_df, ["source", "shard"]).selectExpr(
        "target AS node", "score * share AS received"
    )
    return (
        scores_df.drop("score")
        .unionByName(contributions_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("weight_in", "weight_out", "shards")
            ),
            (F.zeroifnull(F.sum("received")) * damping + base_score).alias("score"),
        )
    )
