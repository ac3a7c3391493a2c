"""Near-duplicate grouping by connected components of the Jaccard similarity graph.

Exact duplicates are collapsed to one set before the join. Each remaining set is first compared
with a single candidate, the one with the least unique text, which connects most of a near-duplicate
cluster in linear time. Every candidate pair that still spans two components is then verified, so
no edge that affects the components is missed, and no cluster is ever expanded into all its pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import freeing_shuffles, keyed_texts, row_key
from wardline.llm.similarity.probing import build_index, choose_probes, list_members
from wardline.llm.similarity.screening import profile_sets, find_candidate_sets
from wardline.llm.similarity.segments import Similarity
from wardline.llm.similarity.verifying import verify_lists, verify_pairs
from wardline.operators.graphs import component_labels
from wardline.operators.picking import first_per_key
from wardline.sources.scratch import discard_staged, stage, stage_with_count

# Posting lists up to this length expand into candidate pairs. Longer ones are verified in blocks.
_MAX_SHORT_LIST_LENGTH = 8


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group. The threshold is inclusive.

    A null text, or one without words, has an empty shingle set and matches nothing. Duplicate rows
    are treated like any other exact duplicates. A group's id is null only if all its ids are null.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected
        component) and ``component_size`` (the number of rows in the component).
    """
    return _assign_groups(docs, similarity).selectExpr(
        "row.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    Rows with the same id and text are deduplicated to one, even if they have no words.
    """
    canonical_keys = stage(
        _assign_groups(docs, similarity).where("row = first").select("row")
    )
    tiebreaker = F.to_json(
        F.struct(
            *(docs[name] for name in map(_quote_identifier, docs.drop("text").columns))
        )
    )
    keyed_docs = docs.select(
        row_key(docs), tiebreaker.alias("rest"), F.struct("*").alias("doc")
    )
    return first_per_key(
        keyed_docs.join(canonical_keys, "row", "left_semi"), ["row"], ["rest"]
    ).select("doc.*")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``row`` and ``size`` with its group's ``first`` row and ``component_size``."""
    texts = keyed_texts(docs)
    with freeing_shuffles(docs.sparkSession):
        profiles = profile_sets(texts, similarity)
        sets = stage(
            _with_texts(stage(find_candidate_sets(texts, profiles, similarity)), texts)
        )
        index, num_entries = stage_with_count(
            build_index(sets, similarity, profiles.tight_bands)
        )
        probes = stage(choose_probes(index, num_entries))
        members = stage(list_members(index).join(probes, "list", "left_semi"))
        labels = _label_components(sets, probes, members, similarity)
        group = F.coalesce(F.unhex(F.hex("label")), "digest").alias("group")
        assigned = stage(
            profiles.rows.join(labels, "digest", "left").select("row", "size", group)
        )
    discard_staged(profiles.rows, sets, index, probes, members)
    first_row = F.min(F.struct(F.isnull("row.doc_id"), "row"))["row"].alias("first")
    non_empty = assigned.where("size > 0")
    groups = non_empty.groupBy("group").agg(
        first_row, F.count("*").alias("component_size")
    )
    singletons = assigned.where("size = 0").selectExpr(
        "*", "row AS first", "1L AS component_size"
    )
    return non_empty.join(groups, "group").unionByName(singletons)


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each set's ``text`` and a ``set_id`` that increases with its unshared segment count."""
    rank = F.shiftleft(F.least("private", F.lit(2**13 - 1)), 50)
    sets = texts.join(candidates, "row").dropDuplicates(["row"])
    return sets.select(
        (rank + F.monotonically_increasing_id()).alias("set_id"),
        "digest",
        "size",
        "at_home",
        "below",
        "text",
    )


def _label_components(
    sets: DataFrame, probes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each set's ``digest`` and the ``label`` of its connected component."""
    list_representatives = members.groupBy("list").agg(F.min("set_id").alias("partner"))
    best_candidates = (
        probes.join(list_representatives, "list")
        .where("partner != set_id")
        .groupBy("set_id")
        .agg(F.min("partner").alias("partner"))
    )
    labels = sets.selectExpr("set_id", "digest", "set_id AS label")
    singletons = sets.withColumn("label", F.col("set_id"))
    labels = stage(
        _merge_labels(labels, verify_pairs(best_candidates, singletons, similarity))
    )

    entries = stage(
        probes.withColumn("probes", F.lit(True))
        .union(members.withColumn("probes", F.lit(False)))
        .join(labels.drop("digest"), "set_id")
    )
    is_short_list = F.col("length") <= _MAX_SHORT_LIST_LENGTH
    postings = entries.where(is_short_list & ~F.col("probes"))
    candidate_pairs = (
        entries.where(is_short_list & F.col("probes"))
        .join(
            postings.selectExpr("list", "set_id AS partner", "label AS other_label"),
            "list",
        )
        .where("label != other_label")
        .selectExpr(
            "least(set_id, partner) AS set_id", "greatest(set_id, partner) AS partner"
        )
        .distinct()
    )
    labelled_sets = sets.drop("digest").join(labels, "set_id")
    edges = verify_pairs(candidate_pairs, labelled_sets, similarity).union(
        verify_lists(entries.where(~is_short_list), labelled_sets, similarity)
    )
    return _merge_labels(labels, edges).select("digest", "label")


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    components = component_labels(edges).withColumnRenamed("node", "label")
    return labels.join(components, "label", "left").select(
        "set_id", "digest", F.coalesce("component", "label").alias("label")
    )
