"""Verify candidates by exact Jaccard similarity, pairwise or in blocks for long posting lists.

Both functions take ``sets_df`` with ``set_id``, ``size``, ``text`` and ``label`` columns and return
``(source, target)`` edges between labels. Sets with the same label are already connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import segment_ids
from wardline.llm.similarity.segments import Similarity
from wardline.llm.similarity.shingles import Sets, build_dictionary_encoded_sets
from wardline.llm.texts import Texts, split_batches_by_bytes
from wardline.sources.scratch import stage, stage_with_count

_LINK_SCHEMA = "source long, target long"
# Target text size per block. The minimum weight per set caps a block at about a thousand sets.
_BLOCK_BYTES = 2**21
_MIN_BYTES_PER_SET = 2**11
_SHINGLES_PER_PRODUCT = 2**11


def verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return an edge for each ``(set_id, partner)`` pair that meets the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", "other_text"):
            pair_texts = Texts.of(
                pa.concat_arrays([batch["text"], batch["other_text"]])
            )
            sets = build_dictionary_encoded_sets(pair_texts, similarity.shingle_words)
            keys = np.sort(segment_ids(sets.sizes) % len(batch) << 32 | sets.shingles)
            overlap = np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(batch)
            )
            is_match = similarity.links(overlap, sets.sizes.reshape(2, -1).sum(axis=0))
            yield batch.select(["source", "target"]).filter(is_match)

    numerator, denominator = similarity.ratio
    other_sets_df = sets_df.selectExpr(
        "set_id AS partner",
        "label AS target",
        "size AS other_size",
        "text AS other_text",
    )
    return (
        pairs_df.join(
            sets_df.selectExpr("set_id", "label AS source", "size", "text"), "set_id"
        )
        .join(other_sets_df, "partner")
        .where(
            f"{denominator} * least(size, other_size) >= {numerator} * greatest(size, other_size)"
        )
        .select("source", "target", "text", "other_text")
        .mapInArrow(verify_batches, _LINK_SCHEMA)
    )


def verify_lists(
    entries_df: DataFrame, sets_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough edges to connect each set that ``probes`` a ``list`` to its matches there.

    Most long posting lists hold a single cluster of near-duplicates that already share a label and
    need no verification. In the other lists, only pairs that include a set without the list's most
    frequent label matter. Related sets are grouped into blocks of bounded size, and two blocks that
    contain such a pair are compared in one task, however many lists they share. Candidate pairs are
    never materialized as rows.
    """
    dominant_labels_df = (
        entries_df.groupBy("list", "label")
        .agg(F.count("*").alias("entries"), F.bool_or("probes").alias("probed"))
        .groupBy("list")
        .agg(
            F.expr("max(struct(entries, label)).label AS commonest"),
            F.expr("count(*) > 1 AND bool_or(probed) AS mixed"),
        )
        .where("mixed")
    )
    mixed_entries_df, num_entries = stage_with_count(
        entries_df.join(dominant_labels_df, "list").selectExpr(
            "list", "length", "set_id", "probes", "label != commonest AS outsider"
        )
    )
    if not num_entries:
        return mixed_entries_df.selectExpr("set_id AS source", "set_id AS target")
    blocks_df = stage(_blocks(mixed_entries_df, sets_df))
    list_blocks_df = stage(
        mixed_entries_df.join(blocks_df, "set_id")
        .select("list", "probes", "outsider", "block")
        .distinct()
    )
    other_blocks_df = list_blocks_df.selectExpr(
        "list", "NOT probes AS probes", "block AS other"
    )
    block_pairs_df = (
        list_blocks_df.where("outsider")
        .join(other_blocks_df, ["list", "probes"])
        .selectExpr("least(block, other) AS low", "greatest(block, other) AS high")
        .distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    )
    return (
        block_pairs_df.join(blocks_df.join(sets_df, "set_id"), "block")
        .select("low", "high", "block", "label", "text")
        .groupBy("low", "high")
        .applyInArrow(
            lambda block_pair: _compare_blocks(block_pair, similarity), _LINK_SCHEMA
        )
    )


def _blocks(mixed_entries_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Assign a ``block`` to each ``set_id``, grouping sets by their longest posting list."""
    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES_PER_SET)).alias(
        "weight"
    )
    blocking_keys_df = (
        mixed_entries_df.groupBy("set_id")
        .agg(F.xxhash64(F.max(F.struct("length", "list", "outsider"))).alias("family"))
        .join(sets_df.select("set_id", weight), "set_id")
    )
    block_counts_df = blocking_keys_df.groupBy("family").agg(
        F.ceil(F.sum("weight") / _BLOCK_BYTES).alias("parts")
    )
    return blocking_keys_df.join(block_counts_df, "family").selectExpr(
        "set_id", "xxhash64(family, pmod(xxhash64(set_id), parts)) AS block"
    )


def _compare_blocks(block_pair: pa.Table, similarity: Similarity) -> pa.Table:
    """Return edges, at most one per set, that connect all matching pairs across two blocks."""
    sets = build_dictionary_encoded_sets(
        Texts.of(block_pair["text"].combine_chunks()), similarity.shingle_words
    )
    labels = block_pair["label"].to_numpy()
    block_ids = block_pair["block"].to_numpy()
    left_mask, right_mask = (
        block_ids == block_pair[side][0].as_py() for side in ("low", "high")
    )
    total_sizes = sets.sizes[left_mask][:, None] + sets.sizes[right_mask]
    rows, columns = np.nonzero(
        similarity.links(_intersection_sizes(sets, left_mask, right_mask), total_sizes)
    )
    roots = _find_component_roots(
        np.flatnonzero(left_mask)[rows],
        np.flatnonzero(right_mask)[columns],
        len(labels),
    )
    is_new_edge = labels != labels[roots]
    return pa.table(
        [labels[is_new_edge], labels[roots][is_new_edge]], ["source", "target"]
    )


def _intersection_sizes(
    sets: Sets, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by pairs of different sets by multiplying incidence matrices."""
    set_idx = segment_ids(sets.sizes)
    bincount = partial(np.bincount, minlength=len(set_idx))
    in_left, in_right = (
        bincount(sets.shingles[mask[set_idx]]) > 0 for mask in (left_mask, right_mask)
    )
    is_shared = in_left & in_right & (bincount(sets.shingles) > 1)
    entry_mask = is_shared[sets.shingles]
    set_idx, columns = (
        set_idx[entry_mask],
        (np.cumsum(is_shared) - 1)[sets.shingles[entry_mask]],
    )
    overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(left_mask), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[set_idx[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left_mask] @ incidence[right_mask].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[sources] != roots[targets]
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
    return roots
