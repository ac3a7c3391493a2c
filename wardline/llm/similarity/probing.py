"""Build an inverted index of segments and their one-deletion neighbours, and select probes.

Each signature has two posting lists: sets that contain exactly that segment, and sets that contain
it after one shingle is deleted. A set can run up to two probe steps for each of its segments:

1. probe for equal segments, which proves one difference from every set that does not match;
2. also probe for segments with one shingle more or fewer, which proves a second difference.

A set can use any steps that together prove one more difference than the threshold allows. It skips
the steps with the longest posting lists, which keeps boilerplate out of the join. Empty segments
would have the longest lists of all, so they are only indexed in the rare bands that require them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import segment_ids, concat_ranges, run_ids, run_starts
from wardline.llm.similarity.segments import Similarity, band_upper_bounds, split
from wardline.llm.similarity.shingles import build_hashed_sets
from wardline.llm.texts import Texts, split_batches_by_bytes

_ENTRY_SCHEMA = (
    "signature long, set_id long, visiting boolean, segment int, deleted boolean, "
    "two_steps boolean, spare int"
)
_ENTRIES_PER_TASK = 2**19


def build_index(
    sets_df: DataFrame, similarity: Similarity, tight_bands: int
) -> DataFrame:
    """Index the segments and deletion neighbours whose signature also occurs in another set.

    Deletion neighbours are flagged as ``deleted``. Each entry includes the lengths of its
    signature's two posting lists, ``n_equal`` and ``n_larger``, and ``spare``, the number of probe
    steps its set can skip.

    Args:
        tight_bands: Bitmask of the upper bounds of the bands that also index empty segments.
    """
    entries_df = sets_df.select("set_id", "at_home", "below", "text").mapInArrow(
        partial(
            _generate_index_entries, similarity=similarity, tight_bands=tight_bands
        ),
        _ENTRY_SCHEMA,
    )
    list_lengths_df = (
        entries_df.groupBy("signature")
        .agg(
            F.expr("count_if(NOT visiting AND NOT deleted) AS n_equal"),
            F.expr("count_if(NOT visiting AND deleted) AS n_larger"),
            F.expr("count(*) > 1 AND NOT bool_and(deleted) AS matching"),
        )
        .where("matching AND n_equal + n_larger > 0")
        .drop("matching")
    )
    # Few signatures match and each has one small row, so a hash join avoids sorting all entries.
    return entries_df.join(list_lengths_df.hint("shuffle_hash"), "signature")


def list_members(index: DataFrame) -> DataFrame:
    """Return one ``(list, length, set_id)`` row for each member of each posting list."""
    return index.where("NOT visiting").selectExpr(
        "signature + int(deleted) AS list",
        "if(deleted, n_larger, n_equal) AS length",
        "set_id",
    )


def choose_probes(index: DataFrame, num_entries: int) -> DataFrame:
    """Return one ``(list, length, set_id)`` row for each posting list that a set must probe.

    These lists contain every similar set that is no larger than the probing set. Steps with no
    matches cost nothing and appear in neither the index nor the result. ``num_entries`` is the size
    of the index and determines the number of tasks.
    """
    num_tasks = max(
        num_entries // _ENTRIES_PER_TASK,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    by_task = index.withColumn(
        "task", F.pmod(F.xxhash64("set_id"), F.lit(num_tasks))
    ).groupBy("task")
    return by_task.applyInArrow(_allocate_probes, "list long, length long, set_id long")


def _allocate_probes(index: pa.Table) -> pa.Table:
    sorted_index = index.sort_by(
        [(name, "ascending") for name in ("set_id", "visiting", "segment")]
    )
    entries = {
        name: sorted_index[name].to_numpy() for name in sorted_index.column_names
    }
    prober_idx = run_ids(entries["set_id"], entries["visiting"])
    segment_idx = run_ids(prober_idx, entries["segment"])
    is_full_segment = ~entries["deleted"]
    n_equal = entries["n_equal"] - (is_full_segment & ~entries["visiting"])
    n_larger = entries["n_larger"] * (is_full_segment & entries["two_steps"])

    # Second steps are listed first and cost at least as much, so a second step is never selected
    # without its first step.
    starts = run_starts(segment_idx)
    two_step_costs = (
        np.add.reduceat(n_equal + n_larger, starts) * entries["two_steps"][starts]
    )
    costs = np.concatenate(
        [two_step_costs, np.add.reduceat(n_equal * is_full_segment, starts)]
    )
    step_probers, n_skippable = (
        np.tile(column[starts], 2) for column in (prober_idx, entries["spare"])
    )
    cost_rank = np.empty(len(costs), np.int64)
    cost_rank[np.lexsort([-costs, step_probers])] = concat_ranges(
        0, np.bincount(step_probers)
    )
    use_second, use_first = (cost_rank >= n_skippable).reshape(2, -1)[:, segment_idx]

    def build_probes(
        mask: np.ndarray, list_offset: int, length_column: str
    ) -> pa.Table:
        columns = [
            entries["signature"] + list_offset,
            entries[length_column],
            entries["set_id"],
        ]
        return pa.table(columns, ["list", "length", "set_id"]).filter(mask)

    return pa.concat_tables(
        [
            build_probes(
                np.where(is_full_segment, use_first, use_second) & (n_equal > 0),
                0,
                "n_equal",
            ),
            build_probes(use_second & (n_larger > 0), 1, "n_larger"),
        ]
    )


def _generate_index_entries(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, tight_bands: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        all_sets = build_hashed_sets(Texts.of(batch["text"]), similarity.shingle_words)
        for visiting, flag_column in ((False, "at_home"), (True, "below")):
            in_band = batch[flag_column].to_numpy(zero_copy_only=False)
            sets = all_sets.where(in_band)
            segments = split(sets, similarity, visiting)
            set_idx = segment_ids(segments.counts)
            sizes = segments.sizes
            in_tight_band = band_upper_bounds(sets.sizes, visiting) & tight_bands > 0
            steps = np.where(in_tight_band[set_idx], 2, np.minimum(sizes, 2))
            n_skippable = segments.totals(steps) - similarity.steps_needed(
                sets.sizes, visiting
            )

            full_segments = np.flatnonzero(steps)
            is_deletable = steps[segments.of_shingle] == 2
            segment_idx = np.append(full_segments, segments.of_shingle[is_deletable])
            signatures = segments.signatures[segment_idx]
            signatures[len(full_segments) :] -= sets.shingles[is_deletable]
            columns = {
                # Reserve the lowest bit to distinguish a signature's two posting lists.
                "signature": signatures.view(np.int64) & ~1,
                "set_id": batch["set_id"].to_numpy()[in_band][set_idx[segment_idx]],
                "visiting": np.full(len(segment_idx), visiting),
                "segment": concat_ranges(0, segments.counts).astype(np.int32)[
                    segment_idx
                ],
                "deleted": np.arange(len(segment_idx)) >= len(full_segments),
                "two_steps": steps[segment_idx] == 2,
                "spare": n_skippable.astype(np.int32)[set_idx[segment_idx]],
            }
            yield pa.record_batch(columns)
