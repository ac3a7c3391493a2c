"""Prefilter shingle sets to those that may be similar to another distinct set.

A segment that is unique within its band implies at least one difference from every other set in
that band. A set with more unique segments than the threshold allows therefore has no match there.
This prunes most documents before their far more numerous deletion neighbours are indexed.

The signatures of the whole corpus are packed at twelve bytes each and shuffled once into buckets
of bounded size. Packing truncates the hashes, which can only cause false positives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import mix64, concat_ranges, run_starts, to_lists
from wardline.llm.similarity.segments import Similarity, band_upper_bounds, split
from wardline.llm.similarity.shingles import build_hashed_sets
from wardline.llm.texts import Texts, map_texts, split_batches_by_bytes
from wardline.sources.scratch import stage_with_metrics

_ENTRIES_PER_BUCKET = 2**20
_PROFILE_SCHEMA = "size long, digest binary, tag long, filled array<long>, allowed array<long>, tight long"
_PACKET_SCHEMA = "bucket int, owners binary, values binary"


class SetProfiles(NamedTuple):
    """Shingle set statistics collected in a single pass over the texts.

    Attributes:
        rows: The ``size``, ``digest`` and short ``tag`` of the set for each ``row``. The arrays
            ``filled`` and ``allowed`` hold the number of non-empty segments and the maximum number
            of differences from a match, for the home band and the band below.
        filled: The total number of non-empty segments across all rows.
        tight_bands: Bitmask of the upper bounds of the bands in which some set's non-empty segments
            provide fewer probe steps than it needs.
    """

    rows: DataFrame
    filled: int
    tight_bands: int


def profile_sets(texts_df: DataFrame, similarity: Similarity) -> SetProfiles:
    def profile_batch(batch: Texts) -> list:
        sets = build_hashed_sets(batch, similarity.shingle_words)
        n_nonempty = np.zeros((batch.size, 2), np.int64)
        tight_bands = np.zeros(batch.size, np.int64)
        for visiting in (False, True):
            in_band = similarity.takes_part(sets.sizes, visiting)
            segments = split(sets.where(in_band), similarity, visiting)
            sizes = sets.sizes[in_band]
            n_nonempty[in_band, int(visiting)] = segments.totals(segments.sizes > 0)
            available_steps = segments.totals(np.minimum(segments.sizes, 2))
            has_too_few_steps = available_steps < similarity.steps_needed(
                sizes, visiting
            )
            tight_bands[in_band] += (
                band_upper_bounds(sizes, visiting) * has_too_few_steps
            )
        max_match_sizes = [
            similarity.largest_partner(sets.sizes),
            band_upper_bounds(sets.sizes, visiting=True),
        ]
        max_diffs = similarity.max_differences(
            np.stack(max_match_sizes, axis=1) + sets.sizes[:, None]
        )
        digests = sets.digests()
        return [
            sets.sizes,
            digests,
            _digests_to_tags(digests),
            n_nonempty.tolist(),
            max_diffs.tolist(),
            tight_bands,
        ]

    profiles_df, metrics = stage_with_metrics(
        map_texts(texts_df, profile_batch, _PROFILE_SCHEMA),
        filled=F.expr("sum(filled[0] + filled[1])"),
        tight=F.bit_or("tight"),
    )
    return SetProfiles(profiles_df, metrics["filled"] or 0, metrics["tight"] or 0)


def find_candidate_sets(
    texts_df: DataFrame, profiles: SetProfiles, similarity: Similarity
) -> DataFrame:
    """Return one row for each distinct set that may have a match.

    Returns:
        ``digest``, ``size``, a representative ``row``, the flags ``at_home`` and ``below`` for the
        bands that may contain a match, and ``private``, the number of segments unique to the set.
    """
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    buckets = max(profiles.filled // _ENTRIES_PER_BUCKET, parallelism)
    generate_packets = partial(
        _generate_signature_packets, similarity=similarity, buckets=buckets
    )
    signatures_df = texts_df.select("text").mapInArrow(generate_packets, _PACKET_SCHEMA)
    counts_df = _apply_per_bucket(
        signatures_df,
        buckets,
        lambda packets: _count_shared(packets, buckets),
        _PACKET_SCHEMA,
    )
    shared_df = _apply_per_bucket(
        counts_df, buckets, _sum_shared_counts, "tag long, shared array<long>"
    )

    n_nonempty = F.col("filled")
    max_diffs = F.col("allowed")
    n_unique = [
        n_nonempty[band] - F.zeroifnull(F.col("shared")[band]) for band in (0, 1)
    ]
    in_home_band, in_lower_band = (
        (n_nonempty[band] > 0) & (n_unique[band] <= max_diffs[band]) for band in (0, 1)
    )
    return (
        profiles.rows.join(shared_df, "tag", "left")
        .withColumns({"at_home": in_home_band, "below": in_lower_band})
        .withColumn("private", F.greatest(n_unique[0], F.lit(0)))
        .where("at_home OR below")
        .groupBy("digest", "size", "at_home", "below", "private")
        .agg(F.min("row").alias("row"))
    )


def _apply_per_bucket(
    packets: DataFrame, buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket in a separate task."""
    partitioned_df = packets.repartitionById(buckets, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(func, schema)


def _pack(
    hashes: np.ndarray, buckets: int, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Serialize entries into one row per non-empty bucket, using the high bits of ``hashes``."""
    bucket_ids = (hashes.view(np.uint64) >> np.uint64(33)).view(
        np.int64
    ) * buckets >> 31
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = run_starts(bucket_ids)
    payloads = (
        pa.array(
            [chunk.tobytes() for chunk in np.split(column, starts)[1:]], pa.binary()
        )
        for column in (owners[order].astype("<i8"), values[order].astype("<u4"))
    )
    return pa.record_batch(
        [bucket_ids[starts], *payloads], ["bucket", "owners", "values"]
    )


def _unpack(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        b"".join(packets[name].to_pylist()) for name in ("owners", "values")
    )
    return np.frombuffer(owners, "<i8"), np.frombuffer(values, "<u4")


def _digests_to_tags(digests: list[bytes]) -> np.ndarray:
    """Truncate digests to even 64-bit tags. ``tag + 1`` identifies the set in the band below."""
    return np.frombuffer(b"".join(digests), "<i8")[::2] & ~1


def _generate_signature_packets(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, buckets: int
) -> Iterator[pa.RecordBatch]:
    signatures = []
    owners = []
    seen_tags = np.zeros(0, np.int64)
    for batch in split_batches_by_bytes(batches, "text"):
        sets = build_hashed_sets(Texts.of(batch["text"]), similarity.shingle_words)
        tags = _digests_to_tags(sets.digests())
        is_new = np.zeros(len(tags), bool)
        is_new[np.unique(tags, return_index=True)[1]] = True
        is_new &= ~np.isin(tags, seen_tags)
        seen_tags = np.append(seen_tags, tags[is_new])
        for visiting in (False, True):
            is_included = is_new & similarity.takes_part(sets.sizes, visiting)
            segments = split(sets.where(is_included), similarity, visiting)
            is_nonempty = segments.sizes > 0
            signatures.append(segments.signatures.compress(is_nonempty))
            owners.append(
                np.repeat(tags[is_included] + visiting, segments.totals(is_nonempty))
            )
        if sum(map(len, owners)) >= _ENTRIES_PER_BUCKET:
            yield _pack_with_salting(
                np.concatenate(signatures), np.concatenate(owners), buckets
            )
            signatures = []
            owners = []
            seen_tags = seen_tags[:0]
    if owners:
        yield _pack_with_salting(
            np.concatenate(signatures), np.concatenate(owners), buckets
        )


def _pack_with_salting(
    signatures: np.ndarray, owners: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack the entries of distinct sets, salting hot signatures to avoid bucket skew.

    Two entries are enough to detect a shared signature. If at least two more remain, they get the
    same salted signature, so they are still detected as shared.
    """
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    starts = run_starts(signatures)
    run_lengths = np.diff(starts, append=len(signatures))
    starts = starts[run_lengths >= 4]
    n_salted = run_lengths[run_lengths >= 4] - 2
    salted = mix64(signatures[starts] + owners[starts].view(np.uint64))
    signatures[concat_ranges(starts + 2, n_salted)] = np.repeat(salted, n_salted)
    return _pack(signatures, buckets, owners, signatures)


def _count_shared(packets: pa.Table, buckets: int) -> pa.Table:
    """Count, for each owner, the signatures in this bucket that it shares with another owner."""
    owners, keys = _unpack(packets)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = run_starts(keys)
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = np.repeat(has_multiple_owners, np.diff(starts, append=len(keys)))
    order = np.lexsort([keys[is_shared], owners[is_shared]])
    keys = keys[is_shared][order]
    owners = owners[is_shared][order]
    owners, counts = np.unique(owners[run_starts(owners, keys)], return_counts=True)
    return pa.table(_pack(owners, buckets, owners, counts))


def _sum_shared_counts(packets: pa.Table) -> pa.Table:
    owners, counts = _unpack(packets)
    tags, tag_idx = np.unique(owners & ~1, return_inverse=True)
    totals = np.bincount(2 * tag_idx + (owners & 1), counts, 2 * len(tags)).astype(
        np.int64
    )
    return pa.table([tags, to_lists(np.full(len(tags), 2), totals)], ["tag", "shared"])
