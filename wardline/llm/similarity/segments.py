"""Group sets into size bands and hash-partition their shingles into segments.

A band holds the sets with sizes in ``(upper_bound / 2, upper_bound]``, where the upper bound is a
power of two. A set is indexed in its own (home) band and also probes the band below (``visiting``)
if it could match a set there. Two similar sets are thus always compared in the smaller set's band.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from wardline.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from wardline.llm.similarity.shingles import Sets


@dataclass(frozen=True)
class Similarity:
    """The shingle width and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be from 0.5 to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (total_size - overlap)

    def max_differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets of this combined size."""
        numerator, denominator = self.ratio
        return total_size * (denominator - numerator) // (denominator + numerator)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.ratio
        return sizes * denominator // numerator

    def takes_part(self, sizes: np.ndarray, visiting: bool) -> np.ndarray:
        """Flag the sets that can match in their home band, or in the band below if ``visiting``."""
        upper_bounds = band_upper_bounds(sizes, visiting)
        return (sizes > 0) & (sizes <= self.largest_partner(upper_bounds))

    def steps_needed(self, sizes: np.ndarray, visiting: bool) -> np.ndarray:
        """Return how many differences rule out every set of equal or smaller size in the band."""
        return (
            self.max_differences(
                sizes + np.minimum(sizes, band_upper_bounds(sizes, visiting))
            )
            + 1
        )

    def segment_counts(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return about 1.5 times the pigeonhole minimum, so that common segments can be skipped."""
        return (
            3
            * self.max_differences(upper_bounds + self.largest_partner(upper_bounds))
            // 2
            + 1
        )


class Segments(NamedTuple):
    """The concatenated segments of several sets, including empty segments.

    Attributes:
        counts: The number of segments in each set.
        signatures: For each segment, a hash of its band and index plus the sum of its shingles.
            Subtracting a shingle therefore gives the signature of the segment without it.
        of_shingle: For each shingle, the index of its segment in ``signatures``.
        sizes: The number of shingles in each segment.
    """

    counts: np.ndarray
    signatures: np.ndarray
    of_shingle: np.ndarray
    sizes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment ``values`` for each set."""
        return np.add.reduceat(
            values, lengths_to_offsets(self.counts)[:-1], dtype=np.int64
        )


def band_upper_bounds(sizes: np.ndarray, visiting: bool) -> np.ndarray:
    _, bit_lengths = np.frexp(np.maximum(sizes - 1, 0))
    return (1 << bit_lengths.astype(np.int64)) >> int(visiting)


def split(sets: Sets, similarity: Similarity, visiting: bool) -> Segments:
    """Partition hashed sets into the segments of their home band, or of the band below."""
    upper_bounds = band_upper_bounds(sets.sizes, visiting)
    counts = similarity.segment_counts(upper_bounds)
    high_bits = (sets.shingles >> np.uint64(33)).view(np.int64)
    segment_idx = high_bits * np.repeat(counts, sets.sizes) >> 31
    segment_idx += np.repeat(lengths_to_offsets(counts)[:-1], sets.sizes)
    signatures = mix64(concat_ranges(upper_bounds << 32, counts))
    np.add.at(signatures, segment_idx, sets.shingles)
    sizes = np.bincount(segment_idx, minlength=len(signatures))
    return Segments(counts, signatures, segment_idx, sizes)
