"""Build shingle sets for a batch of texts.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width produces a single shingle of all its words. A text with no words produces no shingles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wardline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from wardline.llm.texts import NOT_SPACE, Texts, WordSpans, window_hashes


class Sets(NamedTuple):
    """The sorted, distinct ``shingles`` of each text, concatenated into one array."""

    sizes: np.ndarray
    shingles: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        offsets = lengths_to_offsets(self.sizes).tolist()
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]

    def where(self, mask: np.ndarray) -> "Sets":
        return Sets(self.sizes[mask], self.shingles[np.repeat(mask, self.sizes)])


def build_hashed_sets(texts: Texts, width: int) -> Sets:
    """Encode shingles as 64-bit hashes that are comparable across batches."""
    words = texts.words(NOT_SPACE)
    hashes = texts.lowered().hashes(words.starts, words.ends)
    padded, starts, counts = _build_windows(hashes, words, width)
    return _deduplicate_shingles(window_hashes(padded, width)[starts], counts)


def build_dictionary_encoded_sets(texts: Texts, width: int) -> Sets:
    """Encode shingles as collision-free, zero-based IDs that are local to this batch."""
    words = texts.words(NOT_SPACE)
    offsets = np.append(0, np.stack([words.starts, words.ends], axis=1))
    word_bytes = texts.lowered().between(offsets).take(np.arange(1, len(offsets), 2))
    padded, starts, counts = _build_windows(
        _dictionary_encode(word_bytes) + 1, words, width
    )
    codes = np.zeros(len(starts), np.int64)
    code_limit = 1
    base = int(padded.max(initial=0)) + 1
    for position in range(width):
        if code_limit * base >= 2**63:
            codes, code_limit = _dictionary_encode(pa.array(codes)), len(codes)
        codes = codes * base + padded[starts + position]
        code_limit = code_limit * base
    return _deduplicate_shingles(_dictionary_encode(pa.array(codes)), counts)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_windows(
    values: np.ndarray, words: WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word values with short texts zero-padded, window starts and windows per text."""
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    lengths = words.counts + padding
    counts = np.maximum(lengths - width + 1, 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], padding), 0)
    return padded, concat_ranges(lengths_to_offsets(lengths)[:-1], counts), counts


def _deduplicate_shingles(shingles: np.ndarray, counts: np.ndarray) -> Sets:
    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    unique_idx = run_starts(shingles, segment_ids(counts))
    return Sets(np.diff(np.searchsorted(unique_idx, offsets)), shingles[unique_idx])
