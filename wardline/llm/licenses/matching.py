"""License matching by cosine similarity between sparse TF-IDF vectors.

A notice can appear anywhere, so each line, each paragraph and the full text are compared against
the templates. Feature hashing maps words to a fixed number of terms, so the document frequency
table has a constant size even though it is computed over the whole corpus.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import segment_ids, run_starts
from wardline.llm.licenses.templates import ALL_RIGHTS_RESERVED, EXTENDS
from wardline.llm.texts import (
    LETTER_OR_DIGIT,
    Texts,
    WordSpans,
    map_texts,
    split_batches_by_bytes,
)

_TERM_BITS = 20
_TERMS = 2**_TERM_BITS
# Sentinel term id used to aggregate the total document count along with the per-term counts.
_ANY_TERM = _TERMS


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term in the ``text`` column."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_TERMS + 1, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            words, terms = _terms(Texts.of(batch["text"]))
            _, distinct_terms, _ = _term_counts(segment_ids(words.counts), terms)
            np.add.at(counts, distinct_terms, 1)
            counts[_ANY_TERM] += len(batch)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["term", "documents"]
        )

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    terms, doc_counts = (
        partial_counts.groupBy("term").agg(F.sum("documents")).toArrow().columns
    )
    counts = np.zeros(_TERMS + 1)
    counts[terms.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + counts[_ANY_TERM]) / (1 + counts[:_TERMS]))).astype(
        np.float32
    )


def match_licenses(
    df: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Replace ``text`` with ``found``, an array of (``license``, ``cosine``) matches, best first.

    An "all rights reserved" notice is reported only if no license matches.
    """
    weights = df.sparkSession.sparkContext.broadcast(compute_idf(df))
    matcher = LicenseMatcher(templates, weights.value)

    def match_batch(texts: Texts) -> list[list]:
        cosines = matcher.best_cosines(texts, weights.value)
        matches: list[dict[str, float]] = [{} for _ in range(texts.size)]
        for row, column in zip(*np.nonzero(cosines >= min_cosine)):
            matches[row][matcher.licenses[column]] = round(
                float(cosines[row, column]), 4
            )
        return [list(map(_rank_matches, matches))]

    return map_texts(
        df, match_batch, "found array<struct<license: string, cosine: double>>"
    )


class LicenseMatcher:
    """Scores texts against templates, stored as unit vectors over the templates' vocabulary."""

    def __init__(self, templates: Sequence[tuple[str, str]], weights: np.ndarray):
        names, texts = zip(*templates)
        self.licenses, self._license_of = np.unique(names, return_inverse=True)
        words, terms = _terms(Texts.joined([text.encode() for text in texts]))
        template, term, value = _tfidf_vectors(
            segment_ids(words.counts), terms, weights
        )
        self._terms, row = np.unique(term, return_inverse=True)
        self._vectors = np.zeros((len(self._terms), len(texts)), np.float32)
        self._vectors[row, template] = value

    def best_cosines(self, texts: Texts, weights: np.ndarray) -> np.ndarray:
        """Return the highest cosine similarity for each text and license.

        Each passage counts only toward its closest license.
        """
        words, terms = _terms(texts)
        word_to_text = segment_ids(words.counts)
        scores = np.zeros((texts.size, len(self.licenses)), np.float32)
        for is_start in _passage_starts(texts, words):
            passage, term, value = _tfidf_vectors(
                np.cumsum(is_start) - 1, terms, weights
            )
            mask = np.isin(term, self._terms, kind="table")
            products = (
                self._vectors[np.searchsorted(self._terms, term[mask])]
                * value[mask, None]
            )
            starts = run_starts(passage[mask])
            cosines = np.add.reduceat(products, starts)
            text_idx = word_to_text[is_start][passage[mask][starts]]
            np.maximum.at(
                scores, (text_idx, self._license_of[cosines.argmax(1)]), cosines.max(1)
            )
        return scores


def _terms(texts: Texts) -> tuple[WordSpans, np.ndarray]:
    words = texts.words(LETTER_OR_DIGIT)
    hashes = texts.lowered().hashes(words.starts, words.ends)
    return words, (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)


def _passage_starts(texts: Texts, words: WordSpans) -> list[np.ndarray]:
    """Return masks marking the first word of each line, paragraph and text.

    A line with no words ends a paragraph.
    """
    breaks = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
    size = len(words.starts) + 1
    breaks_before = np.bincount(np.searchsorted(words.starts, breaks), minlength=size)[
        :-1
    ]
    is_text_start = np.bincount(words.bounds, minlength=size)[:-1] > 0
    return [
        is_text_start | (breaks_before > 0),
        is_text_start | (breaks_before > 1),
        is_text_start,
    ]


def _term_counts(passage_ids: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    keys = np.sort(passage_ids << _TERM_BITS | terms)
    starts = run_starts(keys)
    return (
        keys[starts] >> _TERM_BITS,
        keys[starts] % _TERMS,
        np.diff(starts, append=len(keys)),
    )


def _tfidf_vectors(
    passage_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return unit TF-IDF vectors as sparse (passage, term, value) arrays, using sublinear TF."""
    passage, term, count = _term_counts(passage_ids, terms)
    value = (1 + np.log(count, dtype=np.float32)) * weights[term]
    norms = np.sqrt(np.bincount(passage, value**2), dtype=np.float32)
    return passage, term, value / norms[passage]


def _rank_matches(found: dict[str, float]) -> list[tuple[str, float]]:
    superseded = {EXTENDS.get(name) for name in found}
    if len(found) > 1:
        superseded.add(ALL_RIGHTS_RESERVED)
    matches = [
        (str(name), cosine) for name, cosine in found.items() if name not in superseded
    ]
    return sorted(matches, key=lambda entry: -entry[1])
