"""Benchmark decontamination using a prefix-filtered set similarity join.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Benchmark
items are split into passages, each represented by its set of word shingles. A passage matches a
document window of the same length if the window meets the containment threshold for that set.

1. Count the benchmark's shingles across the corpus, and sort each passage's shingles by ascending
   frequency.
2. Join only the prefix shingles with the documents: a window missing at most ``k`` shingles must
   contain one of the first ``k + 1`` (Chaudhuri, Ganti and Kaushik, 2006).
3. Apply length and position filters to get the candidate windows around each hit.
4. Verify the candidates against the passage's words, so hash collisions cannot affect the result.

Document shingles first pass through a fixed-size Bloom filter, so only likely matches are shuffled.
Nothing else is explicitly broadcast, so the benchmark can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.arrays import to_lists, to_structs
from wardline.llm.corpus import keyed_texts, exclude_rows
from wardline.llm.texts import (
    LETTER_OR_DIGIT,
    Texts,
    WordSpans,
    map_texts,
    split_batches_by_bytes,
    window_hashes,
)
from wardline.sources.scratch import stage

# 16 MB. With ten million prefix shingles, the false positive rate is about 1 in 14.
_FILTER_BITS = 2**27
_PREFIX_HITS_SCHEMA = (
    "array<struct<shingle: long, position: long, lead: int, context: string>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item against a document.

    Attributes:
        passage_words: Length in words of the sliding window that splits an item into passages.
            The whole item is one passage if it is shorter than this, or if this is ``None``.
        containment: Minimum fraction of a passage's distinct shingles that a window must contain.
        verbatim: Whether the window must also equal the passage word for word.
        shingle_words: Words per shingle. A shorter passage is one shingle.
    """

    passage_words: int | None = 10
    containment: float = 1.0
    verbatim: bool = True
    shingle_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1 or (self.verbatim and self.containment < 1):
            raise ValueError(
                "containment must be in (0, 1], and 1 for verbatim matches"
            )
        if self.shingle_words < 1 or (
            self.passage_words is not None and self.passage_words < 1
        ):
            raise ValueError("passages and shingles need at least one word")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Locate the items of ``benchmark`` (``item_id``, ``text``) in each row of ``docs``.

    Null and empty texts have no words and never match. Items that share an id count as one. An
    item with a null id still marks documents as contaminated, but is omitted from ``item_ids``.

    Returns:
        ``doc_id``, ``n_words``, the matched word index ``spans`` (zero-based, merged, end
        exclusive), their total length ``n_hit``, the ``item_ids`` as sorted strings, and
        ``contaminated``.
    """
    scanned, matches = _find_matches(docs, benchmark, overlap)
    merged_spans = _merge_spans(matches)
    return scanned.join(merged_spans, "row", "left").select(
        "row.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, overlap)
    return exclude_rows(docs, stage(matches.select("row").distinct()))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and the matching windows (``start``, ``end``, ``item_id``)."""
    texts = keyed_texts(docs)
    item_passages = stage(_extract_passages(benchmark, overlap))
    passages = item_passages.drop("item_id").dropDuplicates(["passage"])
    # For each shingle width, how many words a match can extend on either side of a shingle.
    margins = dict(
        item_passages.groupBy("width").agg(F.expr("max(size(words) - width)")).collect()
    )
    shingles = stage(_hash_shingles(passages))
    counts = _count_corpus_shingles(texts, _build_bloom_filter(shingles), list(margins))
    prefixes = stage(
        _select_prefix_shingles(shingles, counts, overlap).join(passages, "passage")
    )
    scanned = stage(_find_prefix_hits(texts, _build_bloom_filter(prefixes), margins))
    candidates = scanned.select("row", "n_words", F.inline("sightings")).join(
        prefixes, "shingle"
    )
    matches = _verify_windows(_build_candidate_windows(candidates, overlap), overlap)
    return scanned, matches.join(item_passages.select("passage", "item_id"), "passage")


def _extract_passages(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    def tokenize(texts: Texts) -> list[pa.Array]:
        words = texts.words(LETTER_OR_DIGIT)
        tokens = pa.array(texts.lowered().cut(words.starts, words.ends), pa.binary())
        return [to_lists(words.counts, tokens.view(pa.string()))]

    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    length = f"least(size(item), {overlap.passage_words or 'NULL'})"
    return (
        map_texts(items, tokenize, "item array<string>")
        .where("size(item) > 0")
        .select("item_id", F.explode(_ngrams("item", length)).alias("words"))
        .withColumn("passage", F.unhex(F.sha2(F.concat_ws(" ", "words"), 256)))
        .withColumn("width", F.least(F.size("words"), F.lit(overlap.shingle_words)))
        .dropDuplicates(["passage", "item_id"])
    )


def _ngrams(words_col: str, length: str) -> Column:
    """Return all n-grams of size ``length`` from the array column ``words_col``."""
    starts = f"sequence(1, size({words_col}) - {length} + 1)"
    return F.expr(f"transform({starts}, at -> slice({words_col}, at, {length}))")


def _shingle_texts(words_col: str) -> Column:
    return F.transform(
        _ngrams(words_col, "width"), lambda ngram: F.concat_ws(" ", ngram)
    )


def _hash_shingles(passages: DataFrame) -> DataFrame:
    """Hash the distinct shingles of each ``passage``, keeping the first ``offset`` of each."""

    def hash_batch(texts: Texts) -> list[np.ndarray]:
        words = texts.words(LETTER_OR_DIGIT)
        hashes = texts.hashes(words.starts, words.ends)
        shingles = np.zeros(texts.size, np.uint64)
        for width in np.unique(words.counts):
            rows = np.flatnonzero(words.counts == width)
            shingles[rows] = window_hashes(hashes, width)[words.bounds[rows]]
        return [shingles.view(np.int64)]

    exploded = passages.select(
        "passage", F.posexplode(_shingle_texts("words")).alias("offset", "text")
    )
    distinct = exploded.groupBy("passage", "text").agg(F.min("offset").alias("offset"))
    return map_texts(distinct, hash_batch, "shingle long")


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter that sets one bit per ``shingle`` hash."""
    cells = (
        shingles.select(F.pmod("shingle", F.lit(_FILTER_BITS)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(_FILTER_BITS // 64, "<i8")
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _filter_shingles(
    hashes: np.ndarray, words: WordSpans, width: int, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start word index and text index of each shingle that passes the filter."""
    shingles = window_hashes(hashes, width).view(np.int64)
    bit_idx = shingles & (_FILTER_BITS - 1)
    starts = np.flatnonzero((bits[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8)) & 1)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    in_bounds = starts + width <= words.bounds[text_idx + 1]
    return shingles[starts[in_bounds]], starts[in_bounds], text_idx[in_bounds]


def _count_corpus_shingles(
    texts: DataFrame, bloom: Broadcast, widths: list[int]
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            lowered = Texts.of(batch["text"]).lowered()
            words = lowered.words(LETTER_OR_DIGIT)
            hashes = lowered.hashes(words.starts, words.ends)
            for width in widths:
                shingles, _, _ = _filter_shingles(hashes, words, width, bloom.value)
                value_counts = np.unique(shingles, return_counts=True)
                yield pa.record_batch(list(value_counts), ["shingle", "frequency"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each passage's rarest shingles, at least one of which appears in any match.

    ``needed`` is the minimum number of shingles that a match must share with the passage.
    """
    ratio = Fraction(overlap.containment).limit_denominator(10**6)
    window = Window.partitionBy("passage")
    return (
        shingles.join(counts, "shingle", "left")
        .withColumn("size", F.count("*").over(window))
        .withColumn(
            "rank",
            F.row_number().over(window.orderBy("frequency", "shingle", "offset")),
        )
        .withColumn(
            "needed", F.ceil(F.col("size") * ratio.numerator / ratio.denominator)
        )
        .where("rank <= size - needed + 1 AND frequency IS NOT NULL")
        .select("passage", "shingle", "offset", "needed")
    )


def _find_prefix_hits(
    texts: DataFrame, bloom: Broadcast, margins: dict[int, int]
) -> DataFrame:
    """Find the likely prefix shingles in each document, along with their surrounding words.

    ``position`` is the shingle's word offset in the document; ``lead`` is its word offset in
    ``context``.
    """

    def scan_batch(batch: Texts) -> list:
        lowered = batch.lowered()
        words = lowered.words(LETTER_OR_DIGIT)
        hashes = lowered.hashes(words.starts, words.ends)
        hit_arrays = [np.zeros((5, 0), np.int64)]
        for width, margin in margins.items():
            shingles, starts, text_idx = _filter_shingles(
                hashes, words, width, bloom.value
            )
            low = np.maximum(starts - margin, words.bounds[text_idx])
            high = np.minimum(starts + width + margin, words.bounds[text_idx + 1])
            hit_arrays.append(np.stack([text_idx, shingles, starts, low, high]))
        hit_matrix = np.hstack(hit_arrays)
        text_idx, shingles, starts, low, high = hit_matrix[:, np.argsort(hit_matrix[0])]
        contexts = pa.array(
            lowered.cut(words.starts[low], words.ends[high - 1]), pa.binary()
        )
        hits = to_structs(
            shingle=shingles,
            position=starts - words.bounds[text_idx],
            lead=starts - low,
            context=contexts.view(pa.string()),
        )
        return [
            words.counts,
            to_lists(np.bincount(text_idx, minlength=batch.size), hits),
        ]

    return map_texts(
        texts, scan_batch, f"n_words long, sightings {_PREFIX_HITS_SCHEMA}"
    )


def _build_candidate_windows(
    candidates: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Build the passage-length candidate windows that contain the shingle and fit in the document.

    For a verbatim match, the shingle must be at the same offset as in the passage.
    """
    shifts = "array(offset)" if overlap.verbatim else "sequence(0, size(words) - width)"
    return (
        candidates.where("n_words >= size(words)")
        .withColumn("nearby", F.split("context", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
        .withColumn("shift", F.explode(F.expr(shifts)))
        .withColumn("start", F.col("position") - F.col("shift"))
        .withColumn("end", F.col("start") + F.size("words"))
        .where("start >= 0 AND end <= n_words")
        .withColumn(
            "seen", F.expr("slice(nearby, greatest(lead - shift, 0) + 1, size(words))")
        )
    )


def _verify_windows(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    n_shared = F.size(
        F.array_intersect(_shingle_texts("words"), _shingle_texts("seen"))
    )
    # Equal words imply full containment, and are cheaper to compare.
    is_match = (
        F.col("seen") == F.col("words")
        if overlap.verbatim
        else n_shared >= F.col("needed")
    )
    return windows.where(is_match).select("row", "passage", "start", "end")


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches for each ``row``, and collect their item ids."""
    window = Window.partitionBy("row").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
        "item_ids"
    )
    return (
        matches.groupBy("row", "start")
        .agg(F.max("end").alias("end"), F.collect_set("item_id").alias("item_ids"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), items)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            items,
        )
    )
