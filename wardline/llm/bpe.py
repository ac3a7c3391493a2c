"""BPE encoding and decoding, with a token id cache for passages repeated across documents.

1. Content-defined chunking splits each text using a rolling hash. Boundaries depend only on nearby
   bytes, so a passage produces the same chunks in every document and at every offset.
2. Chunks are counted over the whole corpus. Repeated chunks are ranked by work saved, then encoded
   once and broadcast, up to a size limit. Each task encodes its own cache misses.
3. A boundary usually falls inside a word, so the adjacent ids are wrong. A window around each
   boundary is re-encoded and spliced in if its ends match both chunks. Otherwise the two chunks
   are merged, and this repeats until every splice is valid.

The ids exactly match those of the ``tokenizers`` library, and the texts are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import lengths_to_offsets, flatten_lists, mix64, to_lists
from wardline.llm.texts import Texts, map_texts, split_batches_by_bytes
from wardline.llm.tokenizer import (
    ID_TYPE,
    Encoder,
    BroadcastTokenizer,
    packed,
    find_piece_boundaries,
    unpack_token_ids,
)

CHUNK_CACHE_BYTES = 8 * 2**20

_CHUNK_BYTES = 1024
_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint32)
_DECODE_BATCH_TOKENS = 2**19


class Joins(NamedTuple):
    """Chunk boundaries, each with a window that extends one extra whole word on either side."""

    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def where(self, mask: np.ndarray) -> "Joins":
        return Joins(*(column[mask] for column in self))


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    cache_bytes: int = CHUNK_CACHE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row of ``docs``. Null or empty text has no ids.

    Args:
        tokenizer_path: Path to a BPE tokenizer in the JSON format of the ``tokenizers`` library.
        decode: Whether to add ``decoded``, the text decoded from the ids. This is cheaper than
            calling :func:`decode_documents` afterwards.
        cache_bytes: Maximum bytes of chunk text to broadcast with its ids. This affects
            performance only.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    chunk_cache = build_chunk_cache(texts.select("text"), tokenizer, cache_bytes)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(chunk_cache)

    def encode_batch(batch: Texts) -> list[pa.Array]:
        encoded = encode_by_chunks(batch, tokenizer.encoder, broadcast_cache.value)
        return [
            to_lists(*encoded),
            *([tokenizer.encoder.decode(*encoded)] if decode else []),
        ]

    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(texts, encode_batch, output_schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a new or replaced ``decoded`` column, empty for null or empty ids."""
    tokenizer = BroadcastTokenizer(encoded.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        batch_size = max(
            len(ids) * _DECODE_BATCH_TOKENS // max(len(ids.flatten()), 1), 1
        )
        batches = (
            ids.slice(start, batch_size)
            for start in range(0, max(len(ids), 1), batch_size)
        )
        return pa.concat_arrays(
            [tokenizer.encoder.decode(*flatten_lists(batch)) for batch in batches]
        )

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.array_compact("ids"))
    )


def build_chunk_cache(
    texts: DataFrame, tokenizer: BroadcastTokenizer, size: int
) -> dict[bytes, bytes]:
    """Map the repeated chunks that save the most work to packed ids, up to ``size`` text bytes."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
        for batch in split_batches_by_bytes(batches, "text"):
            batch_texts = Texts.of(batch["text"])
            offsets = np.union1d(
                batch_texts.bounds, find_chunk_boundaries(batch_texts).cuts
            )
            yield batch_texts.cut(offsets[:-1], offsets[1:])

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in iter_chunks(batches):
            columns = [
                pa.array(map(func, chunks), pa.int64()) for func in (_digest, len)
            ]
            yield pa.record_batch(columns, ["digest", "bytes"])

    top_chunks = (
        texts.mapInArrow(fingerprint_chunks, "digest long, bytes long")
        .groupBy("digest", "bytes")
        .count()
        .where((F.col("count") > 1) & (F.col("bytes") <= size))
        .orderBy(F.desc((F.col("count") - 1) * F.col("bytes")), "digest")
        .limit(size // _CHUNK_BYTES)
        .toArrow()
    )
    digests_to_cache = set(
        top_chunks["digest"]
        .to_numpy()[top_chunks["bytes"].to_numpy().cumsum() <= size]
        .tolist()
    )

    def select_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in iter_chunks(batches):
            matches = {chunk for chunk in chunks if _digest(chunk) in digests_to_cache}
            yield pa.record_batch([pa.array(matches, pa.binary())], ["chunk"])

    def encode_batch(batch: Texts) -> list[list[bytes]]:
        return [packed(*tokenizer.encoder.encode(batch))]

    distinct_chunks = (
        texts.mapInArrow(select_chunks, "chunk binary")
        .distinct()
        .withColumn("text", F.col("chunk"))
    )
    rows = (
        map_texts(distinct_chunks, encode_batch, "ids binary").collect()
        if digests_to_cache
        else []
    )
    return {bytes(chunk): bytes(ids) for chunk, ids in rows}


def find_chunk_boundaries(texts: Texts) -> Joins:
    """Find character boundaries where the gear hash of the last 32 bytes is below a threshold."""
    data = np.frombuffer(texts.data, np.uint8)
    rolling_hash = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)
    cuts = np.flatnonzero(rolling_hash < 2**32 // _CHUNK_BYTES)
    cuts = np.setdiff1d(cuts[data[cuts] & 0xC0 != 0x80], texts.bounds)

    piece_offsets = find_piece_boundaries(texts)
    text_indices = np.searchsorted(texts.bounds, cuts) - 1
    starts = piece_offsets.take(np.searchsorted(piece_offsets, cuts) - 2, mode="clip")
    ends = piece_offsets.take(
        np.searchsorted(piece_offsets, cuts, "right") + 1, mode="clip"
    )
    boundaries = Joins(
        cuts,
        np.maximum(starts, texts.bounds[text_indices]),
        np.minimum(ends, texts.bounds[text_indices + 1]),
    )
    # Windows must not overlap, which also gives chunks a minimum size.
    return boundaries.where(boundaries.lows >= np.append(0, boundaries.highs)[:-1])


def encode_by_chunks(
    texts: Texts, encoder: Encoder, chunk_cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per text and the flattened ids, reusing ids from ``chunk_cache``."""
    local_cache: dict[bytes, bytes] = {}

    def encode_spans(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        spans = texts.cut(starts, ends)
        misses = [
            span
            for span in dict.fromkeys(spans)
            if span not in chunk_cache and span not in local_cache
        ]
        local_cache.update(zip(misses, packed(*encoder.encode(Texts.joined(misses)))))
        return [
            chunk_cache[span] if span in chunk_cache else local_cache[span]
            for span in spans
        ]

    boundaries = find_chunk_boundaries(texts)
    while True:
        offsets = np.union1d(texts.bounds, boundaries.cuts)
        chunks, right_indices = (
            encode_spans(offsets[:-1], offsets[1:]),
            np.searchsorted(offsets, boundaries.cuts).tolist(),
        )
        tails = encode_spans(boundaries.lows, boundaries.cuts)
        heads = encode_spans(boundaries.cuts, boundaries.highs)
        splices = list(
            zip(
                right_indices,
                tails,
                heads,
                encode_spans(boundaries.lows, boundaries.highs),
            )
        )
        is_valid = [
            _is_valid_splice(chunks[right - 1], chunks[right], *ids)
            for right, *ids in splices
        ]
        if all(is_valid):
            break
        boundaries = boundaries.where(np.array(is_valid))

    for right, tail, head, window in splices:
        chunks[right - 1] = chunks[right - 1].removesuffix(tail) + window
        chunks[right] = chunks[right].removeprefix(head)
    lengths, ids = unpack_token_ids(chunks)
    return (
        np.diff(lengths_to_offsets(lengths)[np.searchsorted(offsets, texts.bounds)]),
        ids,
    )


def _is_valid_splice(
    left: bytes, right: bytes, tail: bytes, head: bytes, window: bytes
) -> bool:
    """Check whether ``window`` can replace the left chunk's ``tail`` and right chunk's ``head``.

    A token sequence is the BPE encoding of its text if the same holds for every adjacent pair. When
    the window starts and ends with the same ids as the span it replaces, every such pair lies
    within the window or within a chunk.
    """
    id_size = ID_TYPE.itemsize
    return (
        left.endswith(tail)
        and right.startswith(head)
        and window.startswith(tail[:id_size])
        and window.endswith(head[-id_size:])
    )


def _digest(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) >> 1
