"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. Each key of at least
``min_length`` code points is owned by the smallest ``doc_id`` in the first batch that contains it.
That document keeps all its lines with the key; they are removed from every other document.

Keys are compared by their 128-bit hashes, which :class:`SortedRuns` persists across batches. A hot
key, such as a line in a third of all documents, is reduced to one row per task before any shuffle.
"""

from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import freeing_shuffles, keyed_texts, row_key
from wardline.llm.sorted_runs import SortedRuns
from wardline.llm.texts import Texts, map_texts
from wardline.sources.folders import TemporaryFolder
from wardline.sources.scratch import (
    discard_staged,
    shared_folder,
    stage,
    stage_with_count,
)

MIN_KEY_LENGTH = 10
BATCHES = 3
FANOUT = 2

_COUNT_COLUMNS = ("n_lines", "n_dropped")
_LINES_PER_BUCKET = 4_000_000


def dedupe_batch(
    docs: DataFrame, seen: SortedRuns, batch: int, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate lines within a batch and against earlier batches, adding its hashes to ``seen``.

    A null or empty text counts as one empty line and is unchanged. A text whose lines are all
    removed becomes empty. Rows with the same ``doc_id`` count as one document; null ids sort last.

    Returns:
        All rows and columns of ``docs``, with the deduplicated ``text``, the original line count
        ``n_lines``, and ``n_dropped``. Input columns with those two names are overwritten.
    """
    lines = stage(_explode_line_hashes(docs, min_length))
    return _unpack_documents(
        _clean_documents(docs, _find_duplicate_lines(lines, seen, batch)),
        *_COUNT_COLUMNS,
    )


def dedupe_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Deduplicate a corpus like :func:`dedupe_batch`, in ``batches`` ascending ``doc_id`` ranges.

    The result does not depend on the number of batches, and the texts are shuffled only once.
    """
    return _unpack_documents(
        _dedupe_corpus(docs, min_length, batches, fanout), *_COUNT_COLUMNS
    )


def remove_duplicate_lines(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate like :func:`dedupe_lines`, but only update ``text`` and add no count columns."""
    return _unpack_documents(_dedupe_corpus(docs, min_length, BATCHES, FANOUT))


def _dedupe_corpus(
    docs: DataFrame, min_length: int, batches: int, fanout: int
) -> DataFrame:
    spark = docs.sparkSession
    lines, n_lines = stage_with_count(_explode_line_hashes(docs, min_length))
    n_buckets = max(n_lines // _LINES_PER_BUCKET, spark.sparkContext.defaultParallelism)
    folder = TemporaryFolder(spark, shared_folder(spark))
    seen = SortedRuns(spark, folder.path, n_buckets, fanout)
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        lines.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    batch_id = sum(
        (F.when(F.col("doc_id") <= bound, 0).otherwise(1) for bound in bounds or []),
        F.lit(0),
    )
    with freeing_shuffles(spark):
        duplicates = [
            _find_duplicate_lines(lines.where(batch_id == batch), seen, batch)
            for batch in range(batches)
        ]
        cleaned = _clean_documents(docs, reduce(DataFrame.union, duplicates))
    discard_staged(lines)
    folder.remove()
    return cleaned


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    hashed = map_texts(
        keyed_texts(docs),
        partial(_hash_lines, min_length=min_length),
        "lines array<struct<number: int, hash: binary>>",
    )
    return hashed.select("row", "row.doc_id", F.inline("lines"))


def _hash_lines(texts: Texts, min_length: int) -> list[list]:
    def hash_line_keys(text: bytes) -> list[tuple[int, bytes]]:
        keys = enumerate(map(bytes.strip, text.split(b"\n")))
        return [
            (line_number, xxhash.xxh3_128_digest(key))
            for line_number, key in keys
            # A UTF-8 code point is at most four bytes, so long keys can skip decoding.
            if len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ]

    return [list(map(hash_line_keys, texts.lowered().each()))]


def _find_duplicate_lines(lines: DataFrame, seen: SortedRuns, batch: int) -> DataFrame:
    """Return the ``row`` and ``number`` of each line in the batch owned by another document."""
    new_keys = seen.add(
        batch, lines.groupBy("hash").agg(F.min("doc_id").alias("owner"))
    )
    is_owner = (lines["hash"] == new_keys["hash"]) & lines["doc_id"].eqNullSafe(
        new_keys["owner"]
    )
    return lines.join(new_keys, is_owner, "left_anti").select("row", "number")


def _clean_documents(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its deduplicated ``text`` and line counts."""
    lines_to_drop = stage(
        duplicates.groupBy("row").agg(F.collect_set("number").alias("numbers"))
    )
    rows = docs.select(row_key(docs), F.struct("*").alias("doc")).join(
        lines_to_drop, "row", "left"
    )
    text = F.col("doc.text").cast("string")
    # Only the texts that change are sent to Python.
    udf_input = F.when(F.col("numbers").isNotNull(), text)
    line_breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return rows.select(
        "doc",
        F.coalesce(
            F.arrow_udf(_drop_lines, "string")(udf_input, "numbers"), text
        ).alias("text"),
        (F.zeroifnull(line_breaks) + 1).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("numbers")).cast("long").alias("n_dropped"),
    )


def _unpack_documents(cleaned: DataFrame, *count_columns: str) -> DataFrame:
    columns = {
        name: F.col("doc")[name] for name in cleaned.schema["doc"].dataType.names
    }
    columns |= {name: F.col(name) for name in ("text", *count_columns)}
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    def filter_lines(text: bytes, to_drop: set[int]) -> bytes:
        lines = enumerate(text.split(b"\n"))
        return b"\n".join(
            line for line_number, line in lines if line_number not in to_drop
        )

    rows = zip(Texts.of(texts).each(), numbers.to_pylist())
    cleaned = [
        filter_lines(text, set(to_drop)) if to_drop else None for text, to_drop in rows
    ]
    return pa.array(cleaned, pa.binary()).view(pa.string())
