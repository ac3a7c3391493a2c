"""A tokenized corpus as one long sequence of ids, stored as a wavelet matrix per shard.

Each shard is a zstd-compressed file containing the bit planes and document lengths. It can be
decoded for training, and supports locate, count and random access queries without full decoding.
The Parquet table ``manifest`` in the same folder lists each shard and its start position.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.llm.arrays import lengths_to_offsets, to_lists
from wardline.llm.corpus import keyed_texts
from wardline.llm.files import (
    ensure_empty_folder,
    read_batch,
    resolve_task_location,
    write_batch,
)
from wardline.llm.texts import BATCH_BYTES, Texts, split_batches_by_bytes
from wardline.llm.tokenizer import BroadcastTokenizer, packed
from wardline.llm.wavelet import BitPlane, WaveletMatrix
from wardline.session import get_shuffle_partitions
from wardline.sources.scratch import stage

SHARD_TOKENS = 2**21


class Shard(NamedTuple):
    """A contiguous range of complete, tokenized documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    def write(self, location: str) -> str:
        """Write the shard as a single-row Arrow file and return the file name."""
        planes = [plane.words for plane in self.tokens.planes]
        fields = {
            "doc_ids": self.doc_ids,
            "lengths": self.lengths,
            "alphabet": self.tokens.alphabet,
            "planes": to_lists(
                np.array(list(map(len, planes))), np.concatenate(planes)
            ),
        }
        row = {
            name: to_lists(np.array([len(values)]), values)
            for name, values in fields.items()
        }
        return write_batch(location, pa.record_batch(row), "wavelet", codec="zstd")

    @classmethod
    def read(cls, location: str, name: str) -> "Shard":
        doc_ids, lengths, alphabet, planes = (
            c.values for c in read_batch(location, name).columns
        )
        lengths = lengths.to_numpy()
        planes = [BitPlane(plane.values.to_numpy()) for plane in planes]
        return cls(
            doc_ids,
            lengths,
            WaveletMatrix(int(lengths.sum()), alphabet.to_numpy(), planes),
        )


class TokenShards:
    """Reader for the shards written to ``folder`` by :func:`write_token_shards`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._location = resolve_task_location(spark, folder)

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document.

        With ``as_bytes``, the ids are little-endian 32-bit integers in one binary value.
        """

        def decode_shard(shard: Shard, start: int) -> list:
            ids = shard.tokens.decode()
            sequences = (packed if as_bytes else to_lists)(shard.lengths, ids)
            return [
                shard.doc_ids,
                start + lengths_to_offsets(shard.lengths)[:-1],
                shard.lengths,
                sequences,
            ]

        ids_type = "binary" if as_bytes else "array<int>"
        return self._ask(
            decode_shard, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )

    def read(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` in ``[start, end)``, reading only overlapping shards."""

        def read_range(shard: Shard, offset: int) -> list:
            positions = np.arange(
                max(start - offset, 0), min(end - offset, shard.tokens.length)
            )
            return [offset + positions, shard.tokens.access(positions)]

        overlap_filter = f"start < {end:d} AND start + n_tokens > {start:d}"
        return self._ask(read_range, "position long, token int", overlap_filter)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each requested ``token`` in the corpus."""
        unique_tokens = np.unique(np.array(tokens, np.int32))

        def count_in_shard(shard: Shard, _: int) -> list:
            return [
                unique_tokens,
                np.fromiter(map(shard.tokens.count, unique_tokens), np.int64),
            ]

        shard_counts = self._ask(count_in_shard, "token int, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def locate(self, token: int) -> DataFrame:
        """Return the corpus ``position``, ``doc_id`` and document ``offset`` of each occurrence."""

        def locate_in_shard(shard: Shard, start: int) -> list:
            positions = shard.tokens.occurrences(token)
            bounds = lengths_to_offsets(shard.lengths)
            doc_idx = np.searchsorted(bounds, positions, "right") - 1
            return [
                start + positions,
                shard.doc_ids.take(doc_idx),
                positions - bounds[doc_idx],
            ]

        return self._ask(locate_in_shard, "position long, doc_id long, offset long")

    def _ask(
        self,
        query_fn: Callable[[Shard, int], list],
        schema_ddl: str,
        shard_filter: str = "true",
    ) -> DataFrame:
        location = self._location
        schema = StructType.fromDDL(schema_ddl)

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.read(location, entry["file"])
                    yield pa.record_batch(query_fn(shard, entry["start"]), schema.names)

        # The manifest is tiny relative to the work per row, so set the parallelism explicitly.
        num_partitions = get_shuffle_partitions(self.manifest.sparkSession)
        entries = (
            self.manifest.where(shard_filter)
            .select("file", "start")
            .repartition(num_partitions, "start")
        )
        return entries.mapInArrow(query_partition, schema)


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort last, ties are broken by
    a hash of the text, and duplicate rows are kept. Empty input produces no shards.

    Args:
        folder: A new or empty folder accessible to every executor.
        shard_tokens: Token count at which a shard is flushed. Documents never span shards.
    """
    spark = docs.sparkSession
    ensure_empty_folder(spark, folder)
    location = resolve_task_location(spark, folder)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        pending: list[tuple] = []
        for batch in split_batches_by_bytes(
            batches, "text", size=min(BATCH_BYTES, shard_tokens)
        ):
            lengths, ids = tokenizer.encoder.encode(Texts.of(batch["text"]))
            ids_with_end = np.insert(ids, lengths.cumsum(), end_id)
            pending.append(
                (batch["range"][0].as_py(), batch["doc_id"], lengths + 1, ids_with_end)
            )
            if sum(len(ids) for *_, ids in pending) >= shard_tokens:
                yield pending
                pending = []
        if pending:
            yield pending

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunks in encode_shards(batches):
            partition_ids, doc_ids, lengths, ids = zip(*chunks)
            tokens = WaveletMatrix.of(np.concatenate(ids))
            name = Shard(
                pa.concat_arrays(doc_ids), np.concatenate(lengths), tokens
            ).write(location)
            entry = {
                "file": name,
                "range": partition_ids[0],
                "offset": offset,
                "n_tokens": tokens.length,
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += tokens.length

    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_hash")]
    shards = stage(
        keyed_texts(docs)
        .select("row.*", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("range"), "doc_id", "text")
        .mapInArrow(
            write_partition, "file string, range long, offset long, n_tokens long"
        )
    )
    # The unpartitioned window is small: one row per write task.
    partition_start = F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")
    partition_totals = shards.groupBy("range").agg(F.sum("n_tokens").alias("tokens"))
    manifest = shards.join(
        partition_totals.select("range", partition_start.alias("earlier")), "range"
    )
    manifest.selectExpr("file", "earlier + offset AS start", "n_tokens").write.parquet(
        f"{folder}/manifest"
    )
    return TokenShards(spark, folder)
