"""A read-only string-to-string map, stored as memory-mapped arrays sorted by a 64-bit digest.

Spark builds the map in shards of bounded size; it is never collected or broadcast. Each task
memory-maps the shards it needs, so a table with many millions of entries uses no heap and is shared
by all workers on a machine. Lookups run a vectorized binary search over a batch of xxHash digests,
then compare the stored keys, so a collision costs one extra probe but never returns a wrong value.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.files import (
    ensure_empty_folder,
    read_batch,
    resolve_task_location,
    write_batch,
)

ENTRIES_PER_SHARD = 2_000_000

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """Manifest of shard files. Keys are partitioned by their digest modulo ``shards``."""

    location: str
    shards: int
    files: dict[int, str]


def build_digest_array(
    entries: DataFrame, folder: str, entries_per_shard: int = ENTRIES_PER_SHARD
) -> DigestArray:
    """Write ``entries`` (a unique ``key`` and a ``value``) as shards in a new or empty folder."""
    spark = entries.sparkSession
    ensure_empty_folder(spark, folder)
    location = resolve_task_location(spark, folder)
    n_shards = entries.count() // entries_per_shard + 1

    def write_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = (
            shard.select(["digest", "key", "value"]).sort_by("digest").combine_chunks()
        )
        filename = write_batch(location, sorted_shard.to_batches()[0], "digests")
        return pa.table(
            {"shard": shard["shard"][:1], "shards": [n_shards], "file": [filename]}
        )

    hashed = entries.select("key", "value", F.xxhash64("key").alias("digest"))
    grouped = hashed.withColumn("shard", F.pmod("digest", F.lit(n_shards))).groupBy(
        "shard"
    )
    manifest = grouped.applyInArrow(write_shard, "shard long, shards long, file string")
    manifest.write.parquet(f"{folder}/manifest")
    return open_digest_array(spark, folder)


def open_digest_array(spark: SparkSession, folder: str) -> DigestArray:
    manifest = spark.read.parquet(f"{folder}/manifest").collect()
    files = {row.shard: row.file for row in manifest}
    return DigestArray(
        resolve_task_location(spark, folder),
        manifest[0].shards if manifest else 1,
        files,
    )


class DigestReader:
    """Per-task reader for a :class:`DigestArray` that memory-maps each shard on first use."""

    def __init__(self, array: DigestArray):
        self._array = array
        self._mapped: dict[int, pa.RecordBatch] = {}

    def lookup(self, keys: list[str]) -> np.ndarray:
        """Return the value for each key, or ``None`` if the key is missing."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        key_array = pa.array(keys, pa.string())
        shard_ids = digests % self._array.shards
        values = np.full(len(keys), None, object)
        for shard in self._array.files.keys() & set(np.unique(shard_ids).tolist()):
            if shard not in self._mapped:
                self._mapped[shard] = read_batch(
                    self._array.location, self._array.files[shard]
                )
            indices = np.flatnonzero(shard_ids == shard)
            values[indices] = search(
                self._mapped[shard], digests[indices], key_array.take(indices)
            )
        return values


def search(shard: pa.RecordBatch, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Look up ``keys`` in one shard, probing every entry with a matching digest."""
    shard_digests = shard["digest"].to_numpy()
    cursor, end = (
        np.searchsorted(shard_digests, digests, side) for side in ("left", "right")
    )
    values = np.full(len(digests), None, object)
    while len(pending := np.flatnonzero(cursor < end)):
        is_match = pc.equal(shard["key"].take(cursor[pending]), keys.take(pending))
        matched = pending[is_match.to_numpy(zero_copy_only=False)]
        values[matched] = shard["value"].take(cursor[matched]).to_pylist()
        cursor[pending] += 1
    return values
