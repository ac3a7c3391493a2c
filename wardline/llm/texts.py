"""Batches of texts inside a task: splitting and hashing their words without a loop over them."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.arrays import lengths_to_offsets, mix64, concat_ranges, run_starts

# The working arrays for this much text take some tens of megabytes.
BATCH_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 16

# A byte class has a 1 for each byte that belongs to words.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """Byte spans of words. Those of text ``i`` are numbered ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class Texts(NamedTuple):
    """UTF-8 texts laid end to end. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """The texts of a string or binary column, with nulls as empty texts."""
        return cls.joined(column.cast(pa.large_binary()).fill_null(b"").to_pylist())

    @classmethod
    def joined(cls, each: Sequence[bytes]) -> "Texts":
        return cls(
            b"".join(each),
            lengths_to_offsets(np.fromiter(map(len, each), np.int64, len(each))),
        )

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def each(self) -> list[bytes]:
        return self.cut(self.bounds[:-1], self.bounds[1:])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def between(self, edges: np.ndarray) -> pa.Array:
        """The bytes from each of the rising ``edges`` to the next, without a copy."""
        buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)

    def lowered(self) -> "Texts":
        """With A to Z in lower case, and all other characters as they are."""
        return Texts(self.data.lower(), self.bounds)

    def words(self, byte_class: bytes) -> WordSpans:
        """The longest runs of bytes of a class, within each text."""
        inside = np.frombuffer(self.data.translate(byte_class), bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each span, taken eight at a time."""
        eights = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * _GOLDEN_RATIO
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        steps = concat_ranges(1, further)
        at = np.repeat(starts[long], further) + 8 * steps
        blocks = (
            eights[at]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends[long], further) - at, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(blocks + mix64(steps)), lengths_to_offsets(further)[:-1]
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, which depends on their order."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[step : step + count]
    return mix64(combined)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to about ``size`` bytes in the given text columns."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        yield from split_batch_by_weight(batch, lengths, size)


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, size: int
) -> list[pa.RecordBatch]:
    """Cut a batch between rows, to about ``size`` in total weight."""
    cuts = [
        *run_starts(lengths_to_offsets(weights + _ROW_OVERHEAD_BYTES)[:-1] // size),
        len(batch),
    ]
    return [batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:])]


def map_texts(
    rows: DataFrame,
    compute: Callable[[Texts], Sequence],
    columns: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the column ``text`` by ``columns``, which ``compute`` returns for a batch of texts.

    All other columns pass through Python unchanged, so select only those that are needed.
    """
    added = StructType.fromDDL(columns)
    schema = StructType([*rows.drop("text").schema, *added])
    names = schema.names
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", size=size):
            results = map(_to_arrow_array, compute(Texts.of(batch["text"])), types)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *results], names
            )

    return rows.mapInArrow(run, schema)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
