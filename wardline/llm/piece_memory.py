"""Per-worker cache mapping text pieces to token ids, with batched lookups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import concat_ranges

_NUM_SLOTS = 2**23


class _SequenceBuffer:
    """Growable buffer of contiguously stored sequences. Index 0 is the empty sequence."""

    def __init__(self, kind: np.dtype):
        self.values = np.zeros(0, kind)
        self.bounds = np.zeros(2, np.int64)
        self.count = 1

    def extend(self, lengths: np.ndarray, values: np.ndarray) -> None:
        offset = self.bounds[self.count]
        self.values = _append_to_buffer(self.values, offset, values)
        self.bounds = _append_to_buffer(
            self.bounds, self.count + 1, offset + lengths.cumsum()
        )
        self.count += len(lengths)


class PieceCache:
    """Direct-mapped cache. A piece evicted by a collision is added again on its next miss."""

    def __init__(self):
        self._slots = np.zeros(_NUM_SLOTS, np.int32)
        self._spellings = _SequenceBuffer(np.uint8)
        self._ids = _SequenceBuffer(np.int32)

    @property
    def size(self) -> int:
        """Memory used by the entry buffers, in bytes."""
        return sum(
            buf.values.nbytes + buf.bounds.nbytes
            for buf in (self._spellings, self._ids)
        )

    def find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the entry whose bytes equal each piece, or 0 on a cache miss."""
        key_buffer = self._spellings
        buffers = [
            None,
            pa.py_buffer(key_buffer.bounds),
            pa.py_buffer(key_buffer.values),
        ]
        keys = pa.Array.from_buffers(pa.large_binary(), key_buffer.count, buffers)
        entries = self._slots.take(hashes.view(np.int64) & (_NUM_SLOTS - 1)).astype(
            np.int64
        )
        return entries * pc.equal(keys.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )

    def learn(
        self, pieces: list[bytes], lengths: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Store pieces with their token ids and return the new entry indices."""
        piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._spellings.extend(
            np.fromiter(map(len, pieces), np.int64, len(pieces)), piece_bytes
        )
        self._ids.extend(lengths, token_ids)
        return np.arange(self._ids.count - len(pieces), self._ids.count)

    def file(self, hashes: np.ndarray, entries: np.ndarray) -> None:
        """Index ``entries`` by their piece hashes so that :meth:`find` can look them up."""
        self._slots[hashes.view(np.int64) & (_NUM_SLOTS - 1)] = entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each entry and their concatenated token ids."""
        starts = self._ids.bounds.take(entries)
        lengths = self._ids.bounds.take(entries + 1) - starts
        return lengths, self._ids.values.take(concat_ranges(starts, lengths))


def _append_to_buffer(buffer: np.ndarray, offset: int, data: np.ndarray) -> np.ndarray:
    if offset + len(data) > len(buffer):
        buffer = np.concatenate(
            [buffer[:offset], np.zeros(offset // 4 + len(data), buffer.dtype)]
        )
    buffer[offset : offset + len(data)] = data
    return buffer
