"""The wavelet matrix of Claude, Navarro and Ordóñez (2015): a sequence stored as bit planes.

Plane 0 holds the most significant bit of every symbol. The symbols are then stably partitioned on
that bit, zeros first, and plane 1 holds their next bit, and so on. Rank and select map positions
between planes, so a symbol can be read, counted or located without decoding its neighbours.
"""

from functools import cached_property

import numpy as np

from wardline.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)


class BitPlane:
    """A bit vector supporting rank and select. The rank directory adds 12.5% space overhead."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        words = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_WORDS, "<u8")
        words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        return cls(words)

    @cached_property
    def ones(self) -> int:
        return int(self._ones_before[-1])

    def unpack(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        return self._ones_before[block] + _popcount(self._blocks[block] & masks).sum(
            axis=1
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        ranks = (ranks - block_ranks[block])[:, None]
        precedes_target = _popcount(words).cumsum(axis=1) <= ranks
        ranks = ranks - (_popcount(words) * precedes_target).sum(axis=1, keepdims=True)
        word_idx = precedes_target.sum(axis=1)
        word_bytes = (
            words[np.arange(len(words)), word_idx].view(np.uint8).reshape(-1, 8)
        )
        counts = np.unpackbits(word_bytes, axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint8
        )
        return block * _BLOCK_BITS + word_idx * 64 + (counts <= ranks).sum(axis=1)

    @property
    def _blocks(self) -> np.ndarray:
        return self.words.reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(_popcount(self._blocks).sum(axis=1))


class WaveletMatrix:
    """A sequence of ``length`` token ids.

    Symbols are indices into ``alphabet``, the distinct ids by descending frequency. This needs
    fewer planes than raw ids and keeps the high-order planes sparse, so they compress well.
    """

    def __init__(self, length: int, alphabet: np.ndarray, planes: list[BitPlane]):
        self.length = length
        self.alphabet = alphabet
        self.planes = planes

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                symbols = np.concatenate(
                    [symbols.compress(~bits), symbols.compress(bits)]
                )
        return cls(len(ids), alphabet.astype(np.int32), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each permutation, which is far cheaper than :meth:`access`."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(symbols)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack(self.length)
            zero_positions = np.flatnonzero(~bits)
            buffer[zero_positions] = symbols[: len(zero_positions)]
            buffer[np.flatnonzero(bits)] = symbols[len(zero_positions) :] | (1 << shift)
            symbols, buffer = buffer, symbols
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            symbols = symbols << 1 | bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        _, (low, high) = self._narrow(token, start, self.length if end is None else end)
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        path, (low, high) = self._narrow(token, 0, self.length)
        positions = np.arange(low, high)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def _descend(
        self, plane: BitPlane, bits: np.ndarray | bool, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ranks, positions - ranks)

    def _narrow(self, token: int, start: int, end: int) -> tuple[list, np.ndarray]:
        """Return the token's ``(plane, bit)`` path and its position range after the last plane."""
        symbol_idx = np.flatnonzero(self.alphabet == token)
        if not len(symbol_idx):
            return [], np.zeros(2, np.int64)
        bits = (
            digit == "1" for digit in format(symbol_idx[0], f"0{len(self.planes)}b")
        )
        path = list(zip(self.planes, bits))
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = self._descend(plane, bit, bounds)
        return path, bounds


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).astype(np.int64)
