"""Tokenization and word-shape feature extraction."""

from typing import NamedTuple

import numpy as np

from wardline.llm.arrays import mix64, run_starts
from wardline.llm.texts import LETTER_OR_DIGIT, Texts

# Keep addresses, keys and numbers as single tokens. Quotes, brackets and ``=`` are delimiters.
_TOKEN_BYTES = bytes(
    is_alnum or byte in b"@._-+/%" for byte, is_alnum in enumerate(LETTER_OR_DIGIT)
)
_SHAPE_OF_BYTE = bytes.maketrans(
    bytes(
        [
            *range(ord("a"), ord("z") + 1),
            *range(128, 256),
            *range(ord("A"), ord("Z") + 1),
        ]
    )
    + b"0123456789",
    b"a" * (26 + 128) + b"A" * 26 + b"9" * 10,
)
_CLASS_OF_SHAPE = bytes(1 << b"aA9@.-/".find(byte) % 8 for byte in range(256))
_LENGTH_CLASSES = np.searchsorted(
    [2, 3, 4, 5, 6, 8, 11, 12, 14, 17, 20, 28], range(29), "right"
)

SHAPE, MAKEUP, WORD, SEPARATOR = range(4)


class Tokens(NamedTuple):
    """Token byte spans, token counts per line, and one row of hashes per attribute.

    The attributes are ``SHAPE``, such as ``Aa-9`` for ``Room-101``; ``MAKEUP``, the length bucket
    and set of character classes; ``WORD``, the lowercased token; and ``SEPARATOR``, any
    non-alphanumeric characters in the next two bytes of the line.
    """

    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    attributes: np.ndarray


def tokenize(texts: Texts) -> Tokens:
    data = np.frombuffer(texts.data, np.uint8)
    starts, ends, _ = texts.words(_TOKEN_BYTES)
    ends = ends - ((data[ends - 1] == ord(".")) & (ends - starts > 1))

    line_breaks = np.union1d(np.flatnonzero(data == ord("\n")), texts.bounds)
    line_lengths = np.diff(np.searchsorted(starts, line_breaks))
    line_ends = np.repeat(line_breaks[1:], line_lengths)

    shapes = np.frombuffer(texts.data.translate(_SHAPE_OF_BYTE) + b"  ", np.uint8)
    is_run_start = np.zeros(len(shapes), bool)
    for offsets in (run_starts(shapes), starts, ends):
        is_run_start[offsets] = True
    runs = shapes[is_run_start].tobytes()
    run_ids = np.cumsum(is_run_start) - 1
    first_runs = run_ids[starts]
    end_runs = run_ids[ends]
    class_masks = np.bitwise_or.reduceat(
        np.frombuffer(runs.translate(_CLASS_OF_SHAPE), np.uint8),
        np.stack([first_runs, end_runs], axis=1).ravel(),
    )[::2]

    def get_separator(offset: int) -> np.ndarray:
        shape = shapes[ends + offset].astype(np.int64)
        return np.where(
            (ends + offset < line_ends) & ~np.isin(shape, list(b"aA9")), shape, 0
        )

    attributes = [
        Texts(runs, np.array([0, len(runs)])).hashes(first_runs, end_runs),
        mix64(_LENGTH_CLASSES.take(ends - starts, mode="clip") << 8 | class_masks),
        texts.lowered().hashes(starts, ends),
        mix64(1 << 16 | get_separator(0) << 8 | get_separator(1)),
    ]
    return Tokens(starts, ends, line_lengths[line_lengths > 0], np.stack(attributes))
