"""Text statistics computed with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_NON_UPPERCASE_PATTERN = r"\P{Lu}+"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for the whole text. Words are split on ASCII whitespace.

    - ``n_words``: words, and ``word_chars``, their total length in code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_capitals``: uppercase letters
    - ``n_lines``: non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once

    All counts are zero for a null text.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(text, _NON_SYMBOL_PATTERN, "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _may_have_repeats(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_capitals": F.length(F.regexp_replace(text, _NON_UPPERCASE_PATTERN, "")),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return _let(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lambda words: _let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
            lambda lines: build_counts(words, lines),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def _transform_windows(
    words: Column, func: Callable[[Column, Column], Column]
) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts, lambda start: func(F.slice(words, start, REPEAT_WINDOW), start)
    )


def _may_have_repeats(words: Column) -> Column:
    """Check for duplicate window hashes, so that most texts can skip sorting their windows."""
    window_hashes = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: _transform_windows(
            word_hashes, lambda window, _: F.xxhash64(window)
        ),
    )
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    return F.when(
        n_windows > 1, F.size(F.array_distinct(window_hashes)) < n_windows
    ).otherwise(False)


def _count_repeated_words(words: Column) -> Column:
    def find_repeated_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(windows, index + offset)["words"] for offset in (-1, 1)
            )
            return (window["words"] == prev_words) | (window["words"] == next_words)

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first window has no predecessor, and least() ignores the resulting null.
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = _transform_windows(
        words,
        lambda window, start: F.struct(
            F.concat_ws(" ", window).alias("words"), start.alias("start")
        ),
    )
    return _let(_let(F.sort_array(windows), find_repeated_starts), count_covered_words)
