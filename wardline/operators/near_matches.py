"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64
_AFFIX_LENGTH = 64


def one_edit_links(
    profiles_df: DataFrame,
    text_col: str,
    exact: Sequence[str],
    number: str,
    tolerance: int,
) -> DataFrame:
    """Return edges between ``node`` values with the same connected components as all matching pairs.

    Two profiles match if their ``exact`` columns are equal, their ``number`` differs by at most
    ``tolerance``, and their ``text_col`` by at most one inserted, deleted or replaced code point.

    Blocking keys are generated by substituting or inserting a wildcard at each position in a
    string. Strings are within one edit if and only if they share a key, so it is enough to link
    adjacent profiles in each block, ordered by ``number``.

    Args:
        profiles_df: One row per distinct combination of the compared columns. This limits a block
            to one row per character and ``number``, regardless of how often a string occurs.
    """
    slots = F.explode(F.sequence(F.lit(0), 2 * F.length(text_col)))
    exploded_df = _filter_match_candidates(profiles_df, text_col).withColumn(
        "_slot", slots
    )
    patterns_df = exploded_df.select(
        "node", number, *exact, *_wildcard_pattern(text_col)
    )
    # Put the hash first so the sort can skip most string comparisons.
    blocking_cols = [*exact, "_wildcard_at", "_rest"]
    block_window = Window.partitionBy(
        F.xxhash64(*blocking_cols), *blocking_cols
    ).orderBy(number, "node")
    return (
        patterns_df.select(
            F.lag("node").over(block_window).alias("source"),
            F.col("node").alias("target"),
            (F.col(number) - F.lag(number).over(block_window)).alias("_apart"),
        )
        .where(F.col("_apart") <= tolerance)
        .drop("_apart")
    )


def _filter_match_candidates(profiles_df: DataFrame, text_col: str) -> DataFrame:
    """Filter out long strings that cannot match, since pattern generation is quadratic in length.

    One edit cannot change both the prefix and suffix of a long string, so a match must share one.
    """
    is_long = F.length(text_col) > 2 * _AFFIX_LENGTH + 1
    affixes = F.array(
        F.left(text_col, F.lit(_AFFIX_LENGTH)), F.right(text_col, F.lit(_AFFIX_LENGTH))
    )
    long_text_df = profiles_df.where(is_long)
    affixes_df = long_text_df.select("node", F.posexplode(affixes).alias("side", "end"))
    shared_affixes_df = affixes_df.groupBy("side", "end").count().where("count > 1")
    candidates_df = affixes_df.join(shared_affixes_df, ["side", "end"], "left_semi")
    return profiles_df.where(~is_long).unionByName(
        long_text_df.join(candidates_df, "node", "left_semi")
    )


def _wildcard_pattern(text_col: str) -> list[Column]:
    """Return the wildcard position and remaining text. An odd ``_slot`` replaces a character."""
    prefix_length = F.expr("CAST(_slot DIV 2 AS int)")
    remainder = F.concat(
        F.left(text_col, prefix_length),
        F.substr(text_col, prefix_length + F.col("_slot") % 2 + 1),
    )
    # Hash long strings to avoid shuffling the full text once per character.
    remainder_key = F.when(F.length(remainder) < _DIGEST_LENGTH, remainder).otherwise(
        F.sha2(remainder, 256)
    )
    return [prefix_length.alias("_wildcard_at"), remainder_key.alias("_rest")]
