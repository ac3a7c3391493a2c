"""Mine frequent itemsets up to a maximum size with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no itemset size limit, so two large baskets, such as those of placeholder
patient IDs, would make it enumerate every subset of their intersection.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import union_by_name
from wardline.sources.scratch import stage


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support as a count (``baskets``) and a fraction (``share``). Both must be met."""

    baskets: int
    share: Fraction


def frequent_itemsets(
    df: DataFrame, min_support: SupportThreshold, max_size: int
) -> DataFrame:
    """Find frequent itemsets of size 2 to ``max_size`` from ``basket`` and ``item`` columns.

    Only distinct frequent items are collected per basket, so ``min_support`` bounds the array
    size. Identical baskets are processed once, and only frequent itemsets are extended.

    Returns:
        ``items`` (sorted ascending), ``baskets`` (support count), ``support`` (fraction of all
        baskets) and ``lift`` (support divided by the expected support under independence).
    """
    basket_items_df = stage(df.select("basket", "item").distinct())
    basket_count = max(basket_items_df.select("basket").distinct().count(), 1)
    min_count = max(min_support.baskets, ceil(min_support.share * basket_count))

    frequent_items_df = stage(
        basket_items_df.groupBy("item")
        .count()
        .where(F.col("count") >= min_count)
        .select("item", (F.col("count") / basket_count).alias("share"))
    )
    # Each row is a candidate itemset from a distinct basket, plus the later items that can extend it.
    candidates_df = stage(
        basket_items_df.join(frequent_items_df, "item")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list(F.struct("item", "share"))).alias("later"))
        .where(F.size("later") > 1)
        .groupBy("later")
        .agg(F.count("*").alias("baskets"))
    )
    candidates_df = _extend_itemsets(
        candidates_df.withColumn("chosen", F.slice("later", 1, 0))
    )

    itemsets_by_level = []
    for _ in range(2, max_size + 1):
        candidates_df = _extend_itemsets(candidates_df)
        counts_df = candidates_df.groupBy("chosen").agg(
            F.sum("baskets").alias("baskets")
        )
        itemsets_by_level.append(stage(counts_df.where(F.col("baskets") >= min_count)))
        candidates_df = candidates_df.join(itemsets_by_level[-1], "chosen", "left_semi")

    support = F.col("baskets") / basket_count
    expected_support = F.aggregate(
        "chosen.share", F.lit(1.0), lambda product, share: product * share
    )
    return union_by_name(itemsets_by_level).select(
        F.col("chosen.item").alias("items"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _extend_itemsets(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.select(
        "*", F.posexplode("later").alias("place", "pick")
    ).select(
        F.array_append("chosen", F.col("pick")).alias("chosen"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        "baskets",
    )
