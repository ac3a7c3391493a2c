"""Select one row per key, for deduplication and slowly changing dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null keys form one group.

    Spark plans a ``row_number() = 1`` filter as a window group limit on both sides of the shuffle.
    Each map task emits at most one row per key, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def min_and_max_per_key(
    df: DataFrame, keys: Sequence[str], least: Sequence[str], greatest: Sequence[str]
) -> DataFrame:
    """Return the lexicographic minimum of ``least`` and maximum of ``greatest`` for each key.

    Put the ordering column first in each list; the other columns come from the selected row. This
    takes one aggregation instead of two deduplications and a join. It also works incrementally:
    applying it to its own output plus new rows gives the same result as a full recompute.
    """
    min_max_df = df.groupBy(*keys).agg(
        F.min(F.struct(*least)).alias("_least"),
        F.max(F.struct(*greatest)).alias("_greatest"),
    )
    return min_max_df.select(*keys, "_least.*", "_greatest.*")
