"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. Ranking
them on a :mod:`timeline <wardline.operators.timeline>` distributes large groups across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardline.operators.timeline import annotate, running_count, total_count


def ranked_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id: str = "event_id"
) -> GroupedData:
    """Group by ``keys``, ranking ``value_col`` so that ``agg`` also accepts :func:`percentile`."""
    is_not_null = F.isnotnull(value_col)
    ranked_df = annotate(
        df,
        keys,
        [value_col, F.xxhash64(row_id)],
        _rank=running_count(is_not_null),
        _ranked_rows=total_count(is_not_null),
    )
    return ranked_df.withColumn("_ranked_value", F.col(value_col)).groupBy(*keys)


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile of a group's non-null values."""
    meets_target_rank = F.col("_rank") * 100 >= F.col("_ranked_rows") * percent
    return F.min(F.when(meets_target_rank, F.col("_ranked_value")))
