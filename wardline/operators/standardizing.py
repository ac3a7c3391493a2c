"""Adjust group comparisons for case mix using indirect standardization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import join_null_safe
from wardline.sources.scratch import stage


def observed_and_expected(
    df: DataFrame, group_cols: Sequence[str], stratum_col: str, value_col: str
) -> DataFrame:
    """Compare each group's sum of ``value_col`` with the sum expected from the stratum means.

    Rows are pre-aggregated by group and stratum, so only the aggregates are joined to the means.

    Returns:
        ``group_cols`` with ``cases``, ``observed``, ``expected`` and ``observed_to_expected``.
    """
    case_mix_df = stage(
        df.groupBy(*group_cols, stratum_col).agg(
            F.count("*").alias("cases"), F.sum(value_col).alias("observed")
        )
    )
    case_count = F.sum("cases")
    observed = F.sum("observed")
    stratum_means_df = stage(
        case_mix_df.groupBy(stratum_col).agg((observed / case_count).alias("mean"))
    )
    expected = F.sum(F.col("cases") * F.col("mean"))
    return (
        join_null_safe(case_mix_df, stratum_means_df, [stratum_col])
        .groupBy(*group_cols)
        .agg(
            case_count.alias("cases"),
            observed.alias("observed"),
            expected.alias("expected"),
            F.try_divide(observed, expected).alias("observed_to_expected"),
        )
    )
