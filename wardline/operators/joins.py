"""Union, join and diff helpers. All key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left key columns.

    No broadcast hint is set: Spark broadcasts a side if its measured size is small enough.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def diff_versions(keys: Sequence[str], /, **versions: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between two table versions, with the values from both.

    Each version must have at most one row per key. Each value column appears once per version,
    suffixed with the version name, and is null if the key is missing from that version.
    """
    (left_name, left_df), (right_name, _) = versions.items()
    value_cols = [name for name in left_df.columns if name not in keys]
    struct_dfs = (
        df.select(*keys, F.struct(*value_cols).alias(name))
        for name, df in versions.items()
    )
    paired_df = (
        union_by_name(struct_dfs)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in versions))
    )
    return paired_df.where(~F.col(left_name).eqNullSafe(F.col(right_name))).select(
        *keys,
        *(
            F.col(version)[name].alias(f"{name}_{version}")
            for name in value_cols
            for version in versions
        ),
    )
