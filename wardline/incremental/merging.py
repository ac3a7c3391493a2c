"""Row-level updates to Parquet tables, implemented by rewriting the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import join_null_safe, union_by_name
from wardline.sources.loads import Load
from wardline.sources.tables import Table

CHANGE_COLUMN = "change"


def net_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows present on only one side, with ``change`` 1 if added and -1 if removed."""
    signed_df = union_by_name(
        df.withColumn(CHANGE_COLUMN, F.lit(sign))
        for df, sign in ((new_df, 1), (old_df, -1))
    )
    net_df = signed_df.groupBy(*new_df.columns).agg(
        F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN)
    )
    return net_df.where(F.col(CHANGE_COLUMN) != 0)


def replace_rows(
    table: Table, old_df: DataFrame, new_df: DataFrame, load: Load
) -> DataFrame:
    """Replace the stored rows ``old_df`` with ``new_df``. The table must have no duplicate rows.

    Only partitions with actual changes are rewritten. Their new contents are staged with the load
    first, so retrying the load completes an interrupted rewrite.

    Returns:
        The changed rows, as computed by :func:`net_changes`.
    """
    columns = list(table.spec.columns)
    step = f"{table.spec.name}-changes"
    if not table.exists() and not load.has_done(step):
        table.replace(new_df)
        return table.read().withColumn(CHANGE_COLUMN, F.lit(1).cast("bigint"))

    changes_df = load.once(
        step, net_changes(old_df.select(*columns), new_df.select(*columns))
    )
    _apply_changes(table, changes_df, load)
    return changes_df


def _apply_changes(table: Table, changes_df: DataFrame, load: Load) -> None:
    def aggregate_by_partition(df: DataFrame, agg_expr: Column) -> dict[str, object]:
        return dict(df.groupBy(table.partition_folder).agg(agg_expr).collect())

    partition_has_inserts = aggregate_by_partition(changes_df, F.max(CHANGE_COLUMN) > 0)
    if not partition_has_inserts:
        return
    existing_df = table.read_or_empty().where(
        table.partition_folder.isin(*partition_has_inserts)
    )
    removed_df = changes_df.where(F.col(CHANGE_COLUMN) < 0)
    added_df = changes_df.where(F.col(CHANGE_COLUMN) > 0)
    retained_df = join_null_safe(
        existing_df, removed_df, list(table.spec.columns), "left_anti"
    )
    staged_df = load.once(
        f"{table.spec.name}-content",
        retained_df.unionByName(added_df.drop(CHANGE_COLUMN)),
    )
    table.replace_partitions(staged_df)
    if table.spec.partition_by and not all(partition_has_inserts.values()):
        for emptied_partition in partition_has_inserts.keys() - aggregate_by_partition(
            staged_df, F.count("*")
        ):
            table.empty_partition(emptied_partition)
