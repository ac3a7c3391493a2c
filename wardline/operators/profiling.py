"""Profile table row counts and column completeness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import union_by_name


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, and non-null and null counts, in one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.count, df.columns)).alias("filled"),
        )
        index = F.col("index")
        return counts_df.select(
            "*", F.posexplode("filled").alias("index", "filled_count")
        ).select(
            F.lit(table_name).alias("table_name"),
            F.lit(df.columns)[index].alias("column_name"),
            (index + 1).alias("ordinal"),
            F.lit([dtype for _, dtype in df.dtypes])[index].alias("data_type"),
            "row_count",
            "filled_count",
            (F.col("row_count") - F.col("filled_count")).alias("null_count"),
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())
