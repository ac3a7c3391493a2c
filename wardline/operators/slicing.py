"""Detect hot keys with too many rows for one task and range-partition them into ordered slices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardline.session import get_shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.wardline.minHotRows"
DEFAULT_MIN_HOT_ROWS = 200_000
MAX_SLICE_BOUNDARIES = 20_000

SLICE = "_slice"
IS_HOT = "_is_hot"

# Slices are hash-partitioned across tasks, so they must be small to balance the load.
_SLICES_PER_SHUFFLE_PARTITION = 8
# A smaller key adds less than half a partition to its task, which is cheaper than slicing it.
_HOT_KEY_MIN_SLICES = 4
_SAMPLED_ROWS_PER_SLICE = 32
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split a table's hot keys into slices.

    Attributes:
        keys: The key columns.
        order: The sort columns within each key.
        key_hashes: The ``xxhash64`` of each hot key.
        points: At most ``MAX_SLICE_BOUNDARIES`` boundary values of ``keys`` and ``order``, sorted
            ascending and serialized as JSON.
    """

    keys: Sequence[str]
    order: Sequence[str]
    key_hashes: Sequence[int]
    points: Sequence[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``IS_HOT`` and ``SLICE``, an ordered slice index for hot keys and null otherwise.

        The index is the number of boundaries at or before the row. The binary search is unrolled
        into one projection per bit because higher-order functions do not support code generation.
        """
        # A SQL string sends thousands of hashes to the JVM in one call instead of several per hash.
        keys_sql = "`, `".join(self.keys)
        hashes_sql = ", ".join(map(str, self.key_hashes))
        is_hot = F.expr(f"xxhash64(`{keys_sql}`) IN ({hashes_sql})")
        point_type = df.select(*self.keys, *self.order).schema.toNullable()
        point = F.when(is_hot, F.struct(*self.keys, *self.order).cast(point_type))
        df = df.withColumns({"_point": point, IS_HOT: is_hot, SLICE: F.when(is_hot, 0)})
        for bit in reversed(range(len(self.points).bit_length())):
            pivots_json = ",".join(self.points[2**bit - 1 :: 2 ** (bit + 1)])
            pivots = F.from_json(
                F.lit(f"[{pivots_json}]"),
                ArrayType(point_type),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
            bit_value = F.when(F.get(pivots, SLICE) <= F.col("_point"), 1).otherwise(0)
            df = df.withColumn(SLICE, F.col(SLICE) * 2 + bit_value)
        # The generator acts as an optimizer barrier. Without it, the optimizer traces a join key
        # back through the projections, doubling the expression size with each bit.
        return df.drop("_point").withColumn(SLICE, F.explode_outer(F.array(SLICE)))


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SliceBoundaries | None:
    """Estimate boundaries that size each slice at a fraction of a shuffle partition.

    Samples a fixed number of rows per slice to bound the sample size. Returns ``None`` if there
    are no hot keys.
    """
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    row_count = df.count()
    if row_count < min_hot_rows:
        return None

    num_slices = min(
        MAX_SLICE_BOUNDARIES,
        _SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark),
    )
    rows_per_slice = math.ceil(row_count / num_slices) or 1
    if rows_per_slice > _SAMPLED_ROWS_PER_SLICE:
        # Leave 10% headroom so sampling variance does not hit the limit and drop a boundary.
        rows_per_slice = max(
            rows_per_slice, math.ceil(1.1 * row_count / MAX_SLICE_BOUNDARIES)
        )
    hot_key_threshold = max(min_hot_rows, _HOT_KEY_MIN_SLICES * rows_per_slice)
    stride = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    key_window = Window.partitionBy(*keys)
    is_hot = (
        F.count("*").over(key_window) >= hot_key_threshold * stride // rows_per_slice
    )
    is_slice_end = F.row_number().over(key_window.orderBy(*order_by)) % stride == 0
    boundaries_df = (
        df.sample(stride / rows_per_slice, seed=0)
        .select(*keys, *order_by, (is_hot & is_slice_end).alias("_is_cut"))
        .where("_is_cut")
        .limit(MAX_SLICE_BOUNDARIES)
    )
    sorted_points = F.sort_array(F.collect_list(F.struct(*keys, *order_by)))
    key_hashes, points = boundaries_df.agg(
        F.collect_set(F.xxhash64(*keys)),
        F.transform(
            sorted_points,
            lambda point: F.to_json(point, _MICROSECOND_TIMESTAMP_OPTIONS),
        ),
    ).first()
    return SliceBoundaries(keys, order_by, key_hashes, points) if points else None
