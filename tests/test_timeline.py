"""Test sliced windows and their operators against native Spark windows and brute force."""

import math
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wardline.operators import slicing, timeline
from wardline.operators.asof import look_ahead, look_back
from wardline.operators.quantiles import percentile, ranked_groups
from wardline.operators.timeline import Timeline


def skewed_rows(seed: int, count: int = 600) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cold{rng.randrange(60)}"]),
            "time": rng.choice([0, 0, rng.randrange(50)]),
            "event_id": f"{seed}-{i}",
            "value": rng.choice([None, rng.randrange(-20, 20)]),
        }
        for i in range(count)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("small_slices")


def test_measures_match_native_window_functions(spark, either_path):
    df = create_df(spark, skewed_rows(1))
    order_by = [F.col("time"), F.col("event_id")]
    window = Window.partitionBy("key").orderBy(*order_by)
    actual_df = timeline.annotate(
        df,
        ["key"],
        order_by,
        before=timeline.previous_value("value"),
        after=timeline.next_value("value"),
        number=timeline.running_count(),
        positives=timeline.running_count(F.col("value") > 0),
        total=timeline.running_sum("value"),
        highest=timeline.running_max("value"),
        lowest=timeline.running_min("value"),
        highest_before=timeline.max_before("value"),
        size=timeline.total_count(),
    )
    expected_df = df.select(
        "*",
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.row_number().over(window),
        F.count_if(F.col("value") > 0).over(window),
        F.zeroifnull(F.sum("value").over(window)),
        F.max("value").over(window),
        F.min("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.count("*").over(Window.partitionBy("key")),
    )
    assert_same_rows(actual_df, expected_df)


def test_lag_and_lead_skip_slices_emptied_by_filter(spark, small_slices):
    df = spark.range(500).withColumn("key", F.lit("hot"))
    sparse = Timeline.of(df, ["key"], [F.col("id")]).where(
        F.col("id").isin(3, 250, 499)
    )
    result = sparse.annotate(
        before=timeline.previous_value("id"), after=timeline.next_value("id")
    )
    assert_same_rows(
        result.rows.drop("key"), [(3, None, 250), (250, 3, 499), (499, 250, None)]
    )


def test_hot_key_is_sliced_even_when_all_timestamps_are_equal(spark):
    timestamp = datetime(2025, 1, 1, microsecond=123_456, tzinfo=timezone.utc)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(1_500_000).withColumns({"key": key, "time": F.lit(timestamp)})
    sliced = Timeline.of(df, ["key"], [F.col("time"), F.col("id")])
    slice_row_count = timeline.Measure(
        within=timeline.total_count().within,
        summary=timeline.total_count().summary,
        inherited=timeline.total_count().inherited,
        combine=lambda within, inherited: within,
    )
    counts_df = sliced.annotate(
        slice_rows=slice_row_count, key_rows=timeline.total_count()
    ).rows
    max_slice_rows, max_key_rows = counts_df.agg(
        F.max("slice_rows"), F.max("key_rows")
    ).first()
    assert max_key_rows == 500_000
    assert max_slice_rows < max_key_rows / 10


def test_running_count_is_correct_at_max_slice_boundaries(spark):
    session = spark.newSession()
    session.conf.set(slicing.MIN_HOT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "2500")
    df = session.range(3 * slicing.MAX_SLICE_BOUNDARIES).withColumn(
        "key", F.col("id") % 2
    )
    assert (
        len(slicing.find_slice_boundaries(df, ["key"], ["id"]).points)
        == slicing.MAX_SLICE_BOUNDARIES
    )

    numbered_df = timeline.annotate(
        df, ["key"], ["id"], number=timeline.running_count()
    )
    correct_count = F.count_if(F.expr("number = id DIV 2 + 1"))
    assert numbered_df.agg(correct_count).first()[0] == 3 * slicing.MAX_SLICE_BOUNDARIES


@pytest.mark.parametrize("look, sign", [(look_back, 1), (look_ahead, -1)])
def test_as_of_lookups_match_brute_force(spark, either_path, look, sign):
    probes = skewed_rows(2, 200)
    records = skewed_rows(3, 300)
    actual_df = look(
        create_df(spark, probes).drop("value"),
        create_df(spark, records),
        ["key"],
        probe_time=F.col("time"),
        record_time=F.col("time"),
        total=timeline.running_sum("value"),
    )

    def compute_expected_total(probe):
        return sum(
            record["value"] or 0
            for record in records
            if record["key"] == probe["key"]
            and sign * record["time"] <= sign * probe["time"]
        )

    expected = [(probe["event_id"], compute_expected_total(probe)) for probe in probes]
    assert_same_rows(actual_df.select("event_id", "total"), expected)


def test_percentiles_use_nearest_rank_method(spark, either_path):
    rows = skewed_rows(4)
    percents = (1, 25, 50, 90, 100)
    actual_df = ranked_groups(create_df(spark, rows), ["key"], "value").agg(
        *map(percentile, percents)
    )

    def compute_expected_row(key):
        values = sorted(
            r["value"] for r in rows if r["key"] == key and r["value"] is not None
        )
        ranks = [math.ceil(percent * len(values) / 100) for percent in percents]
        return key, *(values[rank - 1] if values else None for rank in ranks)

    assert_same_rows(actual_df, map(compute_expected_row, {row["key"] for row in rows}))
