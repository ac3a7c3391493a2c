"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import ADMISSIONS, BED_EVENTS
from wardline.plans import estimates
from wardline.queries.inputs import QueryInputs
from wardline.schemas import DAILY_PATIENT_SKETCHES
from wardline.streaming.live import HOT_KEYS, follow_hot_keys


def approx_patients_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per ward and month, with totals, from stored daily sketches."""
    inputs = QueryInputs(spark, data_dir)
    sketches = inputs.new_warehouse().table(DAILY_PATIENT_SKETCHES)
    sketches.replace(
        estimates.daily_patient_sketches(
            inputs.bronze(ADMISSIONS), inputs.bronze(BED_EVENTS)
        )
    )
    return estimates.patients_served(sketches.read())


def approx_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay percentiles per ward and diagnosis category over the full history."""
    return estimates.stay_percentiles(QueryInputs(spark, data_dir).stays())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each topic's hot keys (beds and patients) from the stream using bounded memory."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    follow_hot_keys(inputs.message_stream(), warehouse)
    return warehouse.table(HOT_KEYS).read_or_empty()
