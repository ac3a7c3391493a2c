"""Recover data from the raw payloads and rejected messages retained by ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.functions import strict_json

REPAIRS_TYPE = (
    "array<struct<column_name: string, stored_value: string, repaired_value: string>>"
)

_RETRY_SUFFIX = ".retry"


def reparse(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Reparse the event columns of bronze rows from the raw payload, using the ingestion rules.

    Adds ``repairs``, which lists the changed values. Rows whose payload ingestion would reject
    are left unchanged.
    """
    record = F.col("_record")
    is_readable = record.isNotNull() & ~strict_json.has_type_mismatch(
        record, feed.fields
    )

    def repair(name: str) -> Column:
        parsed_value = strict_json.field_value(record, name, feed.fields[name])
        value_or_default = F.coalesce(parsed_value, F.lit(feed.defaults.get(name)))
        return F.when(F.col("_is_readable"), value_or_default).otherwise(F.col(name))

    def diff(name: str) -> Column:
        entry = F.struct(
            F.lit(name), F.col(name).cast("string"), repair(name).cast("string")
        )
        return F.when(~repair(name).eqNullSafe(F.col(name)), entry)

    payload = strict_json.escape_decimals("raw_json")
    parsed = strict_json.parse_or_null(payload, strict_json.record_type(feed.fields))
    return (
        deliveries.withColumn("_record", parsed)
        .withColumn("_is_readable", is_readable)
        .select(
            *(repair(name).alias(name) for name in feed.fields),
            "raw_json",
            "loaded_at",
            F.array_compact(F.array(*map(diff, feed.fields)))
            .cast(REPAIRS_TYPE)
            .alias("repairs"),
        )
    )


def repair_rejects(rejects: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Fix unambiguous formatting errors in rejected messages.

    Handles topics with the wrong case, surrounding spaces or a retry suffix, payloads that use only
    single quotes, and integer fields sent as quoted digits. Truncated payloads are not repaired.
    ``reason`` is renamed to ``rejected_as``; classify the result to find the messages now valid.
    """
    normalized = F.lower(F.trim("topic"))
    text = F.col("msg_value")
    canonical_topics = (
        F.when(
            normalized.isin(feed.topic.lower(), feed.topic.lower() + _RETRY_SUFFIX),
            feed.topic,
        )
        for feed in feeds
    )
    has_other_quotes = text.contains('"') | text.contains("\\'")
    repaired = rejects.withColumnRenamed("reason", "rejected_as").withColumns(
        {
            "topic": F.coalesce(*canonical_topics, F.col("topic")),
            "msg_value": F.when(has_other_quotes, text).otherwise(
                F.translate(text, "'", '"')
            ),
        }
    )
    for feed in feeds:
        for name in (name for name, dtype in feed.fields.items() if dtype == "int"):
            # A repeated field name may belong to a nested object, which must not be modified.
            is_unique = F.regexp_count(text, F.lit(f'"{name}"')) == 1
            unquoted = F.regexp_replace(text, rf'("{name}"\s*:\s*)"(-?\d+)"', "$1$2")
            can_fix = (F.col("topic") == feed.topic) & is_unique
            repaired = repaired.withColumn(
                "msg_value", F.when(can_fix, unquoted).otherwise(text)
            )
    return repaired
