"""Parse messages into bronze rows or rejects. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.functions import strict_json
from wardline.schemas import REJECTS


def classify_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse each message once, adding the fields of all ``feeds`` and a rejection ``reason``.

    ``reason`` is null for a valid message. Otherwise it is the first of these that applies:

    * ``unknown_topic``: the topic does not exactly match any feed's topic.
    * ``empty``: the payload is null or blank.
    * ``malformed``: the payload is not a single strict JSON object, or an integer field has a
      non-integer value.

    Missing fields, extra fields and unparseable timestamps do not cause a rejection.
    """
    fields = {name: dtype for feed in feeds for name, dtype in feed.fields.items()}
    record, topic = F.col("_record"), F.col("topic")
    is_malformed = record.isNull()
    for feed in feeds:
        is_malformed |= (topic == feed.topic) & strict_json.has_type_mismatch(
            record, feed.fields
        )
    reason = (
        F.when(
            topic.isNull() | ~topic.isin([feed.topic for feed in feeds]),
            "unknown_topic",
        )
        .when(F.isnull("msg_value") | strict_json.is_blank("msg_value"), "empty")
        .when(is_malformed, "malformed")
    )
    payload = strict_json.escape_decimals("msg_value")
    parsed = strict_json.parse_or_null(payload, strict_json.record_type(fields))
    values = {
        name: strict_json.field_value(record, name, dtype)
        for name, dtype in fields.items()
    }
    return (
        messages.withColumn("_record", parsed)
        .withColumns({"reason": reason, **values})
        .drop("_record")
    )


def deliveries(classified: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's bronze rows from classified messages, including ``message_id``.

    Duplicates are kept, and ``raw_json`` is the payload exactly as it was received.
    """
    accepted = classified.where((F.col("topic") == feed.topic) & F.isnull("reason"))
    defaults = {
        name: F.coalesce(name, F.lit(value)) for name, value in feed.defaults.items()
    }
    return accepted.withColumns(defaults).select(
        "message_id",
        *feed.fields,
        F.col("msg_value").alias("raw_json"),
        F.col("received_at").alias("loaded_at"),
    )


def select_rejects(classified: DataFrame) -> DataFrame:
    """Select rejected messages with their original content and rejection reason."""
    return classified.where(F.isnotnull("reason")).select(*REJECTS.columns)


def parse_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw messages into one feed's bronze rows. Other topics are never parsed."""
    return deliveries(classify_messages(messages, [feed]), feed)
