"""Parse records from export files, given one input row per file.

A file is *valid* only if it is a single strict JSON array containing only objects. Truncated
files are never partially loaded, because the export will be repeated in full.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, Feed
from wardline.functions import strict_json
from wardline.operators.timeline import annotate, running_min
from wardline.sources.scratch import stage

VERDICT_OK = "ok"


def _parse(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse each file into a ``records`` array with the given fields and add its ``verdict``."""
    text = F.col("file_text")
    is_json = (F.size(strict_json.parse_as_array(text, "string")) > 0) | text.rlike(
        r"^[ \t\r\n]*null[ \t\r\n]*\z"
    )
    verdict = (
        F.when(strict_json.holds_only_objects(F.col("records")), VERDICT_OK)
        .when(text.isNull(), "missing")
        .when(strict_json.is_blank("file_text"), "blank")
        .when(is_json, "not_records")
        .otherwise("malformed")
    )
    escaped_text = strict_json.escape_decimals("file_text")
    records = strict_json.parse_or_null(
        escaped_text, f"array<{strict_json.record_type(fields)}>"
    )
    return files.withColumn("records", records).withColumn("verdict", verdict)


def parse_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record in the valid files of ``feed``, with its declared fields.

    Defaults are not applied. A field with a type mismatch is null; the rest of the record is kept.
    """
    parsed = _parse(files.where(F.col("feed") == feed.name), feed.fields)
    record = F.col("record")
    fields = feed.fields.items()
    values = (
        strict_json.field_value(record, name, dtype).alias(name)
        for name, dtype in fields
    )
    return (
        parsed.where(F.col("verdict") == VERDICT_OK)
        .select("file_id", F.explode("records").alias("record"))
        .select("file_id", *values)
    )


def inspect_files(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate the files of ``feeds``, adding ``verdict`` and ``records`` (ids and keys only).

    Files that match no known feed are kept and marked ``unknown_feed`` so they can be reported.
    """
    id_fields = dict.fromkeys(["event_id", *(feed.key for feed in feeds)], "string")
    is_selected = F.col("feed").isin([feed.name for feed in feeds])
    is_known = F.col("feed").isin([feed.name for feed in FEEDS])
    verdict = F.when(is_selected, F.col("verdict")).otherwise("unknown_feed")
    return _parse(files.where(is_selected | ~is_known), id_fields).withColumn(
        "verdict", verdict
    )


def messages(inspected_files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Convert each record in the valid files to a keyed message with the full record as payload.

    ``received_at`` is the file's write time plus ``record_no`` microseconds, so record order
    within a file determines which duplicate of an event was loaded first.
    """
    payloads = strict_json.parse_or_null(
        strict_json.escape_decimals("file_text"), "array<string>"
    )
    records = (
        inspected_files.where(F.col("verdict") == VERDICT_OK)
        .withColumn("texts", payloads)
        .select(
            "*", F.posexplode(F.arrays_zip("records", "texts")).alias("index", "entry")
        )
        .withColumn("record_no", F.col("index") + 1)
    )
    is_feed = {feed: F.col("feed") == feed.name for feed in feeds}
    ids = F.col("entry.records")
    key = F.coalesce(*(F.when(is_feed[feed], ids[feed.key]) for feed in feeds))
    return records.select(
        F.xxhash64("feed", "file_id", "record_no").alias("message_id"),
        F.coalesce(*(F.when(is_feed[feed], feed.topic) for feed in feeds)).alias(
            "topic"
        ),
        strict_json.unescape_decimals(key).alias("msg_key"),
        strict_json.unescape_decimals(F.col("entry.texts")).alias("msg_value"),
        F.timestamp_micros(F.unix_micros("written_at") + F.col("record_no")).alias(
            "received_at"
        ),
        "file_id",
        "record_no",
        strict_json.unescape_decimals(ids["event_id"]).alias("event_id"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Assign each file a ``verdict``: missing, blank, malformed, not_records or ok.

    Valid files also get a ``record_count`` and ``first_file_id``, the smallest id among valid files
    with the same feed and content. Content is compared by SHA-256 digest to avoid shuffling it.
    """
    is_valid = F.col("verdict") == VERDICT_OK
    validated = stage(
        _parse(files, {"event_id": "string"}).select(
            "file_id",
            "feed",
            "verdict",
            F.when(is_valid, F.size("records")).cast("bigint").alias("record_count"),
            F.sha2("file_text", 256).alias("digest"),
        )
    )
    first_valid_id = running_min(F.when(is_valid, F.col("file_id")))
    audited = annotate(
        validated, ["feed", "digest"], ["file_id"], first_file_id=first_valid_id
    )
    return audited.drop("digest")
