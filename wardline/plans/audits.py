"""Data quality checks on ingested feeds. ``bronze`` arguments map each feed to its raw rows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.feeds import FEEDS, NULL_STRING, Feed
from wardline.functions import strict_json
from wardline.functions.measures import all_not_null
from wardline.functions.times import DAY, HOUR, SECOND, elapsed, parse_event_time
from wardline.operators.joins import union_by_name
from wardline.operators.quantiles import percentile, ranked_groups
from wardline.plans.bronze import classify_messages
from wardline.plans.silver import deduplicate_keep_first
from wardline.schemas import REJECTS
from wardline.sources.scratch import stage

# Columns that reports use as grouping or join keys.
CODED_COLUMNS = (
    "patient_id",
    "gender",
    "ward",
    "status",
    "diagnosis_code",
    "insurance_type",
)


def _check_each_table(
    bronze: Mapping[Feed, DataFrame], check_fn: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        check_fn(feed, df).select(F.lit(feed.bronze.name).alias("table_name"), "*")
        for feed, df in bronze.items()
    )


def payload_audit(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Reconcile stored values against the raw payload and count mismatches per event column."""

    def column_stats(feed: Feed, name: str) -> Column:
        raw = strict_json.unescape_decimals(F.col("payload")[name])
        stored = F.col(name).cast("string")
        expected = F.coalesce(raw, F.lit(feed.defaults.get(name)).cast("string"))
        is_mismatch = ~stored.eqNullSafe(expected)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(raw.isNull()).alias("absent_count"),
            F.count_if(is_mismatch).alias("mismatch_count"),
            F.count_if(is_mismatch & (stored == NULL_STRING)).alias("none_count"),
        )

    def audit_table(feed: Feed, df: DataFrame) -> DataFrame:
        string_schema = strict_json.record_type(dict.fromkeys(feed.fields, "string"))
        payload = strict_json.escape_decimals("raw_json")
        return (
            df.withColumn("payload", strict_json.parse_or_null(payload, string_schema))
            .agg(
                F.array(*(column_stats(feed, name) for name in feed.fields)).alias(
                    "tallies"
                )
            )
            .select(F.inline("tallies"))
        )

    return _check_each_table(bronze, audit_table)


def schema_drift(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """List each observed top-level payload field and JSON type with its first and last load time.

    There are few distinct payload schemas, so rows are aggregated by schema before exploding.
    """
    field_names = F.col("names")
    remaining_names = F.slice(field_names, F.col("index") + 2, F.size(field_names))

    def profile_fields(feed: Feed, df: DataFrame) -> DataFrame:
        payloads = strict_json.parse_as_array("raw_json", "map<string, variant>")
        field_types = F.transform(F.map_values("payload"), F.schema_of_variant)
        schema_counts = (
            df.select("loaded_at", F.explode(payloads).alias("payload"))
            .groupBy(F.map_keys("payload").alias("names"), field_types.alias("types"))
            .agg(
                F.count("*").alias("rows"),
                F.min("loaded_at").alias("first_load"),
                F.max("loaded_at").alias("last_load"),
            )
        )
        json_type = strict_json.json_type(F.get("types", "index"))
        return (
            schema_counts.select("*", F.posexplode(field_names).alias("index", "name"))
            .where(~F.array_contains(remaining_names, F.col("name")))
            .groupBy(F.col("name").alias("field_name"), json_type.alias("json_type"))
            .agg(
                F.sum("rows").alias("row_count"),
                F.min("first_load").alias("first_loaded_at"),
                F.max("last_load").alias("last_loaded_at"),
            )
            .withColumn("is_declared", F.col("field_name").isin(*feed.fields))
        )

    return _check_each_table(bronze, profile_fields)


def redeliveries(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find events delivered more than once and count their distinct versions.

    Multiple versions indicate a correction that the fact tables ignore. ``first_load_tied`` means
    that several versions share the earliest load time, so the payload text was the tiebreaker.
    """

    def summarize_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
        versions = (
            _duplicate_candidates(df.where(all_not_null("event_id")))
            .groupBy("event_id", F.struct(*feed.fields).alias("version"))
            .agg(
                F.count("*").alias("copies"),
                F.min("loaded_at").alias("first_load"),
                F.max("loaded_at").alias("last_load"),
            )
        )
        min_first_version = F.min(F.struct("first_load", "version"))["version"]
        max_first_version = F.max(F.struct(-F.unix_micros("first_load"), "version"))[
            "version"
        ]
        return (
            versions.groupBy("event_id")
            .agg(
                F.sum("copies").alias("copies"),
                F.count("*").alias("versions"),
                F.min("first_load").alias("first_loaded_at"),
                F.max("last_load").alias("last_loaded_at"),
                (min_first_version != max_first_version).alias("first_load_tied"),
            )
            .where("copies > 1")
        )

    return _check_each_table(bronze, summarize_duplicates)


def _duplicate_candidates(df: DataFrame) -> DataFrame:
    """Keep rows with a repeated ``event_id`` hash: a cheap prefilter, as most events are unique."""
    hashed = df.withColumn("id_hash", F.xxhash64("event_id"))
    duplicate_hashes = stage(
        hashed.groupBy("id_hash").count().where("count > 1").select("id_hash")
    )
    return hashed.join(duplicate_hashes, "id_hash", "left_semi")


def ingestion_latency(
    bronze: Mapping[Feed, DataFrame], refresh_at: timedelta = 6 * HOUR
) -> DataFrame:
    """Summarize the ingestion latency of each event's first delivery, per feed and event date.

    An event missed the refresh if it was loaded at or after ``refresh_at`` on the following day.
    """

    def compute_latency(feed: Feed, df: DataFrame) -> DataFrame:
        next_refresh = F.date_trunc("day", "time") + (DAY + refresh_at)
        return (
            deduplicate_keep_first(df)
            .withColumn("time", parse_event_time(feed.time_field))
            .select(
                F.xxhash64("event_id").alias("event_hash"),
                F.to_date("time").alias("event_date"),
                elapsed("time", "loaded_at", SECOND).alias("delay"),
                (F.col("loaded_at") >= next_refresh).alias("missed"),
            )
        )

    latencies = stage(_check_each_table(bronze, compute_latency)).where(
        all_not_null("event_date")
    )
    return ranked_groups(
        latencies, ["table_name", "event_date"], "delay", row_id="event_hash"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("delay") < 0).alias("early_count"),
        F.count_if("missed").alias("missed_refresh"),
        percentile(50).alias("median_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def spelling_variants(
    bronze: Mapping[Feed, DataFrame], columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Find values that differ from their canonical spelling only in case or surrounding spaces.

    Reports match on exact strings, so each variant is treated as a separate ward or patient. The
    canonical spelling is the most frequent one across all feeds, with unpadded values preferred.
    """

    def unpivot_columns(feed: Feed, df: DataFrame) -> DataFrame:
        feed_cols = [name for name in columns if name in feed.fields]
        return df.select(*feed_cols).unpivot([], feed_cols, "column_name", "spelling")

    tables = {
        feed: df for feed, df in bronze.items() if feed.fields.keys() & set(columns)
    }
    spelling_counts = stage(
        _check_each_table(tables, unpivot_columns)
        .where(all_not_null("spelling"))
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", F.lower(F.trim("spelling")))
    )
    is_padded = F.col("spelling") != F.trim("spelling")
    canonical = F.min(F.struct(is_padded, -F.col("row_count"), "spelling", "row_count"))
    inconsistent_values = (
        spelling_counts.groupBy("column_name", "plain")
        .agg(canonical.alias("usual"), F.count("*").alias("variants"))
        .where("variants > 1")
    )
    return (
        spelling_counts.join(inconsistent_values, ["column_name", "plain"])
        .where("spelling != usual.spelling")
        .selectExpr(
            "column_name",
            "spelling",
            "row_count",
            "usual.spelling AS usual_spelling",
            "usual.row_count AS usual_row_count",
        )
    )


def feed_health(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute message volume and data quality metrics per hour received and destination table.

    Supports batch and streaming input. Streaming state is a few counters per hour and table.
    """
    routes = {
        feed: (F.col("topic") == feed.topic) & F.isnull("reason") for feed in feeds
    }
    tables = (F.when(routes[feed], feed.bronze.name) for feed in feeds)
    raw_time = F.coalesce(
        *(F.when(routes[feed], F.col(feed.time_field)) for feed in feeds)
    )
    is_accepted = F.isnull("reason")
    event_time = F.col("time")
    return (
        classify_messages(messages, feeds)
        .withColumns(
            {"destination": F.coalesce(*tables, F.lit(REJECTS.name)), "time": raw_time}
        )
        .withColumn("time", parse_event_time("time"))
        .groupBy(
            F.window("received_at", "1 hour")["start"].alias("hour_start"),
            "destination",
        )
        .agg(
            F.count("*").alias("messages"),
            F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("payload_bytes"),
            F.count_if(is_accepted & F.isnull("event_id")).alias("without_id"),
            F.count_if(is_accepted & event_time.isNull()).alias("without_time"),
            F.count_if(event_time + late_threshold < F.col("received_at")).alias(
                "late"
            ),
        )
    )
