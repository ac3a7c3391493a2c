"""Predefined corpus reports. Each applies one operator to a whole table in ``folder``.

Large outputs, such as texts and token ids, are reported as digests so that runs are easy to
compare. Call the operators directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bpe import encode_documents
from wardline.llm.corpus import read_table
from wardline.llm.decontamination import find_contamination
from wardline.llm.line_dedup import dedupe_lines
from wardline.llm.pii.detection import detect_pii, train_tagger
from wardline.llm.pii.examples import bootstrap_examples
from wardline.llm.pii.patterns import PATTERN_KINDS
from wardline.llm.quality import evaluate_quality
from wardline.llm.similarity.join import similarity_groups
from wardline.llm.token_shards import write_token_shards
from wardline.llm.tokenizer import resolve_tokenizer_path
from wardline.llm.url_filter import ALLOW, BLOCK, build_url_rules, apply_url_rules
from wardline.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of those in a document with a lower id."""
    return dedupe_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and quality result relative to its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = evaluate_quality(read_table(spark, folder, "documents"))
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_groups(read_table(spark, folder, "documents"))


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read them back and report on each document."""
    docs = read_table(spark, folder, "documents")
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    stored = write_token_shards(docs, tokenizer, new_scratch_path(spark)).documents(
        as_bytes=True
    )
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = encode_documents(
        read_table(spark, folder, "documents"), tokenizer, decode=True
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    ]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, using regex patterns and a tagger trained on the corpus."""

    def format_spans(column: str) -> Column:
        formatted = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(
            F.filter("pattern_spans", lambda span: span["kind"] == kind)
        ).cast("long")

    docs = read_table(spark, folder, "documents")
    return detect_pii(docs, train_tagger(bootstrap_examples(docs))).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _digest(format_spans("pattern_spans")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the crawl policy allows each page. Pages that match no rule are allowed."""
    policy = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    rules = build_url_rules(policy, new_scratch_path(spark))
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
