"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. See each operator for its handling of null,
empty and duplicate rows. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bpe import encode_documents
from wardline.llm.corpus import freeing_shuffles, read_table
from wardline.llm.decontamination import remove_contaminated
from wardline.llm.line_dedup import remove_duplicate_lines
from wardline.llm.quality import filter_by_quality
from wardline.llm.queries import WORD_TOKENIZER, token_digests
from wardline.llm.similarity.join import deduplicate_by_similarity
from wardline.llm.tokenizer import resolve_tokenizer_path
from wardline.sources.scratch import discard_staged, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return filter_by_quality(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that also appear in a document with a smaller id, and recompute ``n_chars``."""
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return deduplicate_by_similarity(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and the decoded text."""
    encoded = encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    )
    return encoded.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_duplicates", dedupe_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in shared scratch space and deleted once the next stage
    completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, transform in STAGES:
            previous, docs = docs, stage(transform(spark, docs, sf_dir))
            discard_staged(previous)
    return docs
