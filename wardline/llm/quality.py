"""Document quality filtering by outlier detection within each language and source.

Two fixed rules reject texts that are too short or too repetitive to score. The rest are mapped to
a feature vector of transformed statistics and rejected if it is far from a robust estimate of the
group's center. Symbol-heavy text can therefore pass in a code source but fail in a prose source.
Only built-in Spark functions are used, and the texts are scanned once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import row_key
from wardline.llm.robust_covariance import add_robust_distances
from wardline.llm.text_statistics import text_statistics
from wardline.sources.scratch import stage


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in repeated n-grams.
        max_distance: Maximum Mahalanobis distance, inclusive. For normally distributed vectors,
            the default rejects about 1 in 7,000.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_distance: float = 5.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``docs``, which must also have ``lang`` and ``source`` columns.

    A null language or source is a regular grouping value. Null and empty texts have no words and
    fail. Duplicate rows each count towards the estimates, and only the fixed rules apply to a
    document that is alone in its group.

    Returns:
        ``doc_id``, the counts from :func:`text_statistics`, ``base_failed`` for the fixed rules,
        ``kept``, and ``distance``, which is null if the whole group fails the fixed rules.
    """
    scored = _score_quality(docs, rules)
    return scored.select("row.doc_id", "counts.*", "base_failed", "kept", "distance")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    rejected = stage(
        _score_quality(docs, rules).where("NOT kept").select("row", "group").distinct()
    )
    join_condition = (row_key(docs) == rejected["row"]) & (
        _group_key(docs) == rejected["group"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def _group_key(docs: DataFrame) -> Column:
    return F.struct(
        *(docs[name].cast("string").alias(name) for name in ("lang", "source"))
    )


def _score_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    doc_stats = stage(
        docs.select(
            row_key(docs),
            _group_key(docs).alias("group"),
            text_statistics(docs["text"]).alias("counts"),
        )
    )
    counts = F.col("counts")
    failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    features = _features(counts)
    points = doc_stats.withColumns({"vector": F.array(*features), "fit": ~failed})
    return add_robust_distances(points, len(features), rules.max_distance).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("distance") <= rules.max_distance),
        }
    )


def _features(counts: Column) -> list[Column]:
    """Build variance-stabilized features, scaled so that a difference of 1 is negligible."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(
            F.sqrt(counts[numerator] / F.greatest(counts[denominator], F.lit(1)))
        )

    log_word_length = F.log((counts["word_chars"] + 1) / (counts["n_words"] + 1))
    return [
        log_word_length / 0.15,
        arcsine_ratio("n_symbols", "word_chars") / 0.04,
        arcsine_ratio("n_capitals", "word_chars") / 0.08,
        arcsine_ratio("n_dup_lines", "n_lines") / 0.2,
        arcsine_ratio("n_repeat_words", "n_words") / 0.2,
    ]
