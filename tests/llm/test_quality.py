"""Test text statistics against a Python reference, and robust estimates on injected outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, words
from tests.plan_checks import find_antipatterns, refusing_hazardous_writes
from wardline.llm.quality import evaluate_quality, filter_by_quality
from wardline.llm.robust_covariance import add_robust_distances
from wardline.llm.text_statistics import text_statistics
from wardline.sources.scratch import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    tokens = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    ngrams = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(map(str.isupper, text)),
        len(lines),
    )


def test_text_statistics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "B# ", "\n", "<é|>\r\n", "\x0c"]
    rows = [
        (n, "".join(rng.choices(fragments[: n % 6 + 3], k=n))) for n in range(150)
    ] + edge_case_rows()
    stats_df = documents(spark, rows).select(
        F.inline(F.array(text_statistics(F.col("text"))))
    )
    assert_same_rows(stats_df, [brute_force(text or "") for _, text in rows])


def test_robust_distances_resist_outlier_masking_and_account_for_correlation(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 380.0], [380.0, 400.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2000)
    outliers = rng.normal([30, -30], 2, (1000, 2))
    vectors = np.vstack([inliers, outliers]).tolist()
    rows = [(n, "all", vector, True) for n, vector in enumerate(vectors)]
    points = spark.createDataFrame(
        rows, "id long, group string, vector array<double>, fit boolean"
    )
    distances = (
        add_robust_distances(stage(points), 2, cutoff=5)
        .orderBy("id")
        .toPandas()
        .distance
    )

    centered = inliers - inliers.mean(axis=0)
    precision = np.linalg.inv(np.cov(inliers.T) + np.eye(2))
    assert np.allclose(
        distances[:2000], np.sqrt((centered @ precision * centered).sum(1)), 0.1, 0.1
    )
    assert distances[2000:].min() > 7


def test_drops_low_quality_documents_unless_typical_of_source(spark):
    def generate_menu_text(seed):
        return " | ".join(words(60, seed))

    clean_rows = [(n, generate_text(25 + 7 * n, n)) for n in range(40)]
    menu_rows = [(100 + n, generate_menu_text(n), "en", None) for n in range(10)]
    singleton_group = [(110, generate_text(30, "lone"), None, None)]
    # Intentionally corrupted documents.
    corrupt_rows = [
        (100, generate_menu_text(0)),
        (201, generate_text(80, 0).upper()),
        (202, "### ".join(words(50, 0))),
    ]
    corrupt_rows += [(203, "too short"), (204, " ".join(words(10, 0) * 5))]
    edge_cases = edge_case_rows(long_words=20_000)
    docs = documents(
        spark, clean_rows + menu_rows + singleton_group + corrupt_rows + edge_cases
    )
    expected = [
        row[:2]
        for row in clean_rows + menu_rows + singleton_group + edge_cases
        if len((row[1] or "").split()) >= 20
    ]

    with refusing_hazardous_writes():
        quality_df = evaluate_quality(docs)
        filtered_df = filter_by_quality(docs)
    assert (
        find_antipatterns(quality_df) == find_antipatterns(filtered_df) == []
        and filtered_df.columns == docs.columns
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)
    outliers = quality_df.where("NOT kept AND NOT base_failed").select("doc_id")
    assert_same_rows(outliers, [(100,), (201,), (202,)])
