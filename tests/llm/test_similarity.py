"""Test the partition-based similarity join against a brute-force comparison of all pairs."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    min_doc_id,
    words,
)
from tests.plan_checks import get_physical_plan
from wardline.llm.similarity.join import deduplicate_by_similarity, similarity_groups
from wardline.llm.similarity.probing import build_index, choose_probes, list_members
from wardline.llm.similarity.screening import profile_sets
from wardline.llm.similarity.segments import Similarity
from wardline.sources.scratch import stage_with_count


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def find_similar_pairs(shingle_sets, similarity):
    threshold = Fraction(str(similarity.threshold))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            yield i, j


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in find_similar_pairs(shingle_sets, similarity):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        members = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        yield doc_id, len(doc_shingles), min_doc_id(members), len(members)


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = words(rng.randrange(2), rng.random())
    return tokens


def generate_near_duplicates(rng):
    """Yield word lists above and below the threshold, within and across all small size bands."""
    for size in [*range(1, 24), 31, 33, 40, 64, 70, 130, 260]:
        base = words(size, size)
        yield base
        yield base + words(size // 3, "tail")
        for _ in range(4):
            base = apply_random_edits(base, rng.randint(1, size // 10 + 1), rng)
            yield base


@pytest.mark.parametrize(
    "similarity, also_tight",
    [
        (Similarity(1, 0.75), 0),
        (Similarity(2, 0.5), 0),
        (Similarity(1, 0.9), 8 + 16 + 64),
    ],
)
def test_selected_probes_find_all_similar_pairs(spark, similarity, also_tight):
    rng = Random(0)
    texts = [" ".join(tokens) for tokens in generate_near_duplicates(rng) if tokens]
    texts += [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(150)
    ]
    sets_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS set_id", "true AS at_home", "true AS below", "text"
    )
    tight_bands = profile_sets(sets_df, similarity).tight_bands | also_tight
    index_df, entry_count = stage_with_count(
        build_index(sets_df, similarity, tight_bands)
    )
    members_df = list_members(index_df).selectExpr("list", "set_id AS partner")
    pairs_df = (
        choose_probes(index_df, entry_count)
        .join(members_df, "list")
        .select("set_id", "partner")
    )
    candidates = {tuple(sorted(pair)) for pair in pairs_df.collect()}
    similar_pairs = set(
        find_similar_pairs(
            [shingles(text, similarity.shingle_words) for text in texts], similarity
        )
    )
    assert len(similar_pairs) > 100 and similar_pairs <= candidates
    assert len(candidates) < len(texts) ** 2 / 8


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(1, 0.6)])
def test_similarity_groups_match_brute_force(spark, similarity):
    rng = Random(1)
    hot_tokens = words(120, "hot")
    passage = words(60, "passage")
    texts = list(generate_near_duplicates(rng))
    texts += [apply_random_edits(hot_tokens, rng.randrange(8), rng) for _ in range(150)]
    texts += [passage + words(rng.randrange(3, 40), n) for n in range(80)]
    texts += [words(400, "chain")[start : start + 100] for start in range(0, 300, 10)]
    ids = rng.sample(range(800), len(texts))
    rows = [
        *zip(ids, map(" ".join, texts)),
        (None, " ".join(hot_tokens).title()),
        *edge_case_rows(30_000),
    ]
    rows.append((899, generate_text(29_000, "long")))
    groups_df = similarity_groups(documents(spark, rows), similarity)
    assert_same_rows(groups_df, brute_force(rows, similarity))


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    seven_words = " ".join(words(7, 0))
    six_words = " ".join(words(6, 1))
    expected = [
        (1, f"{seven_words} more"),
        (3, six_words),
        (4, f"{six_words} more"),
        (5, None),
        (6, ""),
        (None, "x"),
    ]
    duplicates = [
        (2, seven_words),
        (3, six_words),
        (None, seven_words),
        (7, six_words.replace(" ", "\n ")),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, duplicates + expected)
    deduplicated_df = deduplicate_by_similarity(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and get_physical_plan(deduplicated_df).count("Exchange") == 2
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
