"""Test the prefix-filtered join against a brute-force comparison of all windows and passages."""

import re
from itertools import groupby
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, lowered, edge_case_rows, generate_text, words
from wardline.llm.decontamination import (
    OverlapConfig,
    find_contamination,
    remove_contaminated,
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def runs(sequence, length):
    return [tuple(sequence[n : n + length]) for n in range(len(sequence) - length + 1)]


def brute_force(doc_id, text, items, overlap):
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        length = min(len(item_words), overlap.passage_words or len(item_words))
        shingle_size = min(length, overlap.shingle_words)
        windows = runs(doc_words, length)
        for passage in runs(item_words, length) if item_words else []:
            shingles = set(runs(passage, shingle_size))
            for start, window in enumerate(windows):
                if window == passage or (
                    not overlap.verbatim
                    and len(shingles & set(runs(window, shingle_size)))
                    >= overlap.containment * len(shingles)
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    islands = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    )
    spans = [{"start": run[0][1], "end": run[-1][1] + 1} for run in islands]
    return (
        doc_id,
        len(doc_words),
        spans,
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def test_finds_verbatim_passages_in_edge_case_rows(spark):
    item_words = words(25, "item")
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:16])),
        (3, "Zz, qq!"),
        (4, "x" * 5000),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "one more item"),
        (2, "a a a a a a a a a a"),
        items[0],
    ]
    rows = [
        (
            1,
            f"{generate_text(50, 1)} {'-'.join(item_words[3:20]).title()} {generate_text(9, 2)} zz qq",
        ),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:19])),
        (4, "zz"),
        (5, "qq ONE more item"),
        (6, "a " * 9 + "b " + "a " * 11),
        *[(None, " ".join(item_words))] * 2,
        *edge_case_rows(long_words=30_000),
    ]
    docs = documents(spark, rows)
    expected = [brute_force(*row, items, OverlapConfig()) for row in rows]
    assert_same_rows(
        find_contamination(docs, create_benchmark_df(spark, items)), expected
    )

    clean_df = remove_contaminated(docs, create_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    expected_clean = [row for row, result in zip(rows, expected) if not result[-1]]
    assert_same_rows(clean_df.select("doc_id", "text"), expected_clean)


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(None, 0.5, False, 3),
        OverlapConfig(6, 0.75, False, 2),
        OverlapConfig(5, 1, True, 2),
    ],
)
def test_finds_all_matching_windows_with_small_vocabulary(spark, overlap):
    rng = Random(1)
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(4, 12)))) for n in range(6)
    ]
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 90)))) for n in range(80)
    ]
    expected = [brute_force(*row, items, overlap) for row in rows]
    assert 5 < sum(row[-1] for row in expected) < 80
    actual = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), overlap
    )
    assert_same_rows(actual, expected)


def test_empty_benchmark_flags_no_documents(spark):
    actual = find_contamination(
        documents(spark, [(1, "some words")]), create_benchmark_df(spark, [])
    )
    assert_same_rows(actual, [(1, 2, [], 0, [], False)])
