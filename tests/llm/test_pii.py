"""Test PII patterns and the CRF against brute force. All names, keys and numbers are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, generate_text
from wardline.llm.pii.crf import marginals, viterbi
from wardline.llm.pii.detection import detect_pii, train_tagger
from wardline.llm.pii.examples import LABELLED_SCHEMA, bootstrap_examples
from wardline.llm.pii.patterns import passes_luhn, pattern_spans
from wardline.llm.texts import Texts

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = [
    *"@.+- (_aé0",
    "a@b.c",
    "1.",
    "255.",
    "256",
    "007",
    "+1",
    "55555",
    "4242424242424242",
]


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(PARTS), min_size=8).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    matches = (
        (kind, m)
        for kind, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
    )
    expected = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span[1])


def test_rejects_invalid_checksums_and_long_character_runs():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert (
        pattern_spans(f"{'a' * 300_000}@ {'7' * 300_000}.1.1.1 {'7' * 300_000}") == []
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    token_marginals = []
    pair_marginals = np.zeros((3, 3))
    for emissions in np.split(scores, lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        probs = np.exp(
            emissions[np.arange(len(emissions)), paths].sum(1)
            + transitions[label_pairs].sum(1)
        )
        probs /= probs.sum()
        best_labels += paths[probs.argmax()].tolist()
        token_marginals += [np.bincount(labels, probs) for labels in paths.T]
        np.add.at(
            pair_marginals,
            label_pairs,
            np.broadcast_to(probs[:, None], label_pairs[0].shape),
        )
    assert viterbi(scores, transitions, lengths).tolist() == best_labels
    assert all(
        map(
            np.allclose,
            marginals(scores, transitions, lengths),
            (token_marginals, pair_marginals),
        )
    )


@pytest.fixture(scope="module")
def tagger(spark):
    corpus = documents(spark, [(n, generate_text(12, n)) for n in range(900)])
    return train_tagger(bootstrap_examples(corpus))


def test_tagger_detects_held_out_spans(spark, tagger):
    held_out_docs = documents(
        spark, [(n, generate_text(12, -n)) for n in range(1, 300)]
    )
    held_out = bootstrap_examples(held_out_docs, 1000, seed=1).collect()
    tagged = tagger.spans(Texts.joined([row.text.encode() for row in held_out]))
    predicted, expected = (
        {
            (n, span.kind, span.end)
            for n, doc_spans in enumerate(spans)
            for span in doc_spans
        }
        for spans in (tagged, [row.spans for row in held_out])
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redacts_contextual_pii_and_preserves_clean_and_edge_case_rows(spark, tagger):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    redactions = {
        f'Zü 🙂 token = "{key}" bako': 'Zü 🙂 token = "[SECRET]" bako',
        "Vé ask Dr. Anna Oakley, or a.b@example.org": "Vé ask Dr. [NAME], or [EMAIL]",
        "Bako call 212-555-0147 dife\nSSN 078-05-1120": "Bako call [PHONE] dife\nSSN [NATIONAL_ID]",
        "4242424242424242 but 4242424242424241": "[CARD] but 4242424242424241",
        "from 10.0.0.1@example.org": "from [EMAIL]",
    }
    clean_texts = [
        f"Fixed in commit {key} on 2031-04-12",
        "Version 2.0. costs $1,299.00",
    ]
    rows = [*enumerate([*redactions, *clean_texts]), *edge_case_rows(30_000)[:-2]]
    actual = detect_pii(documents(spark, rows), tagger, redact=True).collect()
    assert [row.redacted for row in actual] == [
        redactions.get(text, text or "") for _, text in rows
    ]
    assert [span.kind for span in actual[1].pattern_spans] == ["email"]


def test_detects_only_pattern_spans_without_valid_labels(spark):
    docs = documents(spark, [(1, "ping 192.0.2.1"), *edge_case_rows(100)])
    for rows in (
        [],
        [(None, None), ("a b", None), ("c d", [None, (None, 0, 1), ("x", None, 1)])],
    ):
        untrained_tagger = train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
        actual = detect_pii(docs, untrained_tagger).collect()
        assert [span for row in actual for span in row.spans] == [("ip", 5, 14)]
