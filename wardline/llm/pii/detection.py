"""Tagger training and PII detection with the tagger and regex patterns. No shuffle is needed."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import segment_ids, run_starts
from wardline.llm.pii.crf import Crf
from wardline.llm.pii.patterns import Span, is_plausible, pattern_spans
from wardline.llm.pii.shapes import MAKEUP, SEPARATOR, SHAPE, WORD, tokenize
from wardline.llm.texts import Texts, map_texts

_FEATURE_TEMPLATES = (
    *((attribute, offset) for attribute in (SHAPE, MAKEUP) for offset in (-1, 0, 1)),
    *((WORD, offset) for offset in (-2, -1, 0, 1)),
    *((SEPARATOR, offset) for offset in (-1, 0)),
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Tagger:
    """A CRF-based PII tagger. Label 0 is non-PII text, and label ``n`` is ``kinds[n - 1]``."""

    kinds: Sequence[str]
    crf: Crf

    def spans(self, texts: Texts) -> list[list[Span]]:
        """Return each text's PII spans: runs of tokens with the same label within one line."""
        tokens = tokenize(texts)
        labels = self.crf.decode(tokens.attributes, tokens.line_lengths)
        first_idx = run_starts(labels, segment_ids(tokens.line_lengths))
        last_idx = np.append(first_idx, len(labels))[1:] - 1
        first_idx, last_idx = (
            first_idx[labels[first_idx] > 0],
            last_idx[labels[first_idx] > 0],
        )
        byte_spans = np.stack([tokens.starts[first_idx], tokens.ends[last_idx]], axis=1)
        span_offsets = np.searchsorted(byte_spans[:, 0], texts.bounds)

        spans_by_text: list[list[Span]] = [[] for _ in range(texts.size)]
        for text_idx in np.flatnonzero(np.diff(span_offsets)):
            span_slice = slice(span_offsets[text_idx], span_offsets[text_idx + 1])
            byte_offsets = np.append(texts.bounds[text_idx], byte_spans[span_slice])
            char_offsets = list(
                accumulate(
                    len(_decode_utf8(part))
                    for part in texts.cut(byte_offsets[:-1], byte_offsets[1:])
                )
            )
            kinds = (self.kinds[label - 1] for label in labels[first_idx[span_slice]])
            spans_by_text[text_idx] = list(
                map(Span, kinds, char_offsets[::2], char_offsets[1::2])
            )
        return spans_by_text


def train_tagger(
    labelled: DataFrame, max_rows: int = 5000, max_characters: int = 2000
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans`` (``kind``, ``start``, ``end`` in code points).

    Training runs on the driver with a sample of at most ``max_rows`` rows, selected by text hash
    from those no longer than ``max_characters``. Spans with a null field are ignored. If there are
    no spans at all, the tagger detects nothing.
    """
    sample = (
        labelled.where(F.length("text") <= max_characters)
        .selectExpr(
            "text",
            "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans",
        )
        .orderBy(F.xxhash64("text"), "spans")
        .limit(max_rows)
        .collect()
    )
    kinds = sorted({span.kind for _, spans in sample for span in spans or []})
    texts = Texts.joined([text.encode() for text, _ in sample])
    tokens = tokenize(texts)
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_start, (text, spans) in zip(texts.bounds, sample):
        for span in spans or []:
            start, end = (
                text_start + len(text[:pos].encode()) for pos in (span.start, span.end)
            )
            low = tokens.ends.searchsorted(start, "right")
            high = tokens.starts.searchsorted(end)
            labels[low:high] = kinds.index(span.kind) + 1
    return Tagger(
        kinds,
        Crf.train(_FEATURE_TEMPLATES, tokens.attributes, tokens.line_lengths, labels),
    )


def detect_pii(docs: DataFrame, tagger: Tagger, redact: bool = False) -> DataFrame:
    """Detect PII spans in each row of ``docs``. Null or empty text yields no spans.

    Returns:
        ``doc_id``, ``pattern_spans``, and ``spans``: the pattern spans plus any tagger spans that
        don't overlap them, sorted by start. With ``redact``, also ``redacted``: the text with each
        span replaced by its kind in brackets. Overlapping spans share the first one's placeholder.
    """

    def detect_batch(texts: Texts) -> list[list]:
        decoded = list(map(_decode_utf8, texts.each()))
        regex_spans = list(map(pattern_spans, decoded))
        spans = list(map(_merge_spans, decoded, regex_spans, tagger.spans(texts)))
        return [
            regex_spans,
            spans,
            *([list(map(_redact_spans, decoded, spans))] if redact else []),
        ]

    output_schema = f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}" + (
        ", redacted string" if redact else ""
    )
    return map_texts(
        docs.selectExpr("doc_id", "string(text) AS text"), detect_batch, output_schema
    )


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _merge_spans(text: str, certain: list[Span], tagged: list[Span]) -> list[Span]:
    tagged = [
        span for span in tagged if is_plausible(span.kind, text[span.start : span.end])
    ]
    if not certain or not tagged:
        return certain or tagged
    covered = np.zeros(max(span.end for span in certain), bool)
    for span in certain:
        covered[span.start : span.end] = True
    non_overlapping = [
        span for span in tagged if not covered[span.start : span.end].any()
    ]
    return sorted(certain + non_overlapping, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
