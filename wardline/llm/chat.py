"""Encode conversations as token ids with a loss mask, and decode them again.

A turn consists of a start marker, role, separator, text and end marker. The three markers use
reserved ids beyond the tokenizer's vocabulary. Roles and texts are encoded separately and the
markers inserted afterwards, so no token spans a boundary and message content cannot inject a marker.
Control strings in roles and texts are also escaped, which keeps the decoded form unambiguous.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    to_lists,
)
from wardline.llm.texts import (
    BATCH_BYTES,
    Texts,
    split_batches_by_bytes,
    split_batch_by_weight,
)
from wardline.llm.tokenizer import Encoder, BroadcastTokenizer
from wardline.operators.timeline import annotate, running_sum, total_count

PART_BYTES = 2**18

_PART_KEYS = ["conv_id", "part", "whole"]
_FORMATTED_SCHEMA = "conv_id long, part long, whole boolean, input_ids array<int>, loss_mask array<boolean>"
_PARSED_SCHEMA = (
    "conv_id long, part long, whole boolean, turns array<struct<role: string, text: string>>, "
    "loss_text string, formatted string"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_SUMMARIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and loss mask settings for a chat format.

    Attributes:
        marks: The string forms of the start, separator and end markers.
        trained_roles: The roles whose text contributes to the loss.
        train_closing: Whether the loss also includes their end marker, to teach a model to stop.
    """

    marks: tuple[str, str, str] = ("<turn>", "<says>", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = False

    def __post_init__(self) -> None:
        if len(set(self.marks)) != 3 or any(
            len(marker) < 2 or "\\" in marker for marker in self.marks
        ):
            raise ValueError(
                "need three marks of two or more characters, without backslashes"
            )

    def escape(self, text: str, special_tokens: tuple[str, ...] = ()) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        controls = (*self.marks, *(token for token in special_tokens if len(token) > 1))
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format and tokenize ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and a hash of the text, and duplicate rows are kept. Other
    columns are ignored, and empty input produces no rows.

    Returns:
        ``conv_id``, ``part``, ``whole``, ``input_ids`` and ``loss_mask``. A conversation is one
        ``whole`` row, with part 0, unless its text exceeds ``part_bytes``. It is then split into
        parts at turn boundaries, so that no row or task holds an unbounded conversation.
    """
    tokenizer = BroadcastTokenizer(turns.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in split_batch_by_weight(
                input_batch, input_batch["bytes"].to_numpy(), BATCH_BYTES
            ):
                encoded = _encode_parts(batch["turns"], tokenizer.encoder, template)
                yield pa.record_batch(
                    [*batch.select(_PART_KEYS).columns, *encoded], schema=schema
                )

    return _split_into_parts(turns, part_bytes).mapInArrow(
        encode_batches, _FORMATTED_SCHEMA
    )


def parse_chats(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the output of :func:`format_chats`. This is lossless with a byte-level tokenizer.

    Returns:
        ``conv_id``, ``part``, ``whole``, ``turns`` (each with ``role`` and ``text``), ``loss_text``
        (all text that contributes to the loss) and ``formatted`` (the escaped text with markers).
    """
    tokenizer = BroadcastTokenizer(formatted.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            lengths, _ = flatten_lists(input_batch["input_ids"])
            for batch in split_batch_by_weight(input_batch, lengths, BATCH_BYTES // 4):
                parsed = _decode_parts(batch, tokenizer.encoder, template)
                yield pa.record_batch(
                    [*batch.select(_PART_KEYS).columns, *parsed], schema=schema
                )

    return formatted.select(*_PART_KEYS, "input_ids", "loss_mask").mapInArrow(
        parse_batches, _PARSED_SCHEMA
    )


def summarize_chats(parsed: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from :func:`parse_chats` to compare runs.

    Single-part conversations are hashed before the shuffle. Partial digests cannot be merged, so
    the parts of a longer conversation are streamed through one task, never all held in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in split_batches_by_bytes(batches, "turns")
            for part in batch.to_pylist()
        )
        summaries = starmap(
            _summarize_conversation, groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(summaries, _SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    def hash_if_single_part(text: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text)

    newline = F.lit("\n")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    part_summaries = parsed.select(
        *_PART_KEYS,
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        hash_if_single_part(F.concat_ws("", serialized_turns)).alias("turns"),
        hash_if_single_part(F.col("loss_text")).alias("loss"),
    )
    sorted_parts = part_summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(summarize_batches, _SUMMARY_SCHEMA)


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each part's ordered ``turns`` and size in ``bytes``, counting a marker as one byte."""
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).withColumn("bytes", F.octet_length("role") + F.octet_length("text") + 3)
    sort_keys = [F.isnull("turn"), "turn", "role", F.xxhash64("text")]
    with_offsets = annotate(
        normalized,
        ["conv_id"],
        sort_keys,
        end=running_sum("bytes"),
        total=total_count(),
    )
    return with_offsets.groupBy(
        "conv_id", F.expr(f"(end - bytes) DIV {part_bytes:d} AS part")
    ).agg(
        (F.count("*") == F.max("total")).alias("whole"),
        F.sum("bytes").alias("bytes"),
        F.sort_array(F.collect_list(F.struct("end", "role", "text"))).alias("turns"),
    )


def _encode_parts(
    parts: pa.ListArray, encoder: Encoder, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask for each list of turns."""
    roles, texts = (
        parts.flatten().field(name).to_pylist() for name in ("role", "text")
    )

    def encode_segments(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        escaped = [
            template.escape(segment, encoder.special_tokens).encode()
            for segment in segments
        ]
        return encoder.encode(Texts.joined(escaped))

    (role_lengths, role_ids), (text_lengths, text_ids) = encode_segments(
        roles
    ), encode_segments(texts)
    lengths = role_lengths + text_lengths + len(template.marks)
    start_positions = lengths_to_offsets(lengths)[:-1]
    sep_positions = start_positions + 1 + role_lengths
    end_positions = sep_positions + 1 + text_lengths

    ids = np.empty(lengths.sum(), np.int32)
    ids[concat_ranges(start_positions + 1, role_lengths)] = role_ids
    ids[concat_ranges(sep_positions + 1, text_lengths)] = text_ids
    for marker_index, positions in enumerate(
        (start_positions, sep_positions, end_positions)
    ):
        ids[positions] = encoder.vocabulary_size + marker_index

    is_trained_role = np.array([role in template.trained_roles for role in roles], bool)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[sep_positions[is_trained_role] + 1] += 1
    mask_deltas[end_positions[is_trained_role] + template.train_closing] -= 1
    part_lengths = np.diff(
        lengths_to_offsets(lengths)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
    )
    return to_lists(part_lengths, ids), to_lists(
        part_lengths, mask_deltas.cumsum()[:-1] > 0
    )


def _decode_parts(
    parts: pa.RecordBatch, encoder: Encoder, template: ChatTemplate
) -> list[list]:
    """Return the turns, loss text and formatted text of each part."""
    lengths, ids = flatten_lists(parts["input_ids"])
    is_marker = ids >= encoder.vocabulary_size
    marker_positions = np.flatnonzero(is_marker)

    def decode_segments(token_mask: np.ndarray) -> list[str]:
        counts = np.add.reduceat(token_mask, marker_positions, dtype=np.int64)
        return encoder.decode(counts, ids[token_mask]).to_pylist()

    segments = decode_segments(~is_marker)
    unescaped = list(map(template.unescape, segments))
    loss_mask = parts["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    loss_segments = list(
        map(template.unescape, decode_segments(~is_marker & loss_mask))
    )
    markers = [
        template.marks[index]
        for index in ids[marker_positions] - encoder.vocabulary_size
    ]
    part_offsets = np.searchsorted(
        marker_positions, lengths_to_offsets(lengths)
    ).tolist()
    spans = [slice(start, end) for start, end in zip(part_offsets, part_offsets[1:])]
    return [
        [list(zip(unescaped[span][0::3], unescaped[span][1::3])) for span in spans],
        ["".join(loss_segments[span]) for span in spans],
        ["".join(map("".join, zip(markers[span], segments[span]))) for span in spans],
    ]


def _summarize_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    summary = {"conv_id": conv_id} | dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    for part in parts:
        for name in _COUNT_COLUMNS:
            summary[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
            summary[f"{name}_sha256"] = (
                part[name] if part["whole"] else hasher.hexdigest()
            )
    return summary
