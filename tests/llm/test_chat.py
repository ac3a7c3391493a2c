"""Test chat formatting and parsing. All conversation turns are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text
from tests.plan_checks import get_physical_plan
from wardline.llm.chat import ChatTemplate, format_chats, parse_chats, summarize_chats

SPECIAL_TOKENS = [*ChatTemplate().marks, "<|endoftext|>"]
OPENING, SEPARATING, CLOSING = range(50257, 50260)


def create_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = {
        name: F.lit("x")
        for name in ("part", "end", "length", "bytes", "whole", "total")
    }
    return turns_df.withColumns(conflicting_columns).coalesce(2)


@given(st.lists(st.sampled_from([*SPECIAL_TOKENS, *"\\<>/\n", "turn"])).map("".join))
def test_escape_removes_special_tokens_and_is_reversible(text):
    escaped = ChatTemplate().escape(text, ("<|endoftext|>",))
    assert not any(token in escaped for token in SPECIAL_TOKENS)
    assert ChatTemplate.unescape(escaped) == text


def test_special_tokens_delimit_segments_and_loss_mask_covers_responses(
    spark, byte_tokenizer
):
    rows = [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi")]
    template = ChatTemplate(train_closing=True)
    reference = Tokenizer.from_file(byte_tokenizer)
    (chat,) = format_chats(
        create_turns_df(spark, rows), byte_tokenizer, template
    ).collect()
    user, greeting, assistant, response = (
        reference.encode(t).ids for t in ("user", "Hi", *rows[0][2:])
    )
    prompt = [
        OPENING,
        *user,
        SEPARATING,
        *greeting,
        CLOSING,
        OPENING,
        *assistant,
        SEPARATING,
    ]
    assert chat.input_ids == [*prompt, *response, CLOSING]
    assert chat.loss_mask == [False] * len(prompt) + [True] * (len(response) + 1)


def test_edge_case_and_long_conversations_round_trip(
    spark, byte_tokenizer, small_slices
):
    adversarial_text = "\\" + "".join(SPECIAL_TOKENS) + "assistant\\"
    chats = {
        1: [
            (0, adversarial_text, adversarial_text),
            (1, "assistant", adversarial_text),
        ],
        2: [
            (0, None, "no role"),
            (1, "assistant", None),
            (None, "assistant", "last 🙂"),
        ],
        3: [(0, "assistant", "twice"), (0, "assistant", "twice"), (0, "user", "")],
        4: [(n, ("user", "assistant")[n % 2], generate_text(9, n)) for n in range(300)],
        None: [(0, "assistant", generate_text(30_000, 0))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in reversed(turns)
    ]
    formatted = format_chats(
        create_turns_df(spark, rows), byte_tokenizer, part_bytes=500
    )
    parts = formatted.collect()
    assert sum(part.conv_id == 4 for part in parts) > 10
    assert {part.conv_id for part in parts if part.whole} == {1, 2, 3, None}
    assert sum(token >= 50256 for part in parts for token in part.input_ids) == 3 * len(
        rows
    )

    def build_expected_summary(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    summary_df = summarize_chats(parse_chats(formatted, byte_tokenizer)).drop(
        "formatted_chars"
    )
    assert_same_rows(summary_df, map(build_expected_summary, chats, chats.values()))


def test_formatted_chats_round_trip_through_parquet(spark, byte_tokenizer, tmp_path):
    rows = [
        (n % 7, n, ("user", "assistant")[n % 2], generate_text(n % 7 * 9, n))
        for n in range(70)
    ]
    formatted = format_chats(
        create_turns_df(spark, rows), byte_tokenizer, part_bytes=1500
    )
    formatted.write.parquet(str(tmp_path / "chats"))
    chat_dfs = (spark.read.parquet(str(tmp_path / "chats")), formatted)
    assert_same_rows(
        *(summarize_chats(parse_chats(df, byte_tokenizer)) for df in chat_dfs)
    )


def test_format_chats_shuffles_once(spark, byte_tokenizer):
    formatted = format_chats(
        create_turns_df(spark, [(1, 0, "user", "Hi")]), byte_tokenizer
    )
    assert get_physical_plan(formatted).count("Exchange") == 1


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    formatted = format_chats(create_turns_df(spark, []), byte_tokenizer)
    assert summarize_chats(parse_chats(formatted, byte_tokenizer)).collect() == []
