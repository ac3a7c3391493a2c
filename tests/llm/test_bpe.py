"""Test piecewise and chunked encoding against full-text encoding by the tokenizers library."""

from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text
from wardline.llm import bpe
from wardline.llm.texts import Texts
from wardline.llm.tokenizer import Encoder, BroadcastTokenizer

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85    　̸́aAsé×ÿΣİя中🙂7.,;:!?'<=",
    *')"#$%&*',
    *("'s", "'ll", "word", " the", "\n\n", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def both(request):
    path = request.getfixturevalue(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_matches_reference(encoded, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoded[0].tolist() == list(map(len, expected))
    assert encoded[1].tolist() == [token for ids in expected for token in ids]
    return expected


def make_text_batch(texts):
    return Texts.joined([text.encode() for text in texts])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6)
)
def test_piecewise_encoding_matches_reference(both, texts):
    encoder, reference = both
    encoded = encoder.encode(make_text_batch(texts))
    expected = assert_matches_reference(encoded, reference, texts)
    assert encoder.decode(*encoded).to_pylist() == reference.decode_batch(
        expected, False
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 255) | st.integers(0, 50_256), max_size=5), max_size=3
    )
)
def test_decoding_matches_reference_including_partial_characters(both, sequences):
    encoder, reference = both
    lengths, ids = (
        np.array(values, np.int64)
        for values in ([*map(len, sequences)], sum(sequences, []))
    )
    assert encoder.decode(lengths, ids).to_pylist() == reference.decode_batch(
        sequences, False
    )


def test_chunked_encoding_matches_reference_at_arbitrary_boundaries(both):
    rng, (encoder, reference) = Random(0), both
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(600)]
    with patch.object(bpe, "_CHUNK_BYTES", 32):
        assert len(bpe.find_chunk_boundaries(make_text_batch(texts)).cuts) > 500
        assert_matches_reference(
            bpe.encode_by_chunks(make_text_batch(texts), encoder, {}), reference, texts
        )


def test_chunked_encoding_handles_merges_across_spaces():
    merges = [
        *product("ab ", repeat=2),
        *product(["a ", "ab", " b"], ["a", " ", "ba", "b "]),
    ]
    tokens = dict.fromkeys([*"ab ", *map("".join, merges)])
    reference = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    texts = ["".join(Random(n).choices("aab ", k=3000)) for n in range(20)]
    with patch.object(bpe, "_CHUNK_BYTES", 32):
        encoded = bpe.encode_by_chunks(
            make_text_batch(texts), Encoder(reference.to_str()), {}
        )
    assert_matches_reference(encoded, reference, texts)


def test_shared_passage_hits_chunk_cache_at_any_offset(spark, word_tokenizer):
    passage = generate_text(6000, "shared")
    tokenizer = BroadcastTokenizer(spark, word_tokenizer)
    texts = [f"{generate_text(n + 1, n)} {passage}" for n in range(4)]
    docs = documents(spark, list(enumerate(texts[1:]))).select("text")
    chunk_cache = bpe.build_chunk_cache(docs, tokenizer, bpe.CHUNK_CACHE_BYTES)
    with patch.object(
        Encoder, "encode", autospec=True, side_effect=Encoder.encode
    ) as encode_spy:
        encoded = bpe.encode_by_chunks(
            make_text_batch(texts[:1]), tokenizer.encoder, chunk_cache
        )
    assert_matches_reference(encoded, Tokenizer.from_file(word_tokenizer), texts[:1])
    assert (
        sum(len(call.args[1].data) for call in encode_spy.call_args_list)
        < len(passage) / 4
    )


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, request, name):
    path = request.getfixturevalue(name)
    rows = edge_case_rows(50_000)
    reference = Tokenizer.from_file(path)
    encodings = reference.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (row[0], e.ids, reference.decode(e.ids, False))
        for row, e in zip(rows, encodings)
    ]
    encoded = bpe.encode_documents(documents(spark, rows), path, decode=True)
    assert_same_rows(encoded, expected)
    assert_same_rows(bpe.decode_documents(encoded.drop("decoded"), path), expected)


def test_null_and_unknown_ids_decode_to_empty_string(spark, word_tokenizer):
    invalid_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded
        for row in bpe.decode_documents(invalid_df, word_tokenizer).collect()
    ] == ["", ""]
