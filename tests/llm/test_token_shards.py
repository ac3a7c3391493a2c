"""Test wavelet matrices against plain arrays, and shard files against their input token IDs."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text
from wardline.llm.token_shards import TokenShards, write_token_shards
from wardline.llm.wavelet import WaveletMatrix


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 1024, 5000]),
    st.sampled_from([1, 2, 3, 255, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_plain_array(length, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(0, vocab_size, length)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:3], *ids[-1:], vocab_size]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3) == (ids[length // 3 :] == token).sum()


def test_shards_store_corpus_in_order_and_support_queries(
    spark, tmp_path, byte_tokenizer
):
    rows = [
        (n * 37 % 101, generate_text(20 * n, n)) for n in range(40)
    ] + edge_case_rows(30_000)
    folder = str(tmp_path / "my shards")
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_shards(
        documents(session, rows), byte_tokenizer, folder, 50256, shard_tokens=2000
    )
    Path(folder, "of a lost task.wavelet").write_bytes(b"cut off")
    shards = TokenShards(spark, folder)
    assert shards.manifest.count() > 12

    stored_docs = sorted(shards.documents().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50256]) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_docs], expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_docs] == [*sorted_doc_ids, None, None]
    assert [row.start for row in stored_docs] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_docs])[:-1],
    ]

    corpus = [
        (row.doc_id, offset, token)
        for row in stored_docs
        for offset, token in enumerate(row.ids)
    ]
    assert_same_rows(
        shards.read(1500, 9000), [(n, corpus[n][2]) for n in range(1500, 9000)]
    )
    full_stop_locations = [
        (n, *location) for n, (*location, token) in enumerate(corpus) if token == 13
    ]
    assert_same_rows(shards.locate(13), full_stop_locations)
    assert_same_rows(shards.count([50256, 60000]), [(50256, len(rows) + 1), (60000, 0)])
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), byte_tokenizer, folder)
