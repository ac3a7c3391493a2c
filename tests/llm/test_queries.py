"""Tests for the built-in corpus reports and the pipeline, using sample data and empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, words
from wardline.llm import queries
from wardline.llm.chat import format_chats, parse_chats, summarize_chats
from wardline.llm.corpus import read_table
from wardline.llm.licenses.scan import scan_licenses
from wardline.llm.statements import get_statement
from wardline.sources.folders import Folder

TABLES = ("documents", "benchmark", "pages", "conversations")


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.repeated_lines, queries.url_verdicts]
)
def test_report_matches_reference_sql(spark, samples, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(
            str(samples / "sf0.01" / f"{name}.parquet")
        ).create_view(name)
    expected = connection.sql(get_statement(query.__name__))
    result = query(spark, f"{samples}/sf0.01")
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_quality_verdicts_agree_with_held_out_labels(spark, samples):
    folder = f"{samples}/sf0.01"
    verdicts_df = queries.quality_verdicts(spark, folder).where("NOT base_failed")
    labelled_pdf = verdicts_df.join(
        read_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    keep_rates = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


@pytest.fixture(scope="module")
def nothing(samples, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no corpus")
    for name in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(samples / "sf0.001" / name).empty_table(), folder / name
        )
    return str(folder)


def chats(spark, folder):
    tokenizer = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    formatted_df = format_chats(read_table(spark, folder, "conversations"), tokenizer)
    return summarize_chats(parse_chats(formatted_df, tokenizer))


def licenses(spark, folder):
    docs = read_table(spark, folder, "documents")
    return scan_licenses(docs.withColumnsRenamed({"source": "repo", "lang": "path"}))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.repeated_lines,
        queries.stored_tokens,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.personal_data,
        queries.url_verdicts,
        queries.token_round_trip,
        chats,
        licenses,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, nothing, query):
    assert query(spark, nothing).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, word_tokenizer):
    footer = "Subscribe to our newsletter."
    benchmark_text = " ".join(words(15, "item"))
    texts = {n: generate_text(120, n) for n in range(20)}
    rows = [(n, f"{text}\n{footer}") for n, text in texts.items()]
    rows += [
        (30, " | ".join(words(80, "menu"))),
        (31, texts[3].replace("\n", " ") + " Indeed."),
    ]
    rows += [(32, f"{generate_text(60, 32)} {benchmark_text}"), *edge_case_rows(20_000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    texts[0] += f"\n{footer}"
    expected_docs = {
        *texts.items(),
        *(row for row in edge_case_rows(20_000) if len((row[1] or "").split()) >= 20),
    }
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    assert_same_rows(
        encoded_df,
        [(doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_docs],
    )


def test_pipeline_deletes_intermediate_outputs(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    input_files = []

    def double_text(spark, docs, folder):
        input_files.append(docs.inputFiles()[0])
        return docs.withColumn("text", F.repeat("text", 2))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("doubled", double_text)] * 3)
    assert corpus_pipeline.run(spark, str(tmp_path)).first().text == "a" * 8
    assert [Folder(spark, file).exists() for file in input_files] == [
        True,
        False,
        False,
    ]
