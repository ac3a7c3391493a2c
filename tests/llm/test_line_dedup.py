"""Test line deduplication against a brute-force reference, and the sorted runs that store its state."""

from collections import defaultdict
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, lowered, edge_case_rows, min_doc_id
from tests.plan_checks import get_physical_plan
from wardline.llm.line_dedup import dedupe_batch, dedupe_lines
from wardline.llm.sorted_runs import SortedRuns


def brute_force(rows):
    def normalize(line):
        return lowered(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or min_doc_id(doc_ids_by_line[normalize(x)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 4])
def test_lowest_doc_id_retains_line_regardless_of_batch_count(spark, batches):
    rng = Random(0)
    lines = [f"Line number {n}" for n in range(40)] + [
        " LINE NUMBER 1\r",
        "é" * 9,
        "é" * 10,
    ]
    lines += ["É" * 10, "short", "", " Line number 2"]
    ids = [*rng.sample(range(-20, 200), 40), None]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=5))) for doc_id in ids
    ] + edge_case_rows()
    docs = documents(spark, rows)
    deduped_df = dedupe_lines(docs, batches=batches)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), brute_force(rows)
    )


def test_incremental_dedup_compacts_runs_and_uses_bucketed_join(spark, tmp_path):
    def process_batch(batch_id):
        runs = SortedRuns(
            spark, str(tmp_path / "the runs"), buckets=3 + batch_id, fanout=2
        )
        text = f"a footer on every page\nnew in batch {batch_id}\nnew in batch {batch_id // 2}"
        return (
            dedupe_batch(documents(spark, [(-batch_id, text)]), runs, batch_id)
            .first()
            .text,
            runs,
        )

    assert process_batch(0)[0].count("\n") == 2
    for batch_id in (1, 2, 3):
        assert process_batch(batch_id)[0] == f"new in batch {batch_id}"

    original_save = DataFrameWriter.saveAsTable
    plans = []

    def capture_plan(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **options)

    with patch.object(DataFrameWriter, "saveAsTable", capture_plan):
        text, runs = process_batch(4)
        assert text == process_batch(4)[0] == "new in batch 4"
    (plan,) = plans
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert [run[:3] for run in runs.live()] == [(2, 0, 3), (0, 4, 4)]
    assert len(runs.superseded()) == 6 and {run.buckets for run in runs.live()} == {3}


def test_ignores_incomplete_run_and_rejects_out_of_order_batch(spark, tmp_path):
    (tmp_path / "level0-batches5-5-buckets2-abandoned").mkdir()
    runs = SortedRuns(spark, str(tmp_path), 2)
    docs = documents(spark, [(1, "just this one line")])
    assert dedupe_batch(docs, runs, 5).first().n_dropped == 0
    with pytest.raises(ValueError, match="out of order"):
        dedupe_batch(docs, runs, 4)
