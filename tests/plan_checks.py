"""Helpers for detecting physical plan operators that scale poorly on a large cluster."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

PLAN_ANTIPATTERNS = {
    "a join without equal keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a window in a single task": r"Window \[.*\n(?:.*Sort \[.*\n)?.*Exchange SinglePartition",
    "a Python function": r"EvalPython|InPandas|InArrow",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_antipatterns(df: DataFrame) -> list[str]:
    plan = get_physical_plan(df)
    return [
        name for name, pattern in PLAN_ANTIPATTERNS.items() if re.search(pattern, plan)
    ]


@contextmanager
def refusing_hazardous_writes():
    """Fail any Parquet write whose plan has an antipattern, so staged steps are checked too."""
    original_write = DataFrameWriter.parquet

    def check_then_write(writer, path, **options):
        assert find_antipatterns(writer._df) == []
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", check_then_write):
        yield
