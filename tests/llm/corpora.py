"""Builders for small test corpora. All words, addresses and numbers are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba co di fe gu ha ji ko lu me no pa ri so tu vé wa xi yo zü".split()

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "hash",
    "size",
    "group",
    "n_words",
    "label",
    "ids",
    "a.b",
)


def words(count: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    """Generate random text with one sentence of up to twelve words per line."""
    tokens = words(word_count, seed)
    return "\n".join(
        " ".join(tokens[n : n + 12]).capitalize() + "."
        for n in range(0, word_count, 12)
    )


def edge_case_rows(long_words: int = 200_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate id."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t\r\n"),
        (None, generate_text(30, "no id")),
        (None, None),
        (904, generate_text(40, "twice")),
        (904, generate_text(40, "twice")),
        (904, generate_text(40, "same id")),
        (905, generate_text(long_words, "long")),
        (906, "x" * 5000),
        (-907, "ÉCOLE İ ß 🙂 é\x00\x0b\x0c\x1c  中文 <|endoftext|>"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], *CONFLICTING_COLUMNS) for row in rows
    ]
    string_fields = (
        (name, pa.string()) for name in ("text", "lang", "source", *CONFLICTING_COLUMNS)
    )
    schema = pa.schema([("doc_id", pa.int64()), *string_fields])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded_rows], schema
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
