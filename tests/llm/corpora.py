"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "ÉCOLE École école İstanbul ẞ K",
    "no\xa0break\u2003em\x85next\x1ffile \x00 nul",
    "日本語のテキスト 😀𠀀 ▁mark \ufeffbom",
    "it's <|endoftext|> <s> 1,234.50\r\n\r\n   indented  \n x",
    "x" * 5000,
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "word",
    "position",
    "n_words",
    "keep_id",
    "offset",
    "tokens",
)
# Column names that Spark misparses unless they are quoted.
SPECIAL_CHAR_COLUMNS = ("meta.url", "back`tick")


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns operators must tolerate."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS + SPECIAL_CHAR_COLUMNS, lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign sparse ids to `texts` and the edge cases, then add a duplicate and a null-id row."""
    all_texts = [*texts, *EDGE_CASE_TEXTS]
    ids = Random(0).sample(range(-len(all_texts), len(all_texts)), len(all_texts))
    rows = [(base_id * (2**40 + 1), text) for base_id, text in zip(ids, all_texts)]
    return [*rows, rows[0], (None, all_texts[0])]


def encode_texts_by_id(rows: list[tuple]) -> dict[int, bytes]:
    """Map each non-null document id to its UTF-8 text, treating null text as empty."""
    return {
        doc_id: (text or "").encode() for doc_id, text in rows if doc_id is not None
    }


def generate_words(rng: Random, num_words: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3)
        )
    return edited


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `rows_of`, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
