"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinlog.model import Table
from spinlog.queries import get_sql_definition
from tests.support import assert_same_table, create_df, run_sql

SYLLABLES = "ka lo mi ren tu shi ba vor en al is dra".split()


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty and blank texts, duplicate rows, duplicate and null IDs, special characters and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text(60, seed=5)),
    (5, generate_text(60, seed=5)),
    (5, generate_text(45, seed=6)),
    (None, generate_text(50, seed=7)),
    (None, None),
    (-8, "  Ünï cödé 漢字かな 🙂\x00 it's <|endoftext|> a  b\x1c c!!\n\n"),
    (9, "12 345 ... ###"),
    (2**62, generate_text(30_000, seed=8)),
]


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs_df: DataFrame, *col_names: str) -> DataFrame:
    """Add string columns to test for name collisions: ``col_names``, operators' internal names and a dotted name."""
    internal_cols = (
        "derived",
        "identity",
        "row_key",
        "summary",
        "number",
        "chunk",
        "row",
        "count",
        "_bin",
        "a.b",
    )
    return docs_df.withColumns(
        {name: lit("mine") for name in (*col_names, *internal_cols)}
    )


def preserves_input_columns(df: DataFrame) -> bool:
    col_names = with_conflicting_columns(df.select()).columns
    return all(row[name] == "mine" for row in df.collect() for name in col_names)


@cache
def library_tokenizer(file: str = "byte_bpe_50k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file}")


def library_ids(text: str | None, file: str = "byte_bpe_50k.json") -> list[int]:
    return library_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    expected = run_sql(get_sql_definition(query), data_dir, [Table("documents", {})])
    assert_same_table(query(spark, data_dir).toArrow(), expected)
