"""Helpers and small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from signalyard.llm.queries import get_duckdb_sql

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÉÀ éà\u00a0x \u2003 日本語 😀",
    "a\x00b \x1c c\r\nd",
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_statement(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_duckdb_sql(query_name)).to_arrow_table()
