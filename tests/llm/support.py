"""Synthetic corpora and pure-Python reference implementations shared across tests."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc version document row start spans cut matches strength score kept fingerprint root words label place "
    "draw lane best n_tokens kept_text n_removed node rule verdict targets bucket leader n_shingles phrase count "
    "frequency whitened deviation"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "two\x0bWORDS",
    "no\u00a0break\u2003here \x00 nul",
]
EDGE_CASE_TEXTS += ["ÀB İ 東京 🚚 e\u0301", "42 -- 7"]


def sample_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_data_dir()}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ken lu sa ven do pi or"
) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word.title() if n % 9 == 0 else word + "." * (n % 9 == 8)
        for n, word in enumerate(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, adding columns that collide with internal column names."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", rows)
    ).coalesce(3)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select doc_id and text from a filtered :func:`make_documents_df` result, checking extra columns are unchanged."""
    assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    is_unchanged = array(*(col(f"`{name}`") for name in CONFLICTING_COLUMNS)) == lit(
        CONFLICTING_COLUMNS
    )
    return docs_df.select(
        "doc_id",
        when(is_unchanged, col("text"))
        .otherwise("an extra column changed")
        .alias("text"),
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
