"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE école",
    "a\x00b   c d",
    "😀 " * 3,
    "same text",
    "same text",
]


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(list(rows), schema).coalesce(2)


def make_corpus(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns whose names need escaping or may collide with internal ones."""
    edge_case_names = [
        "a.b",
        "odd `name`",
        "_record",
        "_cell",
        "_Base",
        "_offset",
        "_count",
        "_score",
        "row",
        "rest",
        "col",
    ]
    return documents.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, *edge_case_names))
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def plain_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
