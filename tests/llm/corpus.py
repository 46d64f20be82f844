"""Builders for small test corpora. All texts, languages and pages are synthetic."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi na pu ra se ti vo".split(),
    "bb": "sch ung ber keit ach ein zu lich".split(),
    "cc": "да не по ро сти ва ко ли".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "result",
    "body",
    "id_hash",
    "text_hash",
    "fingerprint",
    "root",
    "count",
    "ranges",
    "cut",
    "candidates",
    "leaks",
    "words",
    "classes",
    "draw",
    "source_key",
    "documents",
    "payload",
    "content",
    "matches",
    "a.b",
]


@cache
def vocabulary(lang: str) -> list[str]:
    rng = random.Random(lang)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=1 + min(rank // 4, 3)))
        for rank in range(1500)
    ]


def prose(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate text with Zipf-distributed words and occasional full stops."""
    rng = random.Random(f"{seed}")
    vocab = vocabulary(lang)
    sampled_words = rng.choices(
        vocab, [1 / (rank + 3) for rank in range(len(vocab))], k=num_words
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in sampled_words)


def documents(
    spark: SparkSession, texts: list[str | None], langs: list | None = None
) -> DataFrame:
    pairs = enumerate(zip(texts, langs or ["aa"] * len(texts)))
    rows = [
        (doc_id, text, lang, "web", len(text or "")) for doc_id, (text, lang) in pairs
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every field, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    rows = [(n, prose(n, 120), "aa", "web", 1) for n in range(30)] + [
        (30, None, None, None, None),
        (31, "", "aa", "web", 0),
        (32, " \t\n", "aa", "", 3),
        (33, prose("long", 150_000), "aa", "books", 1),
        (34, prose("twice", 90), "aa", "web", 1),
        (34, prose("twice", 90), "aa", "web", 1),
        (34, prose("same id", 90), "aa", "web", 1),
        (None, prose("no id", 90), None, "web", 1),
        (None, prose("no id either", 90), "aa", None, 1),
        (35, "\0 \N{GRINNING FACE} 1234", "aa", "web", 8),
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
