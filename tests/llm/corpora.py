"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.bounded import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "a\x00b \x1f c d e",
    "ÄÖÜ äöü İß Σίσυφος 日本語の文章 😀😀 é",
    "?! ... --",
    "x" * 30_000,
    "to and fro " * 5_000,
]
# Synthetic insults for the tests.
INSULTS = ["wazzockhead", "jabberwhelp", "churlvex"]
# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "variant",
    "_doc_0",
    "_FACTS_0",
    "_value_0",
    "_hits_0",
    "node",
    "start",
    "count",
    "a.b",
)


def make_random_text(
    seed: int, num_words: int, alphabet: str = "aeioubdfgklmnprst"
) -> str:
    """Generate ``num_words`` random words determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_toxic_text(seed: int, insults: list[str]) -> str:
    """Generate 100 random words and insert four insults at random positions."""
    rng = random.Random(seed)
    words = make_random_text(seed, 100).split()
    for _ in range(4):
        words.insert(rng.randrange(100), rng.choice(insults))
    return " ".join(words)


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame of documents. IDs are sequential from 0 by default."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns whose names collide with temporary columns and with ``output_cols``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *output_cols)}
    )


def assert_passthrough_columns_unchanged(rows: Iterable[Row]) -> None:
    """Assert that the non-output columns added by :func:`with_conflicting_columns` are unchanged."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[Row]:
    """Collect all rows sorted by ID, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))
