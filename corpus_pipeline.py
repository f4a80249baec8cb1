"""Pipeline that cleans raw documents and tokenizes them for language model training.

Each stage takes the session, the previous stage's output, and the data directory, which also holds ``labels``
and ``benchmark``. All but the last stage preserve the input columns. Every stage handles null text, duplicate
rows, extra columns and empty tables as documented in ``modelyard.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.byte_bpe import ByteBpe
from modelyard.llm.decontamination import drop_contaminated
from modelyard.llm.frames import materialize
from modelyard.llm.line_dedup import drop_repeated_lines
from modelyard.llm.near_duplicates import drop_near_duplicates
from modelyard.llm.queries import VOCABULARY_FILE
from modelyard.llm.toxicity import train_toxicity_model
from modelyard.session import spread
from modelyard.sources.tables import read_table_with_inferred_schema


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. The model trains on the tables in ``sf_dir``, so ``docs`` needs no labels."""
    train_docs, labels = (
        read_table_with_inferred_schema(spark, sf_dir, table)
        for table in ("documents", "labels")
    )
    return train_toxicity_model(train_docs, labels).drop_toxic(spread(docs))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line. Drop documents that lose all their lines."""
    cleaned = drop_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop whole documents that quote the benchmark, since the surrounding text often leaks the answer."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the byte-level BPE token ids and token count of each document."""
    encoded = ByteBpe.load(VOCABULARY_FILE).encode(docs.select("doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
