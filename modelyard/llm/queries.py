"""Predefined jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.byte_bpe import ByteBpe
from modelyard.llm.decontamination import find_benchmark_passages
from modelyard.llm.identifiers import IDENTIFIER_RULES
from modelyard.llm.language_id import train_language_identifier
from modelyard.llm.language_model import train_language_model
from modelyard.llm.line_dedup import find_repeated_lines
from modelyard.llm.near_duplicates import find_near_duplicates
from modelyard.llm.repeated_passages import find_repeated_passages
from modelyard.llm.sanitization import sanitize
from modelyard.llm.similar_vectors import find_similar_vectors
from modelyard.llm.toxicity import train_toxicity_model
from modelyard.session import spread
from modelyard.sources.tables import read_table_with_inferred_schema

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 over five-word shingles."""
    clustered = find_near_duplicates(_read_documents(spark, data_dir), threshold=0.85)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document covered by benchmark 10-grams, and hash the matched item ids."""
    matches = find_benchmark_passages(
        _read_documents(spark, data_dir),
        read_table_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (SELECT doc_id, item_id::VARCHAR AS item,
                      regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
               FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
     places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
     windows AS (SELECT item, least(len(words), 10) AS size, words[place : place + size - 1] AS phrase
                 FROM places WHERE item IS NOT NULL AND len(phrase) = size),
     phrases AS (SELECT doc_id, place, words[place : place + size - 1] AS phrase
                 FROM places, (SELECT DISTINCT size FROM windows)),
     hits AS (SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
              FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit
                    FROM phrases JOIN windows USING (phrase))
              GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    held_out = in_fold(7, 2)
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a digest of their spans, and all spans to redact."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitize(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(rule.name)).cast("long").alias(f"n_{rule.name}")
            for rule in IDENTIFIER_RULES
        ),
        F.sha2(
            format_spans(filter_spans(*(rule.name for rule in IDENTIFIER_RULES))), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    held_out = in_fold(3, 1)
    model = train_language_identifier(
        read_table_with_inferred_schema(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(_read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 4/5 of the corpus."""
    held_out = in_fold(5, 0)
    labels = read_table_with_inferred_schema(spark, data_dir, "labels").filter(
        ~held_out
    )
    model = train_toxicity_model(
        read_table_with_inferred_schema(spark, data_dir, "documents"), labels
    )
    return model.score(_read_documents(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and count the removed lines per document."""
    return find_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "clean_text"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    tokenizer = ByteBpe.load(VOCABULARY_FILE)
    return tokenizer.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    return find_repeated_passages(_read_documents(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster at a cosine similarity of 0.95, with the measured search recall."""
    clustered = find_similar_vectors(
        read_table_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.95
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept", "recall")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", "text"
        )
    )
