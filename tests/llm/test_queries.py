"""Tests for the predefined queries and the corpus pipeline, using sample data and synthetic tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from modelyard.llm import queries
from modelyard.llm.byte_bpe import ByteBpe
from modelyard.operators.bounded import create_local_dataframe
from modelyard.sources.tables import (
    read_table_with_inferred_schema,
    table_path,
    write_table,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    INSULTS,
    make_toxic_text,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, compute_roc_auc

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def sample(spark, medium_data):
    return collect_sorted_by_id(
        read_table_with_inferred_schema(spark, medium_data, "documents")
    )


@pytest.fixture(scope="module")
def tokenizer():
    return brute_force.build_tokenizer(ByteBpe.load(queries.VOCABULARY_FILE).ranks)


def sha256_hex(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def get_holdout_rows(rows, num_folds, holdout_fold):
    assert all(
        row.held_out
        == (zlib.crc32(str(row.doc_id).encode()) % num_folds == holdout_fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


def write_dataset(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_local_dataframe(spark, tables.get(name, []), schema).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def test_near_duplicate_documents(spark, medium_data, sample):
    expected = brute_force.cluster_by_shingles([row.text for row in sample], 85)
    rows = collect_sorted_by_id(queries.near_duplicate_documents(spark, medium_data))
    assert [(row.n_shingles, row.component_id) for row in rows] == [
        (size, sample[index].doc_id) for size, index in expected
    ]


def test_benchmark_contamination(spark, medium_data):
    result_df = queries.benchmark_contamination(spark, medium_data)
    assert_matches_sql(result_df, medium_data, queries.BENCHMARK_CONTAMINATION_SQL)


def test_language_model_outperforms_unigram_baseline_on_holdout(spark, medium_data):
    rows = queries.language_model_scores(spark, medium_data).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    beats_baseline = [
        row.score > row.base_score for row in get_holdout_rows(rows, 7, 2)
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_personal_data(spark, medium_data, sample):
    for row, doc in zip(
        collect_sorted_by_id(queries.personal_data(spark, medium_data)),
        sample,
        strict=True,
    ):
        pii_spans = [
            ":".join(map(str, span)) for span in brute_force.identifier_spans(doc.text)
        ]
        counts = [
            sum(span.startswith(kind) for span in pii_spans)
            for kind in brute_force.PII_PATTERNS
        ]
        assert row[:6] == (doc.doc_id, *counts, sha256_hex(",".join(pii_spans)))
        assert [
            span for span in row.spans.split(",") if span in pii_spans
        ] == pii_spans and bool(row.spans) == bool(pii_spans)


def test_document_languages(spark, medium_data, sample):
    lang_by_id = {row.doc_id: row.lang for row in sample}
    rows = get_holdout_rows(
        queries.document_languages(spark, medium_data).collect(), 3, 1
    )
    assert sum(row.lang_pred == lang_by_id[row.doc_id] for row in rows) >= 0.98 * len(
        rows
    )
    assert sum(row.rejected for row in rows) <= 0.05 * len(rows)


def test_toxicity_scores(spark, medium_data):
    labels_df = read_table_with_inferred_schema(spark, medium_data, "labels")
    rows = get_holdout_rows(
        queries.toxicity_scores(spark, medium_data).join(labels_df, "doc_id").collect(),
        5,
        0,
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert (
        compute_roc_auc([row.toxic for row in rows], [row.score for row in rows]) >= 0.9
    )


def test_repeated_lines_removes_all_duplicates(spark, medium_data, sample):
    rows = queries.repeated_lines(spark, medium_data).collect()
    lines = [
        line for row in rows for line in row.clean_text.split("\n") if line.strip()
    ]
    assert len(rows) == len(sample)
    assert (
        len(set(lines))
        == len(lines)
        == sum(row.n_lines - row.n_removed for row in rows)
    )


def test_token_round_trip(spark, medium_data, sample, tokenizer):
    encoded = ((row, tokenizer.encode_ordinary(row.text)) for row in sample)
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(row.text),
        )
        for row, ids in encoded
    ]
    assert (
        collect_sorted_by_id(queries.token_round_trip(spark, medium_data)) == expected
    )


def test_repeated_passages(spark, medium_data, sample):
    expected = brute_force.remove_duplicate_spans([row.text for row in sample], 100)
    rows = collect_sorted_by_id(queries.repeated_passages(spark, medium_data))
    assert [row[1:] for row in rows] == [
        (*sizes, len(spans), sha256_hex(kept_bytes))
        for *sizes, spans, kept_bytes in expected
    ]


def test_each_pipeline_stage_removes_only_expected_documents(
    spark, tmp_path, tokenizer
):
    footer = make_random_text(900, 12)
    benchmark_text = make_random_text(901, 15)
    texts = {
        seed: (
            make_toxic_text(seed, INSULTS)
            if seed % 8 == 0
            else make_random_text(seed, 100)
        )
        for seed in range(200)
    }
    labels = [(seed, int(seed % 8 == 0)) for seed in texts]
    texts |= {
        200: f"{make_random_text(200, 50)}\n{footer}",
        201: f"{make_random_text(201, 50)}\n{footer}!",
        202: texts[1],
    }
    texts |= {
        203: f"{texts[2]} and then more",
        204: f"{make_random_text(204, 50)} {benchmark_text}",
        205: None,
        206: "",
    }
    rows = [
        (doc_id, text, None, "made up", None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    data_dir = write_dataset(
        spark,
        tmp_path,
        documents=[*rows, rows[3]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df = read_table_with_inferred_schema(spark, data_dir, "documents")
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept", "n_hit", "row", "clean_text"
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_ids, input_dtypes = set(texts), docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        filter_stages, [set(range(0, 200, 8)), {202}, {203}, {204}], strict=True
    ):
        docs_df, remaining_ids = (
            write_table(stage(spark, docs_df, data_dir), f"{tmp_path}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs_df.collect()
        } == remaining_ids and docs_df.dtypes == input_dtypes
    assert_passthrough_columns_unchanged(docs_df.collect())
    texts[201] = make_random_text(201, 50)
    assert docs_df.filter("doc_id = 201").first().n_chars == len(texts[201])
    expected = [
        (doc_id, tokenizer.encode_ordinary(texts[doc_id] or ""))
        for doc_id in sorted(remaining_ids)
    ]
    assert [
        (row.doc_id, row.token_ids)
        for row in collect_sorted_by_id(encode(spark, docs_df, data_dir))
    ] == expected


def test_toxicity_stage_filters_unlabelled_batch(spark, tmp_path):
    def make_rows(seeds):
        texts = {
            seed: (
                make_toxic_text(seed, INSULTS)
                if seed % 8 == 0
                else make_random_text(seed, 100)
            )
            for seed in seeds
        }
        return [
            (seed, text, None, "made up", len(text)) for seed, text in texts.items()
        ]

    labels = [(seed, int(seed % 8 == 0)) for seed in range(200)]
    data_dir = write_dataset(
        spark, tmp_path, documents=make_rows(range(200)), labels=labels
    )
    batch_df = create_local_dataframe(
        spark, make_rows(range(400, 424)), SCHEMAS["documents"]
    )
    filtered_df = corpus_pipeline.without_toxic_documents(spark, batch_df, data_dir)
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        seed for seed in range(400, 424) if seed % 8
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_dataset(spark, tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"] and result_df.isEmpty()
    )
