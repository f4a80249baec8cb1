from __future__ import annotations

import numpy as np
import pytest

from modelyard.llm.language_id import train_language_identifier
from modelyard.operators.bounded import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)

# Synthetic languages. The last uses two scripts, which a single centroid cannot represent.
ALPHABETS = [
    ("aa", "aeioubdfg"),
    ("bb", "aeioügklmn"),
    ("cc", "aeyrstvz"),
    ("cc", "абвгдеж"),
]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, make_random_text(seed, 10 + seed, alphabet))
        for seed in range(60)
        for lang, alphabet in ALPHABETS
    ]
    rows += [(None, "qqq"), ("dd", None), ("dd", "123"), *rows[:1] * 200]
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(examples):
    return train_language_identifier(
        examples, centroids_per_language=3, sample_per_language=50
    )


def test_predicts_language_of_held_out_texts(spark, identifier):
    test_set = [
        (lang, make_random_text(seed, 60, alphabet).upper())
        for seed in range(100, 120)
        for lang, alphabet in ALPHABETS
    ]
    rows = collect_sorted_by_id(
        identifier.identify(documents(spark, [text for _, text in test_set]))
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in test_set]
    assert all(0.5 < row.score <= 1 and not row.rejected for row in rows)
    assert identifier.languages == ("aa",) * 3 + ("bb",) * 3 + ("cc",) * 3


def test_rejects_unknown_language(spark, identifier):
    row = identifier.identify(
        documents(spark, [make_random_text(1, 50, "αβγδεζη")])
    ).first()
    assert row.rejected and row.score < 0.1 and row.lang_pred in identifier.languages


def test_model_is_independent_of_partitioning(examples, identifier):
    retrained = train_language_identifier(
        examples.repartition(5), centroids_per_language=3, sample_per_language=50
    )
    np.testing.assert_allclose(retrained.centroids, identifier.centroids, atol=1e-6)


def test_edge_case_rows(spark, identifier):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "One", "One"],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    rows = collect_sorted_by_id(
        identifier.identify(with_conflicting_columns(docs, "score"))
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
    assert [row.score for row in rows[-2:]] == pytest.approx(
        [rows[3].score] * 2, abs=1e-6
    )
    assert_passthrough_columns_unchanged(rows)


def test_empty_inputs(spark, examples, identifier):
    assert not identifier.identify(documents(spark, [])).collect()
    assert (
        train_language_identifier(examples.limit(0))
        .identify(documents(spark, ["abc"]))
        .first()
        .lang_pred
        == "und"
    )
