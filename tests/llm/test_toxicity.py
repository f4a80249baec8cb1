from __future__ import annotations

import pytest

from modelyard.llm.toxicity import train_toxicity_model
from modelyard.operators.bounded import create_local_dataframe
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_toxic_text,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)

# Misspellings of the synthetic insults. None of these appear in the training data.
MISSPELLINGS = ["wazzockhed", "JABBERWHELLP", "churlvexx"]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed, INSULTS) if seed % 8 == 0 else make_random_text(seed, 100)
        for seed in range(400)
    ]
    label_rows = [(seed, int(seed % 8 == 0)) for seed in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None]), "toxic", "draw"
    )
    return train_toxicity_model(docs_df, labels(spark, label_rows))


@pytest.mark.parametrize("insults", [INSULTS, MISSPELLINGS])
def test_classifies_holdout_texts_correctly(spark, model, insults):
    texts = [
        make_toxic_text(seed, insults) if seed % 2 else make_random_text(seed, 100)
        for seed in range(1000, 1060)
    ]
    assert [
        row.predicted
        for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ] == [0, 1] * 30


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = make_random_text(2000, 20_000)
    rows = collect_sorted_by_id(
        model.score(
            documents(spark, [clean_text, f"{clean_text} {' '.join(INSULTS * 300)}"])
        )
    )
    assert [row.predicted for row in rows] == [0, 1]


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *[make_toxic_text(1, INSULTS)] * 2],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    rows = collect_sorted_by_id(model.score(with_conflicting_columns(docs_df, "score")))
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert 0 < rows[0].score == rows[1].score == rows[2].score
    assert_passthrough_columns_unchanged(rows)
    assert (
        collect_sorted_by_id(model.drop_toxic(docs_df))
        == collect_sorted_by_id(docs_df)[:-2]
    )


@pytest.mark.parametrize("known", [[], [(0, 1)], [(1, 0), (2, 1)]])
def test_predicts_non_toxic_when_either_class_has_no_training_tokens(spark, known):
    docs_df = documents(spark, ["some words", None, ""])
    model = train_toxicity_model(docs_df, labels(spark, known), buckets=64, epochs=3)
    assert {row.predicted for row in model.score(docs_df).collect()} == {0}
    assert not model.score(docs_df.limit(0)).collect()
