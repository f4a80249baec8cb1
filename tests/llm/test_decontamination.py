from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.arrays import ranges
from modelyard.llm.decontamination import drop_contaminated, find_benchmark_passages
from modelyard.llm.fm_index import PADDING, FmIndex
from modelyard.llm.frames import NULL_ID
from modelyard.llm.suffixes import suffix_array
from modelyard.operators.bounded import create_local_dataframe
from modelyard.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**61]), max_size=80))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert list(suffix_array(np.array(symbols, np.int64))) == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=200),
    st.lists(st.integers(1, 9), min_size=1, max_size=3),
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    index = FmIndex(np.array([*symbols, 0]), sample_every=5)
    positions = index.locate(ranges(*index.search(np.array([[*pattern, PADDING]]))))
    assert sorted(positions) == [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "batch_bytes": 200}])
def test_hits_match_brute_force(spark, sizes):
    passage = make_random_text(1, 30)
    words = passage.split()
    items = [
        (10, passage),
        (9, " ".join(words[15:]) + " more"),
        (2, "And, fro!"),
        (2, "äöü"),
        (None, "one"),
    ]
    items += [(3, None), (4, "?!"), (10, passage)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_random_text(2, 20)} {passage.upper()}\n{make_random_text(3, 5)} {' - '.join(words[3:13])}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join(words[20:]),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_hit", "spans")
    rows = collect_sorted_by_id(
        find_benchmark_passages(docs, benchmark(spark, items), **sizes)
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        brute_force_contamination(text, items) for text in texts
    ]
    assert [row.contaminated for row in rows] == [row.n_hit > 0 for row in rows]
    assert [len(split_words(row.clean_text)) for row in rows] == [
        row.n_words - row.n_hit for row in rows
    ]
    assert_passthrough_columns_unchanged(rows)


def test_spans_are_merged_and_removed(spark):
    text = "Él dijo: red fox, BLUE owl. Fin"
    docs = documents(spark, [text, text, text, None], [1, 1, None, 2])
    result_df = find_benchmark_passages(
        docs, benchmark(spark, [(1, "red fox"), (2, "blue owl")])
    )
    expected = ([(10, 29)], "Él dijo: Fin")
    assert [(row.spans, row.clean_text) for row in collect_sorted_by_id(result_df)] == [
        expected,
        expected,
        ([], None),
        expected,
    ]


def test_multi_batch_benchmark_materializes_hits_without_text(spark):
    passages = [make_random_text(seed, 10) for seed in range(6)]
    texts = [" ".join(passages)] * 3 + [make_random_text(9, 40), None]
    ids = [1, 1, None, 2, 3]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = documents(spark, texts, ids)
        items = benchmark(spark, enumerate(passages))
        result_df = find_benchmark_passages(docs, items, batch_bytes=130)
        assert collect_sorted_by_id(result_df) == collect_sorted_by_id(
            find_benchmark_passages(docs, items)
        )
    materialized_df = spark.read.parquet(*result_df.inputFiles())
    assert "text" not in materialized_df.columns and {
        row.doc for row in materialized_df.collect()
    } == {1, NULL_ID}
    assert collect_sorted_by_id(drop_contaminated(docs, items, batch_bytes=130)) == [
        (2, texts[3]),
        (3, None),
    ]


def test_empty_inputs(spark):
    assert not find_benchmark_passages(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).collect()
    row = find_benchmark_passages(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")


def test_documents_are_searched_once_and_not_shuffled(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(
        find_benchmark_passages(docs, benchmark(spark, [(1, "1")])).filter(
            "NOT contaminated"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
