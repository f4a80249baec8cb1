from __future__ import annotations

import itertools
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.repeated_passages import find_repeated_passages
from modelyard.llm.run_length_index import RunLengthIndex
from modelyard.llm.texts import flat_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def found(rows):
    return [(row.n_bytes, row.n_removed, row.spans, row.kept_bytes) for row in rows]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_lcp_of_adjacent_suffixes(texts):
    lengths, sources = RunLengthIndex(
        *flat_bytes(pa.array(texts))
    ).matching_statistics()
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    sorted_suffixes = [b"", *sorted(suffixes)]
    expected = [
        (pair[1], len(os.path.commonprefix(pair)))
        for pair in itertools.pairwise(sorted_suffixes)
    ]
    assert sorted(zip(suffixes, lengths, strict=True)) == expected
    for suffix, source, length in zip(suffixes, sources, lengths, strict=True):
        assert suffixes[source][:length] == suffix[:length]


def test_repetitive_text_has_few_runs():
    assert (
        len(
            RunLengthIndex(
                *flat_bytes(pa.array([make_random_text(1, 20)] * 100))
            ).first_rows
        )
        < len(make_random_text(1, 20)) + 3
    )


@pytest.mark.parametrize(("window", "shard_pieces"), [(100, 4096), (9, 16)])
def test_removed_bytes_match_brute_force(spark, window, shard_pieces):
    rng = random.Random(0)
    source_text = make_random_text(0, 400, "aeé語bn")
    texts = []
    for seed in range(200):
        start = rng.randrange(2000)
        length = rng.choice([40, 66, 67, 68, 150, 400])
        passage = source_text[start : start + length]
        texts.append(
            f"{make_random_text(seed, 3)}{passage}{make_random_text(-seed, 2)} a line that all texts share, {seed}"
        )
    ascii_text = make_random_text(500, 30)
    texts += [
        *EDGE_CASE_TEXTS,
        ascii_text,
        f"+{ascii_text[:99]}+",
        f"-{ascii_text[:100]}-",
        make_random_text(501, 7000) + ascii_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        find_repeated_passages(
            with_conflicting_columns(documents(spark, texts), "spans"),
            window,
            shard_pieces,
        )
    )
    assert found(rows) == brute_force.remove_duplicate_spans(texts, window)
    assert_passthrough_columns_unchanged(rows)


def test_duplicate_rows_do_not_self_match_and_null_id_sorts_last(spark):
    long_text = make_random_text(1, 20_000)
    other_text = make_random_text(2, 500)
    rows = collect_sorted_by_id(
        find_repeated_passages(
            documents(
                spark,
                [long_text[:500], other_text, *[long_text] * 4],
                [None, 1, 2, 2, 2, 2],
            )
        )
    )
    first, second, last = brute_force.remove_duplicate_spans(
        [other_text, long_text, long_text[:500]], 100
    )
    assert found(rows) == [first, *[second] * 4, last]


def test_handles_empty_input(spark):
    assert not find_repeated_passages(documents(spark, [])).collect()
