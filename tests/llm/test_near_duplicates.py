from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from modelyard.llm.components import connected_components
from modelyard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from modelyard.llm.odd_sketches import Sketcher
from modelyard.operators.bounded import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_near_duplicate,
)


def make_corpus():
    """Build a corpus for near-duplicate detection.

    It contains a cluster near the similarity threshold, a transitive chain with dissimilar endpoints,
    a pair with a Jaccard similarity of exactly 0.85, and edge-case texts.
    """
    cluster = [
        make_near_duplicate(make_random_text(1, 150), 1 + seed % 4, seed)
        for seed in range(120)
    ]
    chain = [
        " ".join(make_random_text(2, 300).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    boundary_texts = [
        " ".join(make_random_text(3, 104).split()[:length]) for length in (104, 89, 76)
    ]
    texts = [
        *cluster,
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "one two",
        "two one",
        "äöü",
        "ÄÖÜ",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "block_members"), [(85, 768), (80, 7)])
def test_clusters_match_brute_force(spark, percent, block_members):
    docs = with_conflicting_columns(
        documents(spark, make_corpus()), "kept", "fingerprint"
    )
    rows = collect_sorted_by_id(
        find_near_duplicates(docs, percent / 100, block_members=block_members)
    )
    assert [
        (row.n_shingles, row.component_id) for row in rows
    ] == brute_force.cluster_by_shingles(make_corpus(), percent)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert_passthrough_columns_unchanged(rows)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text_a = make_random_text(1, 200)
    text_b = make_random_text(2, 200)
    text_c = make_random_text(3, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, f"{text_a} more"),
        (None, text_c),
        (-1, None),
        (7, None),
    ]
    deduped_rows = drop_near_duplicates(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    ).collect()
    assert sorted(map(tuple, deduped_rows), key=str) == sorted(
        [(5, text_a), (5, text_b), *rows[4:]], key=str
    )


def test_empty_input(spark):
    assert not find_near_duplicates(documents(spark, [])).collect()


def test_sketch_distances_estimate_jaccard_similarity():
    sketcher = Sketcher()
    elements = np.random.default_rng(0).integers(
        2**64, size=(500, 100), dtype=np.uint64
    )

    def compute_distances(overlap):
        sets = (elements, elements[:, :overlap])
        left, right = (
            sketcher.fold(
                sketcher.minhash(batch.ravel(), np.arange(501) * batch.shape[1])
            )
            for batch in sets
        )
        return np.bitwise_count(left ^ right).sum(axis=1)

    for overlap in (100, 95, 85):
        estimates = 1 + sketcher.bits / (4 * sketcher.samples) * np.log(
            1 - 2 * compute_distances(overlap) / sketcher.bits
        )
        assert estimates.mean() == pytest.approx(overlap / 100, abs=0.005)
    assert (
        compute_distances(85).max()
        < sketcher.largest_distance(0.85)
        < compute_distances(45).min()
    )


def test_connected_components_across_many_shards(spark):
    ids = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(ids[:120]),
        *((299, node) for node in ids[150:250]),
        (ids[260], ids[260]),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, root long"), links_per_task=40
    ).collect()
    roots = brute_force.find_connected_components(300, edges)
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
