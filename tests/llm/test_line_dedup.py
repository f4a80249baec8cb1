from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from modelyard.llm.edit_distance import within_edit_distance
from modelyard.llm.line_dedup import find_repeated_lines
from modelyard.operators.bounded import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def is_within_edit_distance(left, right, max_edits):
    if (
        abs(len(left) - len(right)) > max_edits
        or not max_edits
        or not left
        or not right
    ):
        return left == right or max(len(left), len(right)) <= max_edits
    if left[0] == right[0]:
        return is_within_edit_distance(left[1:], right[1:], max_edits)
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def apply_random_edits(rng, line, num_edits, alphabet="abeé語"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(texts, max_edits, min_length):
    seen, results = set(), []
    for text in texts:
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            fuzzy_matches = (
                min(len(line), len(other)) >= min_length
                and is_within_edit_distance(line, other, max_edits)
                for other in seen
            )
            if not line.encode().strip() or not (line in seen or any(fuzzy_matches)):
                retained_lines.append(line)
            seen |= {line} if line.encode().strip() else set()
        num_nonblank = sum(bool(line.encode().strip()) for line in lines)
        results.append(
            (
                text and "\n".join(retained_lines),
                num_nonblank,
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("ab😀", k=rng.randint(0, 25))) for _ in range(4000)]
    variants = [
        apply_random_edits(rng, line, rng.randint(0, 2 * edits + 1), "ab")
        for line in lines
    ]
    pairs_df = create_local_dataframe(
        spark, zip(lines, variants, strict=True), "a string, b string"
    )
    result_df = pairs_df.select(
        within_edit_distance(F.col("a"), F.col("b"), edits),
        F.levenshtein("a", "b") <= edits,
    )
    assert sorted(result_df.distinct().collect()) == [(False, False), (True, True)]


@pytest.mark.parametrize(("edits", "shortest", "crowd"), [(2, 30, 16), (3, 1, 1)])
def test_removed_lines_match_brute_force(spark, monkeypatch, edits, shortest, crowd):
    monkeypatch.setattr("modelyard.llm.line_dedup._BLOCK_BYTES", 300)
    rng = random.Random(1)
    originals = [
        make_random_text(length, 40)[:length]
        for length in (3, 16, 24, 29, 30, 31, 32, 47, 48, 49, 64, 71, 72, 120)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(500)
    ] + ["", " "] * 10
    rng.shuffle(lines)
    texts = [
        *("\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_lines", "line")
    rows = collect_sorted_by_id(find_repeated_lines(docs, edits, shortest, crowd))
    assert [
        (row.clean_text, row.n_lines, row.n_removed) for row in rows
    ] == brute_force_line_dedup(texts, edits, shortest)
    assert_passthrough_columns_unchanged(rows)


def test_handles_duplicate_rows_null_ids_and_long_lines(spark):
    long_line = make_random_text(1, 20_000)
    texts = [
        f"{long_line}\nfirst",
        f"{long_line}\nfirst",
        f"x{long_line}y\nlast\nlast",
        f"xy{long_line[1:-1]}zz",
    ]
    rows = collect_sorted_by_id(
        find_repeated_lines(documents(spark, texts, [3, 3, None, 4]))
    )
    assert [row.clean_text for row in rows] == [texts[0], texts[0], texts[3], "last"]


def test_empty_input(spark):
    assert not find_repeated_lines(documents(spark, [])).collect()
